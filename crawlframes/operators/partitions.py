"""Size-based repartitioning: the partition count scales with the input to keep task size stable."""

from math import ceil

from pyspark.sql import DataFrame

# Logs are highly compressed: 1 MB on disk expands to roughly 10 MB in a hash table or sort buffer.
STORED_BYTES_PER_TASK = 4 << 20

_UNKNOWN_SIZE = (1 << 63) - 1


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, with one partition per ``STORED_BYTES_PER_TASK`` of source data and at least one per core.

    A downstream aggregation or window on these keys, or a superset of them, needs no further shuffle. Input that is not
    backed by a stored table uses the session's shuffle partition count.
    """
    if not (source_bytes := _estimate_source_bytes(rows)):
        return rows.repartition(*keys)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(cores, ceil(source_bytes / STORED_BYTES_PER_TASK)), *keys
    )


def _estimate_source_bytes(rows: DataFrame) -> int:
    """Sum the sizes of the source tables of ``rows``. Spark's estimate for the full plan multiplies at every join."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    tables = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    ]
    sizes = (int(str(table.stats().sizeInBytes())) for table in tables)
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)
