"""Skew-resistant joins, rankings and cumulative operations that stay parallel on hot keys.

Web data is heavily skewed: one host, home page or uncapped run can account for a third of a table, and a plain window
partitioned by such a key would sort all of its rows in a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlframes.operators.partitions import spread
from crawlframes.session import SKEW_SETTINGS, apply_default_settings
from crawlframes.sources.scratch import materialize

# Up to this limit, Spark prunes each group to its top rows before the shuffle (see windowGroupLimitThreshold).
MAP_SIDE_LIMIT = 1000


def lookup(
    many: DataFrame, one: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a many-to-one join that lets adaptive query execution (AQE) split hot keys across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no downstream step relies on
    the join's partitioning. Neither holds next to an aggregation on the same key. Adding the key's hash to the join
    keys forces a dedicated shuffle. A side that is small at runtime is still broadcast. The required skew join
    settings are applied unless the session already sets them.
    """
    apply_default_settings(many.sparkSession, SKEW_SETTINGS)
    join_keys = [on] if isinstance(on, str) else list(on)
    hash_columns = join_keys
    if any(many.schema[key].dataType != one.schema[key].dataType for key in join_keys):
        # Equal numbers of different types hash differently, so cast both sides to their common type before hashing.
        hash_columns = [
            F.col(field.name).cast(field.dataType)
            for field in many.select(join_keys).union(one.select(join_keys)).schema
        ]
    key_hash = F.xxhash64(*hash_columns)
    joined = many.withColumn("_hash", key_hash).join(
        one.withColumn("_hash", key_hash), [*join_keys, "_hash"], how
    )
    return joined.drop("_hash")


def shuffle_hash_lookup(
    many: DataFrame, one: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``lookup`` as a shuffle hash join to avoid sorting ``many``.

    Each task holds its partition of ``one`` in memory, so ``one`` should be narrow and have far fewer rows.
    """
    return lookup(many, one.hint("shuffle_hash"), on, how)


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Join group-level aggregates onto every row. ``rows`` is read twice, and keys must not be null."""
    return lookup(rows, rows.groupBy(*keys).agg(*aggregates), keys)


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    rank_column: str,
    keep_columns: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Select ``keep_columns`` and add each row's 1-based row number within its group as ``rank_column``.

    Keys must be non-null and included in ``keep_columns``. Rows are range partitioned evenly, so a large group spans
    many tasks. Each task numbers its own rows, and the window processes only one count per group and partition.
    """
    range_partitioned = materialize(
        rows.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .select(
            *keep_columns,
            F.expr("spark_partition_id() AS _range"),
            F.expr("monotonically_increasing_id() AS _serial"),
        )
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("_range")
    offsets = materialize(
        range_partitioned.groupBy(*keys, "_range")
        .agg(F.expr("count(*) AS _rows"), F.expr("max(_serial) AS _last"))
        .withColumn("_through", F.sum("_rows").over(cumulative_window))
        .selectExpr(*keys, "_range", "_through - _last AS _shift")
    )
    rows_with_offsets = range_partitioned.join(offsets, [*keys, "_range"], "left")
    return rows_with_offsets.selectExpr(
        *range_partitioned.columns[:-2], f"_serial + _shift AS {rank_column}"
    )


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows per group, ranked by ``order_by``, with the 1-based rank in ``rank_column``."""
    if limit <= MAP_SIDE_LIMIT:
        ranked = rows.withColumn(
            rank_column,
            F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)),
        )
    else:
        ranked = number_rows(rows, keys, order_by, rank_column)
    return ranked.filter(f"{rank_column} <= {limit}")


def with_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    value_column: str,
    chunk_bits: int = 24,
) -> DataFrame:
    """Add ``running``, the inclusive cumulative sum of ``value_column`` within each group, and the group's ``total``.

    ``order_by`` must be an integer column that is unique within a group. It is split into chunks of
    ``2 ** chunk_bits`` values. Each chunk is summed independently, then offset by the total of the preceding chunks.
    """
    chunks = _ChunkedWindows(rows, keys, order_by, chunk_bits)
    chunk_offsets = chunks.summarize(F.sum(value_column).alias("_sum")).select(
        *chunks.key,
        F.sum("_sum").over(chunks.earlier).alias("_carried"),
        F.sum("_sum").over(Window.partitionBy(*keys)).alias("total"),
    )
    return (
        chunks.rows.withColumn("running", F.sum(value_column).over(chunks.within))
        .join(spread(chunk_offsets, *chunks.key).hint("merge"), chunks.key)
        .withColumn("running", F.expr("running + coalesce(_carried, 0)"))
        .drop("_chunk", "_carried")
    )


def forward_fill(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    fill_columns: Mapping[str, Column],
    chunk_bits: int = 16,
) -> DataFrame:
    """Add each of ``fill_columns``, replacing nulls with the last preceding non-null value in the group.

    ``order_by`` must be an integer column that is unique within a group. It is chunked as in ``with_running_total``.
    """
    chunks = _ChunkedWindows(
        rows.withColumns(dict(fill_columns)), keys, order_by, chunk_bits
    )
    last_non_null = [
        F.expr(f"max_by({name}, IF({name} IS NULL, NULL, {order_by})) AS {name}")
        for name in fill_columns
    ]
    preceding_values = chunks.summarize(*last_non_null).select(
        *chunks.key,
        *(
            F.last(name, True).over(chunks.earlier).alias(f"_carried_{name}")
            for name in fill_columns
        ),
    )
    return (
        chunks.rows.withColumns(
            {name: F.last(name, True).over(chunks.within) for name in fill_columns}
        )
        .join(spread(preceding_values, *chunks.key).hint("merge"), chunks.key)
        .withColumns(
            {name: F.coalesce(name, f"_carried_{name}") for name in fill_columns}
        )
        .drop("_chunk", *(f"_carried_{name}" for name in fill_columns))
    )


class _ChunkedWindows:
    """Splits ordered groups into chunks and defines window specs within a chunk and over a group's preceding chunks."""

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order_by: str, chunk_bits: int
    ):
        self._keys, self._order = keys, order_by
        self.key = [*keys, "_chunk"]
        # Rows and chunk summaries can reuse this shuffle, provided no null filter on _chunk makes their plans differ.
        self.rows = spread(
            rows.withColumn(
                "_chunk", F.expr(f"coalesce({order_by} >> {chunk_bits}, 0)")
            ),
            *self.key,
        )
        self.within = (
            Window.partitionBy(*self.key)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        self.earlier = (
            Window.partitionBy(*keys)
            .orderBy("_start")
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def summarize(self, *aggregates: Column) -> DataFrame:
        summaries = self.rows.groupBy(*self.key).agg(
            F.min(self._order).alias("_start"), *aggregates
        )
        return spread(summaries, *self._keys)
