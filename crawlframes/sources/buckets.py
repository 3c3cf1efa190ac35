"""Parquet folders bucketed and sorted by a join key, so that joins on that key shuffle only the other side.

Spark reads bucketing metadata from a catalog. Each folder is registered as an external table only while it is being
written or opened, so the session's in-memory catalog is sufficient and no tables are left in a shared catalog.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from crawlframes.session import apply_default_settings

# Without this setting, Spark re-sorts every bucket before a sort-merge join.
_BUCKET_ORDERING_SETTINGS = {
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true"
}


def write_buckets(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Write a new bucketed folder. Input last shuffled by ``key`` into ``num_buckets`` partitions yields one file per bucket."""
    with _temp_table_name(df.sparkSession) as table_name:
        df.write.bucketBy(num_buckets, key).sortBy(key).saveAsTable(
            table_name, "parquet", path=path
        )


def read_buckets(
    spark: SparkSession, path: str, schema: str, key: str, num_buckets: int
) -> DataFrame:
    apply_default_settings(spark, _BUCKET_ORDERING_SETTINGS)
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    bucket_spec = f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets:d} BUCKETS"
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_spec} LOCATION '{escaped_path}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"crawlframes_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
