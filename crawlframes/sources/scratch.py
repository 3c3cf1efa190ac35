"""Writing Parquet tables, above all intermediate ones in the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts lineage, survives the loss of any executor, and gives the optimizer the true size of the data.
"""

import atexit
import shutil
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crawlframes.session import apply_default_settings

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Scratch tables created by this process. Only these can be dropped.
_scratch_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def scratch_path(spark: SparkSession, prefix: str = "table") -> str:
    """Return a unique path in the session's checkpoint directory."""
    return f"{_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, falling back to a scratch path for callers that only need the returned DataFrame."""
    return str(output_dir) if output_dir else scratch_path(spark, "output")


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table and read it back."""
    rows.write.parquet(path)
    return _read_back(rows, path)


def write_with_metrics(rows: DataFrame, path: str, **metrics: Column) -> dict:
    """Write ``rows`` as a new Parquet table and return the row count and ``metrics`` observed in the same pass."""
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    rows.observe(observation, F.expr("count(*) AS rows"), *aggregates).write.parquet(
        path
    )
    return observation.get


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, avoiding recomputation."""
    path = scratch_path(rows.sparkSession)
    table = save_table(rows, path)
    _scratch_table_paths[table] = path
    return table


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and return the scratch table with the metrics from ``write_with_metrics``."""
    path = scratch_path(rows.sparkSession)
    observed_metrics = write_with_metrics(rows, path, **metrics)
    table = _read_back(rows, path)
    _scratch_table_paths[table] = path
    return table, observed_metrics


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory. Unlike a table write, this preserves partitioning and ordering."""
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = _checkpoint_dir(rows.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


def drop_scratch_table(table: DataFrame) -> None:
    """Delete a scratch table returned by ``materialize`` in this process. It must have no remaining readers."""
    spark = table.sparkSession
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        _scratch_table_paths.pop(table)
    )
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )


class Scratch:
    """Context manager that tracks an operator's intermediate tables and drops them on exit.

    Unless the session is configured otherwise, Spark also deletes the shuffle files for each table written in this
    context once the write completes, so only one step's shuffle data is on disk at a time.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._tables = []

    def __enter__(self) -> "Scratch":
        self._own_settings = apply_default_settings(
            self._spark, _SHUFFLE_CLEANUP_SETTINGS
        )
        return self

    def __exit__(self, *_) -> None:
        for key in self._own_settings:
            self._spark.conf.unset(key)
        while self._tables:
            drop_scratch_table(self._tables.pop())

    def adopt(self, table: DataFrame) -> DataFrame:
        """Register a table returned by ``materialize`` for cleanup on exit."""
        self._tables.append(table)
        return table

    def table(self, rows: DataFrame) -> DataFrame:
        return self.adopt(materialize(rows))

    def measured(self, rows: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        table, observed_metrics = materialize_with_metrics(rows, **metrics)
        return self.adopt(table), observed_metrics


def _read_back(rows: DataFrame, path: str) -> DataFrame:
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="crawlframes-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()
