"""Spark session configuration and concurrent execution of independent actions."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column operation dominates the planning time of iterative jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
SKEW_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}
_SQL_DEFAULTS = SKEW_SETTINGS | {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # URLs compress well, so even 1 MB is expensive to process. These settings preserve parallelism on small inputs.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings. Master and resources are left to ``spark-submit``."""
    spark = (
        SparkSession.builder.appName("crawlframes")
        .config(map=_STARTUP_SETTINGS | (settings or {}))
        .getOrCreate()
    )
    apply_default_settings(spark, _SQL_DEFAULTS)
    return spark


def apply_default_settings(spark: SparkSession, defaults: dict[str, str]) -> list[str]:
    """Apply the ``defaults`` that are not already set on the session, and return their keys."""
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    return missing_keys


@contextmanager
def settings_filled_in(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults with ``apply_default_settings``. Only actions run inside the context are affected."""
    applied_keys = apply_default_settings(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently so straggler tasks don't leave the cluster idle. Return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
