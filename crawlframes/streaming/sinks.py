"""Exactly-once sinks. Each stores its ``table`` and ``progress`` checkpoint in one directory and resumes from them."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from crawlframes.functions.batches import SMALL_BATCH_CONFIG
from crawlframes.operators.skew import top_per_group
from crawlframes.session import apply_default_settings, settings_filled_in
from crawlframes.sources.stored_table import StoredTable

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class AppendSink:
    """Sink that appends each row of a stream to a Parquet table exactly once."""

    def __init__(self, rows: DataFrame, folder: str):
        self._rows = rows
        self._folder = folder

    def start(self, poll_seconds: int | None = None) -> StreamingQuery:
        writer = self._rows.writeStream.format("parquet").option(
            "path", f"{self._folder}/table"
        )
        return _start(self._rows.sparkSession, writer, self._folder, poll_seconds)

    def read(self) -> DataFrame:
        return self._rows.sparkSession.read.schema(self._rows.schema).parquet(
            f"{self._folder}/table"
        )


class UpsertSink:
    """Sink that stores the latest row per key of a streaming aggregation. Each batch writes a new table version."""

    def __init__(self, rows: DataFrame, folder: str, *keys: str):
        self._rows = rows
        self._folder = folder
        self._keys = keys

    def start(self, poll_seconds: int | None = None) -> StreamingQuery:
        writer = self._rows.writeStream.outputMode("update").foreachBatch(
            self._write_batch
        )
        return _start(self._rows.sparkSession, writer, self._folder, poll_seconds)

    def read(self) -> DataFrame:
        spark = self._rows.sparkSession
        try:
            return read_upserted(spark, self._folder, *self._keys)
        except FileNotFoundError:
            return spark.createDataFrame([], self._rows.schema)

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        table = _open_upsert_table(batch_df.sparkSession, self._folder, self._keys)
        load = f"batch {batch_id}"
        if load in table.loads:
            # The job stopped after writing this batch but before checkpointing it. Replay it to persist its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(
                batch_df.selectExpr("*", f"{batch_id}L AS _batch"),
                load,
                forget_earlier_loads=True,
            )


def read_upserted(spark: SparkSession, folder: str, *keys: str) -> DataFrame:
    """Read the current table of an ``UpsertSink``. Safe to call from any session, even while the stream is running."""
    return _open_upsert_table(spark, folder, keys).read().drop("_batch")


def _open_upsert_table(
    spark: SparkSession, folder: str, keys: Sequence[str]
) -> StoredTable:
    def get_latest_per_key(df: DataFrame) -> DataFrame:
        return top_per_group(df, keys, [F.desc("_batch")], 1, "_age").drop("_age")

    return StoredTable(spark, f"{folder}/table", get_latest_per_key)


def run_sinks(
    *sinks: AppendSink | UpsertSink, poll_seconds: int | None = None
) -> DataFrame:
    """Process all available files and return the first sink's table, or keep polling if ``poll_seconds`` is set."""
    queries = []
    try:
        for sink in sinks:
            queries.append(sink.start(poll_seconds))
        # Poll the queries round-robin so that a failure is raised even while another query is still running.
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
    return sinks[0].read()


def _start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, poll_seconds: int | None
) -> StreamingQuery:
    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    with _state_defaults(spark), settings_filled_in(spark, SMALL_BATCH_CONFIG):
        return (
            writer.option("checkpointLocation", f"{folder}/progress")
            .trigger(**trigger)
            .start()
        )


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query retains the settings it starts with."""
    defaults = dict(_ROCKSDB_STATE_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        # Each shuffle partition has its own state store, so Spark's default of 200 is excessive in local mode.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    applied_keys = apply_default_settings(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
