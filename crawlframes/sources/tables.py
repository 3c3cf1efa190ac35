"""Input table schemas and readers. Table ``name`` is the file or directory ``<input_dir>/<name>.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FILES_PER_BATCH = 10_000

SCHEMAS = {
    "responses": (
        "response_id bigint, url string, host string, fetched_at timestamp, status_code int, error string, "
        "content_type string, final_url string, html string"
    ),
    "raw_fetches": (
        "fetch_id bigint, batch_no int, url string, fetched_at timestamp, status_code int, error string, "
        "headers array<struct<name: string, value: string>>, body binary"
    ),
    "pages": "page_id bigint, url string, html string",
    "link_lists": "list_id bigint, url string, seen_at timestamp, links array<string>",
    "start_urls": "start_id bigint, url string, added_at timestamp",
    "crawl_requests": (
        "request_id bigint, start_url string, keyword string, max_depth int, max_urls int, cores int, "
        "async_mode boolean, submitted_at timestamp"
    ),
    "watch_terms": "term_id bigint, term string",
    "studies": (
        "study_id bigint, started_at timestamp, start_url string, keyword string, max_depth int, max_urls int, "
        "async_mode boolean, core_configs array<int>, num_runs int"
    ),
    "crawl_runs": "run_id bigint, study_id bigint, cores int, run_no int, started_at timestamp, elapsed_time double",
    "crawl_log": (
        "entry_id bigint, run_id bigint, depth int, url string, status string, keyword_found boolean, "
        "links_found int, logged_at timestamp, fetch_ms int"
    ),
    "log_lines": "file_id bigint, line_no int, line string",
    "web_answers": (
        "answer_id bigint, url string, status_code int, error string, content_type string, location string, "
        "body binary, answer_ms int"
    ),
}


def table_path(input_dir: str, name: str) -> str:
    return f"{input_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, input_dir: str, name: str, path_override: str | None = None
) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(
        path_override or table_path(input_dir, name)
    )


def read_tables(spark: SparkSession, input_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, input_dir, name) for name in names]


def create_single_row_table(
    spark: SparkSession, name: str, values: Sequence
) -> DataFrame:
    """Create a single-row DataFrame with the schema of table ``name``."""
    fields = zip(StructType.fromDDL(SCHEMAS[name]), values, strict=True)
    columns = [
        F.lit(value).cast(field.dataType).alias(field.name) for field, value in fields
    ]
    return spark.range(1, numPartitions=1).select(columns)


def read_repartitioned(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a table with enough parallelism for expensive per-row work, such as parsing pages or exploding arrays.

    Spark sizes input splits for a plain scan, so a table with too few splits is repartitioned by ID across all cores.
    Larger tables keep their input partitioning.
    """
    df = read_table(spark, input_dir, name)
    return _repartition_if_needed(df, splits=df.rdd.getNumPartitions())


def stream_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream, processing any backlog in bounded micro-batches."""
    # By default Spark skips files modified over a week before the newest one. Raise maxFileAge to include late files.
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxFilesPerTrigger=FILES_PER_BATCH, maxFileAge="36500d"
    )
    # The file source rejects a single-file path, but accepts a glob that matches either a file or a directory.
    return reader.parquet(table_path(input_dir, f"{{{name}}}"))


def stream_repartitioned(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Stream a table, repartitioning as in ``read_repartitioned`` if it is small when the stream starts."""
    splits = read_table(spark, input_dir, name).rdd.getNumPartitions()
    return _repartition_if_needed(stream_table(spark, input_dir, name), splits)


def _repartition_if_needed(df: DataFrame, splits: int) -> DataFrame:
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    key_columns = [
        column for column in df.columns if column in (df.columns[0], "line_no")
    ]
    return (
        df.repartition(parallelism, *key_columns) if 2 * splits <= parallelism else df
    )
