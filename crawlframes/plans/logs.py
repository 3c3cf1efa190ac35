"""Jobs that analyze crawl logs by run, host and URL, and import legacy text logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframes.functions import status
from crawlframes.operators import (
    entries,
    frontier,
    hosts,
    log_import,
    runs,
    scaling,
    sketches,
    text_logs,
    visited,
)
from crawlframes.session import run_concurrently
from crawlframes.sources.scratch import materialize, resolve_output_folder
from crawlframes.sources.stored_table import StoredTable
from crawlframes.sources.tables import read_repartitioned, read_table, read_tables


def _read_crawl_log(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "crawl_log")


def crawl_log_entries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate log entries and split their status into an HTTP status code and an exception name."""
    columns = ["run_id", "depth", "url", "status", "keyword_found", "links_found"]
    unique_entries = entries.deduplicate_entries(
        _read_crawl_log(spark, input_dir), *columns
    )
    status_col = F.col("status")
    has_response = status.classify_status(status_col) != "ERR"
    parsed_columns = {
        "status_code": F.when(has_response, status_col.cast("int")),
        "error": F.when(~has_response, status_col),
    }
    return unique_entries.withColumns(parsed_columns).drop("status")


def classify_status(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label each log entry OK, FAIL or ERR."""
    statuses = entries.deduplicate_entries(_read_crawl_log(spark, input_dir), "status")
    return statuses.withColumn("label", status.classify_status(F.col("status")))


def format_log_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format each entry as a text log line."""
    return entries.deduplicate_entries(
        text_logs.format_entries(_read_crawl_log(spark, input_dir)), "line"
    )


def depth_sections(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag the first entry at each depth of a run, and add that depth's entry count to every row."""
    return runs.with_depth_sections(_read_crawl_log(spark, input_dir))


def depth_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count pages and keyword hits per run and depth, with running totals."""
    return runs.compute_depth_stats(_read_crawl_log(spark, input_dir))


def crawl_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count pages and keyword hits per run. Both are 0 for runs with no log entries."""
    totals = entries.crawl_totals(_read_crawl_log(spark, input_dir))
    run_ids = read_table(spark, input_dir, "crawl_runs").select("run_id").distinct()
    return totals.join(run_ids, "run_id", "full").fillna(0)


def accumulate_visits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each run's visited set, with the depth at which each URL was first visited."""
    return entries.visited_by_run(_read_crawl_log(spark, input_dir))


def throttled_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find runs degraded by rate limiting and compare them with the unthrottled runs in their study."""
    return runs.find_throttled_runs(
        *read_tables(spark, input_dir, "crawl_log", "crawl_runs")
    )


def crawl_log_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Audit every logged run for duplicate URLs, skipped depths, and URL cap or depth limit violations."""
    return runs.audit_runs(
        *read_tables(spark, input_dir, "crawl_log", "crawl_runs", "studies")
    )


def level_stragglers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how long straggler fetches at each depth delayed the start of the next."""
    return runs.compute_straggler_stats(_read_crawl_log(spark, input_dir))


def errors_by_concurrency(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count statuses by fetch mode and core count to show how errors grow with concurrency."""
    run_options = entries.join_run_options(
        *read_tables(spark, input_dir, "crawl_runs", "studies")
    )
    return runs.count_statuses_by_concurrency(
        _read_crawl_log(spark, input_dir), run_options
    )


def host_status_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute status counts and average latency per host."""
    return hosts.host_status_profile(_read_crawl_log(spark, input_dir))


def rate_limit_episodes(
    spark: SparkSession, input_dir: str, *, gap_seconds: int = 60
) -> DataFrame:
    """Sessionize each host's rate-limited responses into episodes and count the fetches during each."""
    return hosts.rate_limit_episodes(_read_crawl_log(spark, input_dir), gap_seconds)


def host_peak_concurrency(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the peak number of concurrent requests per host."""
    return hosts.host_peak_concurrency(_read_crawl_log(spark, input_dir))


def approx_latency_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each host's median and tail latency, for tuning timeouts and concurrency."""
    return sketches.estimate_latency_quantiles(_read_crawl_log(spark, input_dir))


def retry_queue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the URLs to retry because their latest attempts failed with transient errors."""
    return frontier.build_retry_queue(_read_crawl_log(spark, input_dir))


def daily_discovery(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the number of new URLs and the share of repeat fetches per day."""
    return visited.compute_daily_discovery(_read_crawl_log(spark, input_dir))


def approx_distinct_urls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct visited URLs per day, per trailing week and to date."""
    return sketches.estimate_distinct_urls_by_day(_read_crawl_log(spark, input_dir))


def visited_set_merge(
    spark: SparkSession, input_dir: str, output_dir: str, *, load: str
) -> DataFrame:
    """Merge the log in ``input_dir`` into the stored visited set, using ``load`` as the idempotency key."""
    visited_set = visited.VisitedSet(spark, f"{output_dir}/visited")
    visited_set.merge(_read_crawl_log(spark, input_dir), load)
    return visited_set.urls()


def import_crawl_logs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse legacy text logs into a table of entries, quarantining unparseable lines in a separate table."""
    lines = read_repartitioned(spark, input_dir, "log_lines")
    folder = resolve_output_folder(spark, output_dir)
    entries_table = StoredTable(spark, f"{folder}/entries")
    quarantine_table = StoredTable(spark, f"{folder}/unreadable_lines")
    run_concurrently(
        spark,
        lambda: entries_table.replace(log_import.parse_entries(lines)),
        lambda: quarantine_table.replace(log_import.find_unparseable_lines(lines)),
    )
    return entries_table.read()


def import_run_records(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse legacy text logs into a table of run timings, validating each footer against its section's entries."""
    records_table = StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/run_records"
    )
    records_table.replace(
        log_import.parse_run_records(read_repartitioned(spark, input_dir, "log_lines"))
    )
    return records_table.read()


def imported_scaling_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the scaling report for each study that is only available as a legacy text log.

    Runs with a malformed log section are counted in ``doubtful_runs`` and excluded from the timing statistics.
    """
    sections = materialize(
        log_import.parse_sections(read_repartitioned(spark, input_dir, "log_lines"))
    )
    invalid_run_count = F.expr("count_if(elapsed_time IS NULL) AS doubtful_runs")
    scaling_stats = scaling.with_speedup(
        scaling.compute_run_time_stats(
            log_import.study_runs(sections), invalid_run_count
        )
    )
    metric_columns = [
        "runs",
        "doubtful_runs",
        "avg_time",
        "std_time",
        "speedup",
        "karp_flatt",
    ]
    return scaling_stats.selectExpr("study_id AS file_id", "cores", *metric_columns)
