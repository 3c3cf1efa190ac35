"""Streaming job entry points.

Each job processes the files that have arrived since its last checkpoint in ``output_dir`` and returns its output
table. If ``poll_seconds`` is set, it keeps running and polls for new files at that interval.
"""

from pyspark.sql import DataFrame, SparkSession

from crawlframes.defaults import KEYWORD
from crawlframes.operators.entries import join_run_options
from crawlframes.operators.snapshot import get_invalid_responses
from crawlframes.sources.scratch import resolve_output_folder
from crawlframes.sources.tables import read_tables, stream_repartitioned, stream_table
from crawlframes.streaming import views
from crawlframes.streaming.sinks import AppendSink, UpsertSink, run_sinks


def stream_page_analysis(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    keyword: str = KEYWORD,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Analyze incoming responses and append each outcome exactly once."""
    outcomes = views.compute_page_outcomes(
        stream_repartitioned(spark, input_dir, "responses"), keyword
    )
    sink = AppendSink(
        outcomes, f"{resolve_output_folder(spark, output_dir)}/page_outcomes"
    )
    return run_sinks(sink, poll_seconds=poll_seconds)


def stream_crawl_progress(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain a per-run progress table from crawl log entries."""
    run_options = join_run_options(
        *read_tables(spark, input_dir, "crawl_runs", "studies")
    )
    progress = views.compute_crawl_progress(
        stream_table(spark, input_dir, "crawl_log"), run_options
    )
    sink = UpsertSink(
        progress, f"{resolve_output_folder(spark, output_dir)}/crawl_progress", "run_id"
    )
    return run_sinks(sink, poll_seconds=poll_seconds)


def stream_rate_limit_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    min_limited: int = 5,
    one_in: int = 5,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain a table of hosts and time windows with a high proportion of rate-limited fetches."""
    windows = views.find_rate_limit_windows(
        stream_table(spark, input_dir, "crawl_log"), min_limited, one_in
    )
    sink = UpsertSink(
        windows,
        f"{resolve_output_folder(spark, output_dir)}/rate_limit_alerts",
        "host",
        "window_start",
    )
    return run_sinks(sink, poll_seconds=poll_seconds).filter("alert").drop("alert")


def stream_frontier(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain the crawl frontier, inserting each new URL once and updating its state when it is visited."""
    states = views.compute_frontier_states(
        stream_repartitioned(spark, input_dir, "link_lists")
    )
    sink = UpsertSink(
        states, f"{resolve_output_folder(spark, output_dir)}/frontier", "url"
    )
    return run_sinks(sink, poll_seconds=poll_seconds)


def stream_keyword_watch(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    keyword: str = KEYWORD,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Decode and search new fetches, upsert the latest outcome per URL and quarantine invalid fetches."""
    outcomes = views.track_keyword_matches(
        stream_repartitioned(spark, input_dir, "raw_fetches"), keyword
    )
    invalid = get_invalid_responses(
        stream_table(spark, input_dir, "raw_fetches"), "fetch_id"
    )
    folder = resolve_output_folder(spark, output_dir)
    sinks = UpsertSink(outcomes, f"{folder}/keyword_watch", "url"), AppendSink(
        invalid, f"{folder}/invalid_fetches"
    )
    return run_sinks(*sinks, poll_seconds=poll_seconds)


def stream_run_time_stats(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Update the mean and standard deviation of run time per configuration as runs finish."""
    stats = views.compute_run_time_stats(stream_table(spark, input_dir, "crawl_runs"))
    sink = UpsertSink(
        stats,
        f"{resolve_output_folder(spark, output_dir)}/run_time_stats",
        "study_id",
        "cores",
    )
    return run_sinks(sink, poll_seconds=poll_seconds)
