"""Crawl run reports: per-run statistics and data quality checks on the crawl log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlframes.functions.status import IS_RATE_LIMITED, classify_status
from crawlframes.operators.entries import (
    count_by_depth,
    count_entries,
    deduplicate_entries_with_blocks,
    deduplicate_entries,
    join_run_options,
    visited_by_run,
)
from crawlframes.operators.partitions import spread
from crawlframes.operators.skew import lookup, with_running_total, with_group_totals
from crawlframes.sources.scratch import materialize


def compute_depth_stats(log: DataFrame) -> DataFrame:
    """Compute counts per run and depth, with running totals of pages and keyword hits."""
    cumulative_window = Window.partitionBy("run_id").orderBy("depth")
    depth_counts = count_by_depth(
        deduplicate_entries(log, "run_id", "depth", "keyword_found", "links_found"),
        "run_id",
    )
    return depth_counts.withColumns(
        {
            "total_pages": F.sum("pages_crawled").over(cumulative_window),
            "total_hits": F.sum("keyword_hits").over(cumulative_window),
        }
    )


def with_depth_sections(log: DataFrame) -> DataFrame:
    """Return each entry with the entry count for its run and depth, flagging each group's first in text log order."""
    entries_with_totals = with_group_totals(
        deduplicate_entries(log, "run_id", "depth", "url"),
        ["run_id", "depth"],
        F.expr("count(*) AS depth_count"),
        F.expr("min(struct(url, entry_id)).entry_id AS first_id"),
    )
    return entries_with_totals.selectExpr(
        "entry_id",
        "run_id",
        "depth",
        "url",
        "entry_id = first_id AS is_first",
        "depth_count",
    )


def find_throttled_runs(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Find runs that were rate limited on the start page or on at least 25% of fetches.

    Each row includes the average pages and hits of the study's unthrottled runs for comparison.
    """
    run_counts = (
        count_entries(
            log,
            "run_id",
            hits="keyword_found",
            limited=IS_RATE_LIMITED,
            at_start=f"{IS_RATE_LIMITED} AND depth = 0",
        )
        .selectExpr(
            "run_id",
            "at_start > 0 AS start_limited",
            "entries AS pages",
            "hits",
            "limited",
        )
        .join(runs.select("run_id", "study_id", "cores").distinct(), "run_id")
    )
    is_throttled = F.expr("start_limited OR 4 * limited >= pages")
    unthrottled_averages = (
        run_counts.filter(~is_throttled)
        .groupBy("study_id")
        .agg(F.expr("avg(pages) AS usual_pages"), F.expr("avg(hits) AS usual_hits"))
    )
    return lookup(
        run_counts.filter(is_throttled), unthrottled_averages, "study_id", "left"
    ).select(
        "run_id",
        "study_id",
        "cores",
        "start_limited",
        "pages",
        "hits",
        "limited",
        "usual_pages",
        "usual_hits",
    )


def count_statuses_by_concurrency(log: DataFrame, options: DataFrame) -> DataFrame:
    """Count occurrences of each status by fetch mode and core count."""
    status_counts = (
        count_entries(log, "run_id", "status")
        .join(options, "run_id")
        .groupBy("async_mode", "cores", "status")
        .agg(F.expr("sum(entries) AS entries"), F.expr("count(*) AS runs"))
    )
    share = F.expr(
        "entries / sum(entries) OVER (PARTITION BY async_mode, cores) AS share"
    )
    label = classify_status(F.col("status")).alias("label")
    return status_counts.select(
        "async_mode", "cores", "status", label, "entries", "runs", share
    )


def compute_straggler_stats(log: DataFrame) -> DataFrame:
    """Compute the time spent waiting for straggler fetches per run and depth.

    The median duration and 90th-percentile completion time are exact. Both are derived from cumulative counts of
    distinct values, which avoids sorting an entire depth in a single task.
    """
    depth_keys = ["run_id", "depth"]
    end_us = F.unix_micros("logged_at").alias("end_us")
    timed_fetches = deduplicate_entries_with_blocks(
        log.filter("fetch_ms >= 0"), *depth_keys, "url", "fetch_ms", end_us
    )
    extremes = timed_fetches.groupBy(*depth_keys).agg(
        F.expr("min(end_us - fetch_ms * 1000L) AS first_us"),
        F.expr("max(end_us) AS last_us"),
        F.expr("max(fetch_ms) AS slowest_ms"),
        F.expr("min_by(url, struct(-fetch_ms, entry_id)) AS slowest_url"),
    )
    # Pre-aggregating per block needs no shuffle and stops a hot value, such as the timeout, from overloading one task.
    value_keys = [*depth_keys, "is_end", "value"]
    unpivot_expr = (
        "stack(2, false, CAST(fetch_ms AS bigint), true, end_us) AS (is_end, value)"
    )
    block_counts = (
        timed_fetches.selectExpr("_block", *depth_keys, unpivot_expr)
        .groupBy("_block", *value_keys)
        .count()
    )
    value_counts = (
        spread(block_counts, *value_keys)
        .groupBy(*value_keys)
        .agg(F.expr("sum(count) AS count"))
    )

    def value_at_rank(rank: str, condition: str) -> str:
        return f"min(value) FILTER (WHERE {condition} AND running >= {rank})"

    lower_median = value_at_rank("(total + 1) DIV 2", "NOT is_end")
    upper_median = value_at_rank("total DIV 2 + 1", "NOT is_end")
    quantiles = (
        with_running_total(value_counts, [*depth_keys, "is_end"], "value", "count")
        .groupBy(*depth_keys)
        .agg(
            F.expr("max(total) AS fetches"),
            F.expr(f"({lower_median} + {upper_median}) / 2 AS median_ms"),
            F.expr(
                f"{value_at_rank('(9 * total + 9) DIV 10', 'is_end')} AS bulk_done_us"
            ),
        )
    )
    return quantiles.join(extremes, depth_keys).selectExpr(
        *depth_keys,
        "fetches",
        "(last_us - first_us) / 1000 AS span_ms",
        "median_ms",
        "slowest_url",
        "slowest_ms",
        "(last_us - bulk_done_us) / 1000 AS tail_ms",
    )


def compute_run_page_overlap(log: DataFrame, valid_runs: DataFrame) -> DataFrame:
    """Compare the pages of each run with those of its study's earliest run."""
    base_run_id = F.expr("min(struct(started_at, run_id)).run_id AS base_run_id")
    runs = materialize(
        with_group_totals(valid_runs, ["study_id"], base_run_id).select(
            "run_id", "study_id", "base_run_id"
        )
    )
    base_entries = lookup(
        log, runs.filter("run_id = base_run_id"), "run_id", "left_semi"
    )
    base_pages = visited_by_run(base_entries).selectExpr(
        "run_id AS base_run_id", "url", "keyword_found AS base_found"
    )
    overlap_counts = materialize(
        lookup(
            lookup(visited_by_run(log), runs, "run_id"),
            base_pages,
            ["base_run_id", "url"],
            "left",
        )
        .groupBy("run_id")
        .agg(
            F.expr("count(*) AS pages"),
            F.expr("count(base_found) AS shared_pages"),
            F.expr("count_if(keyword_found != base_found) AS hit_conflicts"),
        )
    )
    base_page_counts = overlap_counts.selectExpr(
        "run_id AS base_run_id", "pages AS base_pages"
    )
    return (
        lookup(
            runs.join(overlap_counts, "run_id", "left"),
            base_page_counts,
            "base_run_id",
            "left",
        )
        .fillna(0)
        .selectExpr(
            "run_id",
            "study_id",
            "base_run_id",
            "pages",
            "shared_pages",
            "coalesce(try_divide(shared_pages, pages + base_pages - shared_pages), 1D) AS jaccard",
            "hit_conflicts",
        )
    )


def audit_runs(log: DataFrame, runs: DataFrame, studies: DataFrame) -> DataFrame:
    """Return one row per run and violated crawl rule, with the number of offending entries or depths."""
    options = join_run_options(runs, studies, "left").select(
        "run_id", "study_id", "max_depth", "max_urls"
    )
    url_counts = (
        log.select("run_id", "url")
        .distinct()
        .groupBy("run_id")
        .agg(F.expr("count(*) AS urls"))
    )
    violation_counts = (
        count_entries(log, "run_id", "depth")
        .join(options, "run_id", "left")
        .groupBy("run_id")
        .agg(
            F.expr("sum(entries) AS entries"),
            F.expr("max(depth) + 1L - count_if(depth >= 0) AS missing_depth"),
            F.expr("sum(entries) FILTER (WHERE study_id IS NULL) AS unknown_run"),
            F.expr(
                "sum(entries) FILTER (WHERE study_id IS NOT NULL AND max_depth IS NULL) AS unknown_study"
            ),
            F.expr("sum(entries) FILTER (WHERE depth >= max_depth) AS too_deep"),
            F.expr("count_if(max_urls > 0 AND entries > max_urls) AS over_cap"),
        )
        .join(url_counts, "run_id")
        .withColumn("repeated_url", F.expr("entries - urls"))
    )
    violation_columns = [
        "repeated_url",
        "missing_depth",
        "unknown_run",
        "unknown_study",
        "too_deep",
        "over_cap",
    ]
    return violation_counts.unpivot(
        "run_id", violation_columns, "problem", "amount"
    ).filter("amount > 0")
