"""Transformations for the streaming jobs. Each supports both streaming and batch DataFrames.

Rows may be duplicated or arrive arbitrarily late, and must be counted exactly once. No watermark is set because it
would drop late rows. Deduplication keys therefore stay in the state store, which the sinks keep on disk.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframes.functions.scaling import is_usable_time, sample_stddev
from crawlframes.functions.status import IS_RATE_LIMITED, is_ok
from crawlframes.functions.urls import extract_host
from crawlframes.operators.pages import analyze_pages
from crawlframes.operators.snapshot import get_valid_responses
from crawlframes.sources.bodies import decode_bodies


def compute_page_outcomes(responses: DataFrame, keyword: str) -> DataFrame:
    """Analyze responses and return their outcomes, deduplicated by ``response_id``."""
    outcomes = analyze_pages(responses, keyword).selectExpr(
        "response_id",
        "url",
        "fetched_at",
        "status",
        "keyword_found",
        "size(links) AS links_found",
    )
    return outcomes.dropDuplicates(["response_id"])


def compute_crawl_progress(log: DataFrame, run_options: DataFrame) -> DataFrame:
    """Aggregate counts per run and compute progress against the page budget set by its URL and depth limits."""
    budgets = run_options.filter("max_urls >= 1 AND max_depth >= 1").selectExpr(
        "run_id", "1 + max_urls * (max_depth - 1L) AS page_budget"
    )
    return (
        log.select(
            "entry_id",
            "run_id",
            "depth",
            "keyword_found",
            "logged_at",
            is_ok(F.col("status")).alias("ok"),
        )
        .dropDuplicates(["entry_id"])
        .groupBy("run_id")
        .agg(
            F.expr("count(*) AS pages"),
            F.expr("count_if(keyword_found) AS hits"),
            F.expr("count_if(NOT ok) AS failures"),
            F.expr("max(depth) AS depth"),
            F.expr("max(logged_at) AS last_logged_at"),
        )
        .join(budgets, "run_id", "left")
        .selectExpr("*", "pages / page_budget AS progress")
    )


def find_rate_limit_windows(log: DataFrame, min_limited: int, one_in: int) -> DataFrame:
    """Find ten-minute sliding windows in which a host returned HTTP 429 at least ``min_limited`` times.

    ``alert`` is true if at least ``1 / one_in`` of the window's fetches were rate limited. Later entries can clear it.
    """
    is_rate_limited = F.expr(IS_RATE_LIMITED).alias("limited")
    return (
        log.select(
            "entry_id", "logged_at", extract_host("url").alias("host"), is_rate_limited
        )
        .dropDuplicates(["entry_id"])
        .groupBy("host", F.window("logged_at", "10 minutes", "5 minutes"))
        .agg(F.expr("count(*) AS fetches"), F.expr("count_if(limited) AS limited"))
        .filter(f"limited >= {min_limited:d}")
        .selectExpr("host", "window.start AS window_start", "fetches", "limited")
        .withColumn("alert", F.expr(f"limited * {one_in:d} >= fetches"))
    )


def compute_frontier_states(link_lists: DataFrame) -> DataFrame:
    """Return each URL's discovery time, referring page and first visit time. Duplicates do not affect ``min``."""
    url_occurrences = link_lists.selectExpr(
        "url AS page",
        "seen_at",
        "explode(array_union(coalesce(links, array()), array(url))) AS url",
    )
    return (
        url_occurrences.filter("url IS NOT NULL")
        .groupBy("url")
        .agg(
            F.expr("min(IF(page = url, NULL, struct(seen_at, page))) AS first_link"),
            F.expr("min(IF(page = url, seen_at, NULL)) AS visited_at"),
        )
        .selectExpr(
            "url",
            "first_link.seen_at AS discovered_at",
            "first_link.page AS found_on",
            "visited_at",
            "IF(visited_at IS NULL, 'pending', 'visited') AS state",
        )
    )


def track_keyword_matches(raw_fetches: DataFrame, keyword: str) -> DataFrame:
    """Return each URL's latest outcome and first keyword match time. Min and max tolerate duplicate and late rows."""
    return (
        analyze_pages(decode_bodies(get_valid_responses(raw_fetches)), keyword)
        .groupBy("url")
        .agg(
            F.expr(
                "max(struct(fetched_at, fetch_id, status, keyword_found)) AS latest"
            ),
            F.expr("min(IF(keyword_found, fetched_at, NULL)) AS first_hit_at"),
        )
        .select(
            "url",
            "latest.fetch_id",
            "latest.fetched_at",
            "latest.status",
            "latest.keyword_found",
            "first_hit_at",
        )
    )


def compute_run_time_stats(runs: DataFrame) -> DataFrame:
    """Compute run time mean and standard deviation per configuration, counting runs with no valid time separately."""
    seconds = F.col("elapsed_time")
    return (
        runs.select(
            "run_id",
            "study_id",
            "cores",
            F.when(is_usable_time(seconds), seconds).alias("seconds"),
        )
        .dropDuplicates(["run_id"])
        .groupBy("study_id", "cores")
        .agg(
            F.expr("count(seconds) AS runs"),
            F.expr("count_if(seconds IS NULL) AS failed_runs"),
            F.expr("avg(seconds) AS avg_time"),
            sample_stddev("seconds").alias("std_time"),
        )
    )
