"""Per-host status, rate limiting and concurrency metrics across all logged runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlframes.functions.status import IS_RATE_LIMITED, classify_status
from crawlframes.functions.times import period_number
from crawlframes.functions.urls import extract_host
from crawlframes.operators.entries import deduplicate_entries
from crawlframes.operators.partitions import spread
from crawlframes.operators.skew import lookup, with_running_total


def host_status_profile(log: DataFrame) -> DataFrame:
    """Return fetch counts by outcome and the mean fetch time for each host."""
    url_stats = (
        deduplicate_entries(log, "url", "status", "fetch_ms")
        .withColumn("label", classify_status(F.col("status")))
        .groupBy("url")
        .agg(
            F.expr("count(*) AS fetches"),
            F.expr("count_if(label = 'OK') AS ok_count"),
            F.expr("count_if(label = 'FAIL') AS fail_count"),
            F.expr("count_if(label = 'ERR') AS err_count"),
            F.expr(f"count_if({IS_RATE_LIMITED}) AS limited"),
            F.expr("sum(fetch_ms) AS total_ms"),
            F.expr("count(fetch_ms) AS timed"),
        )
    )
    return url_stats.groupBy(extract_host("url").alias("host")).agg(
        F.expr("sum(fetches) AS fetches"),
        F.expr("count(*) AS urls"),
        *(
            F.sum(name).alias(name)
            for name in ("ok_count", "fail_count", "err_count", "limited")
        ),
        F.expr("try_divide(sum(total_ms), sum(timed)) AS avg_ms"),
    )


def rate_limit_episodes(log: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessionize each host's 429 responses into episodes and count all traffic during each one.

    An episode ends after a gap longer than ``gap_seconds``. Time is bucketed into periods of that length, so all 429s
    in a period belong to one episode and an episode spans consecutive periods. The window therefore processes one row
    per period regardless of traffic volume, and entries are matched to episodes with an equi-join.
    """
    bucketed = log.withColumns(
        {"host": extract_host("url"), "period": period_number("logged_at", gap_seconds)}
    )
    host_window = Window.partitionBy("host").orderBy("period")
    gap_micros = F.unix_micros("first_at") - F.unix_micros(
        F.lag("last_at").over(host_window)
    )
    periods = (
        bucketed.filter(IS_RATE_LIMITED)
        .groupBy("host", "period")
        .agg(F.expr("min(logged_at) AS first_at"), F.expr("max(logged_at) AS last_at"))
        .withColumn(
            "opens_at",
            F.when(gap_micros <= gap_seconds * 1_000_000, None).otherwise(
                F.col("first_at")
            ),
        )
        .withColumn("began_at", F.max("opens_at").over(host_window))
        .selectExpr(
            "host",
            "period",
            "began_at",
            "max(last_at) OVER (PARTITION BY host, began_at) AS ended_at",
        )
    )
    matched = lookup(bucketed, periods, ["host", "period"]).filter(
        "logged_at BETWEEN began_at AND ended_at"
    )
    episode_keys = ["host", "began_at", "ended_at"]
    return (
        deduplicate_entries(
            matched,
            *episode_keys,
            F.expr(f"IF({IS_RATE_LIMITED}, run_id, NULL) AS limited_run"),
        )
        .groupBy(*episode_keys)
        .agg(
            F.expr("count(limited_run) AS limited"),
            F.expr("count(DISTINCT limited_run) AS runs"),
            F.expr("count(*) AS fetches"),
        )
    )


def host_peak_concurrency(log: DataFrame) -> DataFrame:
    """Compute peak concurrent requests per host using a sweep line over fetch start and end events."""
    fetches = deduplicate_entries(
        log.filter("fetch_ms > 0"),
        extract_host("url").alias("host"),
        "fetch_ms",
        F.expr("unix_micros(logged_at) AS end_us"),
    )
    events = fetches.selectExpr(
        "host",
        "stack(2, end_us - fetch_ms * 1000L, 1, end_us, -1) AS (instant, change)",
    )
    deltas = (
        spread(events, "host", "instant")
        .groupBy("host", "instant")
        .agg(F.expr("sum(change) AS change"))
    )
    # Busy time is the sum of the busy-to-idle timestamps minus the sum of the idle-to-busy timestamps.
    transition_sign = "CAST(running = 0 AS int) - CAST(running = change AS int)"
    return (
        with_running_total(deltas, ["host"], "instant", "change", chunk_bits=26)
        .groupBy("host")
        .agg(
            F.expr("max(running) AS peak"),
            F.expr(
                "timestamp_micros(min(struct(-running, instant)).instant) AS peak_at"
            ),
            F.expr(
                f"sum(CAST(instant * ({transition_sign}) AS decimal(20))) / 1e6 AS busy_seconds"
            ),
        )
    )
