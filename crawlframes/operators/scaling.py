"""Analysis of scaling studies, which benchmark the same crawl repeatedly at different core counts.

Runs are first aggregated to one row per study and core count, so each window partition contains only a few rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframes.functions.scaling import (
    format_decimals,
    ideal_speedup,
    is_usable_time,
    karp_flatt,
    sample_stddev,
    speedup,
)
from crawlframes.operators.entries import crawl_totals, join_run_options

MEASURES = [
    "cores",
    "run_times",
    "avg_time",
    "std_time",
    "total_pages",
    "total_hits",
    "speedup",
    "karp_flatt",
    "ideal_speedup",
]
# Decimal places for the formatted table, in column order.
RUN_TIME_DECIMAL_PLACES = 2
DECIMAL_PLACES = {
    "avg_time": 2,
    "std_time": 2,
    "speedup": 4,
    "ideal_speedup": 1,
    "karp_flatt": 6,
}


def check_runs(runs: DataFrame, studies: DataFrame) -> DataFrame:
    """Return one row per run with its study's options and a rejection ``reason``, which is null for valid runs."""
    reason = (
        F.when(F.isnull("num_runs"), "unknown_study")
        .when(F.expr("cores < 1"), "no_cores")
        .when(F.isnull("elapsed_time"), "no_time")
        .when(~is_usable_time(F.col("elapsed_time")), "impossible_time")
    )
    return join_run_options(runs, studies, "left").withColumn("reason", reason)


def get_valid_runs(runs: DataFrame, studies: DataFrame) -> DataFrame:
    return check_runs(runs, studies).filter("reason IS NULL").drop("reason")


def invalid_runs(runs: DataFrame, studies: DataFrame) -> DataFrame:
    return (
        check_runs(runs, studies)
        .filter("reason IS NOT NULL")
        .select(*runs.columns, "reason")
    )


def compute_run_time_stats(
    valid_runs: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Compute run time statistics per study and core count.

    The result has the times in run order, their mean and standard deviation, and any ``extra_aggregates``.
    ``config_no`` is the core count's 1-based position in the study's ``core_configs``, or 0 if it is not listed.
    """
    return valid_runs.groupBy(
        "study_id", "cores", F.expr("array_position(core_configs, cores) AS config_no")
    ).agg(
        F.expr("count(elapsed_time) AS runs"),
        F.expr(
            "sort_array(collect_list(struct(run_no, run_id, elapsed_time))).elapsed_time AS run_times"
        ),
        F.expr("avg(elapsed_time) AS avg_time"),
        sample_stddev("elapsed_time").alias("std_time"),
        *extra_aggregates,
    )


def build_run_pivot_columns(num_runs: int) -> list[Column]:
    """Build aggregates that pivot run times into columns ``run_1`` to ``run_<num_runs>``.

    If a run number is duplicated, the run with the lowest ``run_id`` is used.
    """
    return [
        F.expr(f"min_by(elapsed_time, IF(run_no = {n}, run_id, NULL)) AS run_{n}")
        for n in range(1, num_runs + 1)
    ]


def with_baseline(stats: DataFrame) -> DataFrame:
    """Add ``baseline_time``: the mean time at the study's first configured core count, which need not be 1."""
    return stats.selectExpr(
        "*",
        "max(IF(config_no = 1, avg_time, NULL)) OVER (PARTITION BY study_id) AS baseline_time",
    )


def with_speedup(stats: DataFrame) -> DataFrame:
    """Add ``baseline_time``, ``speedup``, ``karp_flatt`` and ``ideal_speedup`` to ``compute_run_time_stats`` output."""
    cores = F.col("cores")
    return (
        with_baseline(stats)
        .withColumn("speedup", speedup(F.col("baseline_time"), F.col("avg_time")))
        .withColumns(
            {
                "karp_flatt": karp_flatt(F.col("speedup"), cores),
                "ideal_speedup": ideal_speedup(cores),
            }
        )
    )


def compute_first_run_totals(valid_runs: DataFrame, log: DataFrame) -> DataFrame:
    """Compute page and hit totals for the first run of each study and core count."""
    first_runs = valid_runs.groupBy("study_id", "cores").agg(
        F.expr("min(struct(run_no, run_id)).run_id AS run_id")
    )
    return first_runs.join(crawl_totals(log), "run_id", "left").drop("run_id").fillna(0)


def build_scaling_table(
    valid_runs: DataFrame, log: DataFrame, num_runs: int = 0
) -> DataFrame:
    """Combine scaling metrics and crawl totals per study and core count, with ``num_runs`` per-run time columns."""
    timings = with_speedup(
        compute_run_time_stats(valid_runs, *build_run_pivot_columns(num_runs))
    )
    return timings.join(
        compute_first_run_totals(valid_runs, log), ["study_id", "cores"]
    )


def format_measures() -> list[Column]:
    return [
        format_decimals(F.col(name), places).alias(name)
        for name, places in DECIMAL_PLACES.items()
    ]


def format_scaling_table(scaling_table: DataFrame, num_runs: int) -> DataFrame:
    """Format the scaling table for display, with one column per run and fixed decimal places."""
    run_time_columns = [
        format_decimals(F.col(f"run_{n}"), RUN_TIME_DECIMAL_PLACES).alias(f"run_{n}")
        for n in range(1, num_runs + 1)
    ]
    return scaling_table.select(
        "study_id",
        "cores",
        *run_time_columns,
        *format_measures(),
        "total_pages",
        "total_hits",
    )


def build_study_documents(scaling_table: DataFrame) -> DataFrame:
    """Return one row per study with metrics nested in ``results``: configured core counts in order, then the rest."""
    sortable_result = f"struct(config_no = 0 AS unplanned, config_no, cores, struct({', '.join(MEASURES)}) AS result)"
    return scaling_table.groupBy("study_id").agg(
        F.expr(f"sort_array(collect_list({sortable_result})).result AS results")
    )


def chart_series(scaling_table: DataFrame) -> DataFrame:
    """Unpivot scaling metrics into chart points. The serial fraction is omitted for one core, where it is undefined."""
    points = scaling_table.unpivot(
        ["study_id", "cores"],
        ["speedup", "ideal_speedup", "avg_time", "karp_flatt"],
        "series",
        "y",
    )
    valid_points = points.filter(
        "y IS NOT NULL AND (series != 'karp_flatt' OR cores > 1)"
    )
    return valid_points.select("study_id", "series", "cores", "y")


def compute_warm_scaling(valid_runs: DataFrame) -> DataFrame:
    """Compute scaling metrics excluding each configuration's first (cold) run, plus that run's slowdown factor."""
    cold_warm_times = valid_runs.withColumns(
        {
            "cold_time": F.expr("IF(run_no = 1, elapsed_time, NULL)"),
            "elapsed_time": F.expr("IF(run_no > 1, elapsed_time, NULL)"),
        }
    )
    stats = compute_run_time_stats(
        cold_warm_times, F.expr("avg(cold_time) AS cold_time")
    ).filter("runs > 0")
    return with_speedup(stats).selectExpr(
        "study_id",
        "cores",
        "runs AS warm_runs",
        "avg_time",
        "std_time",
        "speedup",
        "karp_flatt",
        "try_divide(cold_time, avg_time) AS cold_factor",
    )


def compute_async_gain(valid_runs: DataFrame) -> DataFrame:
    """Compute the speedup of async over sync fetching for each crawl and core count timed in both modes."""
    return (
        valid_runs.groupBy("start_url", "keyword", "max_depth", "max_urls", "cores")
        .agg(
            F.expr("count_if(NOT async_mode) AS sync_runs"),
            F.expr("avg(elapsed_time) FILTER (WHERE NOT async_mode) AS sync_time"),
            F.expr("count_if(async_mode) AS async_runs"),
            F.expr("avg(elapsed_time) FILTER (WHERE async_mode) AS async_time"),
        )
        .filter("sync_runs > 0 AND async_runs > 0")
        .selectExpr("*", "try_divide(sync_time, async_time) AS gain")
    )


def find_scaling_limits(scaling_table: DataFrame) -> DataFrame:
    """Find the core count at which each study stops scaling, and detect growing overhead and superlinear speedup."""
    cores_window = "OVER (PARTITION BY study_id ORDER BY cores)"
    return (
        scaling_table.withColumn("overhead", F.expr("IF(cores > 1, karp_flatt, NULL)"))
        .selectExpr(
            "*",
            f"avg_time > lag(avg_time) {cores_window} AS slower",
            f"overhead > lag(overhead) IGNORE NULLS {cores_window} AS overhead_rose",
        )
        .groupBy("study_id")
        .agg(
            F.expr("min(struct(avg_time, cores)).cores AS best_cores"),
            F.expr("min(avg_time) AS best_time"),
            F.expr("min(cores) FILTER (WHERE slower) AS first_slower_cores"),
            F.expr(
                "CAST(count_if(cores > 1 AND speedup > cores) AS int) AS superlinear"
            ),
            F.expr("bool_and(overhead_rose) AS overhead_grows"),
        )
    )


def fit_amdahl(valid_runs: DataFrame) -> DataFrame:
    """Fit ``time = serial_seconds + parallel_seconds / cores`` to each study's runs using least squares."""
    fits = (
        valid_runs.groupBy("study_id")
        .agg(
            F.expr("count(*) AS runs"),
            F.expr("regr_intercept(elapsed_time, 1 / cores) AS serial_seconds"),
            F.expr("regr_slope(elapsed_time, 1 / cores) AS parallel_seconds"),
            F.expr("min(cores) < max(cores) AS can_fit"),
        )
        .filter("can_fit")
        .drop("can_fit")
    )
    single_core_time = "serial_seconds + parallel_seconds"
    return fits.selectExpr(
        "*",
        f"IF({single_core_time} < 0.001D, NULL, serial_seconds / ({single_core_time})) AS serial_share",
        "serial_seconds + parallel_seconds / 64 AS time_at_64",
    )
