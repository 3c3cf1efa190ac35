"""Jobs over scaling studies: speedup and serial fraction tables, exports, and run time analysis."""

from pyspark.sql import DataFrame, SparkSession

from crawlframes.operators import runs, scaling, text_logs
from crawlframes.session import run_concurrently
from crawlframes.sources.exports import export_csv, export_json, write_text_logs
from crawlframes.sources.folders import new_run_folder
from crawlframes.sources.scratch import materialize, resolve_output_folder, save_table
from crawlframes.sources.tables import read_table, read_tables

_KEY = ["study_id", "cores"]


def _read_valid_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    return scaling.get_valid_runs(
        *read_tables(spark, input_dir, "crawl_runs", "studies")
    )


def _compute_timings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the scaling table without the columns derived from the crawl log."""
    return scaling.with_speedup(
        scaling.compute_run_time_stats(_read_valid_runs(spark, input_dir))
    )


def _table(spark: SparkSession, input_dir: str, num_runs: int = 0) -> DataFrame:
    return scaling.build_scaling_table(
        _read_valid_runs(spark, input_dir),
        read_table(spark, input_dir, "crawl_log"),
        num_runs,
    )


def _create_run_folder(spark: SparkSession, output_dir: str | None) -> str:
    return new_run_folder(spark, resolve_output_folder(spark, output_dir))


def _write_csv(scaling_df: DataFrame, num_runs: int, folder: str) -> DataFrame:
    return export_csv(
        scaling.format_scaling_table(scaling_df.sortWithinPartitions(*_KEY), num_runs),
        f"{folder}/csv",
    )


def _write_json(scaling_df: DataFrame, folder: str) -> DataFrame:
    return export_json(scaling.build_study_documents(scaling_df), f"{folder}/json")


def _write_logs(spark: SparkSession, input_dir: str, folder: str) -> DataFrame:
    lines = text_logs.study_logs(
        materialize(_read_valid_runs(spark, input_dir)),
        read_table(spark, input_dir, "crawl_log"),
    )
    return write_text_logs(lines, "study_id", f"{folder}/logs")


def scaling_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    csv: bool = False,
    json: bool = False,
    chart_series: bool = False,
    run_logs: bool = False,
    num_runs: int = 3,
) -> DataFrame:
    """Report mean time, standard deviation, speedup and Karp-Flatt serial fraction per study and core count.

    Writes the table and the invalid runs to a folder named after the start time. The flags add exports to that folder.
    """
    folder = _create_run_folder(spark, output_dir)
    invalid_runs = scaling.invalid_runs(
        *read_tables(spark, input_dir, "crawl_runs", "studies")
    )
    scaling_df = _table(spark, input_dir, num_runs if csv else 0)
    if csv or json or chart_series:
        scaling_df = materialize(scaling_df)
    report, _ = run_concurrently(
        spark,
        lambda: save_table(
            scaling_df.select("study_id", *scaling.MEASURES), f"{folder}/scaling"
        ),
        lambda: invalid_runs.write.parquet(f"{folder}/invalid_runs"),
    )
    if csv:
        _write_csv(scaling_df, num_runs, folder)
    if json:
        _write_json(scaling_df, folder)
    if chart_series:
        scaling.chart_series(scaling_df).write.parquet(f"{folder}/chart_series")
    if run_logs:
        _write_logs(spark, input_dir, folder)
    return report


def scaling_csv_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    num_runs: int = 3,
) -> DataFrame:
    """Write the scaling tables as CSV, with one column per run and fixed decimal places, and read them back."""
    return _write_csv(
        _table(spark, input_dir, num_runs),
        num_runs,
        _create_run_folder(spark, output_dir),
    )


def scaling_json_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each study's scaling table as one JSON document at full precision, and read the documents back."""
    documents = _write_json(
        _table(spark, input_dir), _create_run_folder(spark, output_dir)
    )
    results = documents.selectExpr("study_id", "posexplode(results) AS (pos, result)")
    return results.select("study_id", "pos", "result.*")


def run_logs_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each study's text log, with a section per run."""
    return _write_logs(spark, input_dir, _create_run_folder(spark, output_dir))


def combine_run_logs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the log entries of all valid runs, tagged with their study, core count and run number."""
    return text_logs.combine_run_logs(
        _read_valid_runs(spark, input_dir), read_table(spark, input_dir, "crawl_log")
    )


def scaling_chart_series(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build each study's chart series: actual and ideal speedup, serial fraction and mean run time."""
    return scaling.chart_series(_compute_timings(spark, input_dir))


def run_time_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the mean and sample standard deviation of run time per study and core count."""
    return _compute_timings(spark, input_dir).select(
        *_KEY, "runs", "avg_time", "std_time"
    )


def collect_run_times(spark: SparkSession, input_dir: str) -> DataFrame:
    """Collect the run times per study and core count into an array in run order."""
    return _compute_timings(spark, input_dir).select(*_KEY, "run_times")


def pivot_run_times(
    spark: SparkSession, input_dir: str, *, num_runs: int = 3
) -> DataFrame:
    """Pivot the run times per study and core count into one column per run."""
    return (
        _read_valid_runs(spark, input_dir)
        .groupBy(*_KEY)
        .agg(*scaling.build_run_pivot_columns(num_runs))
    )


def first_run_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the pages and keyword hits of the first run per study and core count."""
    return scaling.compute_first_run_totals(
        _read_valid_runs(spark, input_dir), read_table(spark, input_dir, "crawl_log")
    )


def baseline_time(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each mean run time with its baseline, the mean at the study's first configured core count."""
    return _compute_timings(spark, input_dir).select(*_KEY, "avg_time", "baseline_time")


def speedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the speedup of each core count relative to its study's baseline."""
    return _compute_timings(spark, input_dir).select(*_KEY, "speedup")


def ideal_speedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the ideal linear speedup and parallel efficiency of each core count."""
    return _compute_timings(spark, input_dir).selectExpr(
        *_KEY, "ideal_speedup", "speedup / ideal_speedup AS efficiency"
    )


def karp_flatt(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the Karp-Flatt serial fraction from each measured speedup."""
    return _compute_timings(spark, input_dir).select(*_KEY, "karp_flatt")


def format_scaling_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format the run time and speedup metrics as strings with fixed decimal places."""
    return _compute_timings(spark, input_dir).select(*_KEY, *scaling.format_measures())


def warm_scaling_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report scaling metrics excluding each configuration's first run, along with that run's cold-start slowdown."""
    return scaling.compute_warm_scaling(_read_valid_runs(spark, input_dir))


def async_gain(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the speedup of async over sync fetching for the same crawl options and core count."""
    return scaling.compute_async_gain(_read_valid_runs(spark, input_dir))


def scaling_limits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the core count at which each study stops scaling, and detect growing overhead or superlinear speedup."""
    return scaling.find_scaling_limits(_compute_timings(spark, input_dir))


def amdahl_fit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit Amdahl's law to each study to estimate its serial fraction and its run time on 64 cores."""
    return scaling.fit_amdahl(_read_valid_runs(spark, input_dir))


def run_page_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure page overlap between a study's runs. Run times are only comparable if the same pages were crawled."""
    return runs.compute_run_page_overlap(
        read_table(spark, input_dir, "crawl_log"), _read_valid_runs(spark, input_dir)
    )
