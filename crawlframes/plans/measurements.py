"""Scaling study job that benchmarks the same live crawl repeatedly at several levels of fetch parallelism."""

from dataclasses import replace
from datetime import UTC, datetime
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from crawlframes.operators.crawl import Crawl
from crawlframes.operators.crawl_requests import (
    DEFAULT_MAX_DEPTH,
    DEFAULT_MAX_URLS,
    request_seeds,
    single_request,
)
from crawlframes.operators.web import LiveWeb
from crawlframes.plans import studies
from crawlframes.sources.folders import new_run_folder
from crawlframes.sources.http import HttpClient
from crawlframes.sources.scratch import resolve_output_folder
from crawlframes.sources.tables import create_single_row_table, table_path


def scaling_study(
    spark: SparkSession,
    start_url: str,
    keyword: str,
    output_dir: str | None = None,
    *,
    cores: tuple[int, ...] = (1, 2, 4, 8),
    num_runs: int = 3,
    max_depth: int = DEFAULT_MAX_DEPTH,
    max_urls: int = DEFAULT_MAX_URLS,
    async_mode: bool = False,
    client: HttpClient = HttpClient(),
) -> DataFrame:
    """Benchmark one live crawl at several core counts, and write its tables, scaling report and all exports.

    A core count is the number of tasks that fetch and parse, so the whole study runs in one session. The ``studies``,
    ``crawl_runs`` and ``crawl_log`` output tables are valid input for the other study and log jobs.
    Individual fetches are not timed: ``fetch_ms`` is null and ``logged_at`` is the run's end time.
    """
    options = (start_url, keyword, max_depth, max_urls, async_mode)
    seeds = request_seeds(single_request(spark, *options))
    folder = new_run_folder(spark, resolve_output_folder(spark, output_dir))

    def append_row(table_name: str, row: tuple) -> None:
        create_single_row_table(spark, table_name, row).write.parquet(
            table_path(folder, table_name), mode="append"
        )

    append_row("studies", (1, datetime.now(UTC), *options, list(cores), num_runs))
    run_configs = list(product(cores, range(1, num_runs + 1)))
    for run_id, (num_tasks, run_no) in enumerate(run_configs):
        started_at = datetime.now(UTC)
        crawl = Crawl(spark, f"{folder}/crawls/{run_id}")
        crawl.start(seeds)
        crawl.run(LiveWeb(replace(client, tasks=num_tasks)))
        crawl.visits().selectExpr(
            f"monotonically_increasing_id() * {len(run_configs)} + {run_id} AS entry_id",
            f"{run_id}L AS run_id",
            *("depth", "url", "status", "keyword_found", "links_found"),
            "current_timestamp() AS logged_at",
            "CAST(NULL AS int) AS fetch_ms",
        ).write.parquet(table_path(folder, "crawl_log"), mode="append")
        append_row(
            "crawl_runs", (run_id, 1, num_tasks, run_no, started_at, crawl.seconds)
        )
    return studies.scaling_report(
        spark,
        folder,
        f"{folder}/reports",
        csv=True,
        json=True,
        chart_series=True,
        run_logs=True,
        num_runs=num_runs,
    )
