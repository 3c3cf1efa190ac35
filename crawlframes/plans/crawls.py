"""Crawl jobs for a single request, a table of requests, or a list of seed URLs.

Offline crawls read the page store in ``store_dir``, which ``page_snapshot`` and ``snapshot_upsert`` maintain.
If no store is given, the crawl first builds one from ``responses``.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframes.defaults import KEYWORD
from crawlframes.functions.pages import is_error_status
from crawlframes.functions.status import fetch_status
from crawlframes.operators import frontier, snapshot, text_logs
from crawlframes.operators.crawl import Crawl, CrawlRules, SettingsMismatchError
from crawlframes.operators.crawl_requests import (
    DEFAULT_MAX_DEPTH,
    DEFAULT_MAX_URLS,
    check_requests,
    compare_visits,
    crawled_requests,
    run_requests,
    single_request,
    summarize_requests,
    wide_seeds,
)
from crawlframes.operators.entries import count_by_depth
from crawlframes.operators.page_store import PageStore
from crawlframes.operators.pages import FAIL_PAGE
from crawlframes.operators.web import LiveWeb, StoredWeb
from crawlframes.session import run_concurrently
from crawlframes.sources.exports import write_text_logs
from crawlframes.sources.folders import Folder, Manifest, new_run_folder
from crawlframes.sources.http import CONCURRENT_REQUESTS, HttpClient
from crawlframes.sources.scratch import resolve_output_folder, save_table
from crawlframes.sources.stored_table import StoredTable
from crawlframes.sources.tables import read_repartitioned, read_table

VISIT = ["url", "depth", "status", "keyword_found", "links_found"]


def _read_checked_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    return check_requests(read_table(spark, input_dir, "crawl_requests"))


def _load_stored_web(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None,
    on_bad_link: str = FAIL_PAGE,
) -> StoredWeb:
    return StoredWeb(read_table(spark, input_dir, "responses"), on_bad_link, store_dir)


def _write_logs(checked_requests: DataFrame, crawl: Crawl) -> DataFrame:
    lines = text_logs.request_logs(checked_requests, crawl.visits())
    return write_text_logs(
        lines,
        "request_id",
        crawl.output_path("logs"),
        text_logs.timed_line(crawl.seconds),
    )


def _write_summary(checked_requests: DataFrame, crawl: Crawl) -> DataFrame:
    folder = Folder(crawl.spark, crawl.folder)
    if not folder.has("timing.json"):
        folder.write_json(
            "timing.json", {"depths": crawl.depths_done, "seconds": crawl.seconds}
        )
    logging.getLogger(__name__).info(
        "Crawled %d depths in %.2f s", crawl.depths_done, crawl.seconds
    )
    return save_table(
        summarize_requests(checked_requests, crawl.visits()),
        crawl.output_path("summary"),
    )


def keyword_crawl(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    store_dir: str | None = None,
    on_bad_link: str = FAIL_PAGE,
) -> DataFrame:
    """Run every request in ``crawl_requests`` against stored pages and return one row per request and visited URL."""
    checked_requests = _read_checked_requests(spark, input_dir)
    web = _load_stored_web(spark, input_dir, store_dir, on_bad_link)
    return (
        run_requests(checked_requests, web, output_dir)
        .visits()
        .select("request_id", *VISIT)
    )


def crawl_results(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    store_dir: str | None = None,
) -> DataFrame:
    """Run every request and return whether its keyword was found at each visited URL."""
    visits = keyword_crawl(spark, input_dir, output_dir, store_dir=store_dir)
    return visits.select("request_id", "url", "keyword_found", "depth")


def same_host_crawl(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    store_dir: str | None = None,
) -> DataFrame:
    """Run every request, restricted to the host of its start URL."""
    checked_requests = _read_checked_requests(spark, input_dir)
    web = _load_stored_web(spark, input_dir, store_dir)
    crawl = run_requests(checked_requests, web, output_dir, CrawlRules(same_host=True))
    return crawl.visits().select("request_id", *VISIT)


def crawl_summary(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    store_dir: str | None = None,
) -> DataFrame:
    """Run every request and return its page and hit counts or rejection reason. Write elapsed time to timing.json."""
    checked_requests = _read_checked_requests(spark, input_dir)
    with crawled_requests(
        checked_requests, _load_stored_web(spark, input_dir, store_dir), output_dir
    ) as crawl:
        return _write_summary(checked_requests, crawl)


def crawl_log_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    store_dir: str | None = None,
) -> DataFrame:
    """Run every request and write its text log. Elapsed time appears in the files but as '*' in the returned lines."""
    checked_requests = _read_checked_requests(spark, input_dir)
    with crawled_requests(
        checked_requests, _load_stored_web(spark, input_dir, store_dir), output_dir
    ) as crawl:
        return _write_logs(checked_requests, crawl)


def live_crawl(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    client: HttpClient = HttpClient(),
) -> DataFrame:
    """Run every request over HTTP, and write the visits and the text logs."""
    checked_requests = _read_checked_requests(spark, input_dir)
    with crawled_requests(checked_requests, LiveWeb(client), output_dir) as crawl:
        _write_logs(checked_requests, crawl)
    return crawl.visits().select("request_id", *VISIT, "lossy")


def single_crawl(
    spark: SparkSession,
    start_url: str,
    keyword: str,
    output_dir: str | None = None,
    *,
    max_depth: int = DEFAULT_MAX_DEPTH,
    max_urls: int = DEFAULT_MAX_URLS,
    async_mode: bool = False,
    on_bad_link: str = FAIL_PAGE,
    input_dir: str | None = None,
    store_dir: str | None = None,
    client: HttpClient = HttpClient(),
) -> DataFrame:
    """Crawl from one URL, either over HTTP or against the stored responses in ``input_dir``.

    Writes the visits, the text log and a summary with total and per-depth page and hit counts.
    """
    if store_dir and not input_dir:
        raise ValueError(
            "A crawl of a page store also needs the input_dir with its responses"
        )
    cores = client.tasks or spark.sparkContext.defaultParallelism
    checked_request = single_request(
        spark, start_url, keyword, max_depth, max_urls, async_mode, cores
    )
    web = (
        _load_stored_web(spark, input_dir, store_dir, on_bad_link)
        if input_dir
        else LiveWeb(client, on_bad_link)
    )
    with crawled_requests(checked_request, web, output_dir) as crawl:
        run_concurrently(
            spark,
            lambda: _write_logs(checked_request, crawl),
            lambda: _write_summary(checked_request, crawl),
        )
    return crawl.visits().select(*VISIT)


def _run_wide_crawl(
    web: StoredWeb,
    start_urls: DataFrame,
    output_dir: str | None,
    keyword: str,
    max_depth: int | None,
    async_mode: bool = False,
    rules: CrawlRules = CrawlRules(),
    **run_options: bool,
) -> Crawl:
    """Resume the crawl in ``output_dir`` or start a new one. Raise on mismatched start URLs, keyword or mode."""
    spark = start_urls.sparkSession
    seeds = wide_seeds(start_urls, keyword, async_mode)
    crawl = Crawl(
        spark,
        resolve_output_folder(spark, output_dir),
        rules,
        keyword=keyword,
        async_mode=async_mode,
    )
    if crawl.started and not crawl.began_with(seeds):
        raise SettingsMismatchError(
            f"{crawl.folder} holds a crawl from other start URLs"
        )
    run_concurrently(spark, lambda: web.prepare(crawl), lambda: crawl.start(seeds))
    crawl.run(web, max_depth, **run_options)
    return crawl


def _write_counts_and_get_visits(crawl: Crawl, max_depth: int) -> DataFrame:
    """Write the counts per depth, and return the visits with depth less than ``max_depth``."""
    visits = crawl.visits()
    counts_table = StoredTable(crawl.spark, f"{crawl.folder}/depth_counts")
    counts_table.replace(count_by_depth(visits), f"{crawl.depths_done} depths")
    return visits.filter(f"depth < {max_depth:d}")


def wide_crawl(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    store_dir: str | None = None,
    start_table: str | None = None,
    keyword: str = KEYWORD,
    max_depth: int = 3,
    async_mode: bool = False,
) -> DataFrame:
    """Crawl from all start URLs with a shared visited set and no URL cap, and write visits and counts per depth.

    The start URLs are the ``url`` column of the Parquet table ``start_table``, by default ``start_urls``.
    """
    web = _load_stored_web(spark, input_dir, store_dir)
    start_urls = read_table(spark, input_dir, "start_urls", start_table)
    crawl = _run_wide_crawl(web, start_urls, output_dir, keyword, max_depth, async_mode)
    return _write_counts_and_get_visits(crawl, max_depth).select(*VISIT)


def wide_crawl_async(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    store_dir: str | None = None,
    start_table: str | None = None,
    keyword: str = KEYWORD,
    max_depth: int = 3,
) -> DataFrame:
    """Run the wide crawl in async mode, which also searches HTML error pages and follows their links."""
    options = {
        "store_dir": store_dir,
        "start_table": start_table,
        "keyword": keyword,
        "max_depth": max_depth,
    }
    return wide_crawl(spark, input_dir, output_dir, async_mode=True, **options)


def resume_crawl(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    store_dir: str | None = None,
    keyword: str = KEYWORD,
    max_depth: int = 5,
    async_mode: bool = False,
) -> DataFrame:
    """Resume the wide crawl in ``output_dir``, tagging each visit with the attempt that completed its depth.

    The start URLs are read only if the crawl was interrupted before saving them.
    """
    crawl = Crawl(spark, output_dir, keyword=keyword, async_mode=async_mode)
    if not crawl.started:
        crawl.start(
            wide_seeds(read_table(spark, input_dir, "start_urls"), keyword, async_mode)
        )
    crawl.run(_load_stored_web(spark, input_dir, store_dir), max_depth)
    return _write_counts_and_get_visits(crawl, max_depth).select(*VISIT, "attempt")


def recrawl_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    store_dir: str | None = None,
    fetch_table: str | None = None,
    start_table: str | None = None,
    keyword: str = KEYWORD,
    max_depth: int = 3,
) -> DataFrame:
    """Crawl the page store before and after merging new fetches, and report the pages and hits gained or lost.

    Each crawl is saved under the store version it read, so an interrupted merge doesn't lose the baseline, and the
    next load reuses this run's second crawl as its baseline. Nothing reads the store between batches,
    so all pending batches are committed as a single version.
    """
    folder = resolve_output_folder(spark, output_dir)
    store_dir = store_dir or f"{folder}/page_store"
    store = PageStore(spark, store_dir, version_per_batch=False).initialize(
        read_table(spark, input_dir, "responses")
    )
    start_urls = read_table(spark, input_dir, "start_urls", start_table)
    manifest = Manifest(spark, f"{folder}/crawls", {"before": None})
    changes_table = StoredTable(spark, f"{folder}/changes")

    def get_visits_for_version(version: str) -> DataFrame:
        web = _load_stored_web(spark, input_dir, store_dir)
        crawl_dir = f"{folder}/crawls/{version}-depth{max_depth}"
        return _run_wide_crawl(
            web,
            start_urls,
            crawl_dir,
            keyword,
            max_depth,
            close=True,
            save_answers=True,
        ).visits()

    if manifest["before"] and manifest["max_depth"] != max_depth:
        raise SettingsMismatchError(
            f"{folder} holds an unfinished comparison of depth {manifest['max_depth']}"
        )
    baseline_version = manifest["before"] or store.version
    baseline_visits = get_visits_for_version(baseline_version)
    manifest.commit(before=baseline_version, max_depth=max_depth)
    store.merge_pending(read_table(spark, input_dir, "raw_fetches", fetch_table))
    changes_table.replace(
        compare_visits(baseline_visits, get_visits_for_version(store.version)),
        f"{store.version} to depth {max_depth}",
    )
    manifest.commit(before=None)
    return changes_table.read()


def focused_crawl(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    store_dir: str | None = None,
    keyword: str = KEYWORD,
) -> DataFrame:
    """Crawl with no depth limit, following links only from start pages and pages that contain the keyword."""
    web = _load_stored_web(spark, input_dir, store_dir)
    start_urls = read_table(spark, input_dir, "start_urls")
    crawl = _run_wide_crawl(
        web, start_urls, output_dir, keyword, None, rules=CrawlRules(focused=True)
    )
    return crawl.visits().select(*VISIT)


def keyword_hit_paths(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    store_dir: str | None = None,
    keyword: str = KEYWORD,
    max_depth: int = 5,
) -> DataFrame:
    """Return the shortest path from a start URL to each keyword hit of a wide crawl."""
    web = _load_stored_web(spark, input_dir, store_dir)
    start_urls = read_table(spark, input_dir, "start_urls")
    crawl = _run_wide_crawl(
        web,
        start_urls,
        output_dir,
        keyword,
        max_depth,
        rules=CrawlRules(keep_trails=True),
    )
    hits = crawl.visits().filter(f"keyword_found AND depth < {max_depth:d}")
    return hits.selectExpr("url", "depth", "trail[0] AS start_url", "trail")


def seed_frontier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the URLs at depth 0 of a wide crawl."""
    return frontier.seed_frontier(read_table(spark, input_dir, "start_urls"))


def fetch_frontier(
    spark: SparkSession, input_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Look up exactly one response or error per start URL, in the page store if given, otherwise in ``responses``."""
    seeds = seed_frontier(spark, input_dir)
    if store_dir:
        return snapshot.lookup_frontier_responses(
            seeds, PageStore(spark, store_dir).join(snapshot.get_request_urls(seeds))
        )
    return snapshot.fetch_stored(seeds, read_table(spark, input_dir, "responses"))


def fetch_concurrent(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    max_concurrent: int = CONCURRENT_REQUESTS,
    client: HttpClient = HttpClient(),
) -> DataFrame:
    """Fetch each distinct link target in ``link_lists`` over HTTP and store the responses."""
    urls = frontier.distinct_links(read_repartitioned(spark, input_dir, "link_lists"))
    return client.store(
        urls,
        f"{new_run_folder(spark, resolve_output_folder(spark, output_dir))}/responses",
        max_concurrent,
    )


def capture_fetch_errors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the start URLs that cannot be fetched, with the HTTP status code or exception a crawl would log."""
    status_code = F.col("status_code")
    error = F.col("error")
    failed_fetches = fetch_frontier(spark, input_dir).filter(
        error.isNotNull() | is_error_status(status_code)
    )
    return failed_fetches.select(
        "url", fetch_status(status_code, error).alias("status")
    )
