"""Jobs over stored pages: page store maintenance, text and link extraction, and content reports."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframes.defaults import KEYWORD
from crawlframes.functions import pages as page_columns
from crawlframes.functions import urls
from crawlframes.functions.batches import SMALL_BATCH_CONFIG
from crawlframes.operators import page_reports, pages, redirects, snapshot
from crawlframes.operators.page_store import PageStore
from crawlframes.session import run_concurrently, settings_filled_in
from crawlframes.sources import bodies
from crawlframes.sources.scratch import materialize, resolve_output_folder
from crawlframes.sources.stored_table import StoredTable
from crawlframes.sources.tables import read_repartitioned, read_table

MERGED_PAGE = [
    "url",
    "fetched_at",
    "status_code",
    "error",
    "content_type",
    "html",
    "fetch_id",
    "outcome",
]


def _read_responses(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_repartitioned(spark, input_dir, "responses")


def _deduplicate_responses(responses: DataFrame, *columns) -> DataFrame:
    """Select ``columns`` and deduplicate by ``response_id``. Runs after parsing to avoid shuffling page bodies."""
    return responses.select("response_id", *columns).dropDuplicates(["response_id"])


def _materialize_in_small_batches(
    report_fn: Callable[..., DataFrame], responses: DataFrame, *args
) -> DataFrame:
    """Eagerly write a report to a scratch table, since Spark only reads the worker batch size at execution time."""
    with settings_filled_in(responses.sparkSession, SMALL_BATCH_CONFIG):
        return materialize(report_fn(responses, *args))


def page_snapshot(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the page store from the latest valid response per URL and quarantine invalid rows.

    A rerun overwrites the store. To use it in a crawl, pass its folder as ``store_dir``.
    """
    responses = read_table(spark, input_dir, "responses")
    folder = resolve_output_folder(spark, output_dir)
    store = PageStore(spark, folder)
    rejected_table = StoredTable(spark, f"{folder}/rejected_responses")
    run_concurrently(
        spark,
        lambda: store.build(responses),
        lambda: rejected_table.replace(
            snapshot.get_invalid_responses(responses, "response_id")
        ),
    )
    return store.pages().select(snapshot.SNAPSHOT_COLUMNS)


def snapshot_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert pending ``raw_fetches`` batches into the page store. Older rows never overwrite newer ones."""
    store = PageStore(spark, resolve_output_folder(spark, output_dir)).initialize(
        read_table(spark, input_dir, "responses")
    )
    store.merge_pending(read_table(spark, input_dir, "raw_fetches"))
    return store.pages().select(MERGED_PAGE)


def decode_bodies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decode each fetched HTML body using its declared charset, and flag those that would fail strict decoding."""
    decoded = bodies.decode_bodies(read_table(spark, input_dir, "raw_fetches"))
    return decoded.select(
        "fetch_id", "url", "content_type", "charset", "html", "lossy"
    ).dropDuplicates(["fetch_id"])


def analyze_pages(
    spark: SparkSession,
    input_dir: str,
    *,
    keyword: str = KEYWORD,
    parse_error_pages: bool = False,
    on_bad_link: str = pages.FAIL_PAGE,
) -> DataFrame:
    """Return the crawl outcome of each response: status, keyword match and links."""
    outcomes = pages.analyze_pages(
        _read_responses(spark, input_dir),
        keyword,
        parse_error_pages=parse_error_pages,
        on_bad_link=on_bad_link,
    )
    return _deduplicate_responses(
        outcomes, "url", "status", "parsed", "keyword_found", "links"
    )


def search_saved_pages(
    spark: SparkSession, input_dir: str, *, keyword: str = "With"
) -> DataFrame:
    """Search a dump of HTML pages without HTTP metadata for the keyword, and extract their links."""
    outcomes = pages.analyze_pages(
        pages.as_responses(read_repartitioned(spark, input_dir, "pages")), keyword
    )
    return outcomes.select("page_id", "status", "keyword_found", "links")


def http_status_gate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag responses whose HTTP status allows a synchronous crawl to read the body."""
    request_completed = F.expr("error IS NULL AND status_code IS NOT NULL")
    status_ok = request_completed & ~page_columns.is_error_status(F.col("status_code"))
    return _deduplicate_responses(
        read_table(spark, input_dir, "responses"),
        "status_code",
        status_ok.alias("status_ok"),
    )


def html_content_gate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag responses with an HTML content type, which a crawl requires before parsing."""
    is_html = page_columns.is_html(F.col("content_type"))
    return _deduplicate_responses(
        read_table(spark, input_dir, "responses"),
        "content_type",
        is_html.alias("is_html"),
    )


def extract_text(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the searchable text of each response, regardless of status or content type."""
    return _deduplicate_responses(
        pages.extract_text(_read_responses(spark, input_dir)), "text"
    )


def keyword_match(
    spark: SparkSession, input_dir: str, *, keyword: str = KEYWORD
) -> DataFrame:
    """Flag responses whose text contains the keyword, including those a crawl would skip."""
    texts = pages.extract_text(_read_responses(spark, input_dir))
    return _deduplicate_responses(
        texts, page_columns.keyword_match("text", F.lit(keyword)).alias("keyword_found")
    )


def extract_hrefs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the raw hrefs of each response in document order."""
    return _deduplicate_responses(
        pages.extract_hrefs(_read_responses(spark, input_dir)), "hrefs"
    )


def resolve_links(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve, classify and normalize the links of each response, returning one row per href."""
    scanned = pages.scan_pages(_read_responses(spark, input_dir), "hrefs", "targets")
    return pages.explode_links(_deduplicate_responses(scanned, "hrefs", "targets"))


def filter_web_links(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each response's HTTP(S) links and the number of hrefs dropped as non-HTTP(S) or invalid."""
    scanned = pages.scan_pages(_read_responses(spark, input_dir), "targets")
    with_links = scanned.withColumn("links", urls.filter_web_links("targets"))
    return _deduplicate_responses(
        with_links, "links", F.expr("size(targets) - size(links) AS dropped")
    )


def link_edges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one edge per link that a crawl would find on the current pages, including duplicates."""
    return pages.build_link_edges(
        snapshot.get_current_pages(
            pages.parse_responses(_read_responses(spark, input_dir)), "links"
        )
    )


def clean_urls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each start URL and normalize it to its canonical form."""
    url = F.col("url")
    start_urls = read_table(spark, input_dir, "start_urls")
    return start_urls.select(
        "start_id",
        urls.url_kind(url).alias("kind"),
        urls.clean_url(url).alias("clean_url"),
    )


def watch_term_hits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Search all current pages for every term in ``watch_terms`` at once."""
    terms = read_table(spark, input_dir, "watch_terms")
    return _materialize_in_small_batches(
        page_reports.watch_term_hits, _read_responses(spark, input_dir), terms
    )


def keyword_hits_by_host(
    spark: SparkSession, input_dir: str, *, keyword: str = KEYWORD
) -> DataFrame:
    """Report keyword hits and search coverage per host."""
    return _materialize_in_small_batches(
        page_reports.keyword_hits_by_host, _read_responses(spark, input_dir), keyword
    )


def sampled_hit_rate(
    spark: SparkSession,
    input_dir: str,
    *,
    keyword: str = KEYWORD,
    per_host: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Estimate each host's hit rate from a random sample of its pages, avoiding the cost of a full search."""
    return _materialize_in_small_batches(
        page_reports.sampled_hit_rate,
        _read_responses(spark, input_dir),
        keyword,
        per_host,
        seed,
    )


def fetch_mode_differences(
    spark: SparkSession, input_dir: str, *, keyword: str = KEYWORD
) -> DataFrame:
    """Find error pages whose outcome differs between sync and async fetch modes."""
    return _materialize_in_small_batches(
        page_reports.fetch_mode_differences,
        read_table(spark, input_dir, "responses"),
        keyword,
    )


def malformed_link_pages(
    spark: SparkSession, input_dir: str, *, keyword: str = KEYWORD
) -> DataFrame:
    """Report pages that fail in a crawl due to a malformed link, and what skipping such links would recover."""
    return _materialize_in_small_batches(
        page_reports.malformed_link_pages, _read_responses(spark, input_dir), keyword
    )


def broken_links(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find links on current pages whose target failed on its latest fetch."""
    return page_reports.broken_links(_read_responses(spark, input_dir))


def page_changes(
    spark: SparkSession, input_dir: str, *, keyword: str = KEYWORD
) -> DataFrame:
    """Detect changes in each page's text, keyword match and links between fetches."""
    return page_reports.detect_page_changes(_read_responses(spark, input_dir), keyword)


def redirect_link_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find links that a crawl resolves incorrectly by using the requested URL instead of the redirect target."""
    return _materialize_in_small_batches(
        page_reports.redirect_link_drift, read_table(spark, input_dir, "responses")
    )


def redirect_chains(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve each redirect chain in ``web_answers`` to identify loops, dead ends and slow chains."""
    return redirects.resolve_redirect_chains(
        read_table(spark, input_dir, "web_answers")
    )
