"""Reports on stored responses. Each parses pages map-side and shuffles only the parsed fields it needs."""

from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframes.functions.batches import SMALL_BATCH_CONFIG
from crawlframes.functions.pages import is_error_status, resolve_links, find_terms
from crawlframes.functions.status import fetch_status
from crawlframes.functions.urls import clean_url, is_malformed, is_web_url
from crawlframes.operators.pages import (
    SKIP,
    analyze_pages,
    parse_responses,
    with_keyword_found,
)
from crawlframes.operators.skew import (
    lookup,
    number_rows,
    top_per_group,
    with_group_totals,
)
from crawlframes.operators.snapshot import get_current_pages
from crawlframes.session import settings_filled_in
from crawlframes.sources.scratch import materialize

TERMS_PER_PASS = 100_000
# Maximum number of hosts in the broadcast table of sampling thresholds, which holds two numbers per host.
_LARGEST_HOSTS = 500_000


def keyword_hits_by_host(responses: DataFrame, keyword: str) -> DataFrame:
    """Count the current pages, parsed pages and keyword hits for each host."""
    pages = get_current_pages(
        analyze_pages(responses, keyword),
        "host",
        "parsed",
        "keyword_found",
        F.expr("size(links) AS links_found"),
    )
    return pages.groupBy("host").agg(
        F.expr("count(*) AS pages"),
        F.expr("count_if(parsed) AS parsed_pages"),
        F.expr("count_if(keyword_found) AS hits"),
        F.expr("try_divide(count_if(keyword_found), count_if(parsed)) AS hit_rate"),
        F.expr("sum(links_found) AS links_found"),
    )


def watch_term_hits(
    responses: DataFrame, watch_terms: DataFrame, terms_per_pass: int = TERMS_PER_PASS
) -> DataFrame:
    """Count the current pages and hosts that mention each term.

    Each pass over the pages searches for up to ``terms_per_pass`` terms, which bounds memory use per process.
    """
    watch_terms = watch_terms.withColumn("term", F.lower("term"))
    terms = (
        row.term
        for row in watch_terms.select("term").dropna().distinct().toLocalIterator()
    )
    batch_hits = [_count_term_hits(responses, list(islice(terms, terms_per_pass)))]
    while term_batch := list(islice(terms, terms_per_pass)):
        batch_hits.append(materialize(_count_term_hits(responses, term_batch)))
    hits = reduce(DataFrame.unionByName, batch_hits)
    return (
        watch_terms.join(hits, "term", "left")
        .select("term_id", "pages", "hosts", "first_url")
        .fillna(0)
    )


def _count_term_hits(responses: DataFrame, terms: list[str]) -> DataFrame:
    return (
        get_current_pages(
            parse_responses(responses, "text"),
            "host",
            "parsed",
            find_terms("text", terms).alias("terms"),
        )
        .filter("parsed")
        .selectExpr("explode(terms) AS term", "host", "url")
        .groupBy("term", "host")
        .agg(F.expr("count(*) AS pages"), F.expr("min(url) AS url"))
        .groupBy("term")
        .agg(
            F.expr("sum(pages) AS pages"),
            F.expr("count(*) AS hosts"),
            F.expr("min(url) AS first_url"),
        )
    )


def fetch_mode_differences(responses: DataFrame, keyword: str) -> DataFrame:
    """Return the current error pages for which concurrent mode extracts results that blocking mode discards."""
    error_bodies = responses.withColumn(
        "html", F.when(is_error_status(F.col("status_code")), F.col("html"))
    )
    pages = get_current_pages(
        analyze_pages(error_bodies, keyword, parse_error_pages=True),
        "status_code",
        F.expr("status AS async_status"),
        F.expr("keyword_found AS async_found"),
        F.expr("size(links) AS async_links"),
    )
    return (
        pages.filter(is_error_status(F.col("status_code")))
        .filter(
            "async_status != CAST(status_code AS string) OR async_found OR async_links > 0"
        )
        .drop("response_id", "fetched_at")
    )


def malformed_link_pages(responses: DataFrame, keyword: str) -> DataFrame:
    """Return the current pages that fail on a malformed href, with the results that skipping such links would recover."""
    pages = with_keyword_found(
        parse_responses(responses, "text", "hrefs", "targets", on_bad_link=SKIP),
        keyword,
    )
    pages = pages.withColumn(
        "bad", F.filter("hrefs", lambda _, pos: is_malformed(F.get("targets", pos)))
    )
    current_pages = get_current_pages(
        pages,
        F.expr("size(bad) AS bad_hrefs"),
        F.expr("get(bad, 0) AS first_bad_href"),
        "keyword_found",
        F.expr("IF(size(bad) > 0, links, NULL) AS links"),
    )
    return current_pages.filter("bad_hrefs > 0").drop("response_id", "fetched_at")


def broken_links(responses: DataFrame) -> DataFrame:
    """Return the links on current pages whose target failed on its latest fetch."""
    is_failed = F.expr("error IS NOT NULL OR status_code >= 400")
    failure_status = F.when(
        is_failed, fetch_status(F.col("status_code"), F.col("error"))
    ).alias("status")
    current_pages = get_current_pages(
        parse_responses(responses), failure_status, "links"
    )
    with settings_filled_in(responses.sparkSession, SMALL_BATCH_CONFIG):
        pages = materialize(current_pages.select("url", "status", "links"))
    links = pages.selectExpr("url AS src", "explode(links) AS dst")
    broken_links = (
        lookup(
            links,
            pages.filter("status IS NOT NULL").selectExpr("url AS dst", "status"),
            "dst",
        )
        .groupBy("src", "dst", "status")
        .agg(F.expr("count(*) AS occurrences"))
    )
    with_referrers = with_group_totals(
        broken_links, ["dst"], F.expr("count_if(occurrences > 0) AS referrers")
    )
    return with_referrers.select("src", "dst", "status", "occurrences", "referrers")


def detect_page_changes(responses: DataFrame, keyword: str) -> DataFrame:
    """Detect changes between consecutive parsed fetches of each URL. Page text is compared by SHA-256 digest."""
    pages = with_keyword_found(parse_responses(responses, "text"), keyword).filter(
        "parsed"
    )
    versions = pages.selectExpr(
        "url",
        "fetched_at",
        "response_id",
        "struct(response_id, sha2(text, 256) AS digest, keyword_found, array_distinct(links) AS links) AS page",
    ).dropDuplicates(["response_id"])
    with settings_filled_in(responses.sparkSession, SMALL_BATCH_CONFIG):
        numbered_versions = number_rows(
            versions, ["url"], ["fetched_at", "response_id"], "version"
        )
    previous_versions = numbered_versions.selectExpr(
        "url", "version + 1 AS version", "page AS before"
    )
    return numbered_versions.join(previous_versions, ["url", "version"]).selectExpr(
        "response_id",
        "url",
        "before.response_id AS previous_id",
        "page.digest != before.digest AS text_changed",
        """CASE WHEN page.keyword_found = before.keyword_found THEN 'same'
                WHEN page.keyword_found THEN 'gained'
                ELSE 'lost' END AS keyword_change""",
        "size(array_except(page.links, before.links)) AS links_added",
        "size(array_except(before.links, page.links)) AS links_removed",
    )


def redirect_link_drift(responses: DataFrame) -> DataFrame:
    """Find links on redirected pages whose target changes because the crawl resolves them against the requested URL."""
    redirected_body = F.when(is_web_url(F.col("final_url")), F.col("html")).alias(
        "html"
    )
    current_pages = get_current_pages(
        responses, "status_code", "error", "content_type", "final_url", redirected_body
    )
    drifted_links = (
        parse_responses(current_pages.filter("html IS NOT NULL"), "hrefs", "targets")
        .filter("parsed")
        .withColumn("intended", resolve_links(F.col("hrefs"), F.col("final_url")))
        .selectExpr("url", "posexplode(arrays_zip(targets, intended)) AS (pos, pair)")
        .withColumn("followed_link", clean_url(F.col("pair.targets")))
        .withColumn("intended_link", clean_url(F.col("pair.intended")))
        .filter("followed_link != intended_link")
    )
    stored_urls = current_pages.selectExpr("url AS intended_link", "true AS stored")
    return lookup(drifted_links, stored_urls, "intended_link", "left").selectExpr(
        "url",
        "pos",
        "followed_link",
        "intended_link",
        "stored IS NOT NULL AS intended_stored",
    )


def sampled_hit_rate(
    responses: DataFrame, keyword: str, per_host: int, seed: int
) -> DataFrame:
    """Estimate each host's hit rate from a uniform sample of its current pages.

    Sampling takes the URLs with the smallest seeded hashes (bottom-k), so it is independent of row order and
    partitioning. Bodies are not used for sampling and are never shuffled: for the largest hosts, the maximum sampled
    hash is broadcast as a threshold that filters out unsampled responses before parsing.
    """
    sample_hash = F.xxhash64(F.lit(seed), "url").alias("draw")
    host_hash = F.xxhash64("host").alias("host_hash")
    current_pages = get_current_pages(responses, "host", sample_hash)
    sampled_pages = materialize(
        top_per_group(current_pages, ["host"], ["draw", "url"], per_host, "place")
    )
    # Hosts with more pages have lower hash thresholds, so ascending order puts the largest hosts first.
    thresholds = sampled_pages.groupBy(host_hash).agg(
        F.expr("max(draw) AS last_draw"), F.expr("max(place) AS pages")
    )
    largest_hosts = (
        thresholds.filter(f"pages = {per_host:d}")
        .drop("pages")
        .orderBy("last_draw")
        .limit(_LARGEST_HOSTS)
    )
    candidates = responses.select("*", sample_hash, host_hash).join(
        F.broadcast(largest_hosts), "host_hash", "left"
    )
    outcomes = analyze_pages(
        candidates.filter("last_draw IS NULL OR draw <= last_draw"), keyword
    )
    sample_stats = (
        outcomes.groupBy("response_id")
        .agg(F.expr("bool_or(keyword_found) AS keyword_found"))
        .join(sampled_pages, "response_id")
        .groupBy("host")
        .agg(
            F.expr("CAST(count(*) AS int) AS sample_size"),
            F.expr("sort_array(collect_list(url)) AS sample_urls"),
            F.expr("CAST(count_if(keyword_found) AS int) AS sample_hits"),
        )
    )
    page_counts = current_pages.groupBy("host").agg(F.expr("count(*) AS pages"))
    return page_counts.join(sample_stats, "host").selectExpr(
        "*", "sample_hits / sample_size AS hit_rate"
    )
