"""Page analysis: derive the status, keyword flag and outgoing links of each response.

Every operator here is a narrow transformation and accepts a streaming DataFrame. Jobs call them before aggregating or
joining, so page bodies are not shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframes.functions.pages import (
    is_error_status,
    is_html,
    keyword_match,
    page_content,
)
from crawlframes.functions.status import BAD_LINK, fetch_status
from crawlframes.functions.urls import (
    clean_url,
    filter_web_links,
    is_malformed,
    url_kind,
)

FAIL_PAGE = "fail_page"
SKIP = "skip"


def scan_pages(pages: DataFrame, *fields: str) -> DataFrame:
    """Replace ``html`` with the given fields of ``page_content``. 'targets' requires a ``url`` column."""
    url = F.col("url") if "targets" in fields else F.expr("CAST(NULL AS string)")
    content = page_content(F.col("html"), url, fields)
    # The generator blocks predicate pushdown, which would cause every page to be parsed twice.
    return pages.select("*", F.inline(F.array(content))).drop("html")


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``text``: character data without tags, comments, scripts, styles and templates."""
    return scan_pages(pages, "text")


def extract_hrefs(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``hrefs``: the raw target of every anchor, in document order."""
    return scan_pages(pages, "hrefs")


def explode_links(scanned: DataFrame) -> DataFrame:
    """Explode pages scanned for 'hrefs' and 'targets' into one row per href with ``pos``, ``kind`` and cleaned ``link``."""
    target = F.col("pair.targets")
    return (
        scanned.selectExpr("*", "posexplode(arrays_zip(hrefs, targets)) AS (pos, pair)")
        .withColumns(
            {
                "href": F.col("pair.hrefs"),
                "kind": url_kind(target),
                "link": clean_url(target),
            }
        )
        .drop("hrefs", "targets", "pair")
    )


def should_fail_on_bad_link(on_bad_link: str) -> bool:
    """Validate ``on_bad_link`` and return whether a malformed href fails the whole page."""
    if on_bad_link not in (FAIL_PAGE, SKIP):
        raise ValueError(
            f"on_bad_link must be '{FAIL_PAGE}' or '{SKIP}', not {on_bad_link!r}"
        )
    return on_bad_link == FAIL_PAGE


def parse_responses(
    responses: DataFrame,
    *fields: str,
    parse_error_pages: bool = False,
    on_bad_link: str = FAIL_PAGE,
) -> DataFrame:
    """Replace ``html`` with ``status``, ``parsed``, ``links`` and the given fields of ``page_content``.

    Only HTML responses with a status code and no fetch error are parsed; codes 400-599 require ``parse_error_pages``.
    By default one malformed href fails the whole page; with ``on_bad_link='skip'`` only that link is dropped.
    The extra fields are valid only where ``parsed`` is true.
    """
    status_code = F.col("status_code")
    error = F.col("error")
    is_parseable = F.expr("error IS NULL AND status_code IS NOT NULL") & is_html(
        F.col("content_type")
    )
    if not parse_error_pages:
        is_parseable &= ~is_error_status(status_code)
    masked_responses = responses.withColumn(
        "html", F.when(is_parseable, F.expr("coalesce(html, '')"))
    )
    scanned = scan_pages(masked_responses, *dict.fromkeys([*fields, "targets"]))
    failure_condition = (
        F.exists("targets", is_malformed)
        if should_fail_on_bad_link(on_bad_link)
        else F.lit(False)
    )
    is_failed = F.col("_failed")
    outcomes = scanned.withColumn("_failed", failure_condition).withColumns(
        {
            "status": F.when(is_failed, BAD_LINK).otherwise(
                fetch_status(status_code, error)
            ),
            "parsed": is_parseable & ~is_failed,
            "links": F.when(is_failed, F.array()).otherwise(
                filter_web_links("targets")
            ),
        }
    )
    return (
        outcomes.drop("_failed")
        if "targets" in fields
        else outcomes.drop("_failed", "targets")
    )


def index_pages(responses: DataFrame) -> DataFrame:
    """Replace ``html`` with the columns a crawl needs, regardless of its keyword, mode and malformed link policy.

    Adds ``search_text`` (lowercase, and null unless an HTML response was received), ``has_bad_link``,
    ``links_found`` and the sorted, distinct ``links``.
    """
    parsed = parse_responses(
        responses, "text", "targets", parse_error_pages=True, on_bad_link=SKIP
    )
    index_columns = {
        "search_text": F.lower("text"),
        "has_bad_link": F.exists("targets", is_malformed),
        "links_found": F.size("links"),
        "links": F.expr("sort_array(array_distinct(links))"),
    }
    return parsed.withColumns(index_columns).drop("text", "targets", "status", "parsed")


def analyze_pages(
    responses: DataFrame,
    keyword: str | Column,
    *,
    parse_error_pages: bool = False,
    on_bad_link: str = FAIL_PAGE,
) -> DataFrame:
    """Replace ``html`` with the non-null crawl outcome columns ``status``, ``parsed``, ``links`` and ``keyword_found``.

    ``responses`` needs ``url``, ``status_code``, ``error``, ``content_type`` and ``html``; other columns pass through.
    """
    pages = parse_responses(
        responses, "text", parse_error_pages=parse_error_pages, on_bad_link=on_bad_link
    )
    return with_keyword_found(pages, keyword).drop("text")


def with_keyword_found(pages: DataFrame, keyword: str | Column) -> DataFrame:
    """Add ``keyword_found`` to responses parsed with the 'text' field."""
    return pages.withColumn(
        "keyword_found", F.col("parsed") & keyword_match("text", F.lit(keyword))
    )


def as_responses(pages: DataFrame) -> DataFrame:
    """Treat saved pages, which have no HTTP metadata, as successful HTML responses."""
    return pages.selectExpr(
        "*",
        "200 AS status_code",
        "CAST(NULL AS string) AS error",
        "'text/html' AS content_type",
    )


def build_link_edges(outcomes: DataFrame) -> DataFrame:
    """Return one ``(src, pos, dst)`` row per link on the analysed pages, including duplicates and self-links."""
    return outcomes.selectExpr("url AS src", "posexplode(links) AS (pos, dst)")
