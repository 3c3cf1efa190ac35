"""Column expressions for response filtering, page content extraction and keyword matching."""

from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from crawlframes.functions.batches import map_rows
from crawlframes.functions.hrefs import resolve_hrefs
from crawlframes.functions.markup import Page
from crawlframes.functions.urls import is_web_url

HTML_MIME_TYPE = "text/html"

_STRING_LIST_TYPE = pa.list_(pa.string())
_FIELD_TYPES = {
    "text": pa.string(),
    "hrefs": _STRING_LIST_TYPE,
    "targets": _STRING_LIST_TYPE,
}


def is_error_status(status_code: Column) -> Column:
    """Check for a client or server error status. Synchronous crawls discard the bodies of these responses."""
    return status_code.between(400, 599).eqNullSafe(True)


def is_html(content_type: Column) -> Column:
    """Whether a Content-Type header announces HTML. The test is case-sensitive, and a missing header fails it."""
    return content_type.contains(HTML_MIME_TYPE).eqNullSafe(True)


def keyword_match(text: Column | str, keyword: Column) -> Column:
    """Check whether ``text`` contains the literal ``keyword`` (case-insensitive). Returns false if either is null."""
    return F.contains(F.lower(text), F.lower(keyword)).eqNullSafe(True)


def page_content(html: Column, url: Column, fields: Sequence[str]) -> Column:
    """Extract the requested ``fields`` into a struct in a single pass over the HTML.

    text: the searchable text, or null if the HTML is null.
    hrefs: the raw link targets in document order.
    targets: the hrefs resolved against ``url``, not yet normalized.
    """
    result_type = pa.struct([(field, _FIELD_TYPES[field]) for field in fields])
    needs_text = "text" in fields
    needs_hrefs = "hrefs" in fields or "targets" in fields

    def parse_page(body: str | None, base_url: str | None) -> dict:
        if body is None:
            return {"text": None, "hrefs": [], "targets": []}
        page = Page(body)
        hrefs = page.hrefs() if needs_hrefs else []
        return {
            "text": page.text() if needs_text else "",
            "hrefs": hrefs,
            "targets": resolve_hrefs(base_url, hrefs),
        }

    @F.arrow_udf(from_arrow_type(result_type))
    def read_pages(bodies: pa.Array, base_urls: pa.Array) -> pa.Array:
        return map_rows(parse_page, result_type, bodies, base_urls)

    # Spark strings can contain invalid UTF-8. Sanitize the HTML so that one bad page doesn't fail the job.
    return read_pages(F.make_valid_utf8(html), _base_url(url))


def resolve_links(hrefs: Column, url: Column) -> Column:
    """Resolve an array of hrefs against ``url``, leaving them unchanged if it is not a valid HTTP(S) URL."""

    @F.arrow_udf(from_arrow_type(_STRING_LIST_TYPE))
    def resolve(base_urls: pa.Array, href_lists: pa.Array) -> pa.Array:
        return map_rows(resolve_hrefs, _STRING_LIST_TYPE, base_urls, href_lists)

    return resolve(_base_url(url), hrefs)


def find_terms(text: Column | str, lowercase_terms: Sequence[str]) -> Column:
    """Return the terms found in ``text``, with ``keyword_match`` semantics. Terms must already be lowercased by Spark.

    Uses Aho-Corasick, so the cost per page doesn't grow with the number of terms.
    """

    @F.arrow_udf(from_arrow_type(_STRING_LIST_TYPE))
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        empty_terms = {""}.intersection(lowercase_terms)
        for term in filter(None, lowercase_terms):
            automaton.add_word(term, term)
        automaton.make_automaton()

        def find_matches(page: str) -> list[str]:
            return sorted(
                empty_terms.union(
                    term for _, term in (automaton.iter(page) if len(automaton) else ())
                )
            )

        for batch in batches:
            yield map_rows(
                lambda page: [] if page is None else find_matches(page),
                _STRING_LIST_TYPE,
                batch,
            )

    return search(F.lower(text))


def _base_url(url: Column) -> Column:
    return F.when(is_web_url(url), F.make_valid_utf8(url))
