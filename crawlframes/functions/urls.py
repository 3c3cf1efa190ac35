"""Column expressions for URL classification, normalization, host extraction and canonicalization.

These use regular expressions because ``parse_url`` rejects spaces, pipes and underscores, which occur in real links.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that browsers ignore in links: leading control characters and spaces, and all tabs and line breaks.
_IGNORED_CHARS = r"\A[\x00-\x20]+|[\t\r\n]"

# The IP-literal grammar of RFC 3986, section 3.2.2, with an optional zone ID.
_H16 = "[0-9A-Fa-f]{1,4}"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_LS32 = rf"(?:{_H16}:{_H16}|{_OCTET}(?:\.{_OCTET}){{3}})"
_IPV6 = "|".join(
    [
        f"(?:{_H16}:){{6}}{_LS32}",
        f"::(?:{_H16}:){{5}}{_LS32}",
        *(
            f"(?:(?:{_H16}:){{0,{leading}}}{_H16})?::(?:{_H16}:){{{4 - leading}}}{_LS32}"
            for leading in range(5)
        ),
        f"(?:(?:{_H16}:){{0,5}}{_H16})?::{_H16}",
        f"(?:(?:{_H16}:){{0,6}}{_H16})?::",
    ]
)
_AUTHORITY_CHAR = r"[^/?#\[\]]"
_IP_LITERAL = (
    rf"\[(?:(?:{_IPV6})(?:%[^/?#\[\]%]+)?|[vV][0-9A-Fa-f]+\.{_AUTHORITY_CHAR}+)\]"
)

_MALFORMED = (
    r"\A(?:[A-Za-z][A-Za-z0-9+.-]*:)?//"
    rf"(?={_AUTHORITY_CHAR}*+[\[\]])(?!{_AUTHORITY_CHAR}*+{_IP_LITERAL}{_AUTHORITY_CHAR}*+(?:[/?#]|\z))"
)
_WEB_SCHEME = r"(?i)\Ahttps?:"
_ALREADY_CLEAN = r"\Ahttps?://[^\[\];#\t\r\n]*+(?<!\?)\z"
# Groups: authority, path up to the first ';' of its last segment, non-empty query.
_IDENTITY_PARTS = r"(?s)\A[^:]*:(?://([^/?#]*))?((?:[^?#]*/)?[^?#;]*)[^?#]*(\?[^#]+)?.*"
_REQUEST_PARTS = r"(?s)\A[^:]*:(?://([^/?#]*))?([^?#]*)(\?[^#]+)?.*"
_HOST = r"://(?:[^/?#@]*+@)*+((?:[^/?#:]++|:(?![0-9]++(?:[/?#]|\z)))*+)"
# Groups: scheme, authority, path, query.
_URL_PARTS = r"\A(https?)://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_DEFAULT_PORT = r"(?s)\A(?:(http:.*):80|(https:.*):443)\z"


def _strip_ignored_chars(url: Column) -> Column:
    return F.regexp_replace(url, _IGNORED_CHARS, "")


def is_malformed(url: Column) -> Column:
    """Check whether the authority contains square brackets other than one pair around a valid IP literal."""
    return (url.contains("[") | url.contains("]")) & _strip_ignored_chars(url).rlike(
        _MALFORMED
    )


def is_web_url(url: Column) -> Column:
    """Check whether the URL is crawlable: well formed, with an http or https scheme."""
    return _strip_ignored_chars(url).rlike(_WEB_SCHEME) & ~is_malformed(url)


def url_kind(url: Column) -> Column:
    """Classify a URL as 'malformed', 'web' or 'other'. Nulls are classified as 'other'."""
    return (
        F.when(is_malformed(url), "malformed")
        .when(_strip_ignored_chars(url).rlike(_WEB_SCHEME), "web")
        .otherwise("other")
    )


def clean_url(url: Column, keep_parameters: bool = False) -> Column:
    """Normalize a URL into the key that identifies a page in a crawl. Returns null unless its kind is 'web'.

    Lowercases the scheme and drops the fragment, an empty query and, unless ``keep_parameters`` is set, the ';'
    parameters of the last path segment. Host case, port, percent-encoding and query order are preserved because
    servers may treat them as significant.
    """
    stripped = _strip_ignored_chars(url)
    pattern = _REQUEST_PARTS if keep_parameters else _IDENTITY_PARTS
    cleaned = F.concat(
        F.lower(F.substring_index(stripped, ":", 1)),
        F.regexp_replace(stripped, pattern, "://$1$2$3"),
    )
    return F.when(url.rlike(_ALREADY_CLEAN), url).when(is_web_url(url), cleaned)


def filter_web_links(urls: Column | str) -> Column:
    """Return the normalized HTTP(S) links from an array of absolute URLs, preserving order and duplicates."""
    return F.array_compact(F.transform(urls, lambda url: clean_url(url)))


def strip_fragment(url: Column | str) -> Column:
    """Remove the fragment (from the first '#' onward), which is not sent to the server."""
    return F.substring_index(url, "#", 1)


def extract_host(url: Column | str) -> Column:
    """Extract the lowercase host without userinfo or port. Returns '' if the URL has no '://'.

    The result is non-nullable, so using it as a join key doesn't add a null filter that evaluates it a second time.
    """
    return F.coalesce(F.lower(F.regexp_extract(url, _HOST, 1)), F.lit(""))


def extract_section(url: Column | str) -> Column:
    """Extract the first path segment, which on most sites is a section such as 'docs' or 'shop'."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*/([^/?#]*)", 1), F.lit(""))


def canonical_url(url: Column | str) -> Column:
    """Canonicalize a web URL by normalizing host case, default port, trailing slashes, fragment and query order."""
    scheme, authority, path, query = (
        F.regexp_extract(url, _URL_PARTS, group) for group in (1, 2, 3, 4)
    )
    origin = F.regexp_replace(
        F.concat(scheme, F.lit("://"), F.lower(authority)), _DEFAULT_PORT, "$1$2"
    )
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    return F.concat_ws(
        "?",
        F.concat(origin, F.rtrim(path, F.lit("/"))),
        F.nullif(sorted_query, F.lit("")),
    )
