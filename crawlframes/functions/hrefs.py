"""Resolve a page's hrefs to absolute URLs (RFC 3986, section 5) in the Python worker that parsed the page.

``urllib.parse.urljoin`` is avoided because it raises on some links, re-parses the base URL for every link, and behaves
differently across Python versions.
"""

import re

_LEADING_STRIP_CHARS = "".join(map(chr, range(0x21)))
_REMOVE_TABS_AND_NEWLINES = str.maketrans("", "", "\t\r\n")
# Groups: scheme, authority, path, query.
_URL_PARTS = re.compile(
    r"(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?"
)
_IS_ABSOLUTE = re.compile(r"https?://[^/?#\t\r\n]").match


def resolve_hrefs(base: str | None, hrefs: list[str]) -> list[str]:
    """Resolve each href against the HTTP(S) URL ``base``. If ``base`` is None, return the hrefs unchanged.

    Deviations from the RFC: an href with its own authority keeps its dot segments, merging relative paths collapses
    repeated slashes, and an empty authority, an empty query or a scheme matching the base is treated as absent.
    """
    if base is None or not hrefs:
        return hrefs
    base_scheme, base_authority, base_path, base_query = _split_url(base)
    base_scheme = base_scheme.lower()
    origin = f"{base_scheme}://{base_authority or ''}"
    base_dir = (
        base_path[: base_path.rfind("/") + 1]
        if base_path or base_authority is None
        else "/"
    )

    def resolve(href: str) -> str:
        if (
            href[:1] == "/"
            and "//" not in href
            and "/." not in href
            and href.isprintable()
        ):
            return origin + href
        scheme, authority, path, query = _split_url(href)
        if scheme and scheme.lower() != base_scheme:
            return href
        if authority:
            target = f"{base_scheme}://{authority}{path}"
        elif not path:
            target = origin + base_path
            query = query or base_query
        elif path[0] == "/":
            target = origin + _remove_dot_segments(path)
        else:
            target = origin + _remove_dot_segments(re.sub("//+", "/", base_dir + path))
        return f"{target}?{query}" if query else target

    return [href if _IS_ABSOLUTE(href) else resolve(href) for href in hrefs]


def _split_url(url: str) -> tuple:
    if not url.isprintable():
        url = url.translate(_REMOVE_TABS_AND_NEWLINES)
    return _URL_PARTS.match(url.lstrip(_LEADING_STRIP_CHARS)).groups()


def _remove_dot_segments(path: str) -> str:
    if "/." not in path and path[0] != ".":
        return path
    root = "/" if path[0] == "/" else ""
    segments = path.removeprefix(root).split("/")
    output_segments = []
    for segment in segments:
        if segment == "..":
            del output_segments[-1:]
        elif segment != ".":
            output_segments.append(segment)
    if segments[-1] in (".", ".."):
        output_segments.append("")
    return root + "/".join(output_segments)
