"""Single-machine reference implementations of the page and crawl rules, using the stdlib HTML and URL parsers."""

from collections import Counter
from email.message import Message
from functools import cache
from html.parser import HTMLParser
from itertools import count
from types import SimpleNamespace
from typing import NamedTuple
from urllib.parse import urljoin, urlsplit

from tests.support import records


class _PageParser(HTMLParser):
    # Pin the elements parsed as raw text, since the defaults differ between Python versions.
    CDATA_CONTENT_ELEMENTS, RCDATA_CONTENT_ELEMENTS = ("script", "style"), ()

    def __init__(self):
        super().__init__()
        self.text = ""
        self.hrefs = []
        self._stretch = ""
        self._inside = Counter()

    def handle_data(self, data):
        self._stretch += data

    def end_stretch(self, *_):
        segment, self._stretch = self._stretch, ""
        if (
            segment
            and not segment.strip(" \t\n\f\r")
            and not (self._inside["pre"] or self._inside["textarea"])
        ):
            segment = "\n" if "\n" in segment else " "
        if not any(self._inside[tag] for tag in ("script", "style", "template")):
            self.text += segment

    handle_comment = handle_decl = handle_pi = end_stretch

    def handle_starttag(self, tag, attrs):
        self.end_stretch()
        self._inside[tag] += 1
        if tag == "a" and "href" in dict(attrs):
            self.hrefs.append(dict(attrs)["href"] or "")

    def handle_endtag(self, tag):
        self.end_stretch()
        self._inside[tag] = max(0, self._inside[tag] - 1)


@cache
def read(html: str | None) -> _PageParser:
    parser = _PageParser()
    parser.feed(html or "")
    parser.close()
    parser.end_stretch()
    return parser


def classify_url(url: str | None) -> tuple[str, str | None]:
    """Return the URL's kind (web, other or malformed) and, for web URLs, its normalized form."""
    try:
        scheme, authority, path, query, _ = urlsplit(url or "")
    except ValueError:
        return "malformed", None
    if scheme not in ("http", "https"):
        return "other", None
    directory, slash, name = path.rpartition("/")
    return "web", "".join(
        [
            scheme,
            "://",
            authority,
            directory,
            slash,
            name.partition(";")[0],
            query and "?",
            query,
        ]
    )


@cache
def resolved(base: str | None, href: str) -> tuple[str, str | None]:
    if classify_url(base)[0] != "web" or classify_url(href)[0] == "malformed":
        return classify_url(href)
    return classify_url(urljoin(base, href))


def extract_host(url: str) -> str:
    authority = (
        url.partition("://")[2].split("/")[0].split("?")[0].split("#")[0].split("@")[-1]
    )
    host, colon, port = authority.rpartition(":")
    return (host if colon and port.isdigit() else authority).lower()


class Outcome(NamedTuple):
    status: str
    parsed: bool = False
    found: bool = False
    links: tuple = ()


def compute_outcome(
    response, keyword: str, error_pages: bool = False, skip_malformed: bool = False
) -> Outcome:
    if response is None:
        return Outcome("NotInSnapshot")
    if response.error is not None or response.status_code is None:
        return Outcome("NoStatus" if response.error is None else response.error)
    status = str(response.status_code)
    if "text/html" not in (response.content_type or "") or (
        400 <= response.status_code <= 599 and not error_pages
    ):
        return Outcome(status)
    page = read(response.html)
    targets = [resolved(response.url, href) for href in page.hrefs]
    if not skip_malformed and any(kind == "malformed" for kind, _ in targets):
        return Outcome("ValueError")
    return Outcome(
        status,
        True,
        keyword.lower() in page.text.lower(),
        tuple(link for _, link in targets if link),
    )


def is_valid(fetch) -> bool:
    return (fetch.status_code is None) != (fetch.error is None)


def read_responses(input_dir: str) -> list:
    """Return responses deduplicated by ``response_id``, oldest first."""
    responses_by_id = {
        response.response_id: response for response in records(input_dir, "responses")
    }
    return sorted(
        responses_by_id.values(),
        key=lambda response: (response.fetched_at, response.response_id),
    )


@cache
def snapshot(input_dir: str) -> dict:
    return {
        response.url: response
        for response in read_responses(input_dir)
        if is_valid(response)
    }


def read_decoded_fetches(input_dir: str) -> list:
    """Return deduplicated raw fetches, oldest first, with content type, charset, HTML and a lossy-decoding flag."""
    fetches = {}
    for fetch in records(input_dir, "raw_fetches"):
        content_types = [
            item["value"]
            for item in fetch.headers or []
            if item and item["name"].lower() == "content-type"
        ]
        content_type = next(iter(content_types), None)
        charset = None
        html = None
        lossy = None
        if "text/html" in (content_type or "") and fetch.body is not None:
            header = Message()
            header["Content-Type"] = content_type
            charset = header.get_param("charset", "iso-8859-1").strip().lower()
            codec = (
                charset
                if charset in ("iso-8859-1", "iso-8859-2", "windows-1250")
                else "utf-8"
            )
            html = fetch.body.decode(codec, "replace")
            lossy = html != fetch.body.decode(codec, "ignore")
        decoded = {
            "content_type": content_type,
            "charset": charset,
            "html": html,
            "lossy": lossy,
        }
        fetches[fetch.fetch_id] = SimpleNamespace(**vars(fetch), **decoded)
    return sorted(
        fetches.values(), key=lambda fetch: (fetch.fetched_at, fetch.fetch_id)
    )


class Visit(NamedTuple):
    url: str
    depth: int
    status: str
    found: bool
    links_found: int
    trail: tuple


def crawl(
    pages: dict,
    seed_urls,
    keyword,
    max_depth=None,
    cap=0,
    error_pages=False,
    follows=None,
) -> list[Visit]:
    """Crawl breadth-first and return visits ordered by depth and URL. ``follows(visit, link)`` filters the links."""
    visits = {}
    paths = {url: (url,) for url in seed_urls if url}
    for depth in count():
        frontier = sorted(paths.keys() - visits.keys())[: cap or None]
        if not frontier or (max_depth is not None and depth >= max_depth):
            return list(visits.values())
        next_paths = {}
        for url in frontier:
            outcome = compute_outcome(
                pages.get(url.split("#")[0]), keyword, error_pages
            )
            visits[url] = Visit(
                url,
                depth,
                outcome.status,
                outcome.found,
                len(outcome.links),
                paths[url],
            )
            for link in outcome.links:
                if follows is None or follows(visits[url], link):
                    next_paths.setdefault(link, (*paths[url], link))
        paths = next_paths


def get_rejection_reason(request) -> str | None:
    reasons = {
        "no_start_url": not request.start_url,
        "no_keyword": request.keyword is None,
        "negative_cap": (request.max_urls or 0) < 0,
    }
    return next((reason for reason, applies in reasons.items() if applies), None)


def crawl_request(pages: dict, request, follows=None) -> list[Visit]:
    if get_rejection_reason(request):
        return []
    max_depth = 2 if request.max_depth is None else request.max_depth
    max_urls = 100 if request.max_urls is None else request.max_urls
    return crawl(
        pages,
        [request.start_url],
        request.keyword,
        max_depth,
        max_urls,
        request.async_mode,
        follows,
    )


def build_link_graph(input_dir: str) -> dict[str, set[str]]:
    """Return an adjacency map from each URL to the URLs it links to, excluding self-loops."""
    graph = {}
    for page in records(input_dir, "link_lists"):
        links = set(page.links or []) - {None, page.url}
        graph.setdefault(page.url, set()).update(links)
        for link in links:
            graph.setdefault(link, set())
    return graph


def bfs_distances(
    graph: dict[str, set[str]], start: str, limit: int | None = None
) -> dict[str, int]:
    distances, frontier = {}, {start}
    for distance in count():
        distances.update(dict.fromkeys(frontier, distance))
        frontier = set().union(*(graph[node] for node in frontier)) - distances.keys()
        if not frontier or distance == limit:
            return distances
