"""A small synthetic site, available as stored responses or through a stub transport with no network access."""

import io
import sys
from urllib.parse import urldefrag

import requests
from pyspark import cloudpickle

from crawlframes.sources.http import StatelessSession

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ORIGIN = "https://s.test"


def _make_page(text: str, *hrefs: str) -> str:
    return text + "".join(f'<a href="{href}"></a>' for href in hrefs)


PAGES = {
    "/": (
        200,
        "text/html",
        _make_page("Lantern", "/a", "/a#x", "/b", "/c.pdf", "mailto:x@s.test"),
    ),
    "/a": (
        200,
        "text/html",
        _make_page("<script>lantern</script>", "/", "/d", "/down"),
    ),
    "/b": (200, "text/html", _make_page("Lan<b>tern</b>", "/d", "/gone", "/c.pdf")),
    "/c.pdf": (200, "application/pdf", _make_page("lantern", "/e")),
    "/d": (200, "text/html", _make_page("lantern", "http://[bad")),
    "/gone": (429, "text/html", _make_page("lantern", "/e")),
    "/e": (200, "text/html", "leaf"),
    "/old/place": (301, "text/html", ""),
    "/new/place": (
        200,
        "text/html; charset=iso-8859-2",
        _make_page("žumbrel", "beside"),
    ),
}


def make_response_rows(fetched_at) -> list[tuple]:
    responses = [
        (path, code, None, content_type, html)
        for path, (code, content_type, html) in PAGES.items()
    ]
    responses.append(("/down", None, "Timeout", None, None))
    return [
        (
            response_id,
            ORIGIN + path,
            "s.test",
            fetched_at,
            code,
            error,
            content_type,
            None,
            html,
        )
        for response_id, (path, code, error, content_type, html) in enumerate(responses)
    ]


class _StubTransport(requests.adapters.BaseAdapter):
    def __init__(self, request_log: str):
        super().__init__()
        self._request_log = request_log

    def send(self, request, timeout=None, **_):
        path = urldefrag(request.url).url.removeprefix(ORIGIN)
        with open(self._request_log, "a") as log:
            print(
                request.method, path, request.headers["User-Agent"], timeout, file=log
            )
        if path not in PAGES:
            raise requests.Timeout()
        response = requests.Response()
        response.status_code, content_type, html = PAGES[path]
        response.request, response.url, response.raw = (
            request,
            request.url,
            io.BytesIO(html.encode("iso-8859-2")),
        )
        response.headers.update(
            {"Content-Type": content_type, "Location": "/new/place"}
        )
        return response

    def close(self):
        pass


def session(request_log: str) -> requests.Session:
    """Create a real session on the stub transport, so redirects still work. Log each request to the file ``request_log``."""
    client = StatelessSession()
    client.trust_env = False
    client.adapters.clear()
    client.mount("https://", _StubTransport(request_log))
    return client
