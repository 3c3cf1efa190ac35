"""Test HTTP fetching and crawling using fake transports that open no network connections."""

import io
import threading
import time
from collections import Counter
from functools import partial
from types import SimpleNamespace
from unittest import mock

import pytest
import requests
import urllib3

from crawlframes.plans import crawls, logs, measurements
from crawlframes.sources.http import StatelessSession, HttpClient
from tests import small_site
from tests.small_site import ORIGIN, PAGES
from tests.support import (
    assert_rows,
    timestamp_at,
    collect_rows,
    read_text_lines,
    write_tables,
)


@pytest.fixture
def request_log(tmp_path):
    return tmp_path / "requests.txt"


@pytest.fixture
def client(request_log):
    return HttpClient(
        session_factory=partial(small_site.session, str(request_log)), tasks=2
    )


@pytest.mark.parametrize("max_concurrent", [1, 10])
def test_fetch_returns_one_row_per_url(spark, client, request_log, max_concurrent):
    expected = [
        (f"{ORIGIN}/e", 200, None, "text/html", None, "leaf"),
        (f"{ORIGIN}/gone", 429, None, "text/html", None, PAGES["/gone"][2]),
        (f"{ORIGIN}/c.pdf", 200, None, "application/pdf", None, None),
        (
            f"{ORIGIN}/old/place",
            200,
            None,
            PAGES["/new/place"][1],
            f"{ORIGIN}/new/place",
            PAGES["/new/place"][2],
        ),
        (f"{ORIGIN}/down", None, "Timeout", None, None, None),
        ("s.test/e", None, "MissingSchema", None, None, None),
        ("https://[bad", None, "InvalidURL", None, None, None),
    ]
    frontier = spark.createDataFrame([row[:1] for row in expected], "url string")
    assert_rows(
        client.fetch(frontier, max_concurrent),
        [(*row, row[-1] and False) for row in expected],
    )

    paths = ["/c.pdf", "/down", "/e", "/gone", "/new/place", "/old/place"]
    assert sorted(request_log.read_text().splitlines()) == [
        f"GET {path} crawlframes/0.1 10" for path in paths
    ]


@pytest.mark.parametrize(
    ("max_concurrent", "alone", "most"), [(1, False, 1), (10, False, 10), (10, True, 1)]
)
def test_task_reaches_but_never_exceeds_concurrency_limit(
    spark, max_concurrent, alone, most
):
    in_flight = set()

    def get(url, **_):
        in_flight.add(threading.get_ident())
        time.sleep(0.05)
        concurrency = len(in_flight)
        in_flight.remove(threading.get_ident())
        return SimpleNamespace(
            status_code=concurrency, headers={}, history=[], close=lambda: None
        )

    counting_client = HttpClient(
        session_factory=lambda: SimpleNamespace(get=get, close=lambda: None), tasks=1
    )
    responses = counting_client.fetch(
        spark.range(40).selectExpr("CAST(id AS string) AS url"), max_concurrent, alone
    )
    assert_rows(
        responses.selectExpr("count(DISTINCT url)", "max(status_code)"), [(40, most)]
    )


def fetch_with_transport(spark, get, **options) -> tuple:
    """Fetch one URL using the given ``get`` stub and return ``(error, html, lossy)``."""
    stub_client = HttpClient(
        session_factory=lambda: SimpleNamespace(get=get, close=lambda: None),
        tasks=1,
        **options,
    )
    return tuple(
        stub_client.fetch(spark.sql("SELECT 'u' AS url"))
        .select("error", "html", "lossy")
        .first()
    )


@pytest.mark.parametrize(
    ("pause", "chunk", "chunks", "expected"),
    [
        (0.05, b"x", 10**9, ("ReadTimeout", None, None)),
        (0, b"x" * 1024, 10**9, ("BodyTooLarge", None, None)),
        (0, b"\xff", 2, (None, "\ufffd\ufffd", True)),
    ],
    ids=["dripping", "endless", "undecodable"],
)
def test_fetch_returns_complete_body_or_error(spark, pause, chunk, chunks, expected):
    def get(url, **_):
        headers = {"Content-Type": "text/html; charset=utf-8"}
        body = (time.sleep(pause) or chunk for _ in range(chunks))
        return SimpleNamespace(
            status_code=200,
            headers=headers,
            history=[],
            iter_content=lambda _: body,
            close=list,
        )

    assert (
        fetch_with_transport(spark, get, timeout=0.5, max_body_bytes=100_000)
        == expected
    )


def test_blocking_read_is_interrupted_at_deadline(spark):
    def get(url, **_):
        response = requests.Response()
        shutdown = threading.Event()
        response.status_code, response.headers["Content-Type"] = 200, "text/html"
        response.raw = SimpleNamespace(
            shutdown=shutdown.set, read=lambda _: shutdown.wait(60) and b"", close=list
        )
        return response

    start_time = time.monotonic()
    assert fetch_with_transport(spark, get, timeout=0.3) == ("ReadTimeout", None, None)
    assert time.monotonic() - start_time < 30


def test_redirects_respect_deadline_and_skip_response_bodies():
    class UnreadableBody(io.RawIOBase):
        def read(self, *_):
            raise AssertionError("the body of a redirect was read")

    class SlowRedirectAdapter(requests.adapters.HTTPAdapter):
        def send(self, request, **_):
            time.sleep(0.1)
            raw = urllib3.HTTPResponse(
                UnreadableBody(), {"Location": "on"}, 302, preload_content=False
            )
            return self.build_response(request, raw)

    with requests.Session() as session:
        session.mount("https://", SlowRedirectAdapter())
        assert HttpClient(timeout=0.35)._get(session, ORIGIN) == {
            "url": ORIGIN,
            "error": "ReadTimeout",
        }


class SlowSocket(io.RawIOBase):
    """Fake socket that returns ``prefix``, then one byte every 20 ms for five seconds."""

    def __init__(self, prefix: bytes):
        self._chunks = iter([prefix, *[b"x"] * 250])
        self._is_down = threading.Event()
        self.sendall = self.settimeout = lambda _: None

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        chunk = b"" if self._is_down.wait(0.02) else next(self._chunks, b"")
        buffer[: len(chunk)] = chunk
        return len(chunk)

    def makefile(self, _) -> io.BufferedReader:
        return io.BufferedReader(self)

    def close(self) -> None:
        """Do nothing, since closing a real socket leaves the file returned by ``makefile`` open."""

    def shutdown(self, _) -> None:
        self._is_down.set()


@pytest.mark.parametrize("scheme", ["http", "https"])
@pytest.mark.parametrize(
    ("start", "error", "html"),
    [
        (b"HTT", "ReadTimeout", None),
        (b"HTTP/1.1 200 OK\r\nServer: ", "ReadTimeout", None),
        (
            b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: 250\r\n\r\n",
            "ReadTimeout",
            None,
        ),
        (
            b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: 2\r\n\r\n",
            None,
            "xx",
        ),
    ],
    ids=["status line", "headers", "body", "in time"],
)
def test_deadline_applies_to_slow_status_line_headers_and_body(
    scheme, start, error, html
):
    def connect(connection):
        connection.sock, connection.is_verified = SlowSocket(start), True

    with mock.patch(
        f"urllib3.connection.{scheme.upper()}Connection.connect", connect
    ), StatelessSession() as session:
        session.trust_env, start_time = False, time.monotonic()
        row = HttpClient(timeout=0.5)._get(session, f"{scheme}://s.test/")
    assert (row.get("error"), row.get("html")) == (error, html)
    assert time.monotonic() - start_time < 3


def test_repeated_actions_do_not_refetch_stored_responses(
    spark, client, request_log, tmp_path
):
    tables_dir = write_tables(
        tmp_path,
        link_lists=[
            (1, "u", timestamp_at(0), [f"{ORIGIN}/e", f"{ORIGIN}/down", f"{ORIGIN}/e"])
        ],
    )
    responses = crawls.fetch_concurrent(spark, tables_dir, client=client)
    assert (
        responses.count()
        == len(responses.collect())
        == len(request_log.read_text().splitlines())
        == 2
    )


def test_crawl_resumes_after_interrupted_log_write_without_refetching(
    spark, client, request_log, tmp_path
):
    def fail_after_partial_write(lines, log_id, path, written):
        lines.limit(1).select(written).write.text(path)
        raise InterruptedError

    tables_dir = write_tables(
        tmp_path,
        crawl_requests=[(1, f"{ORIGIN}/", "lantern", 2, 0, 1, False, timestamp_at(0))],
    )
    with mock.patch.object(
        crawls, "write_text_logs", fail_after_partial_write
    ), pytest.raises(InterruptedError):
        crawls.live_crawl(spark, tables_dir, tmp_path / "out", client=client)
    assert (
        crawls.live_crawl(spark, tables_dir, tmp_path / "out", client=client).count()
        == 4
    )
    (crawl_dir,) = (tmp_path / "out").iterdir()
    assert len(request_log.read_text().splitlines()) == 4
    assert read_text_lines(crawl_dir / "logs-2")[-1].endswith("Pages: 4 | Hits: 2")


def test_cookies_do_not_persist_between_fetches(request_log):
    session = small_site.session(str(request_log))
    session.cookies.set("seen", "yes")
    assert "Cookie" not in session.get(f"{ORIGIN}/e").request.headers


def test_fetches_are_deduplicated_across_live_crawls(
    spark, client, request_log, tmp_path
):
    request_rows = [
        (1, f"{ORIGIN}/", "lantern", 4, 0, 1, False, timestamp_at(0)),
        (2, f"{ORIGIN}/", "leaf", 4, 0, 1, True, timestamp_at(0)),
    ]
    visits = crawls.live_crawl(
        spark,
        write_tables(tmp_path, crawl_requests=request_rows),
        tmp_path / "out",
        client=client,
    )
    rows = collect_rows(visits)
    assert Counter(row[0] for row in rows) == {1: 7, 2: 8}
    assert [(row[0], row[1].removeprefix(ORIGIN)) for row in rows if row[4]] == [
        (1, "/"),
        (1, "/b"),
        (2, "/e"),
    ]
    assert set(Counter(request_log.read_text().splitlines()).values()) == {1}
    assert f"  ERR  ---  {ORIGIN}/down  Timeout" in read_text_lines(
        next(tmp_path.glob("out/*/logs"))
    )


def test_links_resolve_against_the_requested_url(spark, client):
    visits = crawls.single_crawl(spark, f"{ORIGIN}/old/place", "ŽUMBREL", client=client)
    assert_rows(
        visits,
        [
            (f"{ORIGIN}/old/place", 0, "200", True, 1),
            (f"{ORIGIN}/old/beside", 1, "Timeout", False, 0),
        ],
    )


def test_scaling_study_writes_tables_readable_by_downstream_jobs(
    spark, client, tmp_path
):
    report = measurements.scaling_study(
        spark,
        f"{ORIGIN}/",
        "lantern",
        tmp_path / "out",
        cores=(2, 1),
        num_runs=1,
        max_depth=1,
        client=client,
    )
    assert_rows(
        report.select("cores", "total_pages", "total_hits"), [(1, 1, 1), (2, 1, 1)]
    )
    assert_rows(report.filter("cores = 2").select("speedup"), [(1.0,)])

    (study_dir,) = (tmp_path / "out").iterdir()
    report_names = {report_dir.name for report_dir in study_dir.glob("reports/*/*")}
    assert report_names == {
        "scaling",
        "invalid_runs",
        "csv",
        "json",
        "chart_series",
        "logs",
    }
    assert_rows(logs.crawl_log_audit(spark, str(study_dir)), [])
