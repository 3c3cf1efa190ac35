"""Fetch a DataFrame of URLs over HTTP."""

import socket
import threading
import time
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, closing, contextmanager, suppress
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import requests
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from requests.adapters import HTTPAdapter
from urllib3 import HTTPConnectionPool, HTTPResponse, Timeout
from urllib3.connection import HTTPConnection, HTTPSConnection

from crawlframes.functions.charsets import decode_body
from crawlframes.functions.pages import HTML_MIME_TYPE
from crawlframes.sources.scratch import save_table

CONCURRENT_REQUESTS = 10

_RESPONSE_SCHEMA = pa.schema(
    [
        ("url", pa.string()),
        ("status_code", pa.int32()),
        ("error", pa.string()),
        ("content_type", pa.string()),
        ("final_url", pa.string()),
        ("html", pa.string()),
        ("lossy", pa.bool_()),
    ]
)
_BATCH_ROWS = 2_000
_BATCH_CHARACTERS = 16 << 20
# Requests queued per thread, so that one slow response doesn't leave the other threads idle.
_QUEUE_DEPTH = 16
_CHUNK_BYTES = 64 << 10


class BodyTooLarge(requests.RequestException):
    """The response body exceeds the client's size limit."""


class StatelessSession(requests.Session):
    """Session that reuses connections but scopes cookies to one redirect chain, keeping fetches independent."""

    def __init__(self):
        super().__init__()
        self._adapter = _DeadlineAdapter()
        for prefix in ("http://", "https://"):
            self.mount(prefix, self._adapter)

    def get(
        self, url: str, timeout: float | None = None, **kwargs
    ) -> requests.Response:
        """Send a GET request. ``timeout`` covers the whole redirect chain, through the final response's headers."""
        self.cookies.clear()
        self._adapter.deadline = None if timeout is None else _Deadline(timeout)
        return super().get(url, timeout=timeout, **kwargs)


@dataclass(frozen=True)
class HttpClient:
    """Executor-side HTTP client that sends one GET per URL, follows redirects and does not retry.

    ``session_factory`` is called once per worker thread and must return an object with the ``get`` and ``close``
    methods of ``requests.Session``. ``tasks`` is the number of fetch tasks, one per core by default; a host can
    receive up to ``tasks * max_concurrent`` concurrent requests. If Spark retries a task, its requests are resent.

    ``timeout`` is the total time limit per fetch in seconds, including redirects, headers and body. Exceeding it or
    ``max_body_bytes`` produces an error, never a truncated body.
    """

    user_agent: str = "crawlframes/0.1"
    timeout: float = 10
    session_factory: Callable[[], requests.Session] = StatelessSession
    tasks: int | None = None
    max_body_bytes: int = 32 << 20

    def fetch(
        self,
        frontier: DataFrame,
        max_concurrent: int = 1,
        sequential: Column | bool = False,
    ) -> DataFrame:
        """Return one response per row of ``frontier``, with at most ``max_concurrent`` requests in flight per task.

        Rows where ``sequential`` is true are fetched first, one at a time. A failed request produces a row with the
        exception name in ``error``; it never fails the job. ``lossy`` indicates whether decoding lost bytes.

        The result is lazy, so every action resends the requests. Materialize it first, as ``store`` does.
        """

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            for concurrency, group in groupby(rows, itemgetter("in_flight")):
                yield from _to_record_batches(
                    self._answers((row["url"] for row in group), concurrency)
                )

        # Set the partition count explicitly, since task cost depends on network latency rather than data size.
        return (
            frontier.select(
                "url",
                F.when(F.lit(sequential), 1)
                .otherwise(max_concurrent)
                .alias("in_flight"),
            )
            .repartition(
                self.tasks or frontier.sparkSession.sparkContext.defaultParallelism
            )
            .sortWithinPartitions("in_flight")
            .mapInArrow(fetch_partition, from_arrow_schema(_RESPONSE_SCHEMA))
        )

    def store(
        self, frontier: DataFrame, path: str, max_concurrent: int = 1
    ) -> DataFrame:
        """Fetch the frontier once, write the responses to a new Parquet table and return it."""
        return save_table(self.fetch(frontier, max_concurrent), path)

    def _answers(self, urls: Iterable[str], max_concurrent: int) -> Iterator[dict]:
        thread_local = threading.local()
        with ExitStack() as sessions, ThreadPoolExecutor(max_concurrent) as pool:

            def fetch_url(url: str) -> dict:
                if not hasattr(thread_local, "session"):
                    thread_local.session = sessions.enter_context(
                        closing(self.session_factory())
                    )
                return self._get(thread_local.session, url)

            futures = deque()
            for url in urls:
                futures.append(pool.submit(fetch_url, url))
                if len(futures) >= max_concurrent * _QUEUE_DEPTH:
                    yield futures.popleft().result()
            while futures:
                yield futures.popleft().result()

    def _get(self, session: requests.Session, url: str) -> dict:
        deadline = _Deadline(self.timeout)
        options = {
            "headers": {"User-Agent": self.user_agent},
            "hooks": {"response": deadline.check_hop},
        }
        try:
            with closing(
                session.get(url, timeout=self.timeout, stream=True, **options)
            ) as response:
                content_type = response.headers.get("Content-Type")
                row = {
                    "url": url,
                    "status_code": response.status_code,
                    "content_type": content_type,
                    "final_url": response.url if response.history else None,
                }
                # Only HTML is used downstream, so skip downloading other bodies such as archives and videos.
                if HTML_MIME_TYPE in (content_type or ""):
                    _, row["html"], row["lossy"] = decode_body(
                        self._body(response, deadline), content_type
                    )
                return row
        except Exception as exc:
            return {"url": url, "error": type(exc).__name__}

    def _body(self, response: requests.Response, deadline: "_Deadline") -> bytearray:
        body = bytearray()
        with deadline.watching(
            getattr(getattr(response, "raw", None), "shutdown", None)
        ):
            for chunk in response.iter_content(_CHUNK_BYTES):
                deadline.check()
                body += chunk
                if len(body) > self.max_body_bytes:
                    raise BodyTooLarge()
        return body


class _Deadline:
    """Overall deadline for one fetch. The built-in ``requests`` timeout only applies to individual reads."""

    def __init__(
        self, seconds: float, error_type: type[Exception] = requests.ReadTimeout
    ):
        self._end = time.monotonic() + seconds
        self._failure = error_type

    def check(self) -> float:
        """Return the remaining seconds, or raise if the deadline has expired."""
        if (remaining := self._end - time.monotonic()) <= 0:
            raise self._failure()
        return remaining

    def check_hop(self, response: requests.Response, **_) -> None:
        """Check the deadline on each response. Close redirect bodies, which the session would read without a limit."""
        if isinstance(response.raw, HTTPResponse) and (
            response.is_redirect or time.monotonic() >= self._end
        ):
            response.raw.close()
        self.check()

    @contextmanager
    def watching(self, shutdown: Callable[[], None] | None) -> Iterator[None]:
        """Shut down the connection at the deadline, since a read blocks until it has a full line or chunk."""

        def interrupt() -> None:
            # The timer can race with the response completing and releasing its connection.
            with suppress(OSError, RuntimeError, ValueError):
                shutdown()

        with ExitStack() as stack:
            stack.callback(self.check)
            if shutdown:
                timer = threading.Timer(self._end - time.monotonic(), interrupt)
                stack.callback(timer.cancel)
                timer.start()
            yield


class _DeadlineHTTPConnection(HTTPConnection):
    """Connection whose timeout covers all response headers, so a server cannot stall it by sending single bytes."""

    def getresponse(self) -> HTTPResponse:
        if self.timeout is None or not hasattr(self.sock, "shutdown"):
            return super().getresponse()
        with ExitStack() as timeout_cleanup:
            with _Deadline(self.timeout, TimeoutError).watching(
                partial(self.sock.shutdown, socket.SHUT_RDWR)
            ):
                response = timeout_cleanup.enter_context(closing(super().getresponse()))
            timeout_cleanup.pop_all()
        return response


class _DeadlineHTTPSConnection(_DeadlineHTTPConnection, HTTPSConnection):
    """HTTPS variant of ``_DeadlineHTTPConnection``."""


class _DeadlineAdapter(HTTPAdapter):
    """Adapter that limits connecting and reading headers on each hop to the time remaining until the deadline."""

    deadline: _Deadline | None = None

    def send(self, request: requests.PreparedRequest, **kwargs) -> requests.Response:
        if self.deadline:
            kwargs["timeout"] = Timeout(total=self.deadline.check())
        return super().send(request, **kwargs)

    def get_connection_with_tls_context(self, *args, **kwargs) -> HTTPConnectionPool:
        pool = super().get_connection_with_tls_context(*args, **kwargs)
        deadline_classes = {
            HTTPConnection: _DeadlineHTTPConnection,
            HTTPSConnection: _DeadlineHTTPSConnection,
        }
        pool.ConnectionCls = deadline_classes.get(
            pool.ConnectionCls, pool.ConnectionCls
        )
        return pool


def _to_record_batches(responses: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    rows, char_count = [], 0
    for response in responses:
        rows.append(response)
        char_count += len(response.get("html") or "")
        if len(rows) >= _BATCH_ROWS or char_count >= _BATCH_CHARACTERS:
            yield pa.RecordBatch.from_pylist(rows, _RESPONSE_SCHEMA)
            rows, char_count = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _RESPONSE_SCHEMA)
