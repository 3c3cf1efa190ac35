"""Test that Python workers limit memory use by processing page batches in small slices. All pages are synthetic."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crawlframes.functions import charsets, pages
from crawlframes.operators import pages as analysis
from crawlframes.operators.page_store import PageStore
from crawlframes.plans import pages as page_jobs
from crawlframes.sources.tables import read_table
from crawlframes.streaming import jobs as streams
from tests.support import (
    assert_rows,
    timestamp_at,
    collect_rows,
    settings,
    write_tables,
)

HTML = "<p>" + "ž" * 10_000 + "<a href='/next'>"


@pytest.fixture
def batch_functions(spark, monkeypatch) -> list:
    """Capture the Python functions wrapped as Arrow UDFs during a test."""
    captured, arrow_udf = [], F.arrow_udf
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda return_type: lambda func: captured.append(func)
        or arrow_udf(return_type)(func),
    )
    return captured


def measure_peak_memory(func, *columns: list) -> tuple[list, int]:
    arrays = list(map(pa.array, columns))
    tracemalloc.start()
    try:
        result, (_, peak_bytes) = func(*arrays), tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    return result.to_pylist(), peak_bytes


def test_20_mb_batch_is_parsed_in_slices(batch_functions):
    pages.page_content(F.col("html"), F.col("url"), ["text", "targets"])
    bodies = [None, "x" * 300_000, *[HTML] * 1000]
    parsed, peak_bytes = measure_peak_memory(
        batch_functions[0], bodies, [f"http://h{n}.test/" for n in range(1002)]
    )
    assert [page["text"] for page in parsed] == [
        None,
        "x" * 300_000,
        *["ž" * 10_000] * 1000,
    ]
    assert [page["targets"] for page in parsed] == [
        [],
        [],
        *([f"http://h{n}.test/next"] for n in range(2, 1002)),
    ]
    assert peak_bytes < 2 << 20


def test_10_mb_batch_is_decoded_in_slices(batch_functions):
    charsets.decode_body_column(F.col("body"), F.col("content_type"))
    bodies = [None, *[HTML.encode("iso-8859-2")] * 1000]
    decoded, peak_bytes = measure_peak_memory(
        batch_functions[0], bodies, ["text/html; charset=iso-8859-2"] * 1001
    )
    assert decoded == [
        None,
        *[{"charset": "iso-8859-2", "html": HTML, "lossy": False}] * 1000,
    ]
    assert peak_bytes < 2 << 20


def test_page_store_limits_batch_size_and_restores_session_conf(
    spark, tmp_path, monkeypatch
):
    @F.arrow_udf("text string, targets array<string>")
    def measure_batch_size(bodies: pa.Array) -> pa.Array:
        return_type = pa.struct(
            [("text", pa.string()), ("targets", pa.list_(pa.string()))]
        )
        return pa.array([(str(bodies.nbytes), [])] * len(bodies), return_type)

    monkeypatch.setattr(
        analysis, "page_content", lambda html, url, fields: measure_batch_size(html)
    )
    headers = [{"name": "Content-Type", "value": "text/html; charset=utf-8"}]
    input_dir = write_tables(
        tmp_path,
        responses=[
            (
                n,
                f"http://a.test/{n}",
                "a.test",
                timestamp_at(0),
                200,
                None,
                "text/html",
                None,
                HTML,
            )
            for n in range(400)
        ],
        raw_fetches=[
            (
                n,
                1,
                f"http://b.test/{n}",
                timestamp_at(1),
                200,
                None,
                headers,
                HTML.encode(),
            )
            for n in range(400)
        ],
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        store = PageStore(spark, f"{tmp_path}/store").initialize(
            read_table(spark, input_dir, "responses")
        )
        store.merge_pending(read_table(spark, input_dir, "raw_fetches"))
    batch_sizes = [
        int(size) for (size,) in collect_rows(store.pages().select("search_text"))
    ]
    assert len(batch_sizes) == 800 and max(batch_sizes) < 3 << 20
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


@pytest.fixture
def refetched(spark, tmp_path, monkeypatch):
    """Yield an input directory with 5 MB of pages per core, and its URL count. Parsing fails on batches >= 3 MB."""

    @F.arrow_udf("string")
    def check_batch_size(bodies: pa.Array) -> pa.Array:
        if bodies.nbytes >= 3 << 20:
            raise MemoryError(f"A batch of {bodies.nbytes} bytes")
        return bodies

    monkeypatch.setattr(
        analysis,
        "page_content",
        lambda html, *args: pages.page_content(check_batch_size(html), *args),
    )
    num_urls = 125 * spark.sparkContext.defaultParallelism
    responses = [
        (
            2 * n + version,
            f"http://a.test/{n}",
            "a.test",
            timestamp_at(version),
            200,
            None,
            "text/html",
            None,
            html,
        )
        for n in range(num_urls)
        for version, html in enumerate([HTML, f"{HTML}lantern"])
    ]
    yield write_tables(
        tmp_path, responses=responses, watch_terms=[(1, "lantern")]
    ), num_urls
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_keyword_hits_by_host_limits_batch_size(spark, refetched):
    input_dir, num_urls = refetched
    assert_rows(
        page_jobs.keyword_hits_by_host(spark, input_dir),
        [("a.test", num_urls, num_urls, num_urls, 1.0, num_urls)],
    )


@pytest.mark.parametrize(
    ("report", "rows"),
    [("watch_term_hits", 1), ("malformed_link_pages", 0), ("broken_links", 0)],
)
def test_page_reports_limit_batch_size(spark, refetched, report, rows):
    assert len(collect_rows(getattr(page_jobs, report)(spark, refetched[0]))) == rows


def test_page_change_detection_limits_batch_size(spark, refetched):
    input_dir, num_urls = refetched
    expected = [
        (2 * n + 1, f"http://a.test/{n}", 2 * n, True, "gained", 0, 0)
        for n in range(num_urls)
    ]
    assert_rows(page_jobs.page_changes(spark, input_dir), expected)


def test_stream_page_analysis_limits_batch_size(spark, refetched):
    input_dir, num_urls = refetched
    expected = [
        (n, f"http://a.test/{n // 2}", timestamp_at(n % 2), "200", n % 2 == 1, 1)
        for n in range(2 * num_urls)
    ]
    assert_rows(streams.stream_page_analysis(spark, input_dir), expected)
