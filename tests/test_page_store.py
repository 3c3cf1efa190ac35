"""Test the page store and the crawls that read from it. All pages are synthetic."""

from unittest import mock

import pytest

from crawlframes.operators import page_reports
from crawlframes.operators.crawl import SettingsMismatchError
from crawlframes.operators.page_store import PageStore
from crawlframes.plans import crawls, pages
from crawlframes.sources.tables import read_table, read_tables
from tests import brute_force
from tests.support import (
    NO_BROADCAST,
    assert_rows,
    timestamp_at,
    count_scans,
    get_shuffle_and_sort_columns,
    records,
    collect_rows,
    settings,
    write_tables,
    capture_writes,
)


@pytest.fixture(scope="module")
def store_dir(spark, awkward_dir, tmp_path_factory) -> str:
    """Create a page store with one merged batch and return its path."""
    base_dir = tmp_path_factory.mktemp("store")
    responses, fetches = read_tables(spark, awkward_dir, "responses", "raw_fetches")
    PageStore(spark, f"{base_dir}/it's 100%").initialize(responses).merge_batch(
        fetches, 1
    )
    return f"{base_dir}/it's 100%"


def page(page_id: int, html: str) -> tuple:
    return (
        page_id,
        f"https://a.test/{page_id}",
        "a.test",
        timestamp_at(0),
        200,
        None,
        "text/html",
        None,
        html,
    )


def fetch(
    fetch_id: int,
    batch_no: int | None,
    page_id: int,
    time_offset: int,
    html: str | None,
    code=200,
) -> tuple:
    headers = [{"name": "Content-Type", "value": "text/html; charset=utf-8"}]
    return (
        fetch_id,
        batch_no,
        f"https://a.test/{page_id}",
        timestamp_at(time_offset),
        code,
        None,
        headers,
        html and html.encode(),
    )


@pytest.fixture
def chain(tmp_path) -> str:
    """Write a chain of linked pages and three batches with ties, late rows, duplicates, nulls and invalid fetches."""
    fetches = [
        fetch(1, 1, 1, 0, "<a href='/2'><a href='/7'>"),
        fetch(2, 1, 7, 5, "first"),
        fetch(3, 1, 0, 9, "invalid", code=None),
        fetch(5, 2, 7, 5, "lantern"),
        fetch(6, 2, 0, -1, "late"),
        fetch(4, 3, 7, 5, "smaller id"),
        fetch(7, 3, 2, 1, None),
        fetch(3, 3, 0, 9, "invalid", code=None),
        fetch(8, None, 0, 9, "in no batch"),
    ]
    return write_tables(
        tmp_path / "tables",
        responses=[
            page(page_id, f"lantern <a href='/{page_id + 1}'>") for page_id in range(4)
        ],
        raw_fetches=fetches * 2,
        start_urls=[
            (0, "https://a.test/0", timestamp_at(0)),
            (1, None, timestamp_at(0)),
        ],
    )


def test_reads_and_lookups_do_not_shuffle_or_sort_stored_pages(
    spark, awkward_dir, store_dir
):
    store = PageStore(spark, store_dir)
    with settings(spark, NO_BROADCAST | {"spark.sql.shuffle.partitions": "5"}):
        assert get_shuffle_and_sort_columns(store.pages()) == []
        assert set(
            get_shuffle_and_sort_columns(
                store.join(crawls.seed_frontier(spark, awkward_dir))
            )
        ) == {("url",)}
    assert not spark.catalog.listTables()


def test_merged_store_is_one_table_with_one_file_per_bucket(spark, store_dir):
    files = PageStore(spark, store_dir).pages().inputFiles()
    assert len({path.rpartition("/")[0] for path in files}) == 1
    assert len(files) <= int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_sampling_does_not_shuffle_html(spark, awkward_dir):
    with settings(spark, NO_BROADCAST):
        sample = page_reports.sampled_hit_rate(
            read_table(spark, awkward_dir, "responses"), "lantern", 3, seed=0
        )
        assert not any(
            "html" in columns for columns in get_shuffle_and_sort_columns(sample)
        )


def test_response_lookup_shuffles_html_only_for_requested_urls(spark, tmp_path):
    responses = [page(page_id, "body") for page_id in range(3_000)]
    tables_dir = write_tables(
        tmp_path,
        responses=responses,
        start_urls=[(n, responses[n][1], timestamp_at(0)) for n in range(20)],
    )
    with settings(spark, NO_BROADCAST):
        shuffles = get_shuffle_and_sort_columns(
            crawls.fetch_frontier(spark, tables_dir), with_rows=True
        )
    assert [row_count for columns, row_count in shuffles if "html" in columns] == [20]


def test_store_lookup_matches_response_lookup(spark, awkward_dir, tmp_path):
    pages.page_snapshot(spark, awkward_dir, tmp_path)
    expected = collect_rows(crawls.fetch_frontier(spark, awkward_dir))
    assert_rows(
        crawls.fetch_frontier(spark, awkward_dir, store_dir=str(tmp_path)), expected
    )


def test_unrelated_pages_and_requests_do_not_affect_keyword_matching(spark, tmp_path):
    # Whether U+A7CB is the uppercase of U+0264 depends on the Unicode version, so all jobs must use the same one.
    def make_request_row(request_id: int, keyword: str) -> tuple:
        return (
            request_id,
            f"https://a.test/{request_id}",
            keyword,
            2,
            0,
            1,
            False,
            timestamp_at(0),
        )

    results = []
    for num_unrelated in (0, 200):
        tables_dir = write_tables(
            tmp_path / str(num_unrelated),
            responses=[
                page(0, "Ɤ"),
                *(page(n + 1, "other") for n in range(num_unrelated)),
            ],
            crawl_requests=[
                make_request_row(0, "ɤ"),
                *(
                    make_request_row(n + 1, f"k{n}")
                    for n in range(num_unrelated // 100)
                ),
            ],
            watch_terms=[(0, "ɤ")],
        )
        results.append(
            crawls.keyword_crawl(spark, tables_dir)
            .filter("request_id = 0")
            .first()
            .keyword_found
        )
    results.append(pages.watch_term_hits(spark, tables_dir).first().pages == 1)
    results.append(
        pages.analyze_pages(spark, tables_dir, keyword="ɤ")
        .filter("response_id = 0")
        .first()
        .keyword_found
    )
    assert len(set(results)) == 1


def expected_changes(input_dir: str) -> list[tuple]:
    seeds = [seed.url for seed in records(input_dir, "start_urls")]
    stored = brute_force.snapshot(input_dir)
    merged = dict(stored)
    for fetch in filter(
        brute_force.is_valid, brute_force.read_decoded_fetches(input_dir)
    ):
        if fetch.url not in merged or fetch.fetched_at >= merged[fetch.url].fetched_at:
            merged[fetch.url] = fetch
    old, new = (
        {v.url: v[1:4] for v in brute_force.crawl(snapshot, seeds, "lantern", 3)}
        for snapshot in (stored, merged)
    )

    def classify_change(url: str) -> str:
        if url not in old or url not in new:
            return "reached" if url in new else "dropped"
        hit_transitions = {(False, True): "hit_gained", (True, False): "hit_lost"}
        return hit_transitions.get(
            (old[url][2], new[url][2]), "same" if old[url] == new[url] else "changed"
        )

    return [
        (
            url,
            *old.get(url, [None] * 3),
            *new.get(url, [None] * 3),
            classify_change(url),
        )
        for url in old | new
    ]


@pytest.mark.samples
def test_recrawl_changes(spark, input_dir):
    assert_rows(crawls.recrawl_changes(spark, input_dir), expected_changes(input_dir))


def test_recrawl_recovers_from_failure_after_merge_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    def fail_after_merge(store, fetches, original_merge=PageStore.merge_pending):
        original_merge(store, fetches)
        raise InterruptedError

    with mock.patch.object(PageStore, "merge_pending", fail_after_merge), pytest.raises(
        InterruptedError
    ):
        crawls.recrawl_changes(spark, awkward_dir, tmp_path)
    for _ in range(2):
        assert_rows(
            crawls.recrawl_changes(spark, awkward_dir, tmp_path),
            expected_changes(awkward_dir),
        )


def test_recrawl_scans_store_once_per_depth(spark, chain, tmp_path):
    written_dfs = capture_writes(lambda: crawls.recrawl_changes(spark, chain, tmp_path))
    lookup_dfs = [df for df in written_dfs if "request_id" in df.columns]
    assert count_scans(lookup_dfs, "/page_store/part-") == 2 * 3


def test_recrawl_rewrites_store_once_and_stops_at_max_depth(spark, chain, tmp_path):
    assert_rows(
        crawls.recrawl_changes(spark, chain, tmp_path),
        [
            ("https://a.test/0", 0, "200", True, 0, "200", True, "same"),
            ("https://a.test/1", 1, "200", True, 1, "200", False, "hit_lost"),
            ("https://a.test/2", 2, "200", True, 2, "200", False, "hit_lost"),
            ("https://a.test/7", None, None, None, 2, "200", True, "reached"),
        ],
    )
    assert len(list(tmp_path.glob("page_store/part-*"))) == 2
    assert not list(tmp_path.glob("crawls/*/frontier/depth=3"))
    with pytest.raises(SettingsMismatchError, match="closed after 3 depths"):
        crawls.resume_crawl(spark, chain, next(tmp_path.glob("crawls/*-depth3")))


def test_combined_merge_matches_per_batch_merge_and_is_idempotent(
    spark, chain, tmp_path
):
    responses, fetches = read_tables(spark, chain, "responses", "raw_fetches")
    per_batch_store = PageStore(spark, tmp_path / "singly").initialize(responses)
    per_batch_store.merge_pending(fetches)
    combined_store = PageStore(
        spark, tmp_path / "as_one", version_per_batch=False
    ).initialize(responses)
    combined_store.merge_pending(fetches.limit(0))
    combined_store.merge_batch(fetches, 2)
    combined_store.merge_pending(fetches)
    combined_store.merge_batch(fetches, 3)
    assert_rows(combined_store.pages(), collect_rows(per_batch_store.pages()))
    assert_rows(
        combined_store.rejected().select("batch_no", "fetch_id"), [(1, 3), (3, 3)]
    )
    assert len(list(tmp_path.glob("as_one/part-*"))) == 3


def test_upsert_scans_store_and_fetches_once_per_batch(spark, chain, tmp_path):
    written_dfs = capture_writes(lambda: pages.snapshot_upsert(spark, chain, tmp_path))
    assert count_scans(written_dfs, f"{tmp_path}/part-") == 3
    assert count_scans(written_dfs, "raw_fetches.parquet") == 3 + 1
    assert len(list(tmp_path.glob("part-*"))) == 1 + 3
    store = PageStore(spark, tmp_path)
    assert_rows(store.rejected().select("batch_no", "fetch_id"), [(1, 3), (3, 3)])
    assert_rows(
        store.pages().select("url", "response_id", "fetch_id", "html", "outcome"),
        [
            ("https://a.test/0", 0, None, "lantern <a href='/1'>", "kept"),
            ("https://a.test/1", None, 1, "<a href='/2'><a href='/7'>", "updated"),
            ("https://a.test/2", None, 7, None, "updated"),
            ("https://a.test/3", 3, None, "lantern <a href='/4'>", "kept"),
            ("https://a.test/7", None, 5, "lantern", "inserted"),
        ],
    )
