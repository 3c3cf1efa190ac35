"""Tests for crawl behavior on a small site, including stopping and resuming a crawl."""

from unittest import mock

import pytest
from crawlframes.operators.crawl import Crawl, SettingsMismatchError
from crawlframes.plans import crawls
from crawlframes.sources.tables import read_table
from tests import small_site
from tests.small_site import ORIGIN
from tests.support import (
    NO_BROADCAST,
    assert_rows,
    timestamp_at,
    get_shuffle_and_sort_columns,
    collect_rows,
    settings,
    write_tables,
)


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("site"),
        responses=small_site.make_response_rows(timestamp_at(0)),
        start_urls=[(1, f"{ORIGIN}/", timestamp_at(0))],
        crawl_requests=[
            (1, f"{ORIGIN}/", "lantern", 4, 0, None, False, timestamp_at(0)),
            (2, f"{ORIGIN}/", "lantern", 9, 0, None, True, timestamp_at(0)),
            (3, f"{ORIGIN}/", "lantern", 4, 2, None, False, timestamp_at(0)),
            (4, f"{ORIGIN}/#top", "lantern", 4, 5000, None, False, timestamp_at(0)),
            (5, f"{ORIGIN}/gone", "lantern", 4, 0, None, False, timestamp_at(0)),
        ],
    )


def get_paths_by_depth(visits_df):
    """Return the visited paths grouped by depth, marking each keyword hit with an asterisk."""
    paths_by_depth = {}
    for depth, url, keyword_found in sorted(
        collect_rows(visits_df.select("depth", "url", "keyword_found"))
    ):
        paths_by_depth.setdefault(depth, []).append(
            url.removeprefix(ORIGIN) + "*" * keyword_found
        )
    return [" ".join(paths) for paths in paths_by_depth.values()]


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_deep_crawl_excludes_visited_urls_without_shuffling_early_depths(
    spark, tmp_path
):
    def make_response_row(page_id: int) -> tuple:
        targets = [
            0,
            1,
            page_id + 1,
            *(f"leaf{leaf}" for leaf in range(0 if page_id else 500)),
        ]
        html = "".join(f'<a href="/{target}"></a>' for target in targets)
        return (
            page_id,
            f"{ORIGIN}/{page_id}",
            "s.test",
            timestamp_at(0),
            200,
            None,
            "text/html",
            None,
            html,
        )

    def save_frontier_spy(crawl, frontier_df, partition):
        if partition.startswith("depth=8/"):
            shuffle_row_counts.extend(
                row_count
                for _, row_count in get_shuffle_and_sort_columns(
                    frontier_df, with_rows=True
                )
            )
        return original_save_frontier(crawl, frontier_df, partition)

    shuffle_row_counts = []
    original_save_frontier = Crawl._save_frontier
    input_dir = write_tables(
        tmp_path,
        responses=list(map(make_response_row, range(8))),
        start_urls=[(1, f"{ORIGIN}/0", timestamp_at(0))],
    )
    with settings(spark, NO_BROADCAST), mock.patch.object(
        Crawl, "_save_frontier", save_frontier_spy
    ):
        visits_df = crawls.wide_crawl(spark, input_dir, max_depth=20)
    assert get_paths_by_depth(visits_df.filter("url NOT LIKE '%leaf%'")) == [
        f"/{page_id}" for page_id in range(9)
    ]
    assert 0 < max(shuffle_row_counts) < 20


@pytest.mark.parametrize(
    "job", [crawls.wide_crawl, crawls.focused_crawl, crawls.keyword_hit_paths]
)
def test_resume_rejects_different_start_urls(spark, site, tmp_path, job):
    other_input_dir = write_tables(
        tmp_path,
        responses=small_site.make_response_rows(timestamp_at(0)),
        start_urls=[(1, f"{ORIGIN}/e", timestamp_at(0))],
    )
    job(spark, other_input_dir, tmp_path / "crawl")
    with pytest.raises(SettingsMismatchError, match="other start URLs"):
        job(spark, site, tmp_path / "crawl")


def test_single_crawl_writes_summary(spark, site, tmp_path):
    crawls.single_crawl(spark, f"{ORIGIN}/", "lantern", tmp_path, input_dir=site)
    summary_df = spark.read.parquet(str(next(tmp_path.glob("*/summary"))))
    assert_rows(
        summary_df.select("total_pages", "total_hits", "stats_per_depth"),
        [(4, 2, [(0, 1, 1), (1, 3, 1)])],
    )


def test_skipping_malformed_links_preserves_keyword_hit(spark, site):
    visits_df = crawls.single_crawl(
        spark, f"{ORIGIN}/d", "lantern", on_bad_link="skip", input_dir=site
    )
    assert get_paths_by_depth(visits_df) == ["/d*"]


def test_single_crawl_validates_request(spark, site):
    with pytest.raises(ValueError, match="negative_cap"):
        crawls.single_crawl(spark, f"{ORIGIN}/", "lantern", max_urls=-1, input_dir=site)
