"""Tests that compare the crawl jobs with a single-machine breadth-first search."""

import json
import re
from itertools import groupby

import pytest

from crawlframes.plans import crawls
from crawlframes.sources.stored_table import StoredTable
from tests.brute_force import (
    crawl,
    crawl_request,
    extract_host,
    get_rejection_reason,
    snapshot,
)
from tests.support import assert_rows, records, read_text_lines


def expected_wide_crawl(input_dir, **options):
    return crawl(
        snapshot(input_dir),
        [seed.url for seed in records(input_dir, "start_urls")],
        "lantern",
        **options,
    )


def expected_request_crawls(input_dir):
    return [
        (request, crawl_request(snapshot(input_dir), request))
        for request in records(input_dir, "crawl_requests")
    ]


def group_by_depth(visits):
    return [
        (depth, list(level))
        for depth, level in groupby(visits, lambda visit: visit.depth)
    ]


def count_hits(visits):
    return sum(visit.found for visit in visits)


@pytest.mark.samples
def test_keyword_crawl(spark, input_dir, tmp_path):
    expected_crawls = expected_request_crawls(input_dir)
    expected = [
        (request.request_id, *visit[:5])
        for request, visits in expected_crawls
        for visit in visits
    ]
    assert_rows(crawls.keyword_crawl(spark, input_dir, tmp_path), expected)

    (run_dir,) = tmp_path.iterdir()
    assert re.fullmatch(r"\d{4}-\d\d-\d\d_\d\d-\d\d-\d\d", run_dir.name)
    rejected_df = (
        StoredTable(spark, run_dir / "rejected_requests")
        .read()
        .select("request_id", "rejected")
    )
    assert_rows(
        rejected_df,
        [
            (request.request_id, get_rejection_reason(request))
            for request, _ in expected_crawls
            if get_rejection_reason(request)
        ],
    )


def test_crawl_results(spark, awkward_dir):
    expected_crawls = expected_request_crawls(awkward_dir)
    expected = [
        (request.request_id, v.url, v.found, v.depth)
        for request, visits in expected_crawls
        for v in visits
    ]
    assert_rows(crawls.crawl_results(spark, awkward_dir), expected)


def test_same_host_crawl(spark, input_dir):
    expected = [
        (request.request_id, *visit[:5])
        for request in records(input_dir, "crawl_requests")
        for visit in crawl_request(
            snapshot(input_dir),
            request,
            lambda page, link: extract_host(link) == extract_host(page.trail[0]),
        )
    ]
    assert_rows(crawls.same_host_crawl(spark, input_dir), expected)


def test_crawl_summary(spark, input_dir, tmp_path):
    expected = []
    for request, visits in expected_request_crawls(input_dir):
        depth_stats = [
            (depth, len(level), count_hits(level))
            for depth, level in group_by_depth(visits)
        ]
        expected.append(
            (
                request.request_id,
                get_rejection_reason(request),
                request.cores or 1,
                len(visits),
                count_hits(visits),
                depth_stats,
            )
        )
    assert_rows(crawls.crawl_summary(spark, input_dir, tmp_path), expected)

    timing = json.loads(next(tmp_path.glob("*/timing.json")).read_text())
    assert (timing["seconds"] > 0) == any(
        page_count for _, _, _, page_count, _, _ in expected
    )


def test_crawl_log_report(spark, input_dir, tmp_path):
    expected = []
    for request, visits in expected_request_crawls(input_dir):
        lines = [
            "=" * 60,
            f"  CORES: {request.cores or 1}",
            f"  Started: {request.submitted_at:%F_%H-%M-%S}",
            "=" * 60,
        ]
        for depth, level in group_by_depth(visits):
            lines += [
                f"[DEPTH {depth}] Processing {len(level)} URLs",
                *map(entry_line, level),
            ]
        lines.append(
            f"Finished: *s | Pages: {len(visits)} | Hits: {count_hits(visits)}"
        )
        if not get_rejection_reason(request):
            expected += [
                (request.request_id, *numbered_line)
                for numbered_line in enumerate(lines, 1)
            ]
    assert_rows(crawls.crawl_log_report(spark, input_dir, tmp_path), expected)

    output_lines = read_text_lines(next(tmp_path.glob("*/logs")))
    assert not any(line.startswith("Finished: *") for line in output_lines)
    masked_lines = [
        re.sub(r"^Finished: \d+\.\d\ds", "Finished: *s", line) for line in output_lines
    ]
    assert masked_lines == [line for _, _, line in sorted(expected)]


def entry_line(visit):
    url = re.sub("[\r\n]", " ", visit.url)
    if not visit.status.isdigit():
        return "  ".join(["", "ERR", "---", url, visit.status])
    status_prefix = ("OK   " if visit.status < "400" else "FAIL ") + visit.status
    return "  ".join(
        [
            "",
            status_prefix,
            url,
            "keyword=" + ("NO", "YES")[visit.found],
            f"links={visit.links_found}",
        ]
    )


def test_wide_crawl(spark, input_dir, tmp_path):
    visits = expected_wide_crawl(input_dir, max_depth=3)
    assert_rows(
        crawls.wide_crawl(spark, input_dir, tmp_path), [visit[:5] for visit in visits]
    )

    counts_df = (
        StoredTable(spark, tmp_path / "depth_counts")
        .read()
        .select("depth", "pages_crawled", "keyword_hits")
    )
    assert_rows(
        counts_df,
        [
            (depth, len(level), count_hits(level))
            for depth, level in group_by_depth(visits)
        ],
    )


def test_wide_crawl_async(spark, input_dir):
    expected = [
        visit[:5]
        for visit in expected_wide_crawl(input_dir, max_depth=3, error_pages=True)
    ]
    assert_rows(crawls.wide_crawl_async(spark, input_dir), expected)


def test_focused_crawl(spark, input_dir):
    expected = [
        visit[:5]
        for visit in expected_wide_crawl(
            input_dir, follows=lambda page, _: page.depth == 0 or page.found
        )
    ]
    assert_rows(crawls.focused_crawl(spark, input_dir), expected)


def test_keyword_hit_paths(spark, input_dir):
    expected = [
        (v.url, v.depth, v.trail[0], v.trail)
        for v in expected_wide_crawl(input_dir, max_depth=5)
        if v.found
    ]
    assert_rows(crawls.keyword_hit_paths(spark, input_dir), expected)
