"""Sketches stay within their error bounds, and models outperform a baseline on held-out rows."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, datetime

import pandas as pd
import pytest

from crawlframes.operators import models, sketches
from crawlframes.plans import links, links_sql, logs, predictions
from crawlframes.sources.scratch import save_table
from tests.brute_force import bfs_distances, extract_host, build_link_graph
from tests.support import (
    assert_rows,
    timestamp_at,
    records,
    collect_rows,
    run_duckdb_query,
    write_tables,
)

CUTOFF = datetime(2025, 3, 22, tzinfo=UTC)


def read_log_entries(input_dir):
    return {entry.entry_id: entry for entry in records(input_dir, "crawl_log")}


def read_known_runs(input_dir):
    study_ids = {study.study_id for study in records(input_dir, "studies")}
    return {
        run.run_id: run
        for run in records(input_dir, "crawl_runs")
        if run.study_id in study_ids
    }


@pytest.mark.samples
def test_distinct_urls(spark, input_dir):
    urls_by_day = defaultdict(set)
    for entry in read_log_entries(input_dir).values():
        urls_by_day[entry.logged_at.date()].add(entry.url)
    rows = collect_rows(logs.approx_distinct_urls(spark, input_dir))
    assert sorted(row[0] for row in rows) == sorted(urls_by_day)
    for day, *estimates in rows:
        for estimate, days in zip(estimates, (1, 7, math.inf), strict=True):
            exact = len(
                set().union(
                    *(
                        urls
                        for log_day, urls in urls_by_day.items()
                        if 0 <= (day - log_day).days < days
                    )
                )
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


@pytest.mark.samples
def test_latency_quantiles(spark, input_dir):
    by_host = defaultdict(list)
    for entry in read_log_entries(input_dir).values():
        if entry.fetch_ms is not None:
            by_host[extract_host(entry.url)].append(entry.fetch_ms)
    rows = collect_rows(logs.approx_latency_quantiles(spark, input_dir))
    assert {host: count for host, count, *_ in rows} == {
        host: len(latencies) for host, latencies in by_host.items()
    }
    for host, count, *estimates in rows:
        latencies, tolerance = sorted(by_host[host]), 0.005 * count + 1
        for estimate, quantile in zip(estimates, (0.5, 0.95, 0.99), strict=True):
            assert estimate in latencies
            assert (
                bisect_left(latencies, estimate) + 1 - tolerance
                <= quantile * count
                <= bisect_right(latencies, estimate) + tolerance
            )


def test_approximate_frontier_is_a_subset_with_high_recall(spark, input_dir):
    exact = set(collect_rows(run_duckdb_query(input_dir, links_sql.NEXT_FRONTIER)))
    approximate = collect_rows(links.approx_next_frontier(spark, input_dir))
    assert set(approximate) <= exact
    assert (
        len(set(approximate))
        == len(approximate)
        >= len(exact) - max(3, 0.01 * len(exact))
    )


def test_full_bloom_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    visited, unvisited = (
        spark.range(200_000).selectExpr(f"concat('https://{name}.test/', id) AS url")
        for name in "ab"
    )
    bloom_filter = save_table(
        sketches.build_visited_bloom_filter(visited), str(tmp_path / "filter")
    )
    assert (
        sum(part.stat().st_size for part in tmp_path.glob("filter/part-*"))
        <= 4 * 200_000
    )
    assert sketches.drop_probably_visited(visited, bloom_filter).isEmpty()
    assert (
        sketches.drop_probably_visited(unvisited, bloom_filter).count()
        >= 0.998 * 200_000
    )


@pytest.mark.samples
def test_heavy_targets(spark, input_dir):
    link_lists = {
        page.list_id: page.links or [] for page in records(input_dir, "link_lists")
    }
    counts = Counter(
        link
        for page_links in link_lists.values()
        for link in page_links
        if link is not None
    )
    total = counts.total()
    expected = [
        (url, occurrences)
        for url, occurrences in counts.items()
        if occurrences * 1000 >= total
    ]
    assert_rows(links.approx_heavy_targets(spark, input_dir), expected)


def test_finds_heavy_hitters_when_long_tail_exceeds_sketch_capacity(spark):
    links_expr = (
        "array(concat('rare', id), concat('other', id), IF(id % 10 = 0, 'heavy', NULL))"
    )
    link_lists = spark.range(20_000).selectExpr(
        "id AS list_id", f"{links_expr} AS links"
    )
    assert_rows(sketches.find_heavy_hitters(link_lists, one_in=25), [("heavy", 2000)])


@pytest.mark.samples
def test_crawl_sizes(spark, input_dir):
    graph = build_link_graph(input_dir)
    visited = {page.url for page in records(input_dir, "link_lists")}
    estimates = {
        (url, depth): pages
        for url, depth, pages in collect_rows(links.approx_crawl_size(spark, input_dir))
    }
    assert estimates.keys() == {(url, depth) for url in visited for depth in (2, 3, 4)}
    outlier_counts = Counter()
    for url in visited:
        assert 1 <= estimates[url, 2] <= estimates[url, 3] <= estimates[url, 4]
        distance_counts = Counter(bfs_distances(graph, url, limit=3).values())
        for depth in (2, 3, 4):
            exact = sum(distance_counts[distance] for distance in range(depth))
            outlier_counts[depth] += abs(estimates[url, depth] - exact) > max(
                2, 0.15 * exact
            )
    assert all(count <= 0.05 * len(visited) for count in outlier_counts.values())


@pytest.mark.parametrize(
    ("job", "label"),
    [
        (predictions.predict_keyword_hits, lambda entry: entry.keyword_found),
        (predictions.predict_rate_limits, lambda entry: entry.status == "429"),
    ],
    ids=["keyword_hits", "rate_limits"],
)
def test_classifiers_meet_minimum_auc_on_held_out_entries(spark, data_root, job, label):
    tables_dir = f"{data_root}/sf0.01"
    runs = read_known_runs(tables_dir)
    scores = dict(collect_rows(job(spark, tables_dir)))
    held_out = {
        key: e
        for key, e in read_log_entries(tables_dir).items()
        if e.run_id in runs and e.logged_at >= CUTOFF
    }
    assert scores.keys() == held_out.keys()
    assert all(0 <= score <= 1 for score in scores.values())

    positive_ids = [key for key, entry in held_out.items() if label(entry)]
    mean_rank = pd.Series(scores).rank()[positive_ids].mean()
    auc = (mean_rank - (len(positive_ids) + 1) / 2) / (
        len(held_out) - len(positive_ids)
    )
    assert auc >= 0.75


def test_run_time_model_outperforms_median_baseline(spark, data_root):
    tables_dir = f"{data_root}/sf0.1"
    runs = [
        r
        for r in read_known_runs(tables_dir).values()
        if r.cores >= 1 and 0.1 <= (r.elapsed_time or 0) < math.inf
    ]
    held_out = [run for run in runs if run.started_at >= CUTOFF]
    predicted = dict(collect_rows(predictions.predict_run_time(spark, tables_dir)))
    assert predicted.keys() == {run.run_id for run in held_out}

    median = statistics.median(
        run.elapsed_time for run in runs if run.started_at < CUTOFF
    )
    model_error = sum(
        abs(math.log(predicted[run.run_id] / run.elapsed_time)) for run in held_out
    )
    assert model_error <= 0.7 * sum(
        abs(math.log(median / run.elapsed_time)) for run in held_out
    )


def test_classifier_learns_synthetic_pattern_without_label_leakage(spark, tmp_path):
    urls = [f"https://h{n % 3}.test/{('docs', 'shop')[n % 2]}/{n}" for n in range(200)]
    train_rows = [
        (n, 1, 1, url, "200", "/docs/" in url, 0, timestamp_at(0), None)
        for n, url in enumerate(urls)
    ]

    def predict(label):
        unseen_urls = [
            "https://new.test/docs/",
            "https://new.test/shop/",
            "",
            "no scheme",
        ]
        test_rows = [
            (-n, 1, 7, url, "Timeout", label, 0, timestamp_at(9000), None)
            for n, url in enumerate(unseen_urls, 1)
        ]
        tables_dir = write_tables(
            tmp_path / str(label),
            studies=[(1, timestamp_at(0), urls[0], "", 2, 0, False, [], 1)],
            crawl_runs=[(1, 1, 0, 1, timestamp_at(0), None)] * 2,
            crawl_log=train_rows
            + test_rows * 2
            + [(-9, 2, 0, urls[0], "200", label, 0, timestamp_at(9000), 1)],
        )
        return predictions.predict_keyword_hits(spark, tables_dir)

    rows = collect_rows(predict(True))
    assert [entry_id for entry_id, _ in rows] == [-1, -2, -3, -4]
    assert rows[0][1] > 0.8 > rows[2][1] > 0.2 > rows[1][1]
    assert_rows(predict(False), rows)


def test_classifier_respects_hash_bits_and_warns_when_not_converged(spark, caplog):
    columns = [
        "id AS entry_id",
        "string(id % 7) AS host",
        "1 AS depth",
        "id % 7 < 2 AS label",
    ]
    train_df = spark.range(300).selectExpr(columns)
    for max_iterations, should_warn in [(models.MAX_ITERATIONS, False), (1, True)]:
        model = models.fit_classifier(
            train_df, ["host", "depth"], hash_bits=9, max_iterations=max_iterations
        )
        assert (model.stages[-1].numFeatures, "not converged" in caplog.text) == (
            512,
            should_warn,
        )


def test_models_fall_back_to_constants(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path,
        studies=[(1, timestamp_at(0), "https://a.test/", "word", 2, 10, False, [1], 1)],
        crawl_runs=[(1, 1, 1, 1, timestamp_at(9000), 7.0)],
        crawl_log=[
            (n, 1, 0, "https://a.test/", "200", n == 1, 0, timestamp_at(offset), 5)
            for n, offset in [(1, 0), (2, 9000)]
        ],
    )
    assert_rows(predictions.predict_keyword_hits(spark, tables_dir), [(2, 1.0)])
    assert_rows(
        predictions.predict_rate_limits(spark, tables_dir, train_before="2020-01-01"),
        [(1, 0.5), (2, 0.5)],
    )
    assert_rows(predictions.predict_run_time(spark, tables_dir), [(1, 1.0)])
