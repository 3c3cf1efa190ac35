"""Test that streaming jobs produce the same table regardless of batching, arrival order, duplicates and restarts."""

import os
from collections import defaultdict

import pytest

from crawlframes.sources.stored_table import StoredTable
from crawlframes.sources.tables import stream_table
from crawlframes.streaming import jobs, jobs_sql, views
from crawlframes.streaming.sinks import UpsertSink, read_upserted
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_rows,
    timestamp_at,
    records,
    write_tables,
)


@pytest.fixture
def in_two_deliveries(spark, awkward_dir, tmp_path):
    """Return a helper that writes a table in two overlapping batches of out-of-order rows and runs a job after each."""

    def read_rows(name):
        return [tuple(vars(record).values()) for record in records(awkward_dir, name)]

    def run_job(job, table):
        write_tables(
            tmp_path / "in",
            **{name: read_rows(name) for name in {"crawl_runs", "studies"} - {table}},
        )
        third = len(read_rows(table)) // 3
        for batch in (read_rows(table)[: 2 * third], read_rows(table)[third:]):
            result_df = job(
                spark, write_tables(tmp_path / "in", **{table: batch}), tmp_path / "out"
            )
        return result_df

    return run_job


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_crawl_progress", "crawl_log"),
        ("stream_frontier", "link_lists"),
        ("stream_run_time_stats", "crawl_runs"),
    ],
)
def test_overlapping_batches_match_reference_sql(
    in_two_deliveries, awkward_dir, name, table
):
    assert_matches_sql(
        in_two_deliveries(getattr(jobs, name), table),
        awkward_dir,
        getattr(jobs_sql, name.upper()),
    )


def expected_page_outcomes(input_dir):
    for response in brute_force.read_responses(input_dir):
        outcome = brute_force.compute_outcome(response, "lantern")
        yield response.response_id, response.url, response.fetched_at, outcome.status, outcome.found, len(
            outcome.links
        )


def expected_watched_urls(input_dir):
    history = defaultdict(list)
    for fetch in filter(
        brute_force.is_valid, brute_force.read_decoded_fetches(input_dir)
    ):
        history[fetch.url].append(
            (fetch, brute_force.compute_outcome(fetch, "lantern"))
        )
    for url, fetches in history.items():
        latest, outcome = fetches[-1]
        first_hit_at = next(
            (fetch.fetched_at for fetch, result in fetches if result.found), None
        )
        yield url, latest.fetch_id, latest.fetched_at, outcome.status, outcome.found, first_hit_at


def test_page_analysis(spark, input_dir):
    assert_rows(
        jobs.stream_page_analysis(spark, input_dir), expected_page_outcomes(input_dir)
    )


def test_page_analysis_appends_each_outcome_once(in_two_deliveries, awkward_dir):
    assert_rows(
        in_two_deliveries(jobs.stream_page_analysis, "responses"),
        expected_page_outcomes(awkward_dir),
    )


def test_keyword_watch(spark, input_dir):
    assert_rows(
        jobs.stream_keyword_watch(spark, input_dir), expected_watched_urls(input_dir)
    )


def test_keyword_watch_keeps_latest_fetch_and_quarantines_invalid_fetches(
    spark, in_two_deliveries, awkward_dir, tmp_path
):
    assert_rows(
        in_two_deliveries(jobs.stream_keyword_watch, "raw_fetches"),
        expected_watched_urls(awkward_dir),
    )
    invalid_ids = [
        (f.fetch_id,)
        for f in brute_force.read_decoded_fetches(awkward_dir)
        if not brute_force.is_valid(f)
    ]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/invalid_fetches/table").select("fetch_id"),
        invalid_ids,
    )


def test_rate_limit_alert_is_retracted_by_later_entries(spark, tmp_path):
    def process_batch(entry_ids, status):
        entries = [
            (n, 1, 0, "https://a.test/", status, False, 0, timestamp_at(300), 1)
            for n in entry_ids
        ]
        return jobs.stream_rate_limit_alerts(
            spark, write_tables(tmp_path / "in", crawl_log=entries), tmp_path / "out"
        )

    assert_rows(
        process_batch(range(5), "429"),
        [("a.test", timestamp_at(start), 5, 5) for start in (0, 300)],
    )
    assert_rows(
        process_batch([*range(5, 25), 24], "200"),
        [("a.test", timestamp_at(start), 25, 5) for start in (0, 300)],
    )
    assert_rows(process_batch([25], "200"), [])


def test_file_with_old_modification_time_is_processed(spark, tmp_path):
    for url in ("recent", "ancient"):
        input_dir = write_tables(
            tmp_path / "in", link_lists=[(len(url), url, timestamp_at(0), None)]
        )
        for late_file in tmp_path.glob("in/*/part-1.parquet"):
            os.utime(late_file, (1, 1))
        frontier_df = jobs.stream_frontier(spark, input_dir, tmp_path / "out")
    assert_rows(frontier_df.select("url"), [("recent",), ("ancient",)])


def test_sink_is_readable_while_query_is_running(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in", link_lists=[(1, "a", timestamp_at(5), ["b"])]
    )
    output_dir = f"{tmp_path}/out"
    query = UpsertSink(
        views.compute_frontier_states(stream_table(spark, input_dir, "link_lists")),
        output_dir,
        "url",
    ).start(1)
    try:
        query.processAllAvailable()
        assert_rows(
            read_upserted(spark, output_dir, "url").select("url", "state"),
            [("a", "visited"), ("b", "pending")],
        )
        write_tables(tmp_path / "in", link_lists=[(2, "b", timestamp_at(0), None)])
        query.processAllAvailable()
        assert_rows(
            read_upserted(spark, output_dir, "url").select("url", "state"),
            [("a", "visited"), ("b", "visited")],
        )
    finally:
        query.stop()


def test_state_is_stored_on_disk_and_session_conf_is_restored(
    spark, awkward_dir, tmp_path
):
    original_conf = spark.conf.getAll
    jobs.stream_frontier(spark, awkward_dir, tmp_path)
    assert any(tmp_path.glob("frontier/progress/state/**/*.changelog"))
    assert spark.conf.getAll == original_conf


def test_failure_after_batch_write_does_not_double_count(spark, tmp_path, monkeypatch):
    def process_batch(*runs):
        input_dir = write_tables(
            tmp_path / "in",
            crawl_runs=[(n, 1, 1, n, timestamp_at(0), seconds) for n, seconds in runs],
        )
        return jobs.stream_run_time_stats(spark, input_dir, tmp_path / "out")

    def upsert_then_fail(*args, original_upsert=StoredTable.upsert, **kwargs):
        original_upsert(*args, **kwargs)
        raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(StoredTable, "upsert", upsert_then_fail)
        process_batch((1, 1.0), (2, 2.0))
    assert_rows(process_batch((2, 2.0), (3, 3.0)), [(1, 1, 3, 0, 2.0, 1.0)])
