"""Test that task count, not task size, grows with the log and URLs are only shuffled as needed. Rows are synthetic."""

import random
import re

import pytest

from crawlframes.operators import models, partitions
from crawlframes.operators.entries import deduplicate_entries, join_run_options
from crawlframes.plans import links, links_sql, logs, logs_sql, studies, studies_sql
from crawlframes.sources.tables import read_table, read_tables
from tests.support import (
    NO_BROADCAST,
    assert_matches_sql,
    timestamp_at,
    get_final_plan,
    get_shuffle_and_sort_columns,
    settings,
    write_tables,
    capture_writes,
)

NUM_TASKS = 20


@pytest.fixture
def tables(spark, tmp_path, monkeypatch):
    """Yield an input directory whose crawl log needs ``NUM_TASKS`` tasks or two per core, whichever is greater."""
    randrange = random.Random(0).randrange
    urls = [f"http://h{n % 5}.test/{'aZé😀ｚ'[n % 5]}/{n}" for n in range(300)]
    log_rows = [
        (
            n * 37,
            n % 6,
            randrange(3),
            urls[randrange(300)],
            "200",
            n % 4 == 0,
            0,
            timestamp_at(randrange(900)),
            randrange(9),
        )
        for n in range(900)
    ]
    input_dir = write_tables(
        tmp_path,
        crawl_log=log_rows * 2,
        crawl_runs=[(n, n % 2, 1, 1, timestamp_at(0), 1.0) for n in range(5)],
        studies=[
            (n, timestamp_at(0), urls[0], "word", 3, 7 * n, False, [1], 3)
            for n in range(2)
        ],
        link_lists=[
            (n, urls[n], timestamp_at(0), [urls[randrange(250)] for _ in range(9)])
            for n in range(200)
        ],
    )
    stored_bytes = sum(
        part.stat().st_size for part in (tmp_path / "crawl_log.parquet").iterdir()
    )
    num_tasks = max(NUM_TASKS, 2 * spark.sparkContext.defaultParallelism)
    monkeypatch.setattr(partitions, "STORED_BYTES_PER_TASK", stored_bytes // num_tasks)
    with settings(spark, NO_BROADCAST):
        yield input_dir


def min_shuffle_partitions(plan: str, key: str) -> int:
    """Return the smallest partition count among shuffles whose hash partitioning keys include ``key``."""
    return min(
        map(int, re.findall(rf"hashpartitioning\([^)]*\b{key}#[^)]*, (\d+)\)", plan))
    )


def build_examples(spark, input_dir, make_examples):
    log_df, runs_df, studies_df = read_tables(
        spark, input_dir, "crawl_log", "crawl_runs", "studies"
    )
    return make_examples(log_df, join_run_options(runs_df, studies_df))


def test_deduplication_partition_count_scales_with_log_size(spark, tables):
    deduplicated_df = deduplicate_entries(read_table(spark, tables, "crawl_log"), "url")
    assert (
        deduplicated_df.columns == ["entry_id", "url"]
        and deduplicated_df.count() == 900
    )
    assert deduplicated_df.rdd.getNumPartitions() >= NUM_TASKS


def test_keyword_examples_avoid_sort_and_url_shuffle(spark, tables):
    examples_df = build_examples(spark, tables, models.keyword_examples).select(
        "entry_id", *models.KEYWORD_FEATURES
    )
    shuffles_and_sorts = [
        columns
        for columns in get_shuffle_and_sort_columns(examples_df)
        if "entry_id" in columns
    ]
    assert len(shuffles_and_sorts) == 1 and "url" not in shuffles_and_sorts[0]


def test_straggler_ranking_partition_count_scales_with_log_size(spark, tables):
    stragglers_df = logs.level_stragglers(spark, tables)
    plan = get_final_plan(stragglers_df)
    assert (
        min(min_shuffle_partitions(plan, key) for key in ("value", "_chunk", "is_end"))
        >= NUM_TASKS
    )
    assert_matches_sql(stragglers_df, tables, logs_sql.LEVEL_STRAGGLERS)


def test_peak_concurrency_partition_count_scales_with_log_size(spark, tables):
    peaks_df = logs.host_peak_concurrency(spark, tables)
    plan = get_final_plan(peaks_df)
    assert (
        min(min_shuffle_partitions(plan, key) for key in ("instant", "_chunk"))
        >= NUM_TASKS
    )
    assert_matches_sql(peaks_df, tables, logs_sql.HOST_PEAK_CONCURRENCY)


def test_run_links_are_aggregated_as_numeric_ids(spark, tables):
    frontier_df = links.run_next_level(spark, tables)
    shuffles = get_shuffle_and_sort_columns(frontier_df, with_rows=True)
    assert [
        num_rows for columns, num_rows in shuffles if {"url", "number"} <= set(columns)
    ] == [250]
    assert_matches_sql(frontier_df, tables, links_sql.RUN_NEXT_LEVEL)


def test_links_and_entries_are_each_shuffled_twice_for_id_assignment_and_join(
    spark, tables
):
    written_dfs = capture_writes(lambda: links.run_next_level(spark, tables))
    shuffles = [
        set(columns)
        for df in written_dfs
        for columns, _ in get_shuffle_and_sort_columns(df, with_rows=True)
    ]
    assert [columns for columns in shuffles if {"src", "dst"} <= columns] == [
        {"src", "dst"}
    ] * 2
    assert [columns for columns in shuffles if "depth" in columns] == [
        {"run_id", "url", "depth"}
    ] * 2


def test_rate_limit_examples_avoid_sort_and_url_shuffle(spark, tables):
    examples_df = build_examples(spark, tables, models.rate_limit_examples).select(
        "entry_id", *models.RATE_LIMIT_FEATURES
    )
    shuffles_and_sorts = [
        columns
        for columns in get_shuffle_and_sort_columns(examples_df)
        if "entry_id" in columns
    ]
    assert len(shuffles_and_sorts) == 1 and "url" not in shuffles_and_sorts[0]


def test_entries_are_joined_to_runs_without_sorting(spark, tables):
    combined_df = studies.combine_run_logs(spark, tables)
    assert "Sort [run_id" not in get_final_plan(combined_df)
    assert_matches_sql(combined_df, tables, studies_sql.COMBINE_RUN_LOGS)
