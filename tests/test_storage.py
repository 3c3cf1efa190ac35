"""Test stored tables, scratch storage and the jobs that merge into them."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from crawlframes.operators.page_store import PageStore
from crawlframes.plans import logs, pages
from crawlframes.sources import scratch
from crawlframes.sources.folders import (
    RUN_NAME_FORMAT,
    Manifest,
    latest_run_folder,
    new_run_folder,
)
from crawlframes.sources.stored_table import StoredTable
from crawlframes.sources.tables import read_tables
from tests import brute_force
from tests.support import assert_rows, timestamp_at, collect_rows, write_tables


def summed(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


def make_amounts_df(spark, num_keys):
    return spark.range(num_keys, numPartitions=1).selectExpr(
        "id AS key", "1L AS amount"
    )


def test_upsert_is_idempotent_and_writes_one_version_per_load(spark, tmp_path):
    for load_id, num_keys in [("a", 1), ("b", 2), ("a", 1), ("c", 3), ("b", 2)]:
        StoredTable(spark, tmp_path, summed).upsert(
            make_amounts_df(spark, num_keys), load_id
        )
    table = StoredTable(spark, tmp_path, summed)
    assert_rows(table.read(), [(0, 3), (1, 2), (2, 1)])
    assert len(table.unused_parts()) == 2


def test_upsert_writes_full_version_and_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, tmp_path, summed)
    table.replace(make_amounts_df(spark, 100))
    previous_df = table.read()
    for load_id in "abc":
        table.upsert(make_amounts_df(spark, 1), load_id)
    assert_rows(previous_df, [(key, 1) for key in range(100)])
    assert len(table.read().inputFiles()) == 1
    assert_rows(table.read(), [(0, 4), *((key, 1) for key in range(1, 100))])


def test_failed_write_preserves_previous_version(spark, tmp_path):
    StoredTable(spark, tmp_path).replace(make_amounts_df(spark, 1))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        StoredTable(spark, tmp_path).replace(
            make_amounts_df(spark, 3).withColumn("amount", F.expr("1 DIV (key - 2)"))
        )
    assert_rows(StoredTable(spark, tmp_path).read(), [(0, 1)])


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first = Manifest(spark, tmp_path, {})
    second = Manifest(spark, tmp_path, {})
    first.commit(owner="first")
    with pytest.raises(FileExistsError):
        second.commit(owner="second")
    assert Manifest(spark, tmp_path, {})["owner"] == "first"


def test_runs_in_same_second_get_unique_folders(spark, tmp_path):
    folders = [new_run_folder(spark, tmp_path) for _ in range(2)]
    first, second = (
        datetime.strptime(Path(folder).name, RUN_NAME_FORMAT) for folder in folders
    )
    assert first < second
    assert latest_run_folder(spark, tmp_path) == folders[1]


def test_scratch_tables_use_checkpoint_dir_and_drop_rejects_other_tables(
    spark, tmp_path
):
    scratch_df = scratch.materialize(make_amounts_df(spark, 1))
    scratch_dir = Path(urlsplit(scratch_df.inputFiles()[0]).path).parent
    assert scratch_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    scratch.drop_scratch_table(scratch_df)
    assert not scratch_dir.exists()

    saved_df = scratch.save_table(make_amounts_df(spark, 1), f"{tmp_path}/named")
    with pytest.raises(KeyError):
        scratch.drop_scratch_table(saved_df)
    assert_rows(saved_df, [(0, 1)])


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(SimpleNamespace(sparkContext=context, conf={}))


def test_rebuild_overwrites_page_store(spark, tmp_path):
    def build_snapshot(folder, *responses):
        rows = [
            (n, url, "h", timestamp_at(n), code, error, None, None, None)
            for n, (url, code, error) in enumerate(responses)
        ]
        return pages.page_snapshot(
            spark,
            write_tables(tmp_path / folder, responses=rows * 2),
            tmp_path / "store",
        )

    build_snapshot("first", ("old", 200, None))
    snapshot_df = build_snapshot(
        "second", ("a", 200, None), ("a", 200, "Timeout"), ("b", None, None)
    )
    assert_rows(snapshot_df.select("url", "response_id"), [("a", 0)])
    rejected_df = StoredTable(spark, tmp_path / "store/rejected_responses").read()
    assert_rows(
        rejected_df.select("response_id", "reason"),
        [(1, "both_status_and_error"), (2, "no_status_or_error")],
    )


def test_page_batches_merge_out_of_order_and_after_restart(
    spark, awkward_dir, tmp_path
):
    responses_df, fetches_df = read_tables(
        spark, awkward_dir, "responses", "raw_fetches"
    )
    store = PageStore(spark, tmp_path)
    store.initialize(responses_df)
    for batch_no in (5, 1, 5):
        store.merge_batch(fetches_df, batch_no)
    assert_rows(
        pages.snapshot_upsert(spark, awkward_dir, tmp_path),
        collect_rows(pages.snapshot_upsert(spark, awkward_dir)),
    )

    invalid_ids = [
        (f.fetch_id,)
        for f in brute_force.read_decoded_fetches(awkward_dir)
        if not brute_force.is_valid(f)
    ]
    assert_rows(PageStore(spark, tmp_path).rejected().select("fetch_id"), invalid_ids)


def test_visited_set_merge_is_idempotent(spark, tmp_path):
    def merge_load(load_id, *entries):
        rows = [
            (n, 1, depth, url, status, False, 0, timestamp_at(seconds), 1)
            for n, url, depth, status, seconds in entries
        ]
        input_dir = write_tables(tmp_path / load_id, crawl_log=rows * 2)
        return logs.visited_set_merge(spark, input_dir, tmp_path / "set", load=load_id)

    merge_load("monday", (1, "a", 0, "200", 5), (7, "b", 2, "200", 5))
    for _ in range(2):
        visited_df = merge_load(
            "tuesday",
            (3, "b", 1, "404", 5),
            (4, "b", 3, "500", 0),
            (5, "c", 1, "Timeout", 9),
        )
    assert_rows(
        visited_df,
        [
            ("a", timestamp_at(5), timestamp_at(5), 1, 0, "200", "kept"),
            ("b", timestamp_at(0), timestamp_at(5), 3, 1, "200", "updated"),
            ("c", timestamp_at(9), timestamp_at(9), 1, 1, "Timeout", "inserted"),
        ],
    )


def test_unparseable_log_lines_are_quarantined(spark, tmp_path):
    # The malformed lines are synthetic.
    lines = [
        "=" * 60,
        "  CORES: 2\r",
        "  Started: 2024-05-01_10-00-00",
        "",
        "  OK   200  cut",
        "^C",
        "Finished: 1.",
    ]
    input_dir = write_tables(
        tmp_path,
        log_lines=[(9, line_no, line) for line_no, line in enumerate(lines, 1)],
    )
    assert_rows(logs.import_crawl_logs(spark, input_dir, tmp_path / "out"), [])
    unparseable_df = StoredTable(spark, tmp_path / "out/unreadable_lines").read()
    assert_rows(
        unparseable_df, [(9, line_no, lines[line_no - 1]) for line_no in (5, 6, 7)]
    )
