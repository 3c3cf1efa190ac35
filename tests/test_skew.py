"""Test that skew-resistant operators match standard windows and joins and split hot keys across partitions."""

import json

import pytest
from pyspark.sql import functions as F

from crawlframes.operators import skew
from tests.support import assert_rows, get_final_plan, collect_rows, settings

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame in which half of the rows share one key."""
    return spark.range(6000).selectExpr(
        "IF(id % 2 = 0, 0, id % 50) AS key",
        "id * 7919 % 6007 - 3000 AS place",
        "id % 7 - 3 AS value",
    )


def test_number_rows(spark, rows):
    expected_df = rows.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY value DESC, place)"
    )
    with settings(spark, NO_PARTITION_COALESCING):
        numbered_df = skew.number_rows(
            rows, ["key"], [F.desc("value"), "place"], "number"
        )
    assert_rows(numbered_df, collect_rows(expected_df))
    partition_sizes_df = (
        spark.read.parquet(*numbered_df.inputFiles())
        .groupBy("_metadata.file_name")
        .count()
    )
    assert max(size for _, size in collect_rows(partition_sizes_df)) < 1500


@pytest.mark.parametrize("limit", [3, skew.MAP_SIDE_LIMIT + 1])
def test_top_per_group(rows, limit):
    expected_df = rows.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY place) AS n"
    ).filter(f"n <= {limit}")
    top_df = skew.top_per_group(rows, ["key"], ["place"], limit, "n")
    assert_rows(top_df, collect_rows(expected_df))
    assert ("Partial" in get_final_plan(top_df)) == (limit <= skew.MAP_SIDE_LIMIT)


def test_running_total(rows):
    expected_df = rows.selectExpr(
        "*",
        "sum(value) OVER (PARTITION BY key ORDER BY place)",
        "sum(value) OVER (PARTITION BY key)",
    )
    assert_rows(
        skew.with_running_total(rows, ["key"], "place", "value", chunk_bits=7),
        collect_rows(expected_df),
    )


def test_forward_fill(rows):
    marker_expr = "IF(place % 300 = 0, value, NULL)"
    expected_df = rows.selectExpr(
        "*", f"last({marker_expr}, true) OVER (PARTITION BY key ORDER BY place)"
    )
    assert_rows(
        skew.forward_fill(
            rows, ["key"], "place", {"marker": F.expr(marker_expr)}, chunk_bits=6
        ),
        collect_rows(expected_df),
    )


def test_hot_key_is_split_when_joined_with_group_totals(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    skewed_df = spark.range(100_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 0, id % 500) AS key", "xxhash64(id) AS x"
    )
    with settings(spark, skew_join_conf):
        totals_df = skew.with_group_totals(
            skewed_df, ["key"], F.count("*").alias("size")
        )
        assert "skew=true" in get_final_plan(
            totals_df.groupBy("key").agg(F.max("x"), F.max("size"))
        )


def test_lookup_matches_int_and_bigint_join_keys(spark):
    int_df, bigint_df = (
        spark.range(3).selectExpr(f"CAST(id AS {key_type}) AS key")
        for key_type in ("int", "bigint")
    )
    assert (
        skew.lookup(int_df, bigint_df, "key").count()
        == skew.lookup(bigint_df, int_df, "key").count()
        == 3
    )
