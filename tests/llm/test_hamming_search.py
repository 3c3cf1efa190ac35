import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from crawlframes.llm import hamming_search, jobs
from crawlframes.llm.hamming_search import MultiIndex, nearest_codes, sign_code
from tests.llm.support import table

CODES_SCHEMA = "vec_id bigint, code binary"


def brute_force(
    queries: dict[int, bytes], codes: dict[int, bytes], k: int
) -> list[tuple]:
    neighbours = []
    for query_id, query in queries.items():
        differences = {
            i: int.from_bytes(query, "little") ^ int.from_bytes(code, "little")
            for i, code in codes.items()
        }
        nearest = sorted(
            (bits.bit_count(), vec_id) for vec_id, bits in differences.items()
        )[:k]
        neighbours += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(nearest, 1)
        ]
    return sorted(neighbours)


@pytest.mark.parametrize(("width", "k"), [(1, 5), (8, 10), (17, 3)])
def test_matches_brute_force_with_many_duplicate_codes(spark, width, k):
    rng = random.Random(12)
    codes = {
        i: rng.randbytes(width) if i % 3 else bytes(width)
        for i in rng.sample(range(-9_000, 9_000), 3_000)
    }
    queries = {vec_id: code for vec_id, code in codes.items() if vec_id % 50 == 0}
    tables = (
        table(spark, list(rows.items()), CODES_SCHEMA) for rows in (queries, codes)
    )
    actual = nearest_codes(*tables, k, shard_rows=250, block_rows=25).collect()
    assert sorted(map(tuple, actual)) == brute_force(queries, codes, k)


def test_finds_close_neighbours_without_scanning_most_codes(monkeypatch):
    codes = np.random.default_rng(0).integers(0, 256, (50_000, 8), np.uint8)
    verified = []
    keep_best = hamming_search._keep_best
    monkeypatch.setattr(
        hamming_search,
        "_keep_best",
        lambda *args: (verified.extend(args[1]), keep_best(*args)),
    )
    _, rows, distances = MultiIndex(codes, 1).search(
        codes[:10] ^ np.array([1, 0, 1, 0, 1, 0, 1, 1], np.uint8)
    )
    assert (rows.tolist(), distances.tolist()) == (list(range(10)), [5] * 10)
    assert len(verified) < 1_000


def test_handles_edge_case_rows_and_empty_input(spark):
    edge_case_rows = [
        (1, b"\x01"),
        (1, b"\x03"),
        (1, b"\x03"),
        (2, b""),
        (3, b"\x03\xff"),
        (4, None),
        (None, b"\x03"),
    ]
    df = table(spark, edge_case_rows, CODES_SCHEMA)
    valid_codes = {1: b"\x03", 2: b"", 3: b"\x03\xff"}
    assert sorted(map(tuple, nearest_codes(df, df, 5).collect())) == brute_force(
        valid_codes, valid_codes, 5
    )
    empty_df = table(spark, [], CODES_SCHEMA)
    assert (
        nearest_codes(df, empty_df, 5).collect()
        == nearest_codes(empty_df, df, 5).collect()
        == []
    )


def test_sign_codes(spark):
    vectors = [[1.0, -1.0, 0.0, None, float("nan"), 2.0, -0.0, 1e-9, 3.0], [], None]
    codes = (
        spark.createDataFrame([(v,) for v in vectors], "v array<float>")
        .select(sign_code(F.col("v")))
        .collect()
    )
    assert [row[0] for row in codes] == [bytes([0b10000101, 0b10000000]), None, None]


def test_job_matches_brute_force(spark, data_root):
    rows = jobs.read(spark, f"{data_root}/sf0.1", "embeddings").collect()
    codes = {
        row.vec_id: np.packbits(np.array(row.embedding) > 0).tobytes() for row in rows
    }
    expected = brute_force(
        {vec_id: code for vec_id, code in codes.items() if vec_id % 50 == 0}, codes, 10
    )
    assert (
        sorted(
            map(tuple, jobs.nearest_embeddings(spark, f"{data_root}/sf0.1").collect())
        )
        == expected
    )
