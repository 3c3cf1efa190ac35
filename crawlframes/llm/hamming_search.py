"""Exact nearest neighbours of binary codes by incremental multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Codes are split into m segments, each with a hash table. Step r probes table ``r mod m`` at radius ``r div m``. Any code
not found by step r differs in more than r bits, so a search stops once its k-th verified distance is at most r.

Codes are hash-partitioned by id into shards of bounded size, which also avoids skew from duplicate codes. Each query
block is cogrouped with each shard once, and only the top k rows per query and shard reach the final ranking.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframes.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    slices_by_weight,
)
from crawlframes.operators.skew import top_per_group

_NOT_FOUND = np.iinfo(np.int64).max
# Maximum number of probes or candidates a task holds in memory per batch. A single query may exceed it.
_AT_ONCE = 1 << 19


def sign_code(vector: Column) -> Column:
    """Encode each element as one bit (1 if positive), zero-padded to whole bytes. Null or empty vectors return null."""

    def encode_nibble(nibble_idx: Column) -> Column:
        bits = (
            F.nanvl(F.get(vector, 4 * nibble_idx + bit), F.lit(0)) > 0
            for bit in range(4)
        )
        return F.hex(
            sum(
                F.when(is_set, value).otherwise(0)
                for is_set, value in zip(bits, (8, 4, 2, 1))
            )
        )

    hex_digits = F.transform(
        F.sequence(F.lit(0), 2 * F.shiftright(F.size(vector) + 7, 3) - 1), encode_nibble
    )
    return F.when(F.size(vector) > 0, F.unhex(F.array_join(hex_digits, "")))


def nearest_codes(
    queries: DataFrame,
    codes: DataFrame,
    k: int,
    *,
    shard_rows: int = 1 << 20,
    block_rows: int = 1 << 16,
) -> DataFrame:
    """Find the ``k`` rows of ``codes`` nearest to each query by Hamming distance, breaking ties by smallest id.

    Both inputs need ``vec_id`` and a binary ``code`` column. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and
    ``distance``. A query that also appears in ``codes`` matches itself. Shorter codes are zero-padded.

    In both inputs, rows with a null id or code are dropped and duplicate ids keep the maximum code. If there are fewer
    than ``k`` codes, all are returned. Other columns are ignored, and an empty input produces an empty result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, codes = _select_valid_codes(queries), _select_valid_codes(codes)
    query_stats, code_stats = (
        df.selectExpr("count(*) AS rows", "max(length(code)) AS bytes").first()
        for df in (queries, codes)
    )
    num_shards = max(
        codes.sparkSession.sparkContext.defaultParallelism,
        math.ceil(code_stats.rows / shard_rows),
    )
    num_blocks = max(1, math.ceil(query_stats.rows / block_rows))
    width = max(query_stats.bytes or 1, code_stats.bytes or 1)

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        (query_ids, query_codes), (vec_ids, shard_codes) = _build_code_matrix(
            block, width
        ), _build_code_matrix(shard, width)
        query_idx, rows, distances = MultiIndex(shard_codes, k).search(query_codes)
        return pa.table(
            {
                "query_id": query_ids[query_idx],
                "vec_id": vec_ids[rows],
                "distance": distances.astype(np.int32),
            }
        )

    shard_top_k = (
        _partition_and_replicate(queries, "block", num_blocks, "shard", num_shards)
        .groupBy("shard", "block")
        .cogroup(
            _partition_and_replicate(
                codes, "shard", num_shards, "block", num_blocks
            ).groupBy("shard", "block")
        )
        .applyInArrow(search_shard, "query_id bigint, vec_id bigint, distance int")
    )
    ranked = top_per_group(shard_top_k, ["query_id"], ["distance", "vec_id"], k, "rank")
    return ranked.selectExpr(
        "query_id", "CAST(rank AS int) AS rank", "vec_id", "distance"
    )


def _select_valid_codes(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "CAST(vec_id AS bigint) AS vec_id", "CAST(code AS binary) AS code"
    ).dropna()


def _partition_and_replicate(
    rows: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Assign each row a partition by hashing its id, and replicate it for every partition of the other table."""
    return rows.selectExpr(
        "*",
        f"CAST(pmod(xxhash64(vec_id), {num_partitions}) AS int) AS {partition_col}",
        f"explode(sequence(0, {num_replicas - 1})) AS {replica_col}",
    )


def _build_code_matrix(rows: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and a matrix with one row of ``width`` code bytes per id."""
    rows = (
        rows.group_by("vec_id", use_threads=False)
        .aggregate([("code", "max")])
        .sort_by("vec_id")
    )
    padded = b"".join(code.ljust(width, b"\0") for code in rows["code_max"].to_pylist())
    return rows["vec_id"].to_numpy(), np.frombuffer(padded, np.uint8).reshape(-1, width)


class MultiIndex:
    """Multi-index hash tables for one shard. Segments are about log2(rows) bits, so a bucket holds about one code."""

    def __init__(self, codes: np.ndarray, k: int):
        self._k = min(k, len(codes))
        self._words = _as_words(codes)
        self._bits = 8 * codes.shape[1]
        num_segments = math.ceil(self._bits / max(1, len(codes).bit_length()))
        self._segments = np.array_split(np.arange(self._bits), num_segments)
        # Index only the first k occurrences of each code, since later duplicates can never be returned.
        sort_idx = np.lexsort(self._words.T)
        run_starts, run_lengths = find_runs(*self._words[sort_idx].T)
        rows = sort_idx[concat_ranges(run_starts, np.minimum(run_lengths, k))]
        self._tables = [
            (
                lengths_to_offsets(np.bincount(values, minlength=1 << len(bits))),
                rows[np.argsort(values)].astype(np.int32),
            )
            for bits, values in zip(self._segments, self._segment_values(codes[rows]))
        ]

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indexes, row indexes and Hamming distances of the nearest codes."""
        query_words = _as_words(queries)
        segment_values = list(self._segment_values(queries))
        # Pack each match as (distance << 32 | row index), so that matches sort by distance and then by id.
        best = np.full((len(queries), self._k), _NOT_FOUND)
        active_queries = np.arange(len(queries) if self._k else 0)
        for step in count():
            if not len(active_queries):
                return (
                    np.repeat(np.arange(len(queries)), self._k),
                    best.ravel() & 0xFFFFFFFF,
                    best.ravel() >> 32,
                )
            radius, segment = divmod(step, len(self._segments))
            for query_idx, rows in self._candidates(
                segment, radius, active_queries, segment_values[segment]
            ):
                distances = np.bitwise_count(
                    query_words[query_idx] ^ self._words[rows]
                ).sum(axis=1, dtype=np.int64)
                _keep_best(best, query_idx, distances << 32 | rows)
            active_queries = active_queries[best[active_queries, -1] >> 32 > step]

    def _segment_values(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        for bits in self._segments:
            yield sum(
                (codes[:, bit // 8] >> bit % 8 & 1).astype(np.int32) << shift
                for shift, bit in enumerate(bits)
            )

    def _candidates(
        self, segment: int, radius: int, queries: np.ndarray, values: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, row) index pairs whose segment values differ in exactly ``radius`` bits."""
        offsets, rows = self._tables[segment]
        masks = np.flatnonzero(np.bitwise_count(np.arange(len(offsets) - 1)) == radius)
        for batch in slices_by_weight(np.full(len(queries), len(masks)), _AT_ONCE):
            query_idx = np.repeat(queries[batch], len(masks))
            buckets = (values[queries[batch], None] ^ masks).ravel()
            starts = offsets[buckets]
            sizes = offsets[buckets + 1] - offsets[buckets]
            for chunk in slices_by_weight(sizes, _AT_ONCE):
                yield np.repeat(query_idx[chunk], sizes[chunk]), rows[
                    concat_ranges(starts[chunk], sizes[chunk])
                ]


def _as_words(codes: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.pad(codes, [(0, 0), (0, -codes.shape[1] % 8)])).view(
        np.uint64
    )


def _keep_best(best: np.ndarray, askers: np.ndarray, matches: np.ndarray) -> None:
    """Merge ``matches`` into each query's sorted top-k row of ``best``, in place.

    ``askers`` holds the query index of each match. Matches found in multiple hash tables are deduplicated.
    """
    is_better = matches < best[askers, -1]
    k = best.shape[1]
    affected_queries = np.unique(askers[is_better])
    askers = np.concatenate([askers[is_better], np.repeat(affected_queries, k)])
    matches = np.concatenate([matches[is_better], best[affected_queries].ravel()])
    order = np.lexsort((matches, askers))
    order = order[find_runs(askers[order], matches[order])[0]]
    run_starts, run_lengths = find_runs(askers[order])
    ranks = concat_ranges(np.zeros_like(run_starts), np.minimum(run_lengths, k))
    top_k_idx = order[concat_ranges(run_starts, np.minimum(run_lengths, k))]
    best[askers[top_k_idx], ranks] = matches[top_k_idx]
