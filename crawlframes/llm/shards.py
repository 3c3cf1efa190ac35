"""Partition documents into shards of bounded size and count their hashed keys across the corpus.

Substring and shingle operators produce a key for every few bytes of text, so one row per key would be many times
larger than the corpus. Instead, each shard pre-aggregates its keys and shuffles them in packed blocks, four bytes per
key, so even a hot key found in a third of all documents is sent once per shard. Blocks are merged by tree aggregation,
so a task receives that key at most ``fan_in`` times regardless of corpus size.
"""

import math
from collections.abc import Callable, Iterator
from itertools import count, takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crawlframes.llm.arrays import (
    TextBuffer,
    binary_array,
    lengths_to_offsets,
    release_memory,
    find_runs,
)

FAN_IN = 1 << 16

_KEYS_PER_BUCKET = 1 << 21
_LARGEST_COUNT = np.iinfo(np.uint32).max
_BLOCKS = "shard int, bucket int, slots binary, counts binary"
_ANSWERS = "shard int, bucket int, levels binary"

# Maps each of a shard's keys to its frequency level: the key occurs at most 2 ** level times in the corpus.
LevelLookup = Callable[[np.ndarray], np.ndarray]


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class Shards:
    """Documents with ``doc_id`` and ``text`` columns, hash-partitioned by id into shards of about ``shard_bytes``.

    Functions always receive a shard sorted by id (nulls last) and text, so row positions are deterministic across task
    retries. Spark shuffles the texts once, no matter how many steps of a query read the shards.
    """

    def __init__(self, documents: DataFrame, shard_bytes: int, fan_in: int = FAN_IN):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self._fan_in = fan_in
        self.total_bytes = (
            documents.selectExpr("sum(coalesce(octet_length(text), 0) + 16L)").first()[
                0
            ]
            or 0
        )
        self._least_groups = shuffle_partitions(documents.sparkSession)
        self.count = max(self._least_groups, math.ceil(self.total_bytes / shard_bytes))
        shard_id = F.expr(
            f"CAST(pmod(xxhash64(doc_id, IF(doc_id IS NULL, text, NULL)), {self.count}) AS int)"
        )
        self._rows = documents.withColumn("shard", shard_id)

    def team_sizes(self) -> Iterator[int]:
        """Yield the number of adjacent shards per group at each aggregation tree level, excluding the root."""
        return takewhile(
            lambda size: size < self.count, (self._fan_in**level for level in count(1))
        )

    def apply_with(
        self,
        other: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup the shards with ``other`` on the ``shard`` column and apply ``func`` to each pair of groups."""

        def apply_sorted(shard: pa.Table, other_rows: pa.Table) -> pa.Table:
            return func(_sort_shard(shard), other_rows)

        return (
            self._rows.groupBy("shard")
            .cogroup(other.groupBy("shard"))
            .applyInArrow(apply_sorted, schema)
        )

    def apply_with_counts(
        self,
        extract_keys: Callable[[pa.Table], np.ndarray],
        bytes_per_key: float,
        func: Callable[[pa.Table, LevelLookup], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Count 64-bit keys across all shards, then call ``func`` with each shard and its frequency level lookup.

        ``func`` must look up exactly the keys that ``extract_keys`` returned. A key has the same level in every shard,
        and level 0 guarantees that it is unique. About one key in 2,000 is overcounted due to a counter collision.
        """
        num_buckets = max(
            self._least_groups,
            math.ceil(self.total_bytes / bytes_per_key / _KEYS_PER_BUCKET),
        )

        def to_counter_ids(keys: np.ndarray) -> np.ndarray:
            return ((keys >> 32) * num_buckets >> 32 << 32) | (keys & 0xFFFFFFFF)

        def count_shard_keys(shard: pa.Table) -> pa.Table:
            return _count_blocks(
                shard["shard"][0], to_counter_ids(extract_keys(_sort_shard(shard)))
            )

        def apply_with_levels(shard: pa.Table, level_blocks: pa.Table) -> pa.Table:
            levels = TextBuffer(level_blocks.sort_by("bucket")["levels"]).data
            return func(
                shard,
                lambda keys: levels[
                    np.unique(to_counter_ids(keys), return_inverse=True)[1]
                ],
            )

        blocks = self._rows.groupBy("shard").applyInArrow(count_shard_keys, _BLOCKS)
        return self.apply_with(
            self._answers(blocks, self.count), apply_with_levels, schema
        )

    def _answers(self, blocks: DataFrame, num_shards: int) -> DataFrame:
        """Compute the frequency levels of every block by tree aggregation.

        Each group of shards is merged into one logical shard, whose levels are then distributed back to its members.
        """
        if num_shards <= self._fan_in:
            return blocks.groupBy("bucket").applyInArrow(
                _compute_block_levels, _ANSWERS
            )
        groups = blocks.selectExpr(
            "*", f"CAST(shard DIV {self._fan_in:d} AS int) AS team"
        ).groupBy("team", "bucket")
        group_levels = self._answers(
            groups.applyInArrow(_merge_blocks, _BLOCKS),
            math.ceil(num_shards / self._fan_in),
        )
        return groups.cogroup(group_levels.groupBy("shard", "bucket")).applyInArrow(
            _distribute_levels, _ANSWERS
        )


def _sort_shard(shard: pa.Table) -> pa.Table:
    release_memory()
    return shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _count_blocks(shard: pa.Scalar, counter_ids: np.ndarray) -> pa.Table:
    """Return one row per bucket, with the shard's distinct slots in ascending order and their counts."""
    counter_ids.sort()
    run_starts, counts = find_runs(counter_ids)
    counter_ids = counter_ids[run_starts]
    bucket_starts, bucket_sizes = find_runs(counter_ids >> 32)
    return pa.table(
        {
            "shard": pa.repeat(shard, len(bucket_starts)),
            "bucket": (counter_ids[bucket_starts] >> 32).astype(np.int32),
            "slots": binary_array(
                counter_ids.astype(np.uint32), lengths_to_offsets(bucket_sizes)
            ),
            "counts": binary_array(
                counts.astype(np.uint32), lengths_to_offsets(bucket_sizes)
            ),
        }
    )


def _added_up(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one bucket's distinct slots, their total counts, and each input slot's index into the distinct slots."""
    slots, slot_indices = np.unique(
        TextBuffer(blocks["slots"]).data.view(np.uint32), return_inverse=True
    )
    return (
        slots,
        np.bincount(slot_indices, TextBuffer(blocks["counts"]).data.view(np.uint32)),
        slot_indices,
    )


def _merge_blocks(blocks: pa.Table) -> pa.Table:
    slots, totals, _ = _added_up(blocks)
    counts = np.minimum(totals, _LARGEST_COUNT).astype(np.uint32)
    key_cols = {"shard": blocks["team"][:1], "bucket": blocks["bucket"][:1]}
    return pa.table(
        key_cols | {"slots": [slots.tobytes()], "counts": [counts.tobytes()]}
    )


def _compute_block_levels(blocks: pa.Table) -> pa.Table:
    _, totals, slot_indices = _added_up(blocks)
    return _with_levels(blocks, np.ceil(np.log2(totals)).astype(np.uint8)[slot_indices])


def _distribute_levels(blocks: pa.Table, answer: pa.Table) -> pa.Table:
    _, _, slot_indices = _added_up(blocks)
    return _with_levels(blocks, TextBuffer(answer["levels"]).data[slot_indices])


def _with_levels(blocks: pa.Table, levels: np.ndarray) -> pa.Table:
    """Return each block's shard and bucket with a packed array holding one frequency level per slot."""
    offsets = lengths_to_offsets(pc.binary_length(blocks["slots"]).to_numpy() // 4)
    return blocks.select(["shard", "bucket"]).append_column(
        "levels", binary_array(levels, offsets)
    )
