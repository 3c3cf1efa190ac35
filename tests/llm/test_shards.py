import math
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from crawlframes.llm import shards, suffix_dedup
from crawlframes.llm.arrays import mix64
from tests.llm.support import table


@pytest.mark.parametrize("fan_in", [2, 5, shards.FAN_IN])
def test_computes_global_counts_within_fan_in_limit(spark, fan_in):
    # Skewed input: a third of the rows share one hot key, and the other keys vary in frequency.
    rows = [
        (doc_id, str(1 + math.isqrt(doc_id) * (doc_id % 3))) for doc_id in range(900)
    ]
    original_sum_counts = shards._added_up

    def extract_keys(shard: pa.Table) -> np.ndarray:
        return mix64(shard["text"].cast(pa.uint64()).to_numpy())

    def with_levels(shard: pa.Table, lookup_levels: shards.LevelLookup) -> pa.Table:
        return pa.table(
            {
                "doc_id": shard["doc_id"],
                "level": lookup_levels(extract_keys(shard)).astype(np.int64),
            }
        )

    def sum_counts_with_fan_in_check(blocks: pa.Table) -> tuple:
        if len(blocks) > fan_in:
            raise OverflowError("too many senders")
        return original_sum_counts(blocks)

    with mock.patch.object(shards, "_added_up", sum_counts_with_fan_in_check):
        sharded_docs = shards.Shards(
            table(spark, rows).select("doc_id", "text"), 1_500, fan_in
        )
        levels = dict(
            sharded_docs.apply_with_counts(
                extract_keys, 1, with_levels, "doc_id bigint, level bigint"
            ).collect()
        )
    counts = Counter(text for _, text in rows)
    assert levels == {doc_id: (counts[text] - 1).bit_length() for doc_id, text in rows}


def test_passage_in_every_shard_is_deduplicated_within_fan_in_limit(spark):
    window = "".join(map(str, range(10, 60)))
    original_find_duplicates = suffix_dedup._later_windows

    def find_duplicates_with_fan_in_check(
        segments: pa.Table, min_bytes: int
    ) -> np.ndarray:
        if len(segments) > 4:
            raise OverflowError("too many senders")
        return original_find_duplicates(segments, min_bytes)

    with mock.patch.object(
        suffix_dedup, "_later_windows", find_duplicates_with_fan_in_check
    ):
        deduped_df = suffix_dedup.remove_repeats(
            table(spark, [(n, window) for n in range(300)]), shard_bytes=1_000, fan_in=4
        )
        assert [row.doc_id for row in deduped_df.collect() if row.kept] == [0]
