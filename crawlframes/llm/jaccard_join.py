"""Cluster near-duplicate documents with an exact Jaccard similarity join on their word shingles.

1. Count shingles across the corpus and order them by ascending frequency. Prune sets whose prefix contains only
   unique shingles, as they cannot match. Deduplicate identical sets to one representative.
2. Generate signatures from each remaining set's prefix: rare shingles individually, frequent ones in combinations.
3. Treat sets that share a signature as candidates. Verify each against one pivot per signature first, which connects
   a large cluster of near duplicates with one edge per member.
4. Verify all candidate pairs that are still in different components, in tiles of bounded size.

A pair is skipped only if it is already connected or provably below the threshold, so the components match those of
the full join without enumerating the pairs within each component.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframes.llm.arrays import (
    binary_array,
    flatten,
    lengths_to_offsets,
    concat_ranges,
)
from crawlframes.llm.components import connected_components
from crawlframes.llm.shards import LevelLookup, Shards, shuffle_partitions
from crawlframes.llm.shingles import CLASS_LEVELS, prefix_signatures, shingle_sets
from crawlframes.operators.skew import lookup, with_group_totals
from crawlframes.sources.scratch import Scratch, materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8

_BYTES_PER_WORD = 6
# Fixed per-set overhead added to the token count when sizing blocks, so that blocks of tiny sets are bounded too.
_SET_WEIGHT = 100
# Another pivot round is only worth its cost if a signature has at least this many sets outside its largest component.
_CROWD = 10_000
_PROFILES = (
    "doc_id bigint, size bigint, digest binary, tokens array<bigint>, levels binary"
)
_SETS = "doc_id bigint, size bigint, tokens array<bigint>, signatures array<bigint>, indexed bigint"


def near_duplicate_groups(
    documents: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    *,
    class_levels: tuple[int, ...] = CLASS_LEVELS,
    shard_bytes: int = 6 << 20,
    block_tokens: int = 1 << 18,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's smallest id).

    Text is split on ASCII whitespace, and only A to Z are lowercased. A document's set holds the distinct shingles of
    ``words`` consecutive words in its full ``text``, or a single shingle if it has fewer. Shingles are compared by a
    64-bit hash. Two documents share an edge if their Jaccard similarity is at least ``threshold``, in exact
    arithmetic. ``class_levels`` are the log2 frequency cutoffs above which signatures include one more shingle.

    Null or blank text has an empty set and no edges. Rows are deduplicated by id, keeping the maximum text. A row with
    a null id has no edges and a null ``component_id``. Other columns are ignored, and an empty input produces an
    empty result.
    """
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    if words < 1 or not 0 < exact_threshold <= 1:
        raise ValueError(
            "words must be at least 1, and threshold above 0 and at most 1"
        )
    texts = documents.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "coalesce(CAST(text AS string), '') AS text"
    )
    with Scratch(documents.sparkSession) as scratch:
        profiles = scratch.table(
            Shards(texts, shard_bytes).apply_with_counts(
                lambda shard: shingle_sets(_deduplicate_by_id(shard)["text"], words)[0],
                _BYTES_PER_WORD,
                partial(_build_set_profiles, words, exact_threshold),
                _PROFILES,
            )
        )
        eligible = profiles.filter("digest IS NOT NULL")
        canonical_ids = eligible.groupBy("digest").agg(F.min("doc_id").alias("first"))
        id_mapping = scratch.table(
            lookup(eligible.select("doc_id", "digest"), canonical_ids, "digest").drop(
                "digest"
            )
        )
        deduplicated = eligible.join(
            id_mapping.filter("doc_id = first"), "doc_id", "left_semi"
        )
        repartitioned = deduplicated.repartition(
            shuffle_partitions(documents.sparkSession), "doc_id"
        )
        sets = scratch.table(
            repartitioned.mapInArrow(
                partial(_with_signatures, exact_threshold, class_levels), _SETS
            )
        )
        label_expr = "coalesce(first, doc_id) AS label"
        components = profiles.join(id_mapping, "doc_id", "left").selectExpr(
            "doc_id", "size", label_expr
        )
        for label_mapping in _CandidateVerifier(
            scratch, sets, exact_threshold, block_tokens
        ).merges():
            components = _relabel(components, label_mapping)
        return materialize(
            components.selectExpr(
                "doc_id", "size AS n_shingles", "label AS component_id"
            )
        )


def _relabel(rows: DataFrame, label_mapping: DataFrame) -> DataFrame:
    joined = lookup(
        rows, label_mapping.selectExpr("node AS label", "root"), "label", "left"
    )
    return joined.withColumn("label", F.coalesce("root", "label")).drop("root")


def _deduplicate_by_id(shard: pa.Table) -> pa.Table:
    ids = shard["doc_id"].to_pylist()
    return shard.filter(
        [
            doc_id is None or doc_id != next_id
            for doc_id, next_id in zip(ids, [*ids[1:], None])
        ]
    )


def _build_set_profiles(
    words: int, threshold: Fraction, shard: pa.Table, levels_of: LevelLookup
) -> pa.Table:
    """Compute each document's set size and, if a match is possible, its set digest and shared tokens, rarest first."""
    shard = _deduplicate_by_id(shard)
    tokens, offsets = shingle_sets(shard["text"], words)
    levels = levels_of(tokens)
    sizes = np.diff(offsets)
    shared_counts = np.diff(lengths_to_offsets(levels > 0)[offsets])
    has_id = shard["doc_id"].is_valid().to_numpy()
    is_eligible = (
        has_id
        & (sizes > 0)
        & (shared_counts * threshold.denominator >= sizes * threshold.numerator)
    )
    shared_counts *= is_eligible
    token_idx = np.flatnonzero(np.repeat(is_eligible, sizes) & (levels > 0))
    token_idx = token_idx[
        np.argsort(
            np.repeat(np.arange(len(sizes)) << 8, shared_counts) + levels[token_idx],
            kind="stable",
        )
    ]
    digests = [
        xxhash.xxh3_128_digest(tokens[i : i + n]) if n else None
        for i, n in zip(offsets, sizes * is_eligible)
    ]
    return pa.table(
        {
            "doc_id": shard["doc_id"],
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "tokens": pa.ListArray.from_arrays(
                lengths_to_offsets(shared_counts), tokens[token_idx].view(np.int64)
            ),
            "levels": binary_array(
                levels[token_idx], lengths_to_offsets(shared_counts)
            ),
        }
    )


def _with_signatures(
    threshold: Fraction,
    class_levels: tuple[int, ...],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens, offsets = flatten(batch["tokens"])
        sets = zip(
            np.split(tokens.view(np.uint64), offsets[1:-1]),
            batch["levels"].to_pylist(),
            batch["size"].tolist(),
        )
        results = [
            prefix_signatures(
                t, np.frombuffer(lv, np.uint8), n, threshold, class_levels
            )
            for t, lv, n in sets
        ]
        signatures = pa.array(
            [values.view(np.int64) for values, _ in results], pa.list_(pa.int64())
        )
        indexed_counts = pa.array(
            [num_indexed for _, num_indexed in results], pa.int64()
        )
        projected = batch.select(["doc_id", "size", "tokens"])
        yield projected.append_column("signatures", signatures).append_column(
            "indexed", indexed_counts
        )


class _CandidateVerifier:
    """Verifies candidate pairs in ``sets``. A set's ``label`` is the smallest id known to be in its component."""

    def __init__(
        self, scratch: Scratch, sets: DataFrame, threshold: Fraction, block_tokens: int
    ):
        self._scratch = scratch
        self._sets = sets
        self._threshold = threshold
        self._block_tokens = block_tokens

    def merges(self) -> Iterator[DataFrame]:
        """Yield mappings from labels (``node``) to smaller labels (``root``), which must be applied in order."""
        postings = self._sets.selectExpr(
            "*", "posexplode(signatures) AS (place, signature)"
        ).selectExpr(
            "signature",
            "doc_id",
            "doc_id AS label",
            "place < indexed AS indexed",
            "size - size(tokens) AS unshared",
        )
        prev_unmerged_count = None
        for attempt in count():
            label_mapping = self._scratch.adopt(
                connected_components(self._pivot_links(postings, attempt))
            )
            yield label_mapping
            relabelled = _relabel(postings, label_mapping)
            multi_label_signatures, metrics = self._scratch.measured(
                _find_multi_label_signatures(relabelled),
                strays=F.sum("strays"),
                crowd=F.max("strays"),
            )
            if not metrics["rows"]:
                return
            remaining = self._scratch.table(
                lookup(relabelled, multi_label_signatures.drop("strays"), "signature")
            )
            if (
                metrics["crowd"] < _CROWD
                or prev_unmerged_count
                and metrics["strays"] > 0.75 * prev_unmerged_count
            ):
                yield self._scratch.adopt(
                    connected_components(self._tile_links(remaining))
                )
                return
            postings = remaining.drop("main")
            prev_unmerged_count = metrics["strays"]

    def _pivot_links(self, postings: DataFrame, attempt: int) -> DataFrame:
        """Verify each signature's sets against a single pivot and return the edges between matching labels.

        The first pivot is the set with the fewest unique tokens, most likely the original. Later pivots are random.
        """
        random_key = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(attempt)), 32)
        rank = random_key if attempt else F.shiftleft("unshared", 32) + random_key
        pivots = (
            postings.groupBy("signature")
            .agg(
                F.min_by("doc_id", F.when(F.col("indexed"), rank)).alias("pivot"),
                F.expr("min(label) != max(label) AS divided"),
            )
            .filter("divided AND pivot IS NOT NULL")
        )
        pairs = (
            lookup(postings, pivots, "signature")
            .filter("doc_id != pivot")
            .select("doc_id", "pivot")
            .distinct()
        )
        sets = self._sets.withColumn("label", F.col("doc_id"))
        if attempt:
            sets = self._sets.join(
                postings.select("doc_id", "label").distinct(), "doc_id"
            )
        pivot_sets = sets.selectExpr(
            "doc_id AS pivot",
            "label AS b",
            "size AS pivot_size",
            "tokens AS pivot_tokens",
        )
        joined = lookup(
            pairs.join(
                sets.selectExpr("doc_id", "label AS a", "size", "tokens"), "doc_id"
            ),
            pivot_sets,
            "pivot",
        )
        overlap = F.size(F.array_intersect("tokens", "pivot_tokens")).cast("bigint")
        is_similar = _meets_threshold(
            self._threshold, overlap, F.expr("size + pivot_size")
        )
        return joined.filter(F.expr("a != b") & is_similar).select("a", "b")

    def _tile_links(self, postings: DataFrame) -> DataFrame:
        """Partition related sets into blocks, and verify each pair of blocks (a tile) that may contain a new edge.

        The blocking key is the largest component within two signature hops of a set, plus whether the set belongs to
        it. A large component is therefore shuffled once for all its neighbouring sets instead of once per neighbour.
        """
        members = with_group_totals(
            postings.select("doc_id", "label").distinct(),
            ["label"],
            F.expr("struct(count(*), label) AS crowd"),
        )
        for _ in range(2):
            joined = postings.join(members.drop("label"), "doc_id")
            propagated = with_group_totals(
                joined, ["signature"], F.expr("max(crowd) AS largest")
            )
            members = self._scratch.table(
                propagated.groupBy("doc_id", "label").agg(
                    F.expr("max(largest) AS crowd")
                )
            )
        members = members.join(self._sets, "doc_id").selectExpr(
            "doc_id",
            "label",
            "xxhash64(crowd.label, crowd.label = label) AS home",
            f"size + {_SET_WEIGHT} AS weight",
        )
        block_counts = members.groupBy("home").agg(
            F.ceil(F.sum("weight") / self._block_tokens).alias("parts")
        )
        block_expr = "xxhash64(home, pmod(xxhash64(doc_id), parts)) AS block"
        blocks = self._scratch.table(
            lookup(members, block_counts, "home").selectExpr(
                "doc_id", "label", block_expr
            )
        )
        block_postings = (
            postings.join(blocks.drop("label"), "doc_id")
            .groupBy("signature", "block")
            .agg(F.expr("bool_or(label != main) AS has_stray"))
        )
        tiles = (
            lookup(
                block_postings,
                block_postings.filter("has_stray").selectExpr(
                    "signature", "block AS other"
                ),
                "signature",
            )
            .selectExpr("least(block, other) AS low", "greatest(block, other) AS high")
            .distinct()
            .selectExpr("*", "explode(array_distinct(array(low, high))) AS block")
        )
        threshold = self._threshold
        sets_by_tile = lookup(
            tiles, blocks.join(self._sets, "doc_id"), "block"
        ).groupBy("low", "high")
        return sets_by_tile.applyInArrow(
            lambda tile: _link_tile(tile, threshold), "a bigint, b bigint"
        )


def _meets_threshold(threshold: Fraction, overlap, size_sum):
    """Check whether two sets meet the Jaccard threshold, given their overlap and size sum (Columns or arrays)."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )


def _find_multi_label_signatures(postings: DataFrame) -> DataFrame:
    """Return the indexed signatures whose sets span multiple labels.

    ``main`` is the most frequent label, and ``strays`` is the number of sets with any other label.
    """
    return (
        postings.groupBy("signature", "label")
        .agg(F.expr("count(*) AS sets"), F.expr("bool_or(indexed) AS indexed"))
        .groupBy("signature")
        .agg(
            F.expr("max_by(label, sets) AS main"),
            F.expr("IF(bool_or(indexed), sum(sets) - max(sets), 0) AS strays"),
        )
        .filter("strays > 0")
    )


def _link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Probe a tile's signature index with each of its sets, and return edges to matches in other components."""
    sizes, labels, blocks = (
        tile[name].to_numpy().copy() for name in ("size", "label", "block")
    )
    signatures, signature_offsets = flatten(tile["signatures"])
    indexed_counts = tile["indexed"].to_numpy()
    keys = signatures[concat_ranges(signature_offsets[:-1], indexed_counts)]
    order = np.argsort(keys)
    keys = keys[order]
    postings = np.repeat(np.arange(len(sizes)), indexed_counts)[order]
    posting_starts = np.searchsorted(keys, signatures)
    posting_counts = np.searchsorted(keys, signatures, "right") - posting_starts
    tokens, offsets = flatten(tile["tokens"])
    vocabulary, tokens = np.unique(tokens, return_inverse=True)
    shared_counts = np.diff(offsets)
    last_probe = np.full(len(vocabulary), -1, np.int32)
    is_self_join = tile["low"][0] == tile["high"][0]
    edges = []
    for probe in range(len(sizes)):
        is_eligible = (
            (labels != labels[probe])
            & (sizes <= sizes[probe])
            & (is_self_join | (blocks != blocks[probe]))
        )
        is_eligible &= _meets_threshold(
            threshold,
            np.minimum(shared_counts, shared_counts[probe]),
            sizes + sizes[probe],
        )
        if not is_eligible.any():
            continue
        probe_slice = slice(*signature_offsets[probe : probe + 2])
        shares_signature = np.zeros(len(sizes), bool)
        shares_signature[
            postings[
                concat_ranges(posting_starts[probe_slice], posting_counts[probe_slice])
            ]
        ] = True
        candidates = np.flatnonzero(is_eligible & shares_signature)
        last_probe[tokens[offsets[probe] : offsets[probe + 1]]] = probe
        is_in_probe = (
            last_probe[
                tokens[concat_ranges(offsets[candidates], shared_counts[candidates])]
            ]
            == probe
        )
        overlaps = np.add.reduceat(
            is_in_probe,
            lengths_to_offsets(shared_counts[candidates])[:-1],
            dtype=np.int64,
        )
        matched_labels = np.unique(
            labels[
                candidates[
                    _meets_threshold(
                        threshold, overlaps, sizes[candidates] + sizes[probe]
                    )
                ]
            ]
        )
        edges += [(labels[probe], label) for label in matched_labels]
        labels[np.isin(labels, matched_labels)] = labels[probe]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"])
