"""Compute word shingles for a batch of texts and prefix-filter signatures for a shingle set."""

import math
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crawlframes.llm.arrays import (
    GOLDEN_GAMMA,
    TextBuffer,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from crawlframes.llm.words import find_words, hash_words

# Signature arity by document frequency: one shingle up to 2 ** 5 documents, two up to 2 ** 10, and three above that.
CLASS_LEVELS = (5, 10)


def shingle_sets(
    column: pa.Array | pa.ChunkedArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct 64-bit shingle hashes, and the per-text offsets into it."""
    texts = TextBuffer(pc.ascii_lower(column))
    starts, lengths = find_words(texts)
    hashes = hash_words(texts, starts, lengths)
    word_offsets = np.searchsorted(starts, texts.offsets)
    word_counts = np.diff(word_offsets)
    counts = np.where(
        word_counts >= shingle_size, word_counts - shingle_size + 1, word_counts > 0
    )
    offsets = lengths_to_offsets(counts)
    padded = np.concatenate([hashes, np.zeros(shingle_size, np.uint64)])
    ngram_hashes = np.zeros(len(hashes), np.uint64)
    shingles = np.empty(offsets[-1], np.uint64)
    for n in range(1, shingle_size + 1):
        ngram_hashes = mix64(
            ngram_hashes * GOLDEN_GAMMA + padded[n - 1 : n - 1 + len(hashes)]
        )
        rows = np.flatnonzero(np.minimum(word_counts, shingle_size) == n)
        shingles[concat_ranges(offsets[rows], counts[rows])] = ngram_hashes[
            concat_ranges(word_offsets[rows], counts[rows])
        ]
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(shingles)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return shingles[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]


def prefix_signatures(
    tokens: np.ndarray,
    levels: np.ndarray,
    size: int,
    threshold: Fraction,
    class_levels: tuple[int, ...],
) -> tuple[np.ndarray, int]:
    """Return the signatures of a set of ``size`` tokens, and the number of leading signatures to index.

    ``tokens`` holds the tokens shared with other sets, rarest first. If two sets meet the Jaccard ``threshold``, some
    signature of the larger matches an indexed signature of the smaller (Wang et al., "Local similarity search for
    unstructured text", 2016). Sets are banded by the bit length of their size; pairs match in the smaller set's band.
    """
    arities = 1 + np.searchsorted(class_levels, levels)

    def build_signatures(band: int, overlap: int) -> np.ndarray:
        # Use enough cells per class to keep each one small, while ensuring the full set reaches the required coverage.
        num_cells = (math.ceil(threshold * 2 ** (band - 1)) - 1) // max(
            1, math.comb(len(class_levels) + 1, 2)
        )
        band_arities = arities if num_cells else np.ones_like(arities)
        return _prefix_combinations(
            tokens, band_arities, num_cells, len(tokens) - overlap + 1
        ) + np.uint64(band)

    min_match_size = math.ceil(threshold * size)
    indexed = build_signatures(
        size.bit_length(), math.ceil(2 * threshold / (1 + threshold) * size)
    )
    probes = [
        build_signatures(band, min_match_size)
        for band in range(min_match_size.bit_length(), size.bit_length() + 1)
    ]
    return np.concatenate(
        [indexed, np.setdiff1d(np.concatenate(probes), indexed, assume_unique=True)]
    ), len(indexed)


def _prefix_combinations(
    tokens: np.ndarray, arities: np.ndarray, num_cells: int, coverage: int
) -> np.ndarray:
    """Return the hashed token combinations of the shortest prefix that reaches ``coverage``.

    A set containing none of these combinations must be missing at least ``coverage`` tokens. Tokens of arity k form
    k-combinations within their cell, so the first k - 1 in each cell extend the prefix without adding coverage.
    """
    if coverage <= 0 or arities[coverage - 1] == 1:
        return tokens[: max(coverage, 0)]
    cell_ids = (arities << 32) + ((tokens >> 32) * num_cells >> 32).view(np.int64)
    cell_order = np.argsort(cell_ids, kind="stable")
    starts, sizes = find_runs(cell_ids[cell_order])
    adds_coverage = (
        np.arange(len(tokens)) - np.repeat(starts, sizes) >= arities[cell_order] - 1
    )
    prefix = cell_order[cell_order <= np.sort(cell_order[adds_coverage])[coverage - 1]]
    signatures = [tokens[prefix[arities[prefix] == 1]]]
    prefix = prefix[arities[prefix] > 1]
    starts, sizes = find_runs(cell_ids[prefix])
    cell_arities = arities[prefix[starts]]
    for size, arity in sorted(set(zip(sizes.tolist(), cell_arities.tolist()))):
        combo_offsets = np.array(
            list(combinations(range(size), arity)), np.int64
        ).reshape(-1, arity)
        combo_tokens = tokens[
            prefix[
                starts[(sizes == size) & (cell_arities == arity), None, None]
                + combo_offsets
            ]
        ]
        signatures.append(combo_tokens.sum(axis=2).ravel())
    return np.concatenate(signatures)
