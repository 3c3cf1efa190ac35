"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) for the suffix buckets of a single task.

Multikey quicksort orders the suffixes by their leading bytes. Groups that are still tied share a long prefix, which
quicksort would scan repeatedly, so each is sorted with a blind trie that stores only the branching positions. Both
phases are vectorized across all groups: their loops iterate over rounds of array operations, not individual suffixes.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from crawlframes.llm.arrays import (
    LOW_BYTE_MASKS,
    run_start_mask,
    lengths_to_offsets,
    uint64_view,
)

SHALLOW_DEPTH = 24

_NO_DIFFERENCE = np.iinfo(np.int64).max
_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])
_COMPARE_BATCH_BYTES = 1 << 20


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    buckets: np.ndarray,
    shallow_depth: int = SHALLOW_DEPTH,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` at ``starts`` by bucket and then by their first ``lengths`` bytes.

    All suffixes in a bucket must have the same length. Returns the suffix array, as indexes into ``starts``, and a
    mask of the entries that differ from their predecessor. The sort is stable.
    """
    order = np.argsort(buckets, kind="stable")
    is_group_start = run_start_mask(buckets[order])
    if not is_group_start.all():
        reader = _SuffixReader(data, starts, lengths)
        _multikey_quicksort(reader, order, is_group_start, shallow_depth)
        tied_idx = np.flatnonzero(_is_tied(is_group_start))
        ranks = _BlindTries(reader, order[tied_idx], is_group_start[tied_idx]).ranks()
        sort_idx = np.argsort(ranks, kind="stable")
        order[tied_idx], is_group_start[tied_idx] = order[tied_idx][
            sort_idx
        ], run_start_mask(ranks[sort_idx])
    return order, is_group_start


class _SuffixReader:
    """Reads 64-bit words and single bits from suffixes, identified by their index in ``starts``."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self._starts = starts
        self._lengths = lengths
        self._width = int(lengths.max()) + 1
        self._data = np.concatenate([data, np.zeros(self._width + 8, np.uint8)])

    def word(self, suffix_ids: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Return the eight bytes at each depth as a big-endian sort key, zero-padded past the end of the suffix."""
        lengths = self._lengths[suffix_ids]
        depths = np.minimum(depths, lengths)
        words = uint64_view(self._data)[self._starts[suffix_ids] + depths]
        return (words & LOW_BYTE_MASKS[np.minimum(lengths - depths, 8)]).byteswap()

    def bit(self, suffix_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return (
            self._data[self._starts[suffix_ids] + (positions >> 3)]
            >> (7 - (positions & 7))
            & 1
        )

    def first_difference(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the first bit position at which each pair differs, or ``_NO_DIFFERENCE`` for equal suffixes."""
        prefixes = sliding_window_view(self._data, self._width)
        batch_size = _COMPARE_BATCH_BYTES // self._width + 1
        diff_bits = np.empty(len(left), np.int64)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(left), batch_size)
        ):
            xor = (
                prefixes[self._starts[left[batch]]]
                ^ prefixes[self._starts[right[batch]]]
            )
            xor[:, -1] = 1
            byte_idx = (xor != 0).argmax(axis=1)
            diff_bits[batch] = (
                8 * byte_idx + _LEADING_ZEROS[xor[np.arange(len(byte_idx)), byte_idx]]
            )
        return np.where(diff_bits < 8 * self._lengths[left], diff_bits, _NO_DIFFERENCE)


def _is_tied(is_group_start: np.ndarray) -> np.ndarray:
    return ~(is_group_start & np.append(is_group_start[1:], True))


def _multikey_quicksort(
    reader: _SuffixReader,
    order: np.ndarray,
    is_group_start: np.ndarray,
    depth_limit: int,
) -> None:
    """Three-way partition each tied group around a pivot word, in place; the equal partition advances one word."""
    rng = np.random.default_rng(0)
    tied_idx = np.flatnonzero(_is_tied(is_group_start))
    depths = np.zeros(len(tied_idx), np.int64)
    while len(tied_idx):
        group_starts = np.flatnonzero(is_group_start[tied_idx])
        group_sizes = np.diff(group_starts, append=len(tied_idx))
        suffix_ids = order[tied_idx]
        words = reader.word(suffix_ids, depths)
        pivots = np.repeat(words[group_starts + rng.integers(group_sizes)], group_sizes)
        partition_ids = (
            np.repeat(4 * group_starts, group_sizes)
            + (words >= pivots)
            + (words > pivots)
        )
        sort_idx = np.argsort(partition_ids, kind="stable")
        partition_ids = partition_ids[sort_idx]
        is_partition_start = run_start_mask(partition_ids)
        order[tied_idx], is_group_start[tied_idx] = (
            suffix_ids[sort_idx],
            is_partition_start,
        )
        depths += 8 * (partition_ids & 1)
        is_active = _is_tied(is_partition_start) & (depths < depth_limit)
        tied_idx = tied_idx[is_active]
        depths = depths[is_active]


class _BlindTries:
    """One binary blind trie per group of ``members``; ``is_group_start`` marks the first member of each group.

    All tries share one edge array, with the roots stored first. An edge to a leaf stores the bitwise complement of a
    member's index. An edge to an internal node stores the index of that node's two child edges, and ``_bits`` stores
    the node's branching bit position at the same index.
    """

    def __init__(
        self, reader: _SuffixReader, members: np.ndarray, is_group_start: np.ndarray
    ):
        self._suffixes, self._members = reader, members
        self._root_of = np.cumsum(is_group_start) - 1
        self._roots = self._used = int(is_group_start.sum())
        self._edges, self._bits = np.zeros((2, 2 * len(members)), np.int64)
        self._edges[: self._roots] = ~np.flatnonzero(is_group_start)
        self._leaf_of = np.arange(len(members))
        pending = np.flatnonzero(~is_group_start)
        while len(pending):
            pending = self._insert(pending)

    def ranks(self) -> np.ndarray:
        """Return the left-to-right rank of each member's leaf among all leaves."""
        edges, levels = self._edges[: self._used], []
        level = np.arange(self._roots)
        while len(level := level[edges[level] >= 0]):
            levels.append(level)
            level = np.concatenate([edges[level], edges[level] + 1])
        leaf_counts, leaf_offsets = np.ones((2, len(edges)), np.int64)
        for level in reversed(levels):
            leaf_counts[level] = (
                leaf_counts[edges[level]] + leaf_counts[edges[level] + 1]
            )
        leaf_offsets[: self._roots] = lengths_to_offsets(leaf_counts[: self._roots])[
            :-1
        ]
        for level in levels:
            leaf_offsets[edges[level]] = leaf_offsets[level]
            leaf_offsets[edges[level] + 1] = (
                leaf_offsets[level] + leaf_counts[edges[level]]
            )
        ranks = np.empty(len(self._members), np.int64)
        ranks[~edges[edges < 0]] = leaf_offsets[edges < 0]
        return ranks[self._leaf_of]

    def _insert(self, pending: np.ndarray) -> np.ndarray:
        """Compare each pending member with the leaf found by blind search, and branch at the first differing bit.

        Each edge can be split by only one member per round. Returns the conflicting members to retry.
        """
        leaves = ~self._edges[
            self._descend(pending, np.full(len(pending), _NO_DIFFERENCE))
        ]
        diff_bits = self._suffixes.first_difference(
            self._members[pending], self._members[leaves]
        )
        is_duplicate = diff_bits == _NO_DIFFERENCE
        self._leaf_of[pending[is_duplicate]] = leaves[is_duplicate]
        pending = pending[~is_duplicate]
        diff_bits = diff_bits[~is_duplicate]
        split_edges, insert_idx = np.unique(
            self._descend(pending, diff_bits), return_index=True
        )
        nodes = self._used + 2 * np.arange(len(split_edges))
        self._used += 2 * len(split_edges)
        sides = self._suffixes.bit(
            self._members[pending[insert_idx]], diff_bits[insert_idx]
        )
        self._bits[nodes] = diff_bits[insert_idx]
        self._edges[nodes + sides], self._edges[nodes + 1 - sides] = (
            ~pending[insert_idx],
            self._edges[split_edges],
        )
        self._edges[split_edges] = nodes
        return np.delete(pending, insert_idx)

    def _descend(self, members: np.ndarray, stop_bits: np.ndarray) -> np.ndarray:
        """Follow each member's bits and return the first edge to a leaf or a node branching at or past its stop bit."""
        edges = self._root_of[members]
        active = np.arange(len(members))
        while len(active):
            nodes = self._edges[edges[active]]
            can_descend = (nodes >= 0) & (
                self._bits[np.maximum(nodes, 0)] < stop_bits[active]
            )
            active = active[can_descend]
            nodes = nodes[can_descend]
            edges[active] = nodes + self._suffixes.bit(
                self._members[members[active]], self._bits[nodes]
            )
        return edges
