"""Exact substring deduplication using a suffix array built in independent buckets.

A "window" is the first ``min_bytes`` bytes of a suffix. Its "anchor" is its minimizer: the fixed-length substring with
the smallest hash. Equal windows have equal anchors, so suffixes can be partitioned by anchor and sorted independently.
Up to 64 consecutive windows share an anchor and are shuffled together as one "piece" of text.

1. Count anchors across the corpus. A window with a unique anchor cannot be a duplicate and is not sorted.
2. Each shard sorts and deduplicates its remaining pieces, keeping the first occurrence. Progressively larger groups of
   shards do the same, which bounds how many copies of a very common passage reach its bucket.
3. Each bucket sorts the suffixes of its pieces. In each run of equal windows, all but the first are repeats.
4. The repeats are sent back to their source shards as bitmasks and removed there.

Hashes are only used for bucketing; duplicates are determined by byte comparison.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from crawlframes.llm import arrays
from crawlframes.llm.arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    TextBuffer,
    binary_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from crawlframes.llm.deep_shallow import sort_suffixes
from crawlframes.llm.shards import FAN_IN, LevelLookup, Shards

MIN_BYTES = 100

_SCAN_BYTES = 1 << 15
_SORTED_AT_ONCE = 1 << 18
_SORTED_PIECES = _SORTED_AT_ONCE // 64
_LAST_ID = np.iinfo(np.int64).max
# Bit i of ``windows`` represents the window at byte ``start + i`` of the text in ``row`` of ``shard``.
_REPEATS = pa.schema(
    [
        ("shard", pa.int32()),
        ("row", pa.int32()),
        ("start", pa.int32()),
        ("windows", pa.int64()),
    ]
)
# ``route`` is the anchor hash, with the anchor's offset within the piece in the low six bits. A row with a null
# ``piece`` is a repeat that has already been detected upstream.
_PIECES = pa.schema(
    [
        *_REPEATS,
        ("bucket", pa.int32()),
        ("route", pa.int64()),
        ("doc_id", pa.int64()),
        ("piece", pa.binary()),
    ]
)
_RESULT = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"


def remove_repeats(
    documents_df: DataFrame,
    min_bytes: int = MIN_BYTES,
    *,
    whole_characters: bool = False,
    keep_columns: bool = False,
    shard_bytes: int = 4 << 20,
    hot_level: int = 15,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that also starts earlier in the corpus.

    The corpus is ordered by ``doc_id``, then by byte offset in ``text``. Substrings may overlap, never span
    documents, and are matched against the original input. Returns one row per input row: ``doc_id``, ``n_bytes``,
    ``spans`` (the maximal removed byte ranges, end exclusive) and ``kept`` (the remaining bytes).

    With ``whole_characters``, a character is removed only if all its bytes are covered, so ``kept`` is valid UTF-8.
    With ``keep_columns``, the ``columns`` struct holds all input columns except ``text``; otherwise they are ignored.
    Anchors that occur more than ``2 ** hot_level`` times are salted by window hash across several buckets.
    No task receives the same window from more than ``fan_in`` upstream tasks. Neither setting affects the result.

    Null text is treated as empty. Rows with the same id are separate documents ordered by text, so a duplicate row
    is deduplicated like any other copy. Null ids sort last. Empty input produces an empty result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    columns = [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("text").cast("binary").alias("text"),
    ]
    if keep_columns:
        columns.append(F.struct("*").dropFields("text").alias("columns"))
    input_df = documents_df.select(columns)
    shards = Shards(input_df, shard_bytes, fan_in)
    chunker = _AnchorChunker(min_bytes)
    pieces_df = shards.apply_with_counts(
        lambda shard: chunker.pieces(TextBuffer(shard["text"])).anchors,
        (chunker.choices + 1) / 2,
        partial(_select_candidate_pieces, chunker, shards.count, hot_level),
        from_arrow_schema(_PIECES),
    )
    for size in shards.team_sizes():
        shard_groups = pieces_df.selectExpr(
            "*", f"shard DIV {size} AS team", f"bucket % {size} AS part"
        ).groupBy("team", "part")
        pieces_df = shard_groups.applyInArrow(
            lambda part: _deduplicate_partition(part, min_bytes),
            from_arrow_schema(_PIECES),
        )
    repeats_df = pieces_df.groupBy("bucket").applyInArrow(
        lambda bucket: _find_repeats(bucket, min_bytes), from_arrow_schema(_REPEATS)
    )
    schema = StructType([*StructType.fromDDL(_RESULT), *input_df.schema[2:]])
    return shards.apply_with(
        repeats_df, partial(_remove_repeated_spans, min_bytes, whole_characters), schema
    )


class _Pieces(NamedTuple):
    """Runs of windows that share an anchor: start offset, window count, anchor offset and anchor hash."""

    starts: np.ndarray
    windows: np.ndarray
    shifts: np.ndarray
    anchors: np.ndarray

    def take(self, selection: np.ndarray | slice) -> "_Pieces":
        return _Pieces(*(column[selection] for column in self))


class _AnchorChunker:
    """Splits texts into pieces. Each window has ``choices`` candidate anchor positions; ties go to the leftmost."""

    def __init__(self, min_bytes: int):
        self.min_bytes = min_bytes
        self.choices = min(64, min_bytes // 2 + 1)

    def pieces(self, texts: TextBuffer) -> _Pieces:
        is_window = np.ones(len(texts.data), bool)
        tail_lengths = np.minimum(texts.lengths, self.min_bytes - 1)
        is_window[concat_ranges(texts.offsets[1:] - tail_lengths, tail_lengths)] = False
        end = len(texts.data) - self.min_bytes + 1
        batches = [
            self._scan(texts, start, is_window[start : min(start + _SCAN_BYTES, end)])
            for start in range(0, end, _SCAN_BYTES)
        ]
        empty = _Pieces(*np.zeros((3, 0), np.int64), np.zeros(0, np.uint64))
        return _Pieces(*map(np.concatenate, zip(empty, *batches)))

    def _scan(
        self, texts: TextBuffer, scan_start: int, is_window: np.ndarray
    ) -> _Pieces:
        num_positions = len(is_window) + self.choices - 1
        anchor_bytes = self.min_bytes - self.choices + 1
        words = texts.words[
            scan_start : scan_start + num_positions + anchor_bytes
        ].copy()
        hashes = _hash_words(
            lambda offset: words[offset : offset + num_positions], anchor_bytes
        )
        rolling_min = (hashes >> 20 << 20) | np.arange(num_positions, dtype=np.uint64)
        width = 1
        while step := min(width, self.choices - width):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        starts, window_counts = find_runs(rolling_min, is_window)
        starts, window_counts = (
            starts[is_window[starts]],
            window_counts[is_window[starts]],
        )
        anchor_positions = (rolling_min[starts] & 0xFFFFF).astype(np.int64)
        return _Pieces(
            starts + scan_start,
            window_counts,
            anchor_positions - starts,
            mix64(hashes[anchor_positions]),
        )


def _hash_words(read_words, length: int) -> np.ndarray:
    """Hash strings of ``length`` bytes. ``read_words`` returns their 64-bit words at a given byte offset."""
    hashes = GOLDEN_GAMMA
    for offset in range(0, length, 8):
        hashes = (
            hashes ^ (read_words(offset) & LOW_BYTE_MASKS[min(8, length - offset)])
        ) * GOLDEN_GAMMA
        hashes ^= hashes >> 32
    return hashes


def _select_candidate_pieces(
    cutter: _AnchorChunker,
    buckets: int,
    hot_level: int,
    shard: pa.Table,
    levels_of: LevelLookup,
) -> pa.Table:
    """Return a shard's distinct pieces with a non-unique anchor, plus their duplicates encoded as repeats."""
    texts = TextBuffer(shard["text"])
    overlap_bytes = cutter.min_bytes - 1
    pieces = cutter.pieces(texts)
    levels = levels_of(pieces.anchors).astype(np.int64)
    pieces = pieces.take(levels > 0)
    levels = levels[levels > 0]
    is_duplicate = _find_duplicate_pieces(texts, pieces, overlap_bytes)
    duplicates = pieces.take(is_duplicate)
    salt_bits = np.maximum(levels[~is_duplicate] - hot_level, 0)
    candidates, masks = _salt_pieces(
        texts, cutter.min_bytes, pieces.take(~is_duplicate), salt_bits
    )

    def build_table(
        starts: np.ndarray,
        window_masks: np.ndarray,
        bucket_hashes: np.ndarray,
        *extra_columns: pa.Array | np.ndarray,
    ) -> pa.Table:
        rows = texts.owners(starts)
        shard_ids = pa.repeat(shard["shard"][0], len(starts))
        return pa.table(
            [
                shard_ids,
                rows,
                starts - texts.offsets[rows],
                window_masks,
                bucket_hashes % buckets,
                *extra_columns,
            ],
            schema=_PIECES,
        )

    lengths = candidates.windows + overlap_bytes
    routing_keys = (candidates.anchors << 6).view(np.int64) + candidates.shifts
    doc_ids = (
        shard["doc_id"].fill_null(_LAST_ID).to_numpy()[texts.owners(candidates.starts)]
    )
    # Slice the pieces from a copy, because Arrow never releases a memoryview passed to it.
    data = texts.data.tobytes()
    contents = pa.array(
        [
            data[start : start + n]
            for start, n in zip(candidates.starts.tolist(), lengths.tolist())
        ],
        pa.binary(),
    )
    candidates_table = build_table(
        candidates.starts, masks, candidates.anchors, routing_keys, doc_ids, contents
    )

    repeat_positions = concat_ranges(duplicates.starts, duplicates.windows)
    run_starts, run_lengths = find_runs(
        repeat_positions >> 6, texts.owners(repeat_positions)
    )
    starts = repeat_positions[run_starts]
    masks = _pack_bits(repeat_positions - np.repeat(starts, run_lengths), run_starts)
    repeats_table = build_table(
        starts, masks, mix64(starts.view(np.uint64)), *[pa.nulls(len(starts))] * 3
    )
    return pa.concat_tables([candidates_table, repeats_table])


def _find_duplicate_pieces(
    texts: TextBuffer, pieces: _Pieces, overlap_bytes: int
) -> np.ndarray:
    """Flag pieces that duplicate an earlier one. Sorts in batches, because periodic text has one piece per byte."""
    is_duplicate = np.zeros(len(pieces.starts), bool)
    for batch_start in range(0, len(is_duplicate), _SORTED_AT_ONCE):
        batch = pieces.take(slice(batch_start, batch_start + _SORTED_AT_ONCE))
        group_keys = (batch.anchors << 6).view(np.int64) + batch.windows - 1
        order, differs = sort_suffixes(
            texts.data, batch.starts, batch.windows + overlap_bytes, group_keys
        )
        is_duplicate[batch_start + order] = ~differs
    return is_duplicate


def _salt_pieces(
    texts: TextBuffer, min_bytes: int, pieces: _Pieces, salt_bits: np.ndarray
) -> tuple[_Pieces, np.ndarray]:
    """Replicate each piece once per salt its windows hash to, with a salted anchor and a bitmask of those windows."""
    piece_indices = np.repeat(np.arange(len(salt_bits)), pieces.windows)
    positions = concat_ranges(pieces.starts, pieces.windows)
    hot_indices = np.flatnonzero(salt_bits[piece_indices])
    salts = np.zeros(len(piece_indices), np.uint64)
    hot_positions = positions[hot_indices]
    hashes = _hash_words(lambda offset: texts.words[hot_positions + offset], min_bytes)
    salts[hot_indices] = hashes >> (64 - salt_bits[piece_indices[hot_indices]]).view(
        np.uint64
    )
    salt_order = hot_indices[
        np.lexsort((salts[hot_indices], piece_indices[hot_indices]))
    ]
    positions[hot_indices], salts[hot_indices] = (
        positions[salt_order],
        salts[salt_order],
    )
    run_starts, _ = find_runs(piece_indices, salts)
    salted = pieces.take(piece_indices[run_starts])
    masks = _pack_bits(positions - pieces.starts[piece_indices], run_starts)
    return salted._replace(anchors=mix64(salted.anchors + salts[run_starts])), masks


def _deduplicate_partition(part: pa.Table, min_bytes: int) -> pa.Table:
    """Keep the first occurrence of each window in ``part`` and emit the rest as repeats, bucketed by shard."""
    part = part.select(_PIECES.names).cast(_PIECES)
    pieces = part.filter(part["piece"].is_valid())
    known_repeats = part.filter(part["piece"].is_null())
    repeat_masks = _find_repeated_windows(pieces, min_bytes)
    distinct_masks = pieces["windows"].to_numpy() ^ repeat_masks
    columns = dict(zip(_PIECES.names, pieces.columns))
    deduplicated = pa.table(columns | {"windows": distinct_masks}, _PIECES)
    new_repeats = pa.table(
        columns
        | {
            "windows": repeat_masks,
            "bucket": pieces["shard"],
            "piece": pa.nulls(len(pieces)),
        },
        _PIECES,
    )
    return pa.concat_tables(
        [
            deduplicated.filter(distinct_masks != 0),
            new_repeats.filter(repeat_masks != 0),
            known_repeats,
        ]
    )


def _find_repeats(bucket: pa.Table, min_bytes: int) -> pa.Table:
    """Return a bucket's repeated windows together with the repeats detected upstream."""
    pieces = bucket.filter(bucket["piece"].is_valid())
    repeat_masks = _find_repeated_windows(pieces, min_bytes)
    new_repeats = (
        pieces.select(["shard", "row", "start"])
        .append_column("windows", pa.array(repeat_masks))
        .filter(repeat_masks != 0)
    )
    known_repeats = bucket.filter(bucket["piece"].is_null()).select(_REPEATS.names)
    return pa.concat_tables(
        table.cast(_REPEATS) for table in (known_repeats, new_repeats)
    )


def _find_repeated_windows(pieces: pa.Table, min_bytes: int) -> np.ndarray:
    """Return a bitmask per piece of the windows that also occur earlier. Pieces with a unique anchor get zero."""
    anchors = pieces["route"].to_numpy() >> 6
    repeat_masks = np.zeros(len(pieces), np.int64)
    order = np.lexsort(
        [
            *(pieces[name].to_numpy() for name in ("start", "row", "shard", "doc_id")),
            anchors,
        ]
    )
    run_starts, run_lengths = find_runs(anchors[order])
    run_starts = run_starts[run_lengths > 1]
    run_lengths = run_lengths[run_lengths > 1]
    for batch in arrays.slices_by_weight(run_lengths, _SORTED_PIECES):
        piece_indices = order[concat_ranges(run_starts[batch], run_lengths[batch])]
        repeat_masks[piece_indices] = _later_windows(
            pieces.take(piece_indices), min_bytes
        )
    return repeat_masks


def _later_windows(pieces: pa.Table, min_bytes: int) -> np.ndarray:
    """Sort the suffixes of ``pieces`` and return a bitmask of repeats per piece. The input must be in corpus order.

    Equal windows have the same anchor offset, so large inputs are sorted a few anchor offsets at a time.
    """
    texts = TextBuffer(pieces["piece"])
    routing_keys = pieces["route"].to_numpy()
    masks = pieces["windows"].to_numpy()
    repeat_masks = np.zeros(len(masks), np.int64)
    for anchor_offsets in np.array_split(
        np.arange(64), min(64, max(1, len(masks) // _SORTED_PIECES))
    ):
        # A window's bit index is the anchor's offset in the piece minus the anchor's offset in the window.
        batch_masks = np.bitwise_or.reduce(
            np.uint64(1 << 63) >> anchor_offsets.view(np.uint64)
        ) >> (~routing_keys & 63).view(np.uint64)
        piece_indices, bits = _unpack_bits(masks & batch_masks.view(np.int64))
        starts = texts.offsets[piece_indices] + bits
        group_keys = routing_keys[piece_indices] - bits
        order, differs = sort_suffixes(
            texts.data, starts, np.full(len(starts), min_bytes), group_keys
        )
        np.add.at(
            repeat_masks,
            piece_indices[order[~differs]],
            np.int64(1) << bits[order[~differs]],
        )
    return repeat_masks


def _remove_repeated_spans(
    min_bytes: int, whole_characters: bool, shard: pa.Table, repeats: pa.Table
) -> pa.Table:
    texts = TextBuffer(shard["text"])
    mask_indices, bits = _unpack_bits(repeats["windows"].to_numpy())
    repeat_positions = np.sort(
        (texts.offsets[repeats["row"].to_numpy()] + repeats["start"].to_numpy())[
            mask_indices
        ]
        + bits
    )
    rows = texts.owners(repeat_positions)
    run_starts, run_lengths = find_runs(
        rows, np.cumsum(np.diff(repeat_positions, prepend=0) > min_bytes)
    )
    starts, ends, rows = (
        repeat_positions[run_starts],
        repeat_positions[run_starts + run_lengths - 1] + min_bytes,
        rows[run_starts],
    )
    if whole_characters:
        for _ in range(3):
            starts += texts.words[starts] & 0xC0 == 0x80
            ends -= (
                (texts.words[ends] & 0xC0 == 0x80)
                & (starts < ends)
                & (ends < texts.offsets[rows + 1])
            )
        starts, ends, rows = (column[starts < ends] for column in (starts, ends, rows))
    span_offsets = np.searchsorted(rows, np.arange(len(texts.offsets)))
    spans = pa.StructArray.from_arrays(
        [starts - texts.offsets[rows], ends - texts.offsets[rows]], ["start", "end"]
    )
    remaining_bytes = np.delete(texts.data, concat_ranges(starts, ends - starts))
    result = {
        "doc_id": shard["doc_id"],
        "n_bytes": texts.lengths,
        "spans": pa.ListArray.from_arrays(span_offsets, spans),
        "kept": binary_array(
            remaining_bytes,
            texts.offsets - lengths_to_offsets(ends - starts)[span_offsets],
        ),
    }
    return pa.table(
        result | {name: shard[name] for name in shard.column_names if name == "columns"}
    )


def _pack_bits(bits: np.ndarray, run_starts: np.ndarray) -> np.ndarray:
    """Pack each run of bit indices, delimited by ``run_starts``, into a 64-bit mask."""
    return np.bitwise_or.reduceat(np.int64(1) << bits, run_starts)


def _unpack_bits(masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the mask index and bit index of every set bit."""
    positions = np.flatnonzero(
        np.unpackbits(masks.astype("<i8").view(np.uint8), bitorder="little")
    )
    return positions >> 6, positions & 63
