"""Tokenize texts using a ``tokenizers`` tokenizer file. Token ids are packed as little-endian uint32."""

import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from crawlframes.llm.arrays import (
    TextBuffer,
    binary_array,
    lengths_to_offsets,
    concat_ranges,
)
from crawlframes.llm.words import find_words, hash_words

ID_BYTES = 4

# Each cache uses 16 bytes per slot and 4 bytes per token id, 56 MB in total.
_CACHE_SLOTS = 1 << 21
_CACHE_IDS = 6 << 20
_STRINGS_PER_CALL = 500
_PROBE_TEXT = (
    "  Two  words,\tit's. 12 3 ,a.b.,)\n\nEnd\r\x0b\x0c \N{COMBINING ACUTE ACCENT}e ΩΣ "
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes UTF-8 texts without adding special tokens. Broadcast it so that each worker initializes it only once.

    Some tokenizers discard whitespace and split both on it and before a comma or period that follows a word. A probe
    text detects this behavior. Such tokenizers can encode a text word by word, and words repeat so often that a bounded
    cache of their token ids, keyed by a 64-bit hash, avoids most of the work.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")

    def encode(self, column: pa.Array) -> pa.Array:
        """Return the packed token ids of each text. Null text produces no tokens."""
        texts = TextBuffer(column)
        return (
            self._encode_words(texts)
            if self._goes_by_words
            else self._encode_whole(texts)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> "_WordCache":
        return _WordCache()

    @cached_property
    def _goes_by_words(self) -> bool:
        probe = TextBuffer(pa.array([_PROBE_TEXT]))
        return self._encode_words(probe) == self._encode_whole(probe)

    def _encode_whole(self, texts: TextBuffer) -> pa.Array:
        ids, counts = self._tokenize(texts, texts.offsets[:-1], texts.lengths)
        return binary_array(ids, lengths_to_offsets(counts))

    def _encode_words(self, texts: TextBuffer) -> pa.Array:
        punct_positions = np.flatnonzero(
            (texts.data == ord(",")) | (texts.data == ord("."))
        )
        prev_bytes = texts.data[punct_positions - 1]
        starts, lengths = find_words(
            texts, punct_positions[(prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))]
        )
        hashes = hash_words(texts, starts, lengths)
        cache_offsets, counts, is_cached = self._cache.find(hashes)
        new_hashes, first_indices, inverse = np.unique(
            hashes[~is_cached], return_index=True, return_inverse=True
        )
        new_ids, new_counts = self._tokenize(
            texts, starts[~is_cached][first_indices], lengths[~is_cached][first_indices]
        )
        cache_offsets[~is_cached], counts[~is_cached] = (
            self._cache.add(new_hashes, new_ids, new_counts)[inverse],
            new_counts[inverse],
        )
        offsets = lengths_to_offsets(counts)[np.searchsorted(starts, texts.offsets)]
        return binary_array(
            self._cache.ids[concat_ranges(cache_offsets, counts)], offsets
        )

    def _tokenize(
        self, texts: TextBuffer, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the given byte ranges and return the concatenated ids and the token count per range."""
        data = memoryview(texts.data)
        spans = np.column_stack([starts, starts + lengths])
        ids, counts = [np.zeros(0, "<u4")], []
        for batch_start in range(0, len(spans), _STRINGS_PER_CALL):
            strings = [
                str(data[start:end], "utf-8", "replace")
                for start, end in spans[
                    batch_start : batch_start + _STRINGS_PER_CALL
                ].tolist()
            ]
            batch_ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), "<u4"))
            counts += map(len, batch_ids)
        return np.concatenate(ids), np.array(counts, np.int64)


class _WordCache:
    """Maps word hashes to ranges of ``ids``. There is no eviction, as the first word in a slot tends to be frequent."""

    def __init__(self):
        self._slots = np.zeros(
            _CACHE_SLOTS,
            [("hash", np.uint64), ("place", np.int32), ("count", np.int32)],
        )
        self.ids = np.zeros(_CACHE_IDS, "<u4")
        self._used = 0

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        slots = self._slots.take((hashes % _CACHE_SLOTS).view(np.int64))
        return (
            slots["place"].astype(np.int64),
            slots["count"].astype(np.int64),
            slots["hash"] == hashes,
        )

    def add(
        self, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Append new words' ids and return their offsets. If the cache is full, the next call overwrites them."""
        offsets = self._used + lengths_to_offsets(counts)[:-1]
        end = self._used + len(ids)
        if end > len(self.ids):
            self.ids = np.resize(self.ids, end + len(ids))
        self.ids[self._used : end] = ids
        if end <= _CACHE_IDS:
            is_free = self._slots["hash"][hashes % _CACHE_SLOTS] == 0
            entries = np.rec.fromarrays(
                [hashes[is_free], offsets[is_free], counts[is_free]], self._slots.dtype
            )
            self._slots[hashes[is_free] % _CACHE_SLOTS], self._used = entries, end
        return offsets
