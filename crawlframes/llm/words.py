"""Split a batch of texts into words on ASCII whitespace, and compute the words' byte offsets and hashes."""

import numpy as np
import xxhash

from crawlframes.llm.arrays import GOLDEN_GAMMA, LOW_BYTE_MASKS, TextBuffer, mix64

_LONG_WORD_BYTES = 32


def find_words(
    texts: TextBuffer, split_offsets: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and length of every word. Words are also split before each byte in ``split_offsets``."""
    in_word = np.zeros(len(texts.data) + 2, bool)
    in_word[1:-1] = (texts.data != 0x20) & ((texts.data < 0x09) | (texts.data > 0x0D))
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[texts.offsets] = True
    if split_offsets is not None:
        is_boundary[split_offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    return starts, np.flatnonzero(is_boundary & in_word[:-1]) - starts


def hash_words(
    texts: TextBuffer, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word."""
    hashes = mix64(
        lengths.view(np.uint64) * GOLDEN_GAMMA
        ^ (texts.words[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    )
    for offset in range(8, _LONG_WORD_BYTES, 8):
        active_indices = np.flatnonzero(lengths > offset)
        chunks = (
            texts.words[starts[active_indices] + offset]
            & LOW_BYTE_MASKS[np.minimum(lengths[active_indices] - offset, 8)]
        )
        hashes[active_indices] = mix64(hashes[active_indices] ^ chunks)
    for index in np.flatnonzero(lengths > _LONG_WORD_BYTES):
        hashes[index] = xxhash.xxh3_64_intdigest(
            texts.data[starts[index] : starts[index] + lengths[index]]
        )
    return hashes
