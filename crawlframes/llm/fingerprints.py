"""Context-triggered piecewise hashing (Kornblum, 2006): fuzzy hashes in which a local edit has only a local effect.

A chunk ends wherever the rolling hash of the last seven bytes falls into the lowest ``1 / block size`` of its range,
so an edit only shifts nearby boundaries. Chunk lengths are limited to between 0.5 and 2.5 times the block size, so
repetitive text produces neither too many chunks nor one oversized chunk. Each chunk hashes to one character. The
format is ``block size:signature:signature at twice the block size``. Fingerprints are not compatible with other tools.
"""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlframes.llm.arrays import GOLDEN_GAMMA, LOW_BYTE_MASKS, mix64, uint64_view

WINDOW_BYTES = 7
MIN_BLOCK_SIZE = 3
# Target length used to choose the block size. Signatures of repetitive text can be a few times longer.
SIGNATURE_LENGTH = 64
# Without a common substring of this length, any similarity between signatures is treated as coincidental.
MIN_COMMON_SUBSTRING = 4

_BASE64 = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
_SCAN_BYTES = 1 << 20


def fingerprint(text: Column) -> Column:
    """Compute a deterministic fingerprint of the full text's UTF-8 bytes. Null and empty text return '3::'."""

    @F.arrow_udf("string")
    def piecewise_hash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(value.as_py() or b"") for value in texts], pa.string()
        )

    return piecewise_hash(text.cast("binary"))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the similarity of two fingerprints, from 0 to 1; null if either is null, and 1 if they are equal.

    Signatures with the same block size score ``1 - edit distance / longer length``, and the highest score is returned.
    Fingerprints whose block sizes differ by more than a factor of two have no comparable signatures and score 0.
    """
    (left_size, left_fine, left_coarse), (right_size, right_fine, right_coarse) = (
        _parts(left),
        _parts(right),
    )
    return (
        F.when(left == right, 1.0)
        .when(
            left_size == right_size,
            F.greatest(
                _signature_similarity(left_fine, right_fine),
                _signature_similarity(left_coarse, right_coarse),
            ),
        )
        .when(
            left_size == 2 * right_size, _signature_similarity(left_fine, right_coarse)
        )
        .when(
            2 * left_size == right_size, _signature_similarity(left_coarse, right_fine)
        )
        .when(left != right, 0.0)
    )


def _parts(fingerprint: Column) -> tuple[Column, Column, Column]:
    block_size = F.substring_index(fingerprint, ":", 1)
    signatures = F.substring_index(fingerprint, ":", -2)
    return (
        block_size.try_cast("bigint"),
        F.substring_index(signatures, ":", 1),
        F.substring_index(signatures, ":", -1),
    )


def _signature_similarity(left: Column, right: Column) -> Column:
    shares_substring = F.concat_ws(":", left, right).rlike(
        rf"\A[^:]*?([^:]{{{MIN_COMMON_SUBSTRING}}})[^:]*+:.*?\1"
    )
    distance = F.levenshtein(left, right) / F.greatest(
        F.length(left), F.length(right), F.lit(1)
    )
    return F.when(shares_substring, 1 - distance).otherwise(0.0)


def _compute_fingerprint(data: bytes) -> str:
    """Fingerprint ``data``, estimating the block size from its length and halving it while there are too few chunks."""
    block_size = MIN_BLOCK_SIZE
    while block_size * SIGNATURE_LENGTH < len(data):
        block_size *= 2
    hashes = _rolling_hashes(data)
    fine_ends = _find_chunk_boundaries(hashes, block_size)
    coarse_ends = _find_chunk_boundaries(hashes, 2 * block_size)
    while block_size > MIN_BLOCK_SIZE and len(fine_ends) < SIGNATURE_LENGTH // 2:
        block_size //= 2
        fine_ends, coarse_ends = _find_chunk_boundaries(hashes, block_size), fine_ends
    return f"{block_size}:{_build_signature(data, fine_ends)}:{_build_signature(data, coarse_ends)}"


def _rolling_hashes(data: bytes) -> np.ndarray:
    """Hash every window except the last. A window read as an integer is already a base-256 rolling polynomial."""
    hashes = np.empty(max(0, len(data) - WINDOW_BYTES), np.uint32)
    for start in range(0, len(hashes), _SCAN_BYTES):
        windows = (
            uint64_view(np.frombuffer(data, np.uint8))[start : start + _SCAN_BYTES]
            & LOW_BYTE_MASKS[WINDOW_BYTES]
        )
        hashes[start : start + _SCAN_BYTES] = mix64(windows + GOLDEN_GAMMA)
    return hashes


def _find_chunk_boundaries(hashes: np.ndarray, block_size: int) -> list[int]:
    """Return the chunk end offsets.

    A chunk ends at the first trigger after half a block. If the next two blocks contain no trigger, it ends at their
    minimum hash.
    """
    trigger_threshold = 2**32 // block_size - 1
    lookahead = 2 * block_size
    # Clamp all triggers to the same value so that argmin returns the first one.
    clamped = np.maximum(hashes, trigger_threshold)
    chunk_ends = []
    pos = max(0, block_size // 2 - WINDOW_BYTES)
    while pos < len(clamped):
        min_pos = pos + int(clamped[pos : pos + lookahead].argmin())
        if pos + lookahead > len(clamped) and clamped[min_pos] > trigger_threshold:
            break
        chunk_ends.append(min_pos + WINDOW_BYTES)
        pos = min_pos + block_size // 2
    return chunk_ends


def _build_signature(data: bytes, chunk_ends: list[int]) -> str:
    chunks = pairwise([0, *chunk_ends, len(data)])
    return "".join(
        [
            _BASE64[xxhash.xxh3_64_intdigest(data[start:end]) % 64]
            for start, end in chunks
            if end
        ]
    )
