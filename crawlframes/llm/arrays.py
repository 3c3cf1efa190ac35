"""NumPy helpers for processing Arrow batches in Spark tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# LOW_BYTE_MASKS[n] selects the n least significant bytes of a 64-bit word.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# The odd integer nearest to 2 ** 64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def release_memory() -> None:
    """Release unused Arrow memory to the OS so that reused Spark workers don't retain each operator's peak memory."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row and every row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose total weight, excluding the last item, is below ``limit``."""
    starts, _ = find_runs(lengths_to_offsets(weights)[:-1] // limit)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    )


def uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a sliding-window view where element i is the little-endian word in bytes i to i + 7."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array where value i contains the bytes of ``data[offsets[i] : offsets[i + 1]]``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list offsets of a list column, which must not contain nulls."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(), lengths_to_offsets(
        column.value_lengths().to_numpy()
    )


class TextBuffer:
    """A string or binary column stored as a contiguous byte buffer.

    Row i is ``data[offsets[i] : offsets[i + 1]]``. Nulls are treated as empty values.
    """

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        values = column.cast(pa.large_binary()).fill_null(b"")
        values = (
            values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
        )
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        padded = np.append(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            np.zeros(8, np.uint8),
        )
        self.offsets = offsets - offsets[0]
        self.lengths = np.diff(offsets)
        self.data = padded[:-8]
        self.words = uint64_view(padded)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the row that contains each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1
