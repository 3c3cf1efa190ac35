"""Memory-efficient row-wise mapping of Python functions over Arrow batches."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa

SLICE_BYTES = 1 << 18
# Workers hold a full batch and its result in memory, and row-wise functions don't benefit from large batches.
SMALL_BATCH_CONFIG = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)}


def map_rows(func: Callable, result_type: pa.DataType, *columns: pa.Array) -> pa.Array:
    """Apply ``func`` to each row of ``columns``.

    Pages and links are many times larger as Python objects than in Arrow, and reused workers retain their peak memory.
    To limit memory usage, the batch is converted one slice at a time and unused memory is released after each batch.
    """
    pool = pa.system_memory_pool()
    slices = (
        (column.to_pylist() for column in batch_slice)
        for batch_slice in _iter_slices(columns)
    )
    results = (
        pa.array(list(map(func, *values)), result_type, memory_pool=pool)
        for values in slices
    )
    result = pa.concat_arrays(list(results), pool)
    pool.release_unused()
    pa.default_memory_pool().release_unused()
    return result


def _iter_slices(columns: Sequence[pa.Array]) -> Iterator[Sequence[pa.Array]]:
    """Yield consecutive slices of the columns, each at most ``SLICE_BYTES`` unless it is a single row."""
    midpoint = len(columns[0]) // 2
    if not midpoint or sum(column.nbytes for column in columns) <= SLICE_BYTES:
        yield columns
    else:
        yield from _iter_slices([column[:midpoint] for column in columns])
        yield from _iter_slices([column[midpoint:] for column in columns])
