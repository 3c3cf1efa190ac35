"""Pack examples into training sequences under three simultaneous limits, using dot-product vector bin packing.

Each step adds the piece that fits and whose demand vector has the largest weighted dot product with the remaining
capacity (Panigrahy et al., "Heuristics for vector bin packing", 2011). A sequence with little loss-token capacity left
therefore favours long prompts, and one with few segments left favours long examples.

Each task packs its own partition from a bounded pool, so no shuffle is needed.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import astuple, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from crawlframes.llm.arrays import release_memory, slices_by_weight
from crawlframes.llm.tokens import ID_BYTES, Encoder

POOL_PIECES = 4096

_PACKED_SCHEMA = pa.schema(
    [
        *(
            (name, pa.int64())
            for name in (
                "sequence_id",
                "offset",
                "doc_id",
                "example_id",
                "doc_tokens",
                "start",
            )
        ),
        *((name, pa.int64()) for name in ("length", "loss_tokens")),
        *((name, pa.binary()) for name in ("ids", "loss_mask")),
    ]
)
# Every task ends with a partially filled sequence. This much input per task keeps those to about one in a thousand.
_MIN_TASK_BYTES = 4 << 20
_SLICE_BYTES = 1 << 20
_BATCH_TOKENS = 1 << 19


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss-contributing tokens per sequence."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError(f"Every limit must be at least 1: {self}")


class _Piece(NamedTuple):
    doc_id: int | None
    example_id: int
    doc_tokens: int
    start: int
    length: int
    loss_tokens: int
    ids: bytes
    loss_mask: bytes | None


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pool_size: int = POOL_PIECES,
) -> DataFrame:
    """Pack rows of ``doc_id``, ``ids`` (little-endian uint32) and ``loss_mask`` (one byte per token, 0 for no loss).

    An example is kept intact if it fits in a sequence, and is otherwise split into the longest pieces that do. Returns
    one row per piece: ``sequence_id``, ``offset`` in the sequence, ``doc_id``, ``example_id``, ``doc_tokens``,
    ``start`` in the example, ``length``, ``loss_tokens``, ``ids`` and ``loss_mask``. Each token is in exactly one piece.

    Tokens past the end of the mask, or with a null mask, contribute to the loss. Null or empty ``ids`` produce no
    pieces. Each row gets its own ``example_id``, even if its ``doc_id`` is null or duplicated. Ties between pieces are
    broken by input order. Other columns are ignored, and empty input produces an empty result.
    """
    return _pack(
        examples,
        F.col("ids"),
        F.col("loss_mask"),
        lambda *columns: columns,
        limits,
        pool_size,
    )


def pack_texts(
    texts: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt_col: str | None = None,
    pool_size: int = POOL_PIECES,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_token_id``, and pack as in ``pack_examples``, all in a single pass.

    For instruction data, ``prompt_col`` names a column whose tokens are prepended and masked from the loss. A null text
    or prompt is treated as empty, so every row has at least one token.
    """
    encoder = texts.sparkSession.sparkContext.broadcast(Encoder(tokenizer_path))
    eos = eos_token_id.to_bytes(ID_BYTES, "little")

    def tokenize(prompts: pa.Array, bodies: pa.Array) -> tuple[pa.Array, pa.Array]:
        prompt_ids = encoder.value.encode(prompts)
        masks = [
            bytes(len(ids) // ID_BYTES) if prompt_col else None
            for ids in prompt_ids.to_pylist()
        ]
        return pc.binary_join_element_wise(
            prompt_ids, encoder.value.encode(bodies), eos, b""
        ), pa.array(masks, pa.binary())

    return _pack(
        texts,
        F.col(prompt_col) if prompt_col else F.lit(None),
        F.col("text"),
        tokenize,
        limits,
        pool_size,
    )


def _pack(
    df: DataFrame,
    first_col: Column,
    second_col: Column,
    to_ids_and_mask: Callable,
    limits: SequenceLimits,
    pool_size: int,
) -> DataFrame:
    def iter_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            sizes = sum(
                pc.binary_length(column).fill_null(0).to_numpy()
                for column in batch.columns[1:]
            )
            for doc_ids, *payload in (
                batch[row_slice].columns
                for row_slice in slices_by_weight(sizes, _SLICE_BYTES)
            ):
                yield from zip(
                    *(
                        column.to_pylist()
                        for column in (doc_ids, *to_ids_and_mask(*payload))
                    )
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A retried task has the same partition id, so it assigns the same ids.
        base_id = TaskContext.get().partitionId() << 33
        pieces = (
            piece
            for example_id, (doc_id, ids, mask) in enumerate(
                iter_examples(batches), base_id
            )
            for piece in _split_example(doc_id, example_id, ids or b"", mask, limits)
        )
        yield from _to_record_batches(
            enumerate(_pack_sequences(pieces, limits, pool_size), base_id)
        )
        release_memory()

    payload_cols = [
        first_col.cast("binary").alias("first"),
        second_col.cast("binary").alias("second"),
    ]
    num_partitions = min(max(1, _estimate_size_bytes(df) // _MIN_TASK_BYTES), 1 << 30)
    input_df = df.select(F.col("doc_id").cast("bigint"), *payload_cols).coalesce(
        num_partitions
    )
    return input_df.mapInArrow(pack_partition, from_arrow_schema(_PACKED_SCHEMA))


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the total file size for a table, or a very large number if unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _split_example(
    doc_id: int | None,
    example_id: int,
    ids: bytes,
    mask: bytes | None,
    limits: SequenceLimits,
) -> Iterator[_Piece]:
    num_tokens, start = len(ids) // ID_BYTES, 0
    if mask is not None:
        mask = mask[:num_tokens].ljust(num_tokens, b"\1")
    while start < num_tokens:
        end = min(num_tokens, start + limits.tokens)
        loss_indices = (
            range(end - start)
            if mask is None
            else np.flatnonzero(np.frombuffer(mask[start:end], np.uint8))
        )
        if len(loss_indices) > limits.loss_tokens:
            end = start + int(loss_indices[limits.loss_tokens])
        payload = ids[start * ID_BYTES : end * ID_BYTES], mask and mask[start:end]
        yield _Piece(
            doc_id,
            example_id,
            num_tokens,
            start,
            end - start,
            min(len(loss_indices), limits.loss_tokens),
            *payload,
        )
        start = end


def _pack_sequences(
    pieces: Iterable[_Piece], limits: SequenceLimits, pool_size: int
) -> Iterator[list[_Piece]]:
    """Pack one pool at a time. A pool's last sequences had the fewest candidates, so their pieces are carried over."""
    pool = []
    for piece in pieces:
        pool.append(piece)
        if len(pool) >= pool_size:
            packed = _pack_by_dot_product(pool, limits)
            pool = []
            while len(pool) + len(packed[-1]) <= pool_size // 8:
                pool += packed.pop()
            yield from packed
    yield from _pack_by_dot_product(pool, limits)


def _pack_by_dot_product(
    pool: list[_Piece], limits: SequenceLimits
) -> list[list[_Piece]]:
    """Greedily fill one sequence at a time, weighting each dimension by the pool's demand-to-capacity ratio."""
    capacity = np.array(astuple(limits), float)
    demands = np.array(
        [[p.length for p in pool], [1] * len(pool), [p.loss_tokens for p in pool]],
        float,
    )
    weights = demands.sum(axis=1) / capacity**3
    pending, sequences = np.ones(len(pool), bool), []
    while pending.any():
        remaining_capacity = capacity.copy()
        fits = pending.copy()
        sequence = []
        while fits.any():
            best = (((weights * remaining_capacity) @ demands) * fits).argmax()
            sequence.append(pool[best])
            remaining_capacity -= demands[:, best]
            pending[best] = False
            fits = pending & (demands <= remaining_capacity[:, None]).all(axis=0)
        sequences.append(sequence)
    return sequences


def _to_record_batches(
    sequences: Iterable[tuple[int, list[_Piece]]],
) -> Iterator[pa.RecordBatch]:
    rows, num_tokens = [], 0
    for sequence_id, pieces in sequences:
        offset = 0
        for piece in pieces:
            rows.append((sequence_id, offset, *piece))
            offset += piece.length
        if (num_tokens := num_tokens + offset) >= _BATCH_TOKENS:
            yield pa.record_batch(list(zip(*rows)), _PACKED_SCHEMA)
            rows, num_tokens = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), _PACKED_SCHEMA)
