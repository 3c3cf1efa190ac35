"""Read WARC archives in parallel byte ranges, verifying record boundaries by chaining from the start of the file.

A task that starts mid-file can only scan for a record's magic bytes, which may also appear in a payload, even as a
complete nested archive. However, each record determines the offset of the next one:

1. Each task lists the candidate records in its range with their successors, then uses pointer jumping to find where
   each chain exits the range.
2. Join-based pointer jumping across ranges keeps the offsets reachable from byte 0 of the file. The number of
   iterations is logarithmic in the number of ranges.
3. Each task reads records starting from the single verified entry offset of its range.
"""

import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from crawlframes.llm.warc_format import (
    ArchiveRange,
    Record,
    resolve_filesystem,
    split_header,
)
from crawlframes.sources.scratch import Scratch, materialize

RANGE_BYTES = 4 << 20
UNREADABLE = "unreadable"

_TASK_BYTES = 64 << 20
_BATCH_BYTES = 8 << 20
_FIELDS_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("record_type", pa.string()),
        ("warc_headers", _FIELDS_TYPE),
        ("http_line", pa.string()),
        ("http_headers", _FIELDS_TYPE),
        ("payload", pa.binary()),
    ]
)


def list_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of the .warc and .warc.gz files in a directory."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(directory).select("path", "length")


def read_archives(archives_df: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read one row per record from the files listed by ``path`` and ``length``, uncompressed or gzipped per record.

    Returns ``path``, the record's ``offset`` and ``length`` in the file, ``record_type``, ``warc_headers`` and
    ``payload``. If the block is an HTTP message, ``http_line`` and ``http_headers`` are parsed out and the body is
    left undecoded. Header names are lowercased.

    If a chain breaks, later boundaries cannot be verified, so the rest of the file is one row of type 'unreadable'.
    Duplicate paths are read once. Null paths, empty files and empty input produce no rows.
    """
    spark = archives_df.sparkSession
    files_df = (
        archives_df.where("path IS NOT NULL AND length > 0")
        .groupBy("path")
        .agg(F.max("length").alias("length"))
    )
    with Scratch(spark) as scratch:
        files_df, size_metrics = scratch.measured(
            files_df, total=F.sum("length"), largest=F.max("length")
        )
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            (size_metrics["total"] or 0) // _TASK_BYTES,
        )
        ranges_df = files_df.selectExpr(
            "*", f"explode(sequence(0L, length - 1, {range_bytes:d}L)) AS offset"
        )
        exits_df = ranges_df.repartition(num_partitions).mapInArrow(
            partial(_find_chain_exits, range_bytes),
            "path string, offset bigint, target bigint",
        )
        entries_df = files_df.selectExpr("path", "length", "0L AS offset")
        for step in range(
            (((size_metrics["largest"] or 1) - 1) // range_bytes).bit_length()
        ):
            exits_df = scratch.table(_double_pointers(exits_df) if step else exits_df)
            reachable_df = entries_df.join(exits_df, ["path", "offset"]).selectExpr(
                "path", "length", "target AS offset"
            )
            entries_df = scratch.table(
                entries_df.union(reachable_df.where("offset < length"))
            )
        entries_df = materialize(entries_df)
    return entries_df.repartition(num_partitions).mapInArrow(
        partial(_read_ranges, range_bytes), from_arrow_schema(_RECORD_SCHEMA)
    )


def base32_sha1(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase base32, as used in WARC-Payload-Digest."""
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")), ""
    )
    return F.translate(
        digits,
        (string.digits + string.ascii_uppercase)[:32],
        string.ascii_uppercase + "234567",
    )


def _double_pointers(pointers_df: DataFrame) -> DataFrame:
    next_hop_df = pointers_df.selectExpr("path", "offset AS target", "target AS beyond")
    return pointers_df.join(next_hop_df, ["path", "target"]).selectExpr(
        "path", "offset", "beyond AS target"
    )


def _open_ranges(
    range_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[dict, int, ArchiveRange]]:
    """Yield each row, the end of the range containing its offset, and an ``ArchiveRange`` from the offset to that end."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        end = min(row["length"], (row["offset"] // range_bytes + 1) * range_bytes)
        filesystem, path = resolve_filesystem(row["path"])
        with filesystem.open_input_file(path) as file:
            yield row, end, ArchiveRange(file, row["offset"], end)


def _find_chain_exits(
    range_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map each candidate record to the first offset in its chain past the range, skipping chains that break earlier."""
    for row, end, archive in _open_ranges(range_bytes, batches):
        pointers = [
            (offset, record.end)
            for offset in archive.magic_offsets()
            if (record := archive.record_at(offset, False))
        ]
        offsets, targets = np.array(pointers, np.int64).reshape(-1, 2).T
        for _ in range(len(offsets).bit_length()):
            successors = np.searchsorted(offsets, targets) % len(offsets)
            targets = np.where(
                offsets[successors] == targets, targets[successors], targets
            )
        exits_range = targets >= end
        paths = pa.repeat(row["path"], int(exits_range.sum()))
        yield pa.record_batch(
            {
                "path": paths,
                "offset": offsets[exits_range],
                "target": targets[exits_range],
            }
        )


def _read_ranges(
    range_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for row, end, archive in _open_ranges(range_bytes, batches):
        offset = row["offset"]
        while offset < end:
            record = archive.record_at(offset)
            next_offset = record.end if record else row["length"]
            records.append(
                (
                    row["path"],
                    offset,
                    next_offset - offset,
                    *_parse_record_content(record),
                )
            )
            offset = next_offset
            buffered_bytes = (
                buffered_bytes + 1024 + (len(record.block) if record else 0)
            )
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*records)), _RECORD_SCHEMA)
                records, buffered_bytes = [], 0
    if records:
        yield pa.record_batch(list(zip(*records)), _RECORD_SCHEMA)


def _parse_record_content(record: Record | None) -> tuple:
    if record is None:
        return UNREADABLE, None, None, None, None
    is_http = record.block and record.fields.get("content-type", "").startswith(
        "application/http"
    )
    message = split_header(record.block) if is_http else (None, None, record.block)
    return record.fields.get("warc-type"), record.fields, *message
