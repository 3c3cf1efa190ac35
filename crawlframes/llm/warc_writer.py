"""Write pages as WARC archives, deduplicating payloads with revisit records."""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframes.llm.warc_format import (
    resolve_filesystem,
    serialize_header,
    serialize_record,
)
from crawlframes.operators.skew import lookup
from crawlframes.sources.folders import Folder
from crawlframes.sources.scratch import Scratch, materialize

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def write_archives(
    pages_df: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    compressed: bool = True,
    date: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to an empty folder, with one archive per task.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest id is written as a
    response record and the rest as revisit records. All records use ``date``, which defaults to the current time.
    Returns each archive's ``path``, ``length`` and number of ``records``. Archives are written to a temporary file and
    renamed on completion, and a retried task overwrites its own output.

    Null HTML becomes an empty payload and a null URL becomes 'about:blank'. Duplicate rows are all written. A page
    with a null id gets a random record id and is never the target of a revisit. Other columns are ignored. Empty input
    produces no archives.
    """
    output_folder = Folder(pages_df.sparkSession, folder)
    if output_folder.names():
        raise FileExistsError(f"{folder} is not empty")
    payloads_df = pages_df.selectExpr(
        "CAST(page_id AS bigint) AS page_id",
        "CAST(coalesce(url, 'about:blank') AS binary) AS url",
        "CAST(coalesce(html, '') AS binary) AS payload",
    )
    # Deduplicate on SHA-256. Records store SHA-1 by WARC convention, but it is vulnerable to collision attacks.
    payloads_df = payloads_df.withColumn("digest", F.expr("unhex(sha2(payload, 256))"))
    warc_date = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with Scratch(pages_df.sparkSession) as scratch:
        digests_df = scratch.table(
            payloads_df.filter(F.length("payload") >= min_revisit_bytes).select(
                "digest", "page_id"
            )
        )
        originals_df = scratch.table(
            digests_df.groupBy("digest")
            .agg(F.expr("max(page_id) AS original"), F.expr("count(*) AS copies"))
            .filter("copies > 1")
            .drop("copies")
        )
        records_df = lookup(payloads_df, originals_df, "digest", "left").select(
            "page_id", "url", "payload", "original"
        )
        write_partition = partial(
            _write_archive, output_folder.create(), compressed, warc_date
        )
        return materialize(
            records_df.mapInArrow(
                write_partition, "path string, length bigint, records bigint"
            )
        )


def extract_page_id(record_id: Column) -> Column:
    """Extract the page id from a WARC-Record-ID or WARC-Refers-To written by ``write_archives``; otherwise null."""
    return F.regexp_extract(record_id, r"\A<urn:page:(-?[0-9]+):", 1).try_cast("bigint")


def _write_archive(
    folder: str, compressed: bool, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for page in zip(*(column.to_pylist() for column in batch.columns))
    )
    if (first_page := next(pages, None)) is None:
        return
    (filesystem, root), filename = (
        resolve_filesystem(folder),
        f"part-{TaskContext.get().partitionId():07d}.warc" + ".gz" * compressed,
    )
    temp_path = f"{root}/.{filename}.{uuid.uuid4().hex}"
    bytes_written = 0
    record_count = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as archive:
        for page in chain([first_page], pages):
            bytes_written += archive.write(
                serialize_record(*_build_record(date, *page), compressed)
            )
            record_count += 1
    filesystem.move(temp_path, f"{root}/{filename}")
    yield pa.record_batch(
        {
            "path": [f"{folder}/{filename}"],
            "length": [bytes_written],
            "records": [record_count],
        }
    )


def _build_record(
    date: str, page_id: int | None, url: bytes, payload: bytes, original_id: int | None
) -> tuple[dict, bytes]:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http_header = serialize_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    is_revisit = original_id is not None and original_id != page_id
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": (
            f"<{uuid.uuid4().urn}>"
            if page_id is None
            else f"<urn:page:{page_id}:{digest}>"
        ),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        return (
            fields
            | {
                "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
                "WARC-Refers-To": f"<urn:page:{original_id}:{digest}>",
            },
            http_header,
        )
    return fields, http_header + payload
