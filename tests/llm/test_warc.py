"""All pages and archives in these tests, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import random
from itertools import accumulate

import pytest

from crawlframes.llm import jobs
from crawlframes.llm.warc_reader import list_archives, read_archives
from crawlframes.llm.warc_writer import write_archives
from tests.llm.support import generate_text, table

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_resource_record(block: bytes) -> bytes:
    header = b"WARC/1.0\r\nwarc-type: resource\r\nX-Note: folded\r\n line\r\n"
    return header + b"Content-Length: %d\r\n\r\n%b\r\n\r\n" % (len(block), block)


def stored(record: bytes) -> bytes:
    """Wrap a record in an uncompressed gzip member, so that nested members keep their magic bytes."""
    return gzip.compress(record, 0)


@pytest.mark.parametrize(
    ("name", "wrap"), [("a b%20.warc", bytes), ("a.warc.gz", stored)]
)
@pytest.mark.parametrize("range_bytes", [700, 1 << 20])
def test_archives_nested_in_payloads_are_not_parsed_as_records(
    spark, tmp_path, name, wrap, range_bytes
):
    nested_archive = b"".join(
        wrap(make_resource_record(b"inner %d" % index)) for index in range(25)
    )
    # The last block contains an embedded record that ends at the same offset as the enclosing record.
    blocks = [
        b"",
        nested_archive,
        b"WARC/1.1\r\nContent-Length: 99999999\r\n\r\n",
        b"\x1f\x8b\x08" * 9,
        make_resource_record(b"x")[:-4],
    ] * 2
    records = [wrap(make_resource_record(block)) for block in blocks]
    (tmp_path / name).write_bytes(b"".join(records))
    actual = sorted(
        read_archives(list_archives(spark, str(tmp_path)), range_bytes).collect()
    )
    expected = zip(accumulate(map(len, records), initial=0), map(len, records), blocks)
    assert [(row.offset, row.length, bytes(row.payload)) for row in actual] == list(
        expected
    )
    assert {(row.record_type, row.warc_headers["x-note"]) for row in actual} == {
        ("resource", "folded line")
    }


def test_round_trip_with_version_lines_in_payload_and_long_header(spark, tmp_path):
    payload = "WARC/1.0\r\nName: value\r\n" * 50_000
    url = "http://a.example/" + "x" * 100_000
    archives_df = write_archives(
        table(spark, [(1, url, payload)], PAGES_SCHEMA), str(tmp_path), compressed=False
    )
    (record,) = read_archives(archives_df).collect()
    assert (record.warc_headers["warc-target-uri"], bytes(record.payload)) == (
        url,
        payload.encode(),
    )


def test_remainder_of_corrupt_file_is_reported_as_unreadable(spark, tmp_path):
    valid_record = make_resource_record(b"x" * 300)
    files = {
        "cut.warc": valid_record + valid_record[:-9],
        "cut.warc.gz": stored(valid_record) + stored(valid_record)[:-9],
        "empty.warc": b"",
        "gap.warc": valid_record + b"??" + valid_record,
        "other.warc": b"not an archive",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    manifest = [(f"{tmp_path}/{name}", len(content)) for name, content in files.items()]
    actual = read_archives(
        table(spark, [*manifest, manifest[0], (None, 5)], "path string, length bigint"),
        256,
    ).collect()
    assert [
        (row.path.rpartition("/")[2], row.record_type) for row in sorted(actual)
    ] == [
        *(
            (name, record_type)
            for name in ("cut.warc", "cut.warc.gz", "gap.warc")
            for record_type in ("resource", "unreadable")
        ),
        ("other.warc", "unreadable"),
    ]
    assert sum(row.length for row in actual) == sum(map(len, files.values()))


def test_archived_pages_round_trip(spark, tmp_path):
    bodies = [
        None,
        "",
        "é😀\r\n\r\n",
        make_resource_record(b"inner").decode(),
        generate_text(random.Random(16), 300_000),
        *["copy"] * 30,
    ]
    rows = [
        (n - 3, None if n % 2 else "http://a.example/é \r\nX: y", body)
        for n, body in enumerate(bodies)
    ]
    table(spark, rows, PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    payloads = {page_id: (body or "").encode() for page_id, _, body in rows}
    max_id_by_payload = {payload: page_id for page_id, payload in payloads.items()}
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if max_id_by_payload[payload] == page_id
            else ("revisit", max_id_by_payload[payload])
        )
        for page_id, payload in payloads.items()
    ]
    assert (
        sorted(
            map(
                tuple,
                jobs.archived_pages(spark, str(tmp_path), f"{tmp_path}/out").collect(),
            )
        )
        == expected
    )
    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in (tmp_path / "out").iterdir()
    )
    assert (
        archive_bytes.count(b"WARC/1.1\r\n") == len(rows)
        and archive_bytes.count(b"\r\n\r\ncopy") == 1
    )
    assert (
        b"WARC-Target-URI: http://a.example/%C3%A9%20%0D%0AX:%20y\r\n" in archive_bytes
    )


def test_uncompressed_archives_with_small_payloads_and_null_or_duplicate_ids(
    spark, tmp_path
):
    rows = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        (3, "u", "abc"),
        (4, "u", "abc"),
        (4, "u", "abc"),
        (None, "u", "abc"),
    ]
    pages_df = table(spark, rows, PAGES_SCHEMA)
    actual = read_archives(
        write_archives(pages_df, str(tmp_path), min_revisit_bytes=3, compressed=False)
    ).collect()
    expected = [("response", b"ab"), ("response", b"abc"), ("revisit", b"")] * 2
    assert sorted((row.record_type, bytes(row.payload)) for row in actual) == sorted(
        expected
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path))


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert (
        read_archives(
            write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path))
        ).collect()
        == []
    )
    assert not list(tmp_path.iterdir())
