"""Serialize and parse WARC records (ISO 28500), either uncompressed or as one gzip member per record."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs

_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
# Matches the version line and field lines. Stops at the first other line, so false positives are rejected early.
_HEADER_LINES = re.compile(
    _VERSION_LINE.pattern + rb"(?:(?:[\w!#$%&'*+.^`|~-]++:|[ \t])[^\n]*+(?<=\r)\n)*+"
)
_GZIP_MEMBER = re.compile(b"\x1f\x8b\x08")
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_MAGIC_BYTES = 10
_MAX_HEADER_BYTES = 16 << 20
_INITIAL_READ_BYTES = 4 << 10
_MAX_READ_BYTES = 1 << 20


class Record(NamedTuple):
    """A parsed WARC record with lowercase field names. ``end`` is the file offset where the next record must start."""

    end: int
    fields: dict[str, str]
    block: bytes


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI (not percent-encoded) to an Arrow filesystem and a path within it."""
    scheme, authority, path = re.fullmatch(
        r"(?s)(?:([a-z][a-z0-9+.-]*):(//[^/]*)?)?(.*)", uri
    ).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), path
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{authority or '//'}/"
    )
    return filesystem, root.rstrip("/") + path


def serialize_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, including the terminating blank line."""
    return (
        "\r\n".join(
            [start_line, *(f"{name}: {value}" for name, value in fields.items())]
        ).encode()
        + _BLANK_LINE
    )


def serialize_record(
    fields: Mapping[str, object], block: bytes, compressed: bool
) -> bytes:
    record = (
        serialize_header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )
    return zlib.compress(record, 1, _GZIP_WBITS) if compressed else record


def split_header(data: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a message into its start line, header fields and body. Unfolds lines and joins repeated fields."""
    header, _, body = data.partition(_BLANK_LINE)
    start_line, *lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    fields = {}
    for line in lines:
        name, _, value = line.partition(":")
        name = name.lower()
        fields[name] = (
            f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
        )
    return start_line, fields, body


class ArchiveRange:
    """The byte range ``start`` to ``end`` of an open archive. Records starting in it are read past ``end`` if needed."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self._file = file
        self._start = start
        self._end = end
        self._size = file.size()
        self._compressed = bool(_GZIP_MEMBER.match(file.read_at(_MAGIC_BYTES, 0)))
        self._data = file.read_at(end - start + _MAGIC_BYTES, start)

    def magic_offsets(self) -> Iterator[int]:
        """Return candidate record offsets found by magic bytes, including false positives inside payloads."""
        matches = (_GZIP_MEMBER if self._compressed else _VERSION_LINE).finditer(
            self._data
        )
        return (
            offset
            for match in matches
            if (offset := self._start + match.start()) < self._end
        )

    def record_at(self, offset: int, include_block: bool = True) -> Record | None:
        """Return the record at ``offset``, or None if no complete, well-formed record starts there."""
        return (self._gzip_record if self._compressed else self._plain_record)(
            offset, include_block
        )

    def _read(self, offset: int, length: int) -> bytes:
        buffer_offset = offset - self._start
        if buffer_offset + length <= len(self._data):
            return self._data[buffer_offset : buffer_offset + length]
        return (
            self._file.read_at(min(length, self._size - offset), offset)
            if offset < self._size
            else b""
        )

    def _plain_record(self, offset: int, include_block: bool) -> Record | None:
        read_size = _INITIAL_READ_BYTES
        while (
            _is_truncated_header(prefix := self._read(offset, read_size))
            and len(prefix) == read_size < _MAX_HEADER_BYTES
        ):
            read_size *= 4
        if not (parsed := _parse_record_header(prefix)):
            return None
        fields, block_start, length = parsed
        block_end = offset + block_start + length
        if self._read(block_end, len(_BLANK_LINE)) != _BLANK_LINE:
            return None
        block = self._read(block_end - length, length) if include_block else b""
        return Record(block_end + len(_BLANK_LINE), fields, block)

    def _gzip_record(self, offset: int, include_block: bool) -> Record | None:
        """Decompress a whole gzip member, which is the only way to find its end. Discards the block unless requested."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        decompressed_size = 0
        read_size = _INITIAL_READ_BYTES
        while not decompressor.eof:
            if not (chunk := decompressor.unconsumed_tail):
                chunk = self._read(offset, read_size)
                offset = offset + len(chunk)
                read_size = min(4 * read_size, _MAX_READ_BYTES)
            try:
                part = decompressor.decompress(chunk, _MAX_READ_BYTES)
            except zlib.error:
                return None
            if not chunk and not part:
                return None
            if include_block or decompressed_size < _MAX_HEADER_BYTES:
                parts.append(part)
            decompressed_size += len(part)
        if not (parsed := _parse_record_header(data := b"".join(parts))):
            return None
        fields, block_start, length = parsed
        if decompressed_size != block_start + length + len(_BLANK_LINE):
            return None
        return Record(
            offset - len(decompressor.unused_data),
            fields,
            data[block_start : block_start + length * include_block],
        )


def _is_truncated_header(data: bytes) -> bool:
    return (
        bool(match := _HEADER_LINES.match(data)) and data.find(b"\n", match.end()) < 0
    )


def _parse_record_header(data: bytes) -> tuple[dict[str, str], int, int] | None:
    """Return the fields, block offset and block length of the header at the start of ``data``, or None if invalid."""
    if not (match := _HEADER_LINES.match(data)) or not (
        header := data[: match.end() + 2]
    ).endswith(_BLANK_LINE):
        return None
    _, fields, _ = split_header(header)
    length = fields.get("content-length", "")
    return (
        (fields, len(header), int(length))
        if re.fullmatch("[0-9]{1,18}", length)
        else None
    )
