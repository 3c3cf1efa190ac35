"""Decode response bodies using the charset declared by the server."""

import codecs
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from crawlframes.functions.batches import map_rows

# HTTP/1.1 default for text without a charset parameter.
DEFAULT_CHARSET = "iso-8859-1"

# Groups: name and value. Quoted values may contain semicolons.
_PARAMETER = re.compile(
    r';\s*+([^;=\s]*+)\s*+=\s*+("(?:[^"\\]|\\.)*+"|[^;]*)', re.ASCII
)
_SIMPLE_UTF8_CONTENT_TYPE = r'(?i)\A[^;]*; ?charset=("?)utf-8\1\z'
# Python codecs that accept bytes but are not character sets.
_NON_CHARSET_CODECS = {
    "charmap",
    "idna",
    "punycode",
    "raw-unicode-escape",
    "undefined",
    "unicode-escape",
    "utf-8-sig",
}
# Big-endian byte order marks (BOMs) for the codecs that strip a BOM. Their endian-specific variants preserve it.
_BIG_ENDIAN_BOMS = {"utf-16": codecs.BOM_UTF16_BE, "utf-32": codecs.BOM_UTF32_BE}
_DECODED_BODY_TYPE = pa.struct(
    [("charset", pa.string()), ("html", pa.string()), ("lossy", pa.bool_())]
)


class DecodedBody(NamedTuple):
    charset: str
    html: str
    lossy: bool


def decode_body(body: bytes, content_type: str) -> DecodedBody:
    """Decode a response body. Invalid bytes become U+FFFD and set ``lossy``; unknown charsets fall back to UTF-8."""
    declared_charsets = (
        value
        for name, value in _PARAMETER.findall(content_type)
        if name.lower() == "charset"
    )
    charset = next(declared_charsets, DEFAULT_CHARSET).strip("\"' \t").lower()
    codec = _resolve_codec(charset)
    if codec in _BIG_ENDIAN_BOMS:
        codec += "-be" if body.startswith(_BIG_ENDIAN_BOMS[codec]) else "-le"
    try:
        html, lossy = body.decode(codec), False
    except UnicodeError:
        html, lossy = body.decode(codec, "replace"), True
    if codec == "utf-7":
        # Only UTF-7 can produce lone surrogates, which Spark strings cannot represent.
        sanitized_html = html.encode("utf-16", "surrogatepass").decode(
            "utf-16", "replace"
        )
        return DecodedBody(charset, sanitized_html, lossy or sanitized_html != html)
    return DecodedBody(charset, html, lossy)


def decode_body_column(body: Column, content_type: Column) -> Column:
    """Apply ``decode_body`` to a column and return a struct, or null for a null body.

    Valid UTF-8, which covers most of the web, is decoded in the JVM. Other bodies need a UDF because Spark's built-in
    ``decode`` supports only a few charsets and fails the job on invalid bytes.
    """

    def decode_row(raw_body: bytes | None, header: str) -> DecodedBody | None:
        return None if raw_body is None else decode_body(raw_body, header)

    @F.arrow_udf(from_arrow_type(_DECODED_BODY_TYPE))
    def decode(bodies: pa.Array, content_types: pa.Array) -> pa.Array:
        return map_rows(decode_row, _DECODED_BODY_TYPE, bodies, content_types)

    is_utf8 = content_type.rlike(_SIMPLE_UTF8_CONTENT_TYPE) & F.is_valid_utf8(
        body.cast("string")
    )
    as_utf8 = F.struct(
        F.lit("utf-8").alias("charset"),
        body.cast("string").alias("html"),
        F.lit(False).alias("lossy"),
    )
    # Spark evaluates a Python UDF on every row regardless of the enclosing condition, so pass null for UTF-8 rows.
    return F.when(is_utf8, as_utf8).otherwise(
        decode(F.when(~is_utf8, body), content_type)
    )


def header_value(headers: Column | str, name: str) -> Column:
    """Return the value of the first header matching ``name`` (case-insensitive), or null if there is none."""
    return F.get(
        F.filter(headers, lambda header: F.lower(header["name"]) == name.lower()), 0
    )["value"]


def _resolve_codec(charset: str) -> str:
    try:
        "".encode(charset)
        codec_name = codecs.lookup(charset).name
    except (LookupError, ValueError):
        return "utf-8"
    return "utf-8" if codec_name in _NON_CHARSET_CODECS else codec_name
