"""Tests for decoding response bodies. The corrupt bodies are synthetic."""

from crawlframes.operators import pages
from crawlframes.sources.bodies import decode_bodies
from tests.support import assert_rows

# Each case is (content type, body, expected charset, expected text, whether decoding is lossy).
CASES = [
    ("text/html", b"\x80\xe9", "iso-8859-1", "\x80é", False),
    ("text/html; charset=utf-8", b"", "utf-8", "", False),
    ("text/html;CharSet='UTF-8' ;charset=x", b"\xef\xbb\xbfa", "utf-8", "﻿a", False),
    ("text/html; charset=utf-8", b"\xef\xbf\xbd", "utf-8", "�", False),
    ("text/html; charset=utf-8", b"\xf0\x9f\x8fa\xc0\xaf", "utf-8", "�a��", True),
    ("text/html; charset=utf-8", b"\xed\xa0\x80", "utf-8", "�" * 3, True),
    ("text/html; charset=utf-8", b"\xf4\x90\x80\x80", "utf-8", "�" * 4, True),
    ("text/html; xcharset=a; charset=iso-8859-2", b"\xbe", "iso-8859-2", "ž", False),
    ("text/html; charset=windows-1250", b"\x9e\x81", "windows-1250", "ž�", True),
    ("text/html; charset=", "ž".encode(), "", "ž", False),
    (
        "text/html; charset=unicode_escape",
        rb"\ud800",
        "unicode_escape",
        r"\ud800",
        False,
    ),
    ("text/html; charset=utf-7", b"+2AA-", "utf-7", "�", True),
    ("text/html; charset=a\x00", b"a", "a\x00", "a", False),
    ("text/html; charset=utf-16", b"\xff\xfea\x00", "utf-16", "\ufeffa", False),
    (
        "text/html; charset=UTF-16",
        b"\xfe\xff\x00a\x00",
        "utf-16",
        "\ufeffa\ufffd",
        True,
    ),
    ("text/html; charset=utf-32", b"\x00\x00\xfe\xff", "utf-32", "\ufeff", False),
    (
        r'text/html; note="a\"; charset=utf-8"; charset=iso-8859-2',
        b"\xbe",
        "iso-8859-2",
        "ž",
        False,
    ),
    ('text/html; note="; charset=utf-8"', b"\xe9", "iso-8859-1", "é", False),
    ("text/html", None, None, None, None),
    ("TEXT/HTML", b"a", None, None, None),
]


def test_decodes_bodies_using_declared_charset(spark):
    fetches_df = spark.createDataFrame(
        [
            (case_id, [("content-TYPE", content_type)], body)
            for case_id, (content_type, body, *_) in enumerate(CASES)
        ],
        "number int, headers array<struct<name: string, value: string>>, body binary",
    )
    expected = [
        (case_id, content_type, *decoded)
        for case_id, (content_type, _, *decoded) in enumerate(CASES)
    ]
    assert_rows(decode_bodies(fetches_df), expected)


def test_analyzes_stored_page_with_invalid_utf8(spark):
    page_df = spark.range(1).selectExpr(
        "'https://a.test/' AS url", "CAST(X'FF' AS string) || 'word<a href=b>' AS html"
    )
    result_df = pages.analyze_pages(pages.as_responses(page_df), "word")
    assert_rows(
        result_df.select("keyword_found", "links"), [(True, ["https://a.test/b"])]
    )
