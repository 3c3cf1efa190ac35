"""Test URL resolution, classification and canonicalization. All URLs are synthetic."""

import random

from pyspark.sql import functions as F

from crawlframes.functions import urls
from crawlframes.functions.pages import resolve_links
from tests import brute_force
from tests.support import assert_rows

BASE_URL = "https://Ex.test/a/b?q=1#f"
EXPECTED_URLS_BY_HREF = {
    "": "https://Ex.test/a/b?q=1",
    "#x": "https://Ex.test/a/b?q=1",
    "?": "https://Ex.test/a/b?q=1",
    "//": "https://Ex.test/a/b?q=1",
    "///x/../y": "https://Ex.test/y",
    "https:///x": "https://Ex.test/x",
    "https://?z": "https://Ex.test/a/b?z",
    "c": "https://Ex.test/a/c",
    "HTTPS:c": "https://Ex.test/a/c",
    "./c/": "https://Ex.test/a/c/",
    "c//d/..": "https://Ex.test/a/c/",
    "/c//d/./e": "https://Ex.test/c//d/e",
    "../../c": "https://Ex.test/c",
    "//o.test/p": "https://o.test/p",
    " \x00/\t/o.test/p\n ": "https://o.test/p ",
    "?z=2": "https://Ex.test/a/b?z=2",
    "c;s=1;t?k=v;w": "https://Ex.test/a/c?k=v;w",
    "/a;x/b;y": "https://Ex.test/a;x/b",
    "HTTP://Ex.TEST:80/A": "http://Ex.TEST:80/A",
    "https://o.test": "https://o.test",
    "https://o.test;x?#": "https://o.test;x",
    "https://o.test/x/../y": "https://o.test/x/../y",
    "/%7Ea?b=2&a=1": "https://Ex.test/%7Ea?b=2&a=1",
    "/ö a[1]": "https://Ex.test/ö a[1]",
    "//[2001:db8::7]:8/": "https://[2001:db8::7]:8/",
}
NON_HTTP_URLS = [
    "mailto:a@b.test",
    "javascript:void(0)",
    "ftp://o.test/f",
    "httpx://o.test",
]
MALFORMED_URLS = [
    "http://[bad",
    "//o.test]/",
    "https://[your-site]/",
    "ftp://[1.2.3.4]/",
    "http://[::1][::1]/",
]


def resolve(spark, pairs):
    df = spark.createDataFrame(pairs, "base string, href string")
    resolved_df = df.withColumn(
        "target", resolve_links(F.array("href"), F.col("base"))[0]
    )
    return resolved_df.select(
        "base", "href", urls.url_kind(F.col("target")), urls.clean_url(F.col("target"))
    )


def test_resolves_and_classifies_links(spark):
    expected = [
        (BASE_URL, href, "web", link) for href, link in EXPECTED_URLS_BY_HREF.items()
    ]
    expected += [(BASE_URL, href, "other", None) for href in NON_HTTP_URLS]
    expected += [(BASE_URL, href, "malformed", None) for href in MALFORMED_URLS]
    for base in (None, "ftp://o.test/", "o.test/", "http://[bad/"):
        expected += [
            (base, "/x", "other", None),
            (base, "http://o.test/#x", "web", "http://o.test/"),
        ]
    assert_rows(resolve(spark, [row[:2] for row in expected]), expected)


def test_resolution_matches_standard_library(spark):
    rng = random.Random(0)
    bases = [
        "http://h.test",
        "https://h.test/a/b/",
        " HTTP://h.test/a//b/../c;p?q#f",
        "http://h.test?q",
    ]
    prefixes = ["", "", "/", "//o.test/", "http://o.test/"]
    segments = ["a", "b", ".", "..", ".x", "c;p", "d//e"]
    suffixes = ["", "/", "?", "?k=/../v", "#f", "/?k#f?g"]
    pairs = {
        (
            rng.choice(bases),
            rng.choice(prefixes)
            + "/".join(rng.choices(segments, k=length))
            + rng.choice(suffixes),
        )
        for length in [1, 2, 3, 4] * 500
    }
    assert_rows(
        resolve(spark, list(pairs)),
        [(*pair, *brute_force.resolved(*pair)) for pair in pairs],
    )


def test_ip_literal_parsing_matches_standard_library(spark):
    rng = random.Random(0)
    groups = [
        "1",
        "aB",
        "0000",
        "f",
        "2",
        "",
        "",
        "12345",
        "g",
        "1.2.3.4",
        "1.2.3.256",
        "01.2.3.4",
    ]
    literals = {
        ":".join(rng.choices(groups, [9] * 5 + [4] * 2 + [1] * 5, k=n))
        for n in list(range(1, 10)) * 400
    }
    pairs = [
        (BASE_URL, f"http://[{literal}]/")
        for literal in [*literals, "v1.x", "v.x", "::1%eth0", "::1%"]
    ]
    assert_rows(
        resolve(spark, pairs), [(*pair, *brute_force.resolved(*pair)) for pair in pairs]
    )


def test_extract_host(spark):
    expected = [
        ("https://u:p@x@Www.A_b.test:8080/p@q:1", "www.a_b.test"),
        ("http://[::1]:80?x", "[::1]"),
        ("x://Š.test:1:2#://y", "š.test:1"),
        ("http://a.test:", "a.test:"),
        ("a.test/b", ""),
    ]
    df = spark.createDataFrame([row[:1] for row in expected], "url string")
    assert_rows(df.select("url", urls.extract_host("url")), expected)


def test_canonical_url(spark):
    expected = [
        ("http://A.test:80/P//?b&a=%7e&b#f", "http://a.test/P?a=%7e&b&b"),
        ("https://a.test:443/?", "https://a.test"),
        ("https://a.test:80#?x", "https://a.test:80"),
        ("http://a.test/x:80?&", "http://a.test/x:80?&"),
    ]
    df = spark.createDataFrame([row[:1] for row in expected], "url string")
    assert_rows(df.select("url", urls.canonical_url("url")), expected)
