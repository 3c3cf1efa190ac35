"""Test text and href extraction from individual pages. The malformed HTML is synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crawlframes.functions.markup import Page
from tests import brute_force


def read_page(html):
    page = Page(html)
    return page.text(), page.hrefs()


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<!DOCTYPE html><TITLE>Lan</TITLE><nav>tern</nav>", "Lantern"),
        ("<p>lan</p><p>te<b>rn", "lantern"),
        (
            '<script>x = "</p>no";</script ><style>.no {}</style><!-- <p>no -->yes',
            "yes",
        ),
        ("<script><!-- <script>a</script> b --></script>c", "c"),
        ("<script><!-- a </script>b", "b"),
        ("<template>a<template>b</template>c</template>d</template>e", "de"),
        ("a<!-->b<!--->c<!-- --!>d<?x?>e</>f</ x>g<![CDATA[x]]>h", "abcdefgh"),
        ("1 < 2 <3 <", "1 < 2 <3 <"),
        ('<img alt="a>b" title=\'>\' x=">">c', "c"),
        ('<p a"b>c"d', 'c"d'),
        (" \t<p>\r\n </p> a  b <p>\xa0 </p>\f", " \n a  b \xa0  "),
        (
            "<pre>  <b>\n\n</b></pre>  <textarea>  </textarea><preview>  </preview>",
            "  \n\n    ",
        ),
        ("<title>a<b>&amp;</title><textarea></p></textarea>", "a&"),
        ("<svg><title/></svg><a href=/x>l</a><script>lantern</script>", "l"),
        ("<title>open <b>to the end<script>x</script>", "open to the end"),
        (
            "<iframe><b>a</b></iframe><noframes><b>b</b></noframes><xmp><b>c</b></xmp>",
            "abc",
        ),
        ("<script/>a<style x='y' />b<template/>c<pre/>  <textarea/>\t", "abc  "),
        ("<script src=a/>no</script><style / >no</style>yes", "yes"),
        (
            "&amp;lt; &amp &am &copy=1 &#76;&#x17E;&#0;&#128;&#1;&#xD800;",
            "&lt; & &am ©=1 Lž\ufffd€\x01\ufffd",
        ),
        ("&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;", "\ufffdA"),
        ("&am<b>p;", "&amp;"),
        ('kept<a href="cut off', "kept"),
        ("", ""),
    ],
    ids=lambda value: ascii(value[:24]),
)
def test_text(html, text):
    assert Page(html).text() == text


@pytest.mark.parametrize(
    ("html", "hrefs"),
    [
        (
            "<a href=\"/x\"></a><A HREF=/x/><a\nclass=k href = '/y'>",
            ["/x", "/x/", "/y"],
        ),
        ("<a href><a href=><a><a name=n><a/href=x>", ["", "", "x"]),
        ('<a title="a>b href=no" data-href="/no" href=" /p\n">', [" /p\n"]),
        ('<a href="first"href="last">', ["last"]),
        ('<a href="?a=1&amp;b=2&copy=3&amp;amp;&#65;&reg">', ["?a=1&b=2©=3&amp;A®"]),
        ("<link href=a><area href=b><base href=c><abbr href=d></a href=e>", []),
        (
            "<!-- <a href=a> --><script><a href=b></script><style><a href=c></style><template><a href=d>",
            ["d"],
        ),
        ('<svg><title/></svg><a href="/x">l</a><script/><a href=/y>', ["/x", "/y"]),
        ("<title><a href=a><p><a href=b>", ["a", "b"]),
        *(
            (f"<{tag}><a href=a></{tag}><a href=b>", ["a", "b"])
            for tag in "title textarea iframe noframes xmp".split()
        ),
    ],
)
def test_hrefs(html, hrefs):
    assert Page(html).hrefs() == hrefs


FRAGMENTS = [
    "<p>",
    "</P>",
    "<pre>",
    "</pre>",
    "<template>",
    "</template>",
    "<a href='/a&amp;b'>",
    "<a x=y>",
    "</a>",
]
FRAGMENTS += [
    "<script>a<b</script>",
    "<!-- <a href=x> -->",
    " ",
    "\n",
    "word",
    "&lt;",
    "&#32;",
    "1 < 2",
]
FRAGMENTS += "<title> <title/> </title> <textarea> </textarea> <script/> <pre/> <xmp> <iframe>".split()


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_matches_standard_library_parser(html):
    expected = brute_force.read(html)
    assert read_page(html) == (expected.text, expected.hrefs)


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("<>/!-=&#;\"' axhref1"))
def test_output_is_valid_utf8_and_no_longer_than_input(html):
    text, hrefs = read_page(html)
    assert len("".join([text, *hrefs]).encode()) <= len(html)


@pytest.mark.parametrize(
    "piece",
    [
        "<a ",
        '<a x="',
        "<!--",
        "<script><!--<script>",
        "<title>",
        "<",
        "<p /",
        "&a",
        "<pre /",
    ],
)
def test_pathological_html_parses_in_linear_time(piece):
    start_time = time.process_time()
    read_page(piece * 100_000)
    assert time.process_time() - start_time < 5
