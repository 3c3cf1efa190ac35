"""Tests for main text extraction. All pages defined here are synthetic."""

import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crawlframes.llm import jobs
from crawlframes.llm.main_text import BlockClassifier, main_text
from crawlframes.llm.min_cut import min_cut_source_side
from tests.llm.support import get_physical_plan, table

PAGES_SCHEMA = "page_id bigint, html string"
FIRST_PARAGRAPH = "The harbour lights went out at nine, and the ferry waited in the fog until somebody found the switch again."
SECOND_PARAGRAPH = "By morning the council had met twice, and nobody could say who was meant to have paid the bill in the autumn."
ASIDE = "This sentence is fluent and long enough to pass for prose, but it is no part of the article at all."
MENU = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a>'
        for name in ("Home", "News", "Sport", "About us")
    )
    + "</ul>"
)
BODY = f"<h1>Fog</h1><p>{FIRST_PARAGRAPH}</p><p>Yes</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE = f"Fog\n{FIRST_PARAGRAPH}\nYes\n{SECOND_PARAGRAPH}"

CASES = {
    "landmarks": (
        f"<header><h1>Site</h1>{MENU}</header><main><article>{BODY}</article></main><aside><article><p>{ASIDE}</p>"
        f"</article></aside><form><p>{ASIDE}</p><button>Go</button></form><footer><p>{ASIDE}</p></footer>",
        ARTICLE,
    ),
    "class names": (
        f'<div id="cookieNotice">{ASIDE}</div><div class="page has-sidebar"><div class="post tag-social">{BODY}</div>'
        f'<div id="comments">{f"<div><p>{ASIDE}</p></div>" * 9}</div></div>',
        ARTICLE,
    ),
    "no hints": (
        f"<div>{MENU}</div><div><p>{ASIDE}</p></div><div><div>{BODY}</div><div><h3>More</h3>{MENU}</div>"
        f"<div>{f'<div><b>Ann</b><p>{ASIDE}</p></div>' * 4}</div></div><div>(c) The Post</div>",
        ARTICLE,
    ),
    "short article, many unmarked comments": (
        f"<title>Fog | The Post</title><div><h1>The Post</h1></div><div><h2>Fog</h2><p>{FIRST_PARAGRAPH}</p></div>"
        f"<div>{f'<div><p>{ASIDE}</p><p>Reply</p></div>' * 12}</div>",
        f"Fog\n{FIRST_PARAGRAPH}",
    ),
    "line breaks": (
        f"<div>{MENU}</div><div>{FIRST_PARAGRAPH}<br> <br>{SECOND_PARAGRAPH}</div><div>Opening hours and how to find us</div>",
        f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}",
    ),
    "blog widget": (
        f"<div class='widget'><div class='post'><div class='post-header'><h3>Fog</h3></div><div>{FIRST_PARAGRAPH}</div>"
        f"<div>{SECOND_PARAGRAPH}</div></div></div><div class='widget'><div class='content'><p>{ASIDE}</p></div></div>",
        f"Fog\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}",
    ),
    "headline apart": (
        f"<div><h1>The Post</h1>{MENU}</div><div><h1>Fog</h1></div><div><p>{FIRST_PARAGRAPH}<p>Yes<p>{SECOND_PARAGRAPH}</div>",
        ARTICLE,
    ),
    "only a heading": (
        f"<nav>{MENU}</nav><article><h1>Fog</h1></article><div>(c) The Post</div>",
        "Fog",
    ),
    "unclosed control": (f"<div><button>Menu</div><article>{BODY}</article>", ARTICLE),
    "table layout": (
        f"<table><tr><td>{MENU}<td>{BODY}<tr><td>All rights reserved</table>",
        ARTICLE,
    ),
    "wrapping form": (
        f"<form><nav>{MENU}</nav><div class='content-sidebar-wrap'>{BODY}</div></form>",
        ARTICLE,
    ),
    "interruptions": (
        f"<article><header><h1>Fog</h1></header><div><p>{FIRST_PARAGRAPH}</p><div class='ad'><p>{ASIDE}</p></div><p>Yes</p>"
        f"<aside>{ASIDE}</aside><p>{SECOND_PARAGRAPH}</p></div>{MENU}<section class='comments'><p>{ASIDE}</section></article>",
        ARTICLE,
    ),
    "sections, lists and quotes": (
        f"<div>{MENU}</div><div><h1>Fog</h1><section><h2>Night</h2><p>{FIRST_PARAGRAPH}<ul><li>one<li>two</ul></section>"
        f"<section><blockquote>{SECOND_PARAGRAPH}</blockquote></section></div>",
        f"Fog\nNight\n{FIRST_PARAGRAPH}\none\ntwo\n{SECOND_PARAGRAPH}",
    ),
    "a link amid prose": (
        f"<article><p>{FIRST_PARAGRAPH}<p><a href='/r'>Report</a><p>{SECOND_PARAGRAPH}</article>",
        f"{FIRST_PARAGRAPH}\nReport\n{SECOND_PARAGRAPH}",
    ),
    "references and white space": (
        "<article><p> Fish &amp;amp;\n\t chi<b>ps</b>&#33;<br>caf&eacute; 1 < 2 <!-- <p>no</p> --></p></article>",
        "Fish &amp; chips! café 1 < 2",
    ),
    "unseen": (
        "<title>No</title><script>x='</p><p>no'</script><article><svg><title/></svg><p>Shown<span hidden>no</span>."
        f"</p><style>p{{}}</style><p style='display: none'>{ASIDE}</p><noscript>{ASIDE}</noscript></article>",
        "Shown.",
    ),
    "broken": (
        f"</div><![if x]><![?]><article><p>{FIRST_PARAGRAPH} &#{'9' * 5000};</b></li><p>Cut <a hre",
        f"{FIRST_PARAGRAPH} �\nCut",
    ),
    "comments known by their heading": (
        f"<article>{BODY}<h2>2 Comments</h2><p>{ASIDE}<h3>Ann</h3><p>{ASIDE}<h2>Update</h2><p>{FIRST_PARAGRAPH}</article>",
        f"{ARTICLE}\nUpdate\n{FIRST_PARAGRAPH}",
    ),
    "comments longer than the article": (
        f"<div><h1>Fog</h1><p>Short.</p></div><div><h3>Comments (12)</h3>{f'<p>{ASIDE}</p>' * 12}</div>",
        "Fog\nShort.",
    ),
    "comments as nested articles": (
        f"<article>{BODY}{f'<article><p>{ASIDE}</p></article>' * 3}</article>",
        ARTICLE,
    ),
    "an article that only wraps one": (
        f"<article><article><p>{FIRST_PARAGRAPH}</p></article></article>",
        FIRST_PARAGRAPH,
    ),
    "an article about comments": (
        f"<div><h1>Comments</h1><p>{FIRST_PARAGRAPH}</p></div>",
        f"Comments\n{FIRST_PARAGRAPH}",
    ),
    "a label above the article": (
        f"<div><p>Advertisement</p><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>",
        f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}",
    ),
    "labelled adverts": (
        f"<article><h1>Fog</h1><div><small>Advertisement</small><p>{ASIDE}</p></div><p>{FIRST_PARAGRAPH}</p><div data-ad-slot=3>"
        f"{ASIDE}</div><p>Yes</p><div aria-label='Sponsored'>{ASIDE}</div><p>{SECOND_PARAGRAPH}</p></article>",
        ARTICLE,
    ),
    "inline adverts": (
        f"<article><span class='ad'>{ASIDE}</span>{BODY}<ins class='adsbygoogle'>{ASIDE}</ins>"
        "<p><b class='css-1ad7'>n = 1</b> <span class='comment'># one</span></p></article>",
        f"{ARTICLE}\nn = 1 # one",
    ),
    "custom elements": (
        f"<site-header>{ASIDE}</site-header><nav-layout>{BODY}</nav-layout><cookie-banner>{ASIDE}</cookie-banner>",
        ARTICLE,
    ),
    "no containers": (
        f"<div><a href=/>Home</a> | <a href=/a>About</a> | <a href=/b>Contact</a></div>{BODY}<p>&copy; The Post.</p>",
        ARTICLE,
    ),
    "a table of figures": (
        f"<article><p>{FIRST_PARAGRAPH}</p><table><tr><td>1<td>2<tr><td>3<td>4</table><p>{SECOND_PARAGRAPH}</p></article>",
        f"{FIRST_PARAGRAPH}\n1\n2\n3\n4\n{SECOND_PARAGRAPH}",
    ),
    "other articles": (
        f"<article>{BODY}<h3>Related articles</h3>{MENU}</article>",
        ARTICLE,
    ),
    "only boilerplate": (
        f"<nav>{MENU}</nav><div class='ad'>{ASIDE}</div><article></article>",
        "",
    ),
    "plain text": (FIRST_PARAGRAPH, FIRST_PARAGRAPH),
    "deep": ("<div>" * 5_000 + BODY, ARTICLE),
    "long": (
        f"<article>{f'<p>{FIRST_PARAGRAPH}</p>' * 20_000}</article>",
        "\n".join([FIRST_PARAGRAPH] * 20_000),
    ),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module", params=["prior", "fitted"])
def extracted(request, spark) -> dict[str, str]:
    pages = table(
        spark,
        [(i % 15 or None, page) for i, (page, _) in enumerate(CASES.values())],
        PAGES_SCHEMA,
    )
    classifier = (
        BlockClassifier().fit(pages) if request.param == "fitted" else BlockClassifier()
    )
    return dict(
        zip(
            CASES,
            (
                row[0]
                for row in pages.select(main_text(F.col("html"), classifier)).collect()
            ),
        )
    )


@pytest.mark.parametrize("case", CASES)
def test_extracts_expected_text(extracted, case):
    assert extracted[case] == CASES[case][1]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=15
    ),
)
def test_min_cut_matches_brute_force(gains, edges):
    def cost(labels: tuple) -> tuple:
        cut_capacity = sum(
            capacity for src, dst, capacity in edges if labels[src] != labels[dst]
        )
        return cut_capacity - sum(
            gain for gain, is_selected in zip(gains, labels) if is_selected
        ), sum(labels)

    assert tuple(min_cut_source_side(gains, edges)) == min(
        product([False, True], repeat=7), key=cost
    )


def test_fit_learns_from_bounded_sample(spark):
    link_only_html = "<article>" + "<div><a href='/'>See</a></div>" * 5 + "</article>"
    pages = table(spark, [(i, link_only_html) for i in range(100)], PAGES_SCHEMA)
    prior = BlockClassifier()
    assert (
        prior.weights.link_share
        < prior.fit(pages, 1).weights.link_share
        < prior.fit(pages).weights.link_share
    )
    assert prior.fit(table(spark, [], PAGES_SCHEMA)) == prior


def test_job_extracts_articles_without_shuffle(spark, data_root):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (html.unescape(re.sub("<.*?>", "", block)) for block in blocks)
        return "\n".join(" ".join(text.split()) for text in texts if text.strip())

    sample_dir = f"{data_root}/sf0.01"
    expected = {
        row.page_id: extract_article(row.html)
        for row in jobs.read(spark, sample_dir, "pages").collect()
    }
    articles = jobs.page_articles(spark, sample_dir)
    assert {
        row.page_id: row.text
        for row in articles.collect()
        if row.n_chars == len(row.text)
    } == expected
    assert (
        "Exchange" not in get_physical_plan(articles)
        and get_physical_plan(articles).count("ArrowEvalPython") == 1
    )
