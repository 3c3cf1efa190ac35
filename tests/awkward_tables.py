"""Small input tables covering edge cases: ties, nulls, duplicates and boundary values.

All URLs, pages and malformed log lines are synthetic. Values are sampled with a fixed seed from short lists, so that
rare combinations are covered.
"""

import random
from itertools import count

from tests.support import timestamp_at

PAGE_URLS = [
    f"https://a.test/{path}"
    for path in ("", "b", "b/", "b/c", "d?x=1&y=2", "d?y=2&x=1", "～", "\U0001f3ee")
]
PAGE_URLS += [f"http://b.test/{n}" for n in range(14)]
PAGE_URLS += [
    "https://A.test:443/b",
    "http://me@b.test:80/1",
    "https://š_x.test/a b",
    "http://[::1]:8/",
    "c.test/plain",
]
UNSTORED_URLS = [f"https://a.test/new/{n}" for n in range(25)] + [
    "https://a.test/b?",
    "https://a.test/b#top",
    "",
    "x\r\ny",
]

_TEXTS = [
    "<p>Paper LANTERN</p>",
    "<p>lan</p><b>tern</b>",
    "<p>lan</p>  <p>tern</p>",
    "<script>'</p>lantern'</script><style>.lantern{}</style>",
    "<!-- lantern <a href='/hidden'> -->",
    "<template>lantern <a href='/b'></a></template>",
    "<title>&#76;antern &amp; r&amp;k</title>",
    "<pre> <b>x</b>\n\n</pre> \n ",
    "İLVEMAR ΚΑΛΥΒΡΟΣ 1 < 2 q++ 50%",
    "</div>plain",
]
_HREFS = ["", "#top", "c", "../b", "./", "?y=2&amp;x=1", "/b;s=1", " /b/"]
_HREFS += ["//b.test/3", "mailto:x@a.test", "HTTP://b.test/4"]
_STATUSES = ["200"] * 8 + ["429"] * 4 + ["304", "404", "500", "599", "600", "999"]
_STATUSES += ["Timeout", "20", "2000", "٤٢٩", "200\n", ""]
_STATUS_ERROR_PAIRS = [(200, None)] * 12 + [
    (code, None) for code in (204, 399, 400, 404, 429, 599, 999)
]
_STATUS_ERROR_PAIRS += [
    (None, "Timeout"),
    (None, "ValueError"),
    (200, "SSLError"),
    (None, None),
]
_CONTENT_TYPES = (
    ["text/html"] * 6
    + ["text/html; charset=utf-8"] * 6
    + ["TEXT/HTML", "application/pdf", None]
)
_CHARSETS = ["", "; charset=utf-8", ';CHARSET=" UTF-8"', "; a=b; charset=ISO-8859-2"]
_CHARSETS += [";charset=windows-1250", "; charset=hex"]
_TERMS = [
    "lantern",
    "Lantern",
    "lantern",
    "tern",
    "i̇lvemar",
    "ΒΡΟΣ",
    "50%",
    "_",
    "",
    None,
]
_LOG_LINES = [
    *(f"  OK   200  {url}  keyword=YES  links=3" for url in PAGE_URLS[-5:]),
    "  FAIL 404  u  keyword=NO  links=1  keyword=NO  links=0",
    "  ERR  ---  http://a.test/x  y  Timeout",
    "  ERR  ---  u  keyword=YES  links=4",
    "  OK   200  u  keyword=NO  links=1234567890",
    "  OK   20",
    "  CORES: 4",
    "  CORES: 08 | RUN: 2/3",
    "  CORES: 4 | RUN: 2",
    "[DEPTH 0] Processing 1 URLs",
    "[DEPTH 12] Processing 7 URLs",
    "[DEPTH ?]",
    "Finished: 1.25s | Pages: 1 | Hits: 1",
    "Finished: 0.50s | Pages: 0 | Hits: 0",
    "Finished: 1.2",
    "=" * 60,
    "  Started: 2024-05-01_10-00-00",
    "",
]


def build(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    pick, ids = rng.choice, count(1)

    def make_rows(
        num_rows: int, row_factory, with_duplicates: bool = False
    ) -> list[tuple]:
        rows = [(next(ids), *row_factory()) for _ in range(num_rows)]
        rows += rng.choices(rows, k=num_rows // 5) if with_duplicates else []
        return rng.sample(rows, len(rows))

    def make_html() -> str:
        hrefs = rng.choices(
            PAGE_URLS * 2 + _HREFS * 2 + UNSTORED_URLS[:6] + ["http://[bad"],
            k=rng.randrange(8),
        )
        return "".join(rng.sample(_TEXTS, 2)) + "".join(
            f'<a href="{href}">x</a>' for href in hrefs
        )

    def make_response() -> tuple:
        url = pick(PAGE_URLS)
        final_url = pick([None, None, "https://b.test/x/y?z", "ftp://a.test/"])
        host = url.split("/")[-2][:6]
        body = pick([make_html()] * 12 + [None, ""])
        return (
            url,
            host,
            timestamp_at(rng.randrange(3)),
            *pick(_STATUS_ERROR_PAIRS),
            pick(_CONTENT_TYPES),
            final_url,
            body,
        )

    def make_raw_fetch() -> tuple:
        header_name = pick(["Content-Type", "content-type"])
        header = (
            header_name,
            pick([f"text/html{pick(_CHARSETS)}"] * 8 + ["a/b", None]),
        )
        headers = pick(
            [[("Server", "x"), header, ("CONTENT-TYPE", "text/html")]] * 8
            + [[None, header], [], None]
        )
        body = pick([b"", b"\xef\xbb\xbf", b"\x81\xe2\x82"]) + make_html().encode()
        metadata = (
            pick([1, 2, 5]),
            pick(PAGE_URLS[:12] + UNSTORED_URLS[:4]),
            timestamp_at(rng.randrange(4)),
        )
        return (
            *metadata,
            *pick(_STATUS_ERROR_PAIRS),
            headers,
            pick([body] * 8 + [b"", None]),
        )

    def make_link_list() -> tuple:
        links = rng.choices(PAGE_URLS + UNSTORED_URLS + [None], k=rng.randrange(6))
        return (
            pick(PAGE_URLS),
            timestamp_at(rng.randrange(3)),
            pick([links] * 8 + [None]),
        )

    def make_request() -> tuple:
        start_url = pick(
            PAGE_URLS + [PAGE_URLS[0] + "#top", UNSTORED_URLS[0], "x\r\ny", "", None]
        )
        keyword = pick(
            [
                "lantern",
                "LANTERN",
                "paper lantern",
                "İlvemar",
                "καλυβρος",
                "r&k",
                "q++",
                "",
                None,
            ]
        )
        options = (
            pick([None, -1, 0, 1, 3, 4, 4, 4]),
            pick([None, -1, 0, 0, 1, 2, 3]),
            pick([None, 4]),
        )
        return (
            start_url,
            keyword,
            *options,
            pick([None, False, True]),
            timestamp_at(rng.randrange(2000)),
        )

    def make_study() -> tuple:
        crawl_options = (
            pick(PAGE_URLS[:1]),
            pick(["a", "a", "A"]),
            pick([0, 3, 3, 3]),
            pick([0, 2, 2, 2, 2000]),
        )
        return (
            timestamp_at(0),
            *crawl_options,
            pick([False, True]),
            pick([[1, 2, 4], [1, 2, 4], [4, 2, 4, 1], [16], []]),
            3,
        )

    studies = make_rows(12, make_study)

    def make_run() -> tuple:
        seconds = pick(
            [rng.uniform(0.1, 9)] * 6
            + [0.0, 0.0, 3.0, 3.0, -1.0, None, float("nan"), float("inf")]
        )
        study_id = pick(studies + [(-1,)])[0]
        cores = pick([0, 1, 1, 2, 2, 4, 4, 8])
        return (
            study_id,
            cores,
            rng.randrange(5),
            timestamp_at(rng.randrange(4)),
            seconds,
        )

    runs = make_rows(130, make_run, with_duplicates=True)

    def make_log_entry() -> tuple:
        run_id = pick([runs[0][0], pick(runs[:110])[0], pick(runs[:110] + [(-1,)])[0]])
        visit = (
            pick([-1, 0, 1, 1, 2, 2, 2, 4]),
            pick(PAGE_URLS + UNSTORED_URLS[-6:]),
            pick(_STATUSES),
            pick([False, True]),
        )
        logged_at = timestamp_at(
            30 * rng.randrange(60)
            + pick([0, 0, 0, 1e-6, 0.5])
            + pick([0] * 9 + [9 * 86_400])
        )
        return (
            run_id,
            *visit,
            rng.randrange(9),
            logged_at,
            pick([None, -5, 0, 1, 500, 500, 30_000, 60_000, 95_001]),
        )

    return {
        "responses": make_rows(90, make_response, with_duplicates=True),
        "raw_fetches": make_rows(60, make_raw_fetch, with_duplicates=True),
        "pages": make_rows(
            25,
            lambda: (
                pick(PAGE_URLS + [None, PAGE_URLS[1] + "#top"]),
                pick([make_html() + "wITHin", make_html(), None]),
            ),
        ),
        "link_lists": make_rows(45, make_link_list, with_duplicates=True),
        "start_urls": make_rows(
            14,
            lambda: (
                pick(
                    PAGE_URLS[:4] + _HREFS + [None, "http://[bad", PAGE_URLS[9] + "#x"]
                ),
                timestamp_at(0),
            ),
        ),
        "crawl_requests": make_rows(70, make_request),
        "watch_terms": list(enumerate(_TERMS)),
        "studies": studies,
        "crawl_runs": runs,
        "crawl_log": make_rows(900, make_log_entry, with_duplicates=True),
        "log_lines": [
            (file_id, line_no, pick(_LOG_LINES) + pick(["", "", "", "\r", "\r\r"]))
            for file_id in range(5)
            for line_no in rng.sample(range(1, pick([100, 3_000_000])), 80)
        ],
    }
