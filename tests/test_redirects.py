"""Test redirect chain resolution against a hop-by-hop reference implementation. All URLs are synthetic."""

from urllib.parse import urljoin, urlsplit

from crawlframes.plans import pages
from tests.support import assert_rows, records, write_tables


def expected_redirect_chains(input_dir: str) -> list[tuple]:
    responses = {
        row.url: row
        for row in sorted(
            records(input_dir, "web_answers"), key=lambda row: row.answer_id
        )
    }

    def follow_redirects(url: str) -> tuple:
        hops = total_ms = 0
        while response := responses.get(url):
            total_ms += response.answer_ms
            if (
                response.error is not None
                or response.status_code not in (301, 302, 303, 307, 308)
                or not response.location
            ):
                return (
                    response.error or str(response.status_code or "NoStatus"),
                    url,
                    hops,
                    total_ms,
                )
            if (hops := hops + 1) > 30:
                return "TooManyRedirects", None, hops, total_ms
            try:
                scheme, authority, path, query, _ = urlsplit(
                    urljoin(url, response.location)
                )
            except ValueError:
                return "ValueError", None, hops, total_ms
            url = (
                scheme in ("http", "https")
                and f"{scheme}://{authority}{path}{query and '?'}{query}"
            )
        return "ConnectionError", None, hops, total_ms

    return [
        (url, *outcome)
        for url in responses
        if (outcome := follow_redirects(url.partition("#")[0]))[2]
    ]


def test_sample_data_matches_brute_force(spark, data_root):
    assert_rows(
        pages.redirect_chains(spark, f"{data_root}/sf0.1"),
        expected_redirect_chains(f"{data_root}/sf0.1"),
    )


def test_redirect_chain_edge_cases(spark, tmp_path):
    base_url = "https://r.test"
    responses = [(f"/{step}", 301, None, f"{step + 1}") for step in range(31)] + [
        ("/31", 200, None, "/ignored")
    ]
    responses += [
        ("/old", 200, None, None),
        ("/old", 302, None, "new;id=1?#top"),
        ("/old#part", 404, None, None),
        ("/new;id=1", None, None, None),
        ("/loop", 307, None, "#again"),
        ("/bad", 308, None, "//[oops"),
        ("/mail", 303, None, "mailto:a@r.test"),
        ("/lost", 301, None, "/nowhere"),
        ("/slow", 301, None, "/both"),
        ("/both", 301, "ReadTimeout", "/31"),
        ("/blank", 301, None, ""),
    ]
    rows = [
        (answer_id, base_url + path, code, error, None, location, None, 2**30)
        for answer_id, (path, code, error, location) in enumerate(responses)
    ]
    expected = [
        (f"/{step}", "200", f"{base_url}/31", 31 - step, 32 - step)
        for step in range(1, 31)
    ]
    expected += [(path, "TooManyRedirects", None, 31, 31) for path in ("/0", "/loop")]
    expected += [
        (path, "NoStatus", f"{base_url}/new;id=1", 1, 2)
        for path in ("/old", "/old#part")
    ]
    expected += [(path, "ConnectionError", None, 1, 1) for path in ("/mail", "/lost")]
    expected += [
        ("/bad", "ValueError", None, 1, 1),
        ("/slow", "ReadTimeout", f"{base_url}/both", 1, 2),
    ]
    chains_df = pages.redirect_chains(spark, write_tables(tmp_path, web_answers=rows))
    assert_rows(
        chains_df,
        [
            (base_url + path, *outcome, num_responses * 2**30)
            for path, *outcome, num_responses in expected
        ],
    )


def test_empty_input_returns_no_chains(spark, tmp_path):
    assert_rows(
        pages.redirect_chains(spark, write_tables(tmp_path, web_answers=[])), []
    )
