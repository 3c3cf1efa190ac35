"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest

from crawlframes.operators import page_reports, pages, sketches
from crawlframes.plans import logs, studies
from crawlframes.sources.scratch import materialize
from crawlframes.sources.tables import read_table
from tests.support import (
    NO_BROADCAST,
    assert_rows,
    get_final_plan,
    get_shuffle_and_sort_columns,
    collect_rows,
    settings,
)


@pytest.fixture
def responses(spark, awkward_dir):
    return read_table(spark, awkward_dir, "responses")


def test_page_analysis_parses_once_and_never_shuffles(responses):
    plan = get_final_plan(
        pages.analyze_pages(responses, "lantern").filter(
            "keyword_found AND size(links) > 0"
        )
    )
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan


def test_reports_parse_pages_before_first_shuffle(responses):
    plan = get_final_plan(page_reports.keyword_hits_by_host(responses, "lantern"))
    assert plan.rindex("Exchange") < plan.index("ArrowEvalPython")
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_log_reports_prune_columns_and_avoid_python_udfs(spark, awkward_dir):
    plan = get_final_plan(logs.depth_stats(spark, awkward_dir))
    assert "url" not in re.search(r"FileScan parquet \[(.*?)\]", plan)[1]
    assert "Python" not in plan


def test_chart_series_prunes_unused_collect_list(spark, awkward_dir):
    assert "collect_list" not in get_final_plan(
        studies.scaling_chart_series(spark, awkward_dir)
    )


def test_multi_pass_term_hits_match_single_pass(spark, responses, awkward_dir):
    terms = read_table(spark, awkward_dir, "watch_terms")
    single_pass_rows = collect_rows(page_reports.watch_term_hits(responses, terms))
    assert_rows(
        page_reports.watch_term_hits(responses, terms, terms_per_pass=3),
        single_pass_rows,
    )


def test_sampling_is_independent_of_partitioning(responses):
    sample = collect_rows(
        page_reports.sampled_hit_rate(responses, "lantern", 3, seed=0)
    )
    assert_rows(
        page_reports.sampled_hit_rate(responses.repartition(3), "lantern", 3, seed=0),
        sample,
    )


def test_bloom_filter_lookup_shuffles_links_once(spark, awkward_dir):
    link_lists = read_table(spark, awkward_dir, "link_lists")
    with settings(spark, NO_BROADCAST):
        bloom_filter = materialize(sketches.build_visited_bloom_filter(link_lists))
        unvisited = sketches.drop_probably_visited(
            sketches.deduplicate_links_per_batch(link_lists), bloom_filter
        )
        assert (
            sum(
                "url" in columns
                for columns, _ in get_shuffle_and_sort_columns(
                    unvisited, with_rows=True
                )
            )
            == 1
        )
