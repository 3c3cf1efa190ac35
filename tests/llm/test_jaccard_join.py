import random
import re
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crawlframes.llm import jaccard_join, jobs
from crawlframes.llm.components import connected_components
from crawlframes.llm.jaccard_join import near_duplicate_groups
from crawlframes.llm.shingles import prefix_signatures
from tests.llm.support import generate_text, table, words

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_shingles(text: str | None, size: int) -> set:
    tokens = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {
        tuple(tokens[i : i + size]) for i in range(max(1, len(tokens) - size + 1))
    } - {()}


def get_component_min_ids(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def brute_force(rows: list[tuple], size: int, percent: int) -> set[tuple]:
    sets = {doc_id: get_shingles(text, size) for doc_id, text in rows}
    pairs = combinations([item for item in sets.items() if item[1]], 2)
    roots = get_component_min_ids(
        sets,
        [
            (i, j)
            for (i, a), (j, b) in pairs
            if 100 * len(a & b) >= percent * len(a | b)
        ],
    )
    return {(doc_id, len(shingles), roots[doc_id]) for doc_id, shingles in sets.items()}


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(3)
    long_text = generate_text(rng, 20_000)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "É",
        "é",
        "one two",
        "one\x0btwo",
        "one\xa0two",
        "a " * 50,
        "a a a a a a",
    ]
    texts += [
        "x" * 40 + "y",
        "x" * 40 + "z",
        "x" * 40 + "Y",
        long_text,
        long_text[:-9_000],
        *[generate_text(rng, 30)] * 25,
    ]
    for length in (20, 37, 70, 135, 260):
        # Add edited copies but not the original. Edits are drawn from a small set, so most shingles recur.
        original = words(rng, length)
        for _ in range(45):
            edits = {
                rng.randrange(0, length, 7): rng.choice("pq")
                for _ in range(rng.randint(1, 2 + length // 50))
            }
            texts.append(
                " ".join(
                    edits.get(i, word)
                    for i, word in enumerate(original[: length - rng.randrange(4)])
                )
            )
    base_words = words(rng, 400)
    texts += [" ".join(base_words[i : i + 100]) for i in range(0, 300, 6)]
    distinct_words = [f"w{number}" for number in range(23)]
    texts += [
        " ".join(distinct_words),
        " ".join(distinct_words[:20]),
        " ".join(distinct_words[4:]),
    ]
    return list(zip(rng.sample(range(-(2**62), 2**62 - 1), len(texts)), texts))


@settings(max_examples=300, deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 300),
    st.sampled_from([50, 80, 85, 100]),
    st.integers(1, 12),
)
def test_sets_at_threshold_share_signature(seed, overlap, percent, min_level):
    rng = np.random.default_rng(seed)
    threshold = Fraction(percent, 100)
    n_union = overlap * 100 // percent
    tokens = rng.integers(0, 2**64, n_union, np.uint64)
    levels = np.sort(rng.integers(min_level, 13, n_union))
    # The worst case for prefix filtering is when the differing tokens come first.
    differing = (
        np.arange(n_union - overlap)
        if seed % 2
        else rng.permutation(n_union)[: n_union - overlap]
    )
    split = rng.random(len(differing)) < rng.random()
    smaller, larger = sorted(
        (np.delete(np.arange(n_union), differing[mask]) for mask in (split, ~split)),
        key=len,
    )
    signatures, n_indexed = prefix_signatures(
        tokens[smaller], levels[smaller], len(smaller), threshold, (5, 10)
    )
    probes, _ = prefix_signatures(
        tokens[larger], levels[larger], len(larger), threshold, (5, 10)
    )
    assert set(signatures[:n_indexed]) & set(probes)


@pytest.mark.parametrize(
    ("size", "percent", "options"),
    [(4, 85, {}), (5, 80, {"class_levels": (1, 3), "block_tokens": 1_500})],
)
def test_matches_brute_force(spark, size, percent, options):
    rows = make_edge_case_corpus()
    groups = near_duplicate_groups(table(spark, rows), size, percent / 100, **options)
    assert sorted(map(tuple, groups.collect())) == sorted(
        brute_force(rows, size, percent)
    )


def test_additional_pivots_do_not_change_groups(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_CROWD", 2)
    rows = make_edge_case_corpus()
    assert set(
        map(tuple, near_duplicate_groups(table(spark, rows)).collect())
    ) == brute_force(rows, 5, 80)


def test_handles_duplicate_and_null_ids(spark):
    rows = [
        (2, "b c"),
        (2, "b c"),
        (2, "a"),
        (2, None),
        (5, "B C"),
        (6, "a"),
        (None, "b c"),
        (None, "b c"),
    ]
    groups = sorted(
        map(tuple, near_duplicate_groups(table(spark, rows)).collect()), key=repr
    )
    assert groups == [(2, 1, 2), (5, 1, 2), (6, 1, 6), (None, 1, None), (None, 1, None)]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(table(spark, [])).collect() == []


def test_connected_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(4)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(300, 400)),
        (5, 5),
        (1_000, 1_000),
    ]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(150)]
    roots = get_component_min_ids({node for edge in edges for node in edge}, edges)
    actual = (
        connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
        .select("node", "root")
        .collect()
    )
    assert sorted(map(tuple, actual)) == sorted(
        item for item in roots.items() if item[0] != item[1]
    )


def test_job_matches_brute_force(spark, data_root):
    sample_dir = f"{data_root}/sf0.001"
    rows = jobs.read(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert set(
        map(tuple, jobs.near_duplicates(spark, sample_dir).collect())
    ) == brute_force(rows, 4, 85)
