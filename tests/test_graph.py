"""Test graph algorithms against reference implementations."""

import math
import random
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pytest

from crawlframes.functions.block_graph import BlockGraph
from crawlframes.operators import communities, label_spread, ranking, reachability
from crawlframes.plans import links
from tests.brute_force import bfs_distances, extract_host, build_link_graph
from tests.support import assert_rows, records, collect_rows


def make_pairs_df(spark, graph):
    pairs = [
        (src, dst) for src, successors in graph.items() for dst in {src, *successors}
    ]
    return spark.createDataFrame(pairs, "src string, dst string")


def reverse_graph(graph):
    predecessors = {node: set() for node in graph}
    for src, successors in graph.items():
        for dst in successors:
            predecessors[dst].add(src)
    return predecessors


def expected_distances(graph, seeds):
    nearest = {}
    for seed in set(seeds) & graph.keys():
        for node, distance in bfs_distances(graph, seed).items():
            nearest[node] = min(nearest.get(node, (distance, seed)), (distance, seed))
    return [(node, *nearest.get(node, (None, None))) for node in graph]


def expected_connected_components(graph):
    predecessors = reverse_graph(graph)
    undirected = {node: graph[node] | predecessors[node] for node in graph}
    rows = {}
    for root in sorted(graph):
        if root not in rows:
            component = bfs_distances(undirected, root)
            rows.update({node: (node, root, len(component)) for node in component})
    return rows.values()


def expected_strong_components(graph):
    predecessors, rows = reverse_graph(graph), {}
    for root in sorted(graph):
        if root not in rows:
            reachable = bfs_distances(graph, root).keys()
            members = (
                reachable & bfs_distances(predecessors, root).keys()
                if len(reachable) > 1
                else reachable
            )
            is_trap = len(members) > 1 and len(members) == len(reachable)
            rows.update({node: (node, root, len(members), is_trap) for node in members})
    return rows.values()


def test_link_distance(spark, input_dir):
    seeds = [seed.url for seed in records(input_dir, "start_urls")]
    assert_rows(
        links.link_distance(spark, input_dir),
        expected_distances(build_link_graph(input_dir), seeds),
    )


def test_link_components(spark, input_dir):
    assert_rows(
        links.link_components(spark, input_dir),
        expected_connected_components(build_link_graph(input_dir)),
    )


@pytest.mark.samples
def test_strong_components(spark, input_dir):
    assert_rows(
        links.strong_components(spark, input_dir),
        expected_strong_components(build_link_graph(input_dir)),
    )


def expected_scores(graph, iterations):
    scores = {node: 1 / len(graph) for node in graph}
    for _ in range(iterations):
        contributions, dangling_mass = Counter(), sum(
            score for node, score in scores.items() if not graph[node]
        )
        for src, successors in graph.items():
            for dst in successors:
                contributions[dst] += scores[src] / len(successors)
        scores = {
            node: 0.15 / len(graph)
            + 0.85 * (contributions[node] + dangling_mass / len(graph))
            for node in graph
        }
    return scores.items()


def test_page_rank(spark, input_dir):
    assert_rows(
        links.page_rank(spark, input_dir),
        expected_scores(build_link_graph(input_dir), 20),
    )


def test_page_rank_splits_high_out_degree_nodes(spark, chained_graph, monkeypatch):
    monkeypatch.setattr(ranking, "_LINKS_PER_ROW", 4)
    monkeypatch.setattr(ranking, "_HOT_OUT_DEGREE", 20)
    assert_rows(
        ranking.page_rank(make_pairs_df(spark, chained_graph), iterations=3),
        expected_scores(chained_graph, 3),
    )


@pytest.fixture(scope="module")
def chained_graph():
    """Build a graph with a hub linked to a long chain whose back edges form cycles, plus a separate spider trap."""
    rng = random.Random(3)
    chain = [f"chain/{n:03d}" for n in range(150)]
    graph = {page: {next_page} for page, next_page in zip(chain, chain[1:] + ["end"])}
    for i in rng.sample(range(5, 150), 20):
        graph[chain[i]].add(chain[i - rng.randrange(1, 5)])
    spokes = {f"spoke/{n}" for n in range(30)}
    graph |= dict.fromkeys(spokes, {"hub"}) | {
        "hub": spokes | {chain[0]},
        "end": set(),
        "alone": set(),
    }
    return graph | {"a-trap": {"z-trap"}, "z-trap": {"a-trap"}}


def test_distances_propagate_across_blocks(spark, chained_graph):
    seeds = ["spoke/7", "spoke/12", "spoke/7", "chain/120", "unknown", None]
    start_urls = spark.createDataFrame([(url,) for url in seeds], "url string")
    result = reachability.compute_link_distances(
        make_pairs_df(spark, chained_graph), start_urls, block_edges=48
    )
    assert_rows(result, expected_distances(chained_graph, seeds))


def test_chain_spanning_blocks_converges_after_one_regroup(spark):
    pages = [f"page/{n:04d}" for n in range(4000)]
    chain = random.Random(5).sample(pages, 200)
    graph = dict.fromkeys(pages, set()) | {
        page: {next_page} for page, next_page in zip(chain, chain[1:])
    }
    graph["home"] = set(pages) - set(chain[1:])
    with mock.patch.object(
        label_spread, "_regroup", wraps=label_spread._regroup
    ) as regroup_spy:
        start_urls = spark.createDataFrame([("home",)], "url string")
        result = reachability.compute_link_distances(
            make_pairs_df(spark, graph), start_urls, block_edges=1024
        )
    assert_rows(result, expected_distances(graph, ["home"]))
    assert regroup_spy.call_count == 1


def test_randomly_ordered_chain_exceeding_block_size_has_bounded_regroup_count(spark):
    chain = random.Random(5).sample([f"page/{n:04d}" for n in range(600)], 600)
    graph = {page: {next_page} for page, next_page in zip(chain, chain[1:])} | {
        chain[-1]: set()
    }
    with mock.patch.object(
        label_spread, "_regroup", wraps=label_spread._regroup
    ) as regroup_spy:
        start_urls = spark.createDataFrame([(chain[0],)], "url string")
        result = reachability.compute_link_distances(
            make_pairs_df(spark, graph), start_urls, block_edges=128
        )
    assert_rows(result, expected_distances(graph, chain[:1]))
    assert regroup_spy.call_count <= math.log2(len(chain)) + len(chain) / 128


def test_connected_components_span_blocks(spark, chained_graph):
    result = reachability.find_connected_components(
        make_pairs_df(spark, chained_graph), block_edges=64
    )
    assert_rows(result, expected_connected_components(chained_graph))


def test_colour_classes_exceeding_block_size_are_split_again(spark, chained_graph):
    result = reachability.find_strong_components(
        make_pairs_df(spark, chained_graph), block_edges=128
    )
    assert_rows(result, expected_strong_components(chained_graph))


def test_block_size_is_bounded_regardless_of_url_length(spark):
    urls = [f"https://long.test/{'x' * 2000}/{number}" for number in range(600)]
    pairs = spark.createDataFrame(zip(urls[::2], urls[1::2]), "src string, dst string")
    _, blocks = label_spread.index_graph(pairs, block_edges=64)
    label_exprs = ["0L AS cost", "node AS origin", "0L AS hops", "true AS fresh"]
    labels = label_spread.block_nodes(blocks).selectExpr("*", *label_exprs)
    for (block,) in blocks.select("block").distinct().collect():
        block_bytes = sum(
            df.filter(f"block = {block}").coalesce(1).toArrow().nbytes
            for df in (blocks, labels)
        )
        assert block_bytes <= 64 * label_spread.BYTES_PER_EDGE


def test_block_relaxation_matches_bfs_on_random_graph_with_long_chain():
    rng = random.Random(7)
    graph = {
        node: set(rng.sample(range(1001), 3)) if node < 1000 else {(node + 1) % 3000}
        for node in range(3000)
    }
    sources, targets = np.array(
        [(node, target) for node in graph for target in graph[node]]
    ).T
    labels = np.where(np.arange(3000) == 1000, 0, 10**6)
    hops = np.zeros(3000, np.int64)
    labels[:100] = 5
    by_seed = {seed: bfs_distances(graph, seed) for seed in (*range(100), 1000)}
    expected = [
        min(
            labels[seed] + distances.get(node, 10**6)
            for seed, distances in by_seed.items()
        )
        for node in graph
    ]
    BlockGraph(3000, sources, targets).spread(
        labels, hops, labels < 10**6, step=1, ceiling=10**6
    )
    assert labels.tolist() == expected


def test_communities_cover_every_host_once(spark, input_dir):
    graph = build_link_graph(input_dir)
    rows = collect_rows(links.host_communities(spark, input_dir))
    assert sorted(row[0] for row in rows) == sorted(
        {extract_host(url) for url in graph}
    )

    community_by_host = {}
    members = defaultdict(list)
    volumes = Counter()
    internal_degrees = Counter()
    for host, community, _, _ in rows:
        community_by_host[host] = community
        members[community].append(host)
    for src, successors in graph.items():
        for dst in successors:
            if extract_host(src) != extract_host(dst):
                endpoints = [
                    community_by_host[extract_host(src)],
                    community_by_host[extract_host(dst)],
                ]
                volumes.update(endpoints)
                internal_degrees.update(
                    endpoints if endpoints[0] == endpoints[1] else []
                )
    for _, community, size, cohesion in rows:
        assert (community, size) == (min(members[community]), len(members[community]))
        assert cohesion == (
            pytest.approx(internal_degrees[community] / volumes[community])
            if volumes[community]
            else None
        )


def test_hub_does_not_merge_planted_communities(spark):
    groups = [[f"https://{name}{n}.test/" for n in range(6)] for name in "abcd"]
    graph = {
        page: {*group, "https://hub.test/"} - {page}
        for group in groups
        for page in group
    }
    actual = {
        row[0]: row[1]
        for row in collect_rows(
            communities.host_communities(make_pairs_df(spark, graph))
        )
    }
    assert [{actual[extract_host(page)] for page in group} for group in groups] == [
        {f"{name}0.test"} for name in "abcd"
    ]


def test_isolated_hosts_do_not_affect_communities(spark):
    rng = random.Random(2)
    groups = [[f"https://{name}{n:02d}.test/" for n in range(12)] for name in "abcd"]
    graph = {
        page: {group[i - 1], *rng.sample(group, 3)}
        for group in groups
        for i, page in enumerate(group)
    }
    for group, next_group in zip(groups, groups[1:]):
        graph[group[0]].add(next_group[5])
    isolated = {
        f"https://z{n}.test/": {f"https://z{n}.test/inner"} for n in range(2000)
    }
    baseline, with_isolated = (
        collect_rows(communities.host_communities(make_pairs_df(spark, g)))
        for g in (graph, graph | isolated)
    )
    assert [row[:3] for row in baseline] == [
        (extract_host(page), extract_host(group[0]), 12)
        for group in groups
        for page in group
    ]
    assert with_isolated[:48] == baseline and {
        row[2:] for row in with_isolated[48:]
    } == {(1, None)}


def test_sample_communities_meet_minimum_modularity(spark, data_root):
    tables_dir = f"{data_root}/sf0.1"
    community_by_host = {
        row[0]: row[1]
        for row in collect_rows(links.host_communities(spark, tables_dir))
    }
    host_pairs = [
        (extract_host(src), extract_host(dst))
        for src, successors in build_link_graph(tables_dir).items()
        for dst in successors
    ]
    edges = [
        (community_by_host[src], community_by_host[dst])
        for src, dst in host_pairs
        if src != dst
    ]
    volumes = Counter(endpoint for edge in edges for endpoint in edge)
    expected_fraction = sum(
        (volume / volumes.total()) ** 2 for volume in volumes.values()
    )
    # A single-machine version of the algorithm that moves one host at a time reaches modularity 0.260 on this graph.
    assert (
        sum(src == dst for src, dst in edges) / len(edges) - expected_fraction >= 0.255
    )
