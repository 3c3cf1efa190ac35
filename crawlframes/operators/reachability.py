"""Shortest paths and connected components of the link graph. All results are exact, for paths of any length.

The graph comes from ``link_pairs``. All steps work on numeric node IDs, which are mapped back to URLs in the result.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframes.functions.block_graph import BlockGraph
from crawlframes.operators.label_spread import (
    BLOCK_EDGES,
    UNREACHED,
    block_nodes,
    add_reverse_edges,
    partition_edges,
    index_graph,
    propagate_labels,
)
from crawlframes.operators.skew import lookup, with_group_totals
from crawlframes.sources.scratch import materialize, materialize_with_metrics

_COLOUR_COLUMNS = ["ancestor", "descendant"]


def compute_link_distances(
    pairs: DataFrame, start_urls: DataFrame, block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Return each node's nearest start URL and its distance in hops from it. Ties go to the smallest start URL."""
    nodes, blocks = index_graph(pairs, block_edges)
    start_nodes = nodes.join(start_urls.select("url").distinct(), "url").selectExpr(
        "node", "0L AS cost"
    )
    labels = (
        block_nodes(blocks)
        .join(start_nodes, "node", "left")
        .withColumn("cost", F.expr(f"ifnull(cost, {UNREACHED})"))
    )
    distances = propagate_labels(
        blocks, labels, hop_cost=1, block_edges=block_edges
    ).selectExpr(
        "node AS url",
        f"CAST(nullif(cost, {UNREACHED}) AS int) AS distance",
        f"IF(cost < {UNREACHED}, origin, NULL) AS nearest_start",
    )
    return _map_ids_to_urls(distances, nodes, "url", "nearest_start")


def find_connected_components(
    pairs: DataFrame, block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Return each node's weakly connected component, identified by the component's smallest URL."""
    nodes, blocks = index_graph(pairs, block_edges)
    initial_labels = block_nodes(blocks).selectExpr("*", "0 AS cost")
    components = propagate_labels(
        add_reverse_edges(blocks), initial_labels, hop_cost=0, block_edges=block_edges
    )
    with_sizes = with_group_totals(
        components, ["origin"], F.expr("count(*) AS members")
    )
    return _map_ids_to_urls(
        with_sizes.selectExpr("node AS url", "origin AS component", "members"),
        nodes,
        "url",
        "component",
    )


def find_strong_components(
    pairs: DataFrame, block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Return each node's strongly connected component, identified by the component's smallest URL.

    A component with multiple nodes and no outgoing links is flagged as a ``trap``.

    Every node is coloured by its top-ranked ancestor and its top-ranked descendant. If these are the same node, it is
    the component's leader. No component spans two colours, so the remaining colours are independent subproblems:
    those that fit in a block are each solved in a single task, and larger ones are recoloured.
    """
    nodes, graph = index_graph(pairs, block_edges)
    remaining_edges = graph
    colourings = []
    assignments = []
    while remaining_edges is not None:
        colours = materialize(_colour_nodes(remaining_edges, block_edges))
        colourings.append(colours)
        assignments.append(
            colours.filter("ancestor = descendant").selectExpr(
                "node", "ancestor AS leader"
            )
        )
        leaders, remaining_edges = _split_colours_by_size(
            remaining_edges, colours.filter("ancestor != descendant"), block_edges
        )
        assignments.append(leaders)
    # The first colouring covers every node. A node with no edges within its own colour is a singleton component.
    members = colourings[0].join(
        reduce(DataFrame.unionByName, assignments), "node", "left"
    )
    components = _summarize_components(
        graph,
        materialize(members.selectExpr("node", "coalesce(leader, node) AS leader")),
    )
    return _map_ids_to_urls(components, nodes, "url", "component")


def _map_ids_to_urls(df: DataFrame, nodes: DataFrame, *columns: str) -> DataFrame:
    """Replace the node IDs in ``columns`` with their URLs."""
    result = df
    for column in columns:
        result = lookup(
            result, nodes.selectExpr(f"node AS {column}", "url AS _url"), column, "left"
        )
        result = result.drop(column).withColumnRenamed("_url", column)
    return result.select(df.columns)


def _colour_nodes(blocks: DataFrame, block_edges: int) -> DataFrame:
    # High-degree nodes rank first, so the giant component is found in the first round. Ties are broken by hash, which
    # splits a chain into shorter segments each round, whereas URL order would remove only one node per round.
    endpoints = blocks.selectExpr(
        "block", "stack(2, src, 0, 1, dst, 1, 0) AS (node, incoming, outgoing)"
    )
    degree_exprs = ", ".join(
        f"sum(sum({direction})) OVER (PARTITION BY node)"
        for direction in ("incoming", "outgoing")
    )
    min_degree_expr = f"least({degree_exprs}, {UNREACHED >> 20})"
    ranked_nodes = (
        endpoints.groupBy("block", "node")
        .agg(
            F.expr(
                f"pmod(xxhash64(node), 1048576) - {min_degree_expr} * 1048576 AS cost"
            )
        )
        .selectExpr("*", "explode(array(false, true)) AS backward")
    )
    return (
        propagate_labels(
            add_reverse_edges(blocks),
            ranked_nodes,
            hop_cost=0,
            block_edges=block_edges,
            by=["backward"],
        )
        .groupBy("node")
        .agg(
            F.expr("max(origin) FILTER (WHERE NOT backward) AS ancestor"),
            F.expr("max(origin) FILTER (WHERE backward) AS descendant"),
        )
    )


def _split_colours_by_size(
    edges: DataFrame, colours: DataFrame, block_edges: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the leaders of nodes in small colours, and the edge blocks of large colours (None if there are none)."""
    with_src_colour = lookup(
        edges.filter("src != dst"), colours.withColumnRenamed("node", "src"), "src"
    )
    within_colour = lookup(
        with_src_colour,
        colours.withColumnRenamed("node", "dst"),
        ["dst", *_COLOUR_COLUMNS],
        "left_semi",
    )
    internal_edges, metrics = materialize_with_metrics(within_colour.drop("block"))
    small_subgraphs = internal_edges
    large_subgraphs = None
    if metrics["rows"] > block_edges:
        flagged = with_group_totals(
            internal_edges,
            _COLOUR_COLUMNS,
            F.expr(f"count(*) <= {block_edges} AS fits"),
        )
        small_subgraphs = flagged.filter("fits")
        large_subgraphs = partition_edges(flagged.filter("NOT fits"), block_edges)
    leaders = small_subgraphs.groupBy(*_COLOUR_COLUMNS).applyInArrow(
        _find_component_leaders, "node bigint, leader bigint"
    )
    return leaders, (
        None
        if large_subgraphs is None or large_subgraphs.isEmpty()
        else large_subgraphs
    )


def _find_component_leaders(edges: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.concatenate([edges[column].to_numpy() for column in ("src", "dst")]),
        return_inverse=True,
    )
    return pa.table(
        {
            "node": nodes,
            "leader": nodes[
                BlockGraph(len(nodes), *endpoints.reshape(2, -1)).leaders()
            ],
        }
    )


def _summarize_components(edges: DataFrame, members: DataFrame) -> DataFrame:
    with_src_leader = lookup(edges, members.selectExpr("node AS src", "leader"), "src")
    non_sink_components = (
        lookup(
            with_src_leader,
            members.selectExpr("node AS dst", "leader"),
            ["dst", "leader"],
            "left_anti",
        )
        .selectExpr("leader", "true AS has_exit")
        .distinct()
    )
    components = (
        members.groupBy("leader")
        .agg(F.expr("min(node) AS component"), F.expr("count(*) AS members"))
        .join(non_sink_components, "leader", "left")
    )
    return lookup(members, components, "leader").selectExpr(
        "node AS url",
        "component",
        "members",
        "members > 1 AND has_exit IS NULL AS trap",
    )
