"""Community detection on the host link graph using the Louvain method (Blondel et al., 2008).

Nodes move to the neighbouring community with the highest modularity gain. Once modularity stops improving, each
community is collapsed into one node and the process repeats. Unlike plain label propagation, modularity discounts the
links expected from a community's size alone, so a hub host does not pull the whole graph into one community.

A graph is a table of edges ``(node, neighbour, links)`` in both directions, with a self-loop on every node.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframes.operators.link_graph import with_hosts
from crawlframes.operators.skew import lookup, with_group_totals
from crawlframes.session import run_concurrently
from crawlframes.sources.scratch import (
    Scratch,
    drop_scratch_table,
    materialize,
    materialize_with_metrics,
)

MIN_GAIN = 0.001

# Only a different subset of nodes moves in each iteration; otherwise neighbours would swap communities indefinitely.
_MOVE_FRACTION = 0.6
_EPSILON = 1e-12


def host_communities(pairs_df: DataFrame, min_gain: float = MIN_GAIN) -> DataFrame:
    """Assign each host in the ``link_pairs`` graph to a ``community``, labelled with its smallest host name.

    Runs until neither moving nor merging improves modularity by ``min_gain``, with no iteration limit. Isolated hosts
    (no links to or from other hosts) are excluded from the search and remain singleton communities.

    ``members`` is the number of hosts in the community. ``cohesion`` is the fraction of their inbound and outbound
    inter-host links that stay within the community, and is null for isolated hosts.
    """
    spark = pairs_df.sparkSession
    min_gain = max(min_gain, _EPSILON)
    with Scratch(spark) as scratch:
        all_edges_df, metrics = scratch.measured(
            with_hosts(pairs_df)
            .selectExpr(
                "stack(2, src_host, dst_host, dst_host, src_host) AS (node, neighbour)"
            )
            .groupBy("node", "neighbour")
            .agg(F.expr("count_if(node != neighbour) AS links")),
            volume=F.sum("links"),
        )
        hosts_df, inter_host_df = all_edges_df.selectExpr(
            "node AS host", "node"
        ).distinct(), all_edges_df.filter("links > 0")
        edges_df = scratch.table(
            inter_host_df.union(
                inter_host_df.selectExpr(
                    "node", "node AS neighbour", "0L AS links"
                ).distinct()
            )
        )
        while (
            metrics["volume"]
            and (assignments_df := _move_nodes(edges_df, metrics["volume"], min_gain))
            is not None
        ):
            hosts_df, edges_df = run_concurrently(
                spark,
                lambda: scratch.table(
                    _map_to_communities(hosts_df, assignments_df, "node")
                ),
                lambda: scratch.table(
                    _merge_parallel_edges(
                        _map_to_communities(
                            _map_to_communities(edges_df, assignments_df, "node"),
                            assignments_df,
                            "neighbour",
                        )
                    )
                ),
            )
            drop_scratch_table(assignments_df)
        cohesion_df = edges_df.groupBy("node").agg(
            F.expr("sum(IF(node = neighbour, links, 0)) / sum(links) AS cohesion")
        )
        labelled_df = with_group_totals(
            hosts_df,
            ["node"],
            F.expr("min(host) AS community"),
            F.expr("count(*) AS members"),
        )
        return materialize(
            lookup(labelled_df, cohesion_df, "node", "left").select(
                "host", "community", "members", "cohesion"
            )
        )


def _move_nodes(edges_df: DataFrame, volume: int, min_gain: float) -> DataFrame | None:
    """Move nodes until modularity converges and return a scratch table of each node's ``community``.

    Returns None if the total gain is below ``min_gain``. An iteration whose moves cancel out is discarded and retried
    with half as many moves, down to the single best move.
    """
    singletons_df = edges_df.groupBy("node").agg(
        F.expr("sum(links) AS degree"), F.expr("node AS community")
    )
    nodes_df, metrics = _propose_moves(edges_df, singletons_df, volume)
    move_fraction = _MOVE_FRACTION
    initial_modularity = metrics["modularity"]
    for iteration in count():
        if metrics["gains"] < min_gain:
            break
        is_sampled = F.expr(
            f"shiftrightunsigned(xxhash64(node, {iteration}), 34)"
        ) < int(move_fraction * 2**30)
        should_move = is_sampled | (F.col("node") == metrics["best_mover"])
        community = F.when(should_move, F.col("proposal")).otherwise(F.col("community"))
        trial_df, trial_metrics = _propose_moves(
            edges_df, nodes_df.withColumn("community", community), volume
        )
        gain = trial_metrics["modularity"] - metrics["modularity"]
        if gain > _EPSILON:
            nodes_df, trial_df, metrics = trial_df, nodes_df, trial_metrics
        else:
            move_fraction /= 2
        drop_scratch_table(trial_df)
        if _EPSILON < gain < min_gain or move_fraction * 2**31 < 1:
            break
    if metrics["modularity"] - initial_modularity < min_gain:
        drop_scratch_table(nodes_df)
        return None
    return nodes_df


def _propose_moves(
    edges_df: DataFrame, nodes_df: DataFrame, volume: int
) -> tuple[DataFrame, dict]:
    """Materialize each node's best candidate community and compute the modularity of the current assignment."""
    current_df = nodes_df.selectExpr("node", "degree", "community AS home")
    # The self-loop keeps the current community among the candidates. Its links move with the node, so gain omits them.
    candidates_df = (
        lookup(
            edges_df, nodes_df.selectExpr("node AS neighbour", "community"), "neighbour"
        )
        .groupBy("node", "community")
        .agg(
            F.expr("sum(links) AS links"),
            F.expr("sum(IF(node = neighbour, 0, links)) AS outward"),
        )
    )
    volumes_df = nodes_df.groupBy("community").agg(F.expr("sum(degree) AS volume"))
    score_expr = (
        f"outward - degree / {volume} * (volume - IF(community = home, degree, 0))"
    )
    proposals_df = (
        lookup(lookup(candidates_df, volumes_df, "community"), current_df, "node")
        .groupBy("node", "degree", "home")
        .agg(
            F.expr(
                f"max(struct({score_expr}, community = home, community)).community AS proposal"
            ),
            F.expr(
                f"2 * (max({score_expr}) - max({score_expr}) FILTER (WHERE community = home)) / {volume} AS gain"
            ),
            F.expr(
                f"max(links - degree / {volume} * volume) FILTER (WHERE community = home) / {volume} AS modularity"
            ),
        )
    )
    return materialize_with_metrics(
        proposals_df.withColumnRenamed("home", "community"),
        modularity=F.sum("modularity"),
        gains=F.sum("gain"),
        best_mover=F.expr("max(struct(gain, node)).node"),
    )


def _map_to_communities(
    df: DataFrame, assignments_df: DataFrame, column: str
) -> DataFrame:
    """Replace each node in ``column`` with its community, leaving unassigned nodes unchanged."""
    joined_df = lookup(
        df, assignments_df.selectExpr(f"node AS {column}", "community"), column, "left"
    )
    return joined_df.withColumn(column, F.coalesce("community", column)).drop(
        "community"
    )


def _merge_parallel_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node", "neighbour").agg(F.expr("sum(links) AS links"))
