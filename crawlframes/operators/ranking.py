"""PageRank (Brin and Page, 1998), with the score of dangling nodes redistributed uniformly."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframes.operators.skew import lookup
from crawlframes.sources.scratch import (
    drop_scratch_table,
    materialize,
    materialize_with_metrics,
)

_STEPS_PER_WRITE = 5
_LINKS_PER_ROW = 1000
_HOT_OUT_DEGREE = 1_000_000


def page_rank(
    pairs: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each node's ``score`` by power iteration from a uniform distribution. The graph comes from ``link_pairs``.

    Each iteration propagates scores along the edges, then adds a uniform teleport term so that they sum to 1. That
    term is a global aggregate, which would force a separate job per iteration. However, the update is linear:
    a score is the sum over k of the teleport term from k iterations before the end, times the mass the node receives
    when every node propagates unit mass for k steps. These walks need one shuffle per step and no global aggregate,
    and the teleport terms are then derived from their totals.
    """
    nodes, adjacency_lists, node_count, has_hot_source = _build_indexed_graph(
        pairs, damping
    )
    # A plain join reuses the partitioning of the previous step; a page with millions of links needs a skew-aware join.
    join = lookup if has_hot_source else DataFrame.join
    walk = nodes.selectExpr("id", "1D AS mass", "0 AS step")
    walks, mass_totals = [walk], [float(node_count)]
    for first_step in range(1, iterations + 1, _STEPS_PER_WRITE):
        steps = range(first_step, min(first_step + _STEPS_PER_WRITE, iterations + 1))
        pending_walks = []
        for step in steps:
            contributions = join(adjacency_lists, walk, "id").selectExpr(
                "explode(targets) AS id", "mass * share AS mass"
            )
            # The next step's join implies this filter. Making it explicit lets that step and the write reuse one shuffle.
            by_target = contributions.filter("id IS NOT NULL").groupBy("id")
            walk = by_target.agg(F.expr("sum(mass) AS mass"), F.expr(f"{step} AS step"))
            pending_walks.append(walk)
        materialized_walks, metrics = materialize_with_metrics(
            reduce(DataFrame.unionByName, pending_walks),
            **{
                f"total_{step}": F.expr(f"sum(IF(step = {step}, mass, 0))")
                for step in steps
            },
        )
        walks.append(materialized_walks)
        mass_totals += [metrics[f"total_{step}"] or 0.0 for step in steps]
        walk = materialized_walks.filter(f"step = {steps[-1]}")
    teleport_term = F.get(F.lit(_compute_teleport_terms(mass_totals)[::-1]), "step")
    scores = (
        reduce(DataFrame.unionByName, walks)
        .groupBy("id")
        .agg(F.sum(teleport_term * F.col("mass")).alias("score"))
    )
    return nodes.join(scores, "id").select("url", "score")


def _compute_teleport_terms(mass_totals: list[float]) -> list[float]:
    """Compute each iteration's per-node teleport term from the total mass of the walks of each length."""
    teleport_terms = []
    for iteration in range(len(mass_totals)):
        propagated_mass = sum(
            term * mass_totals[iteration - i] for i, term in enumerate(teleport_terms)
        )
        teleport_terms.append((1 - propagated_mass) / max(mass_totals[0], 1))
    return teleport_terms


def _build_indexed_graph(
    pairs: DataFrame, damping: float
) -> tuple[DataFrame, DataFrame, int, bool]:
    """Assign node IDs to URLs and build adjacency lists of bounded length, so that each step joins few, small rows."""
    pairs = materialize(pairs)
    degrees = (
        pairs.selectExpr(
            "stack(2, src, CAST(src != dst AS int), dst, 0) AS (url, outgoing)"
        )
        .groupBy("url")
        .agg(F.expr("sum(outgoing) AS out_degree"))
    )
    nodes, metrics = materialize_with_metrics(
        degrees.selectExpr("*", "monotonically_increasing_id() AS id"),
        hot=F.expr(f"count_if(out_degree > {_HOT_OUT_DEGREE})"),
    )
    with_target_ids = lookup(
        pairs.filter("src != dst"),
        nodes.selectExpr("url AS dst", "id AS target"),
        "dst",
    )
    adjacency_lists = materialize(
        lookup(with_target_ids, nodes.withColumnRenamed("url", "src"), "src")
        .groupBy(
            "id",
            "out_degree",
            F.expr(f"pmod(hash(target), out_degree DIV {_LINKS_PER_ROW} + 1)"),
        )
        .agg(F.expr("collect_list(target) AS targets"))
        .selectExpr("id", "targets", f"{damping!r}D / out_degree AS share")
    )
    drop_scratch_table(pairs)
    return nodes, adjacency_lists, metrics["rows"], bool(metrics["hot"])
