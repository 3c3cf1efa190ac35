"""Connected components of a graph with integer node ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframes.operators.skew import lookup
from crawlframes.sources.scratch import drop_scratch_table, materialize_with_metrics


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Compute connected components from undirected edges ``(a, b)``.

    Returns a scratch table ``(node, root)`` containing only the nodes that are connected to a smaller id.

    Each iteration makes a node's smallest neighbour its parent, shortcuts to the grandparent, and moves the node's
    other edges to the parents (Liu and Tarjan, 2019), so a chain of length n converges in O(log n) iterations. A node's
    edges are only aggregated and joined, never collected into a list.
    """
    edges, metrics = materialize_with_metrics(
        _orient_edges(input_edges), open=F.expr("count(*)")
    )
    while metrics["open"]:
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        root_parents = parents.selectExpr("node AS root", "parent AS above")
        rewired_edges = lookup(
            edges.join(parents, "node"), root_parents, "root", "left"
        ).selectExpr(
            "IF(root = parent, node, parent) AS a",
            "coalesce(above, root) AS b",
            "root != parent OR above IS NOT NULL AS moved",
        )
        grouped_edges = rewired_edges.groupBy(
            F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
        )
        # Drop self-loops: their original endpoints already share a parent.
        next_edges = grouped_edges.agg(F.bool_or("moved").alias("moved")).filter(
            "node != root"
        )
        previous_edges, (edges, metrics) = edges, materialize_with_metrics(
            next_edges, open=F.count_if("moved")
        )
        drop_scratch_table(previous_edges)
    return edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
