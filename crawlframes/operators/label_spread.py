"""Block-centric minimum label propagation.

Propagating labels one hop per Spark job takes as many jobs as the longest path has edges, and paginated sites are
chains of thousands of pages. Instead, node ids are assigned in URL order, which keeps a site's pages together, and the
sorted edges are partitioned into blocks. Each task propagates labels to convergence within a block, and a shuffle then
reconciles the nodes shared between blocks. The number of supersteps depends on how often a path crosses block
boundaries, not on its length (Tian et al., "From 'think like a vertex' to 'think like a graph'", VLDB 2013).

The graph is partitioned by edge, so a high-degree node is replicated across many blocks. Edges and labels are numeric,
so a task receives at most ``BYTES_PER_EDGE`` per edge in its block, regardless of URL length.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframes.functions.block_graph import BlockGraph
from crawlframes.operators.skew import lookup
from crawlframes.sources.scratch import (
    Scratch,
    drop_scratch_table,
    materialize,
    materialize_with_metrics,
)

BLOCK_EDGES = 1 << 20
# Size of one edge row plus two node rows.
BYTES_PER_EDGE = 108
# Sentinel cost for nodes that no real label has reached. Hop costs are not added to it, and it bounds abs(cost).
UNREACHED = 1 << 38
# Within a block, a label is packed into one integer: cost in the high bits, origin rank in the low bits.
_ORIGIN_BITS = 24
_STEPS_PER_WRITE = 3
# Labels are compared by cost and origin. The hop count is only used to sort edges.
_LABEL = ["cost", "origin", "hops"]


def index_graph(pairs: DataFrame, block_edges: int) -> tuple[DataFrame, DataFrame]:
    """Convert ``link_pairs`` to an order-preserving ``url`` to ``node`` id mapping and edge blocks using those ids."""
    if 2 * block_edges > 1 << _ORIGIN_BITS:
        raise ValueError(f"A block can have at most {1 << _ORIGIN_BITS - 1} edges")
    with Scratch(pairs.sparkSession) as scratch:
        pairs = scratch.table(pairs)
        urls = (
            pairs.selectExpr("explode(array(src, dst)) AS url").distinct().sort("url")
        )
        nodes = materialize(urls.withColumn("node", F.monotonically_increasing_id()))
        for col in ("src", "dst"):
            pairs = (
                lookup(pairs, nodes.withColumnRenamed("url", col), col)
                .drop(col)
                .withColumnRenamed("node", col)
            )
        return nodes, partition_edges(pairs, block_edges)


def partition_edges(edges: DataFrame, block_edges: int) -> DataFrame:
    """Sort and materialize ``(src, dst)`` rows, assigning at most ``block_edges`` consecutive rows per ``block``."""
    sorted_edges = (
        edges.select("src", "dst")
        .repartitionByRange("src", "dst")
        .sortWithinPartitions("src", "dst")
    )
    return _save_blocks(sorted_edges, block_edges)


def add_reverse_edges(blocks: DataFrame) -> DataFrame:
    """Return every edge in both directions, with reversed edges flagged as ``backward``."""
    return blocks.selectExpr(
        "block", "stack(2, false, src, dst, true, dst, src) AS (backward, src, dst)"
    )


def block_nodes(blocks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one ``(block, node)`` row for each block that a node occurs in."""
    return blocks.selectExpr(
        *by, "block", "explode(array(src, dst)) AS node"
    ).distinct()


def propagate_labels(
    blocks: DataFrame,
    labels: DataFrame,
    hop_cost: int,
    block_edges: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Assign each ``node`` the minimum ``(cost, origin)`` label that reaches it, adding ``hop_cost`` per edge.

    ``labels`` is ``block_nodes`` plus an initial ``cost``; each node starts as its own origin. The origin is undefined
    for nodes that stay ``UNREACHED``. The ``by`` columns identify independent graphs that are processed together.

    A label is final once it is no greater than every label still propagating. Between writes, edges into such nodes
    are pruned and the rest are repartitioned into new blocks, so later steps are fewer and cheaper.
    """
    node_keys = [*by, "node"]
    finalized = []
    steps = _STEPS_PER_WRITE
    input_blocks = blocks
    state = labels.selectExpr(
        *node_keys,
        "block",
        "CAST(cost AS bigint) AS cost",
        "node AS origin",
        "0L AS hops",
        f"cost < {UNREACHED} AS fresh",
    )
    while True:
        for _ in range(steps):
            state = _reconcile_labels(
                _relax_blocks(blocks, state, [*by, "block"], hop_cost), by
            )
        min_active_expr = (
            f"min(IF(fresh AND cost < {UNREACHED}, struct(cost, origin), NULL))"
        )
        checkpoint, min_active = materialize_with_metrics(
            state.filter("first_copy OR fresh"),
            cost=F.expr(f"{min_active_expr}.cost"),
            origin=F.expr(f"{min_active_expr}.origin"),
        )
        nodes = checkpoint.filter("first_copy").select(*node_keys, *_LABEL)
        if min_active["cost"] is None:
            if blocks is not input_blocks:
                drop_scratch_table(blocks)
            return reduce(DataFrame.unionByName, finalized, nodes)
        bound = F.struct(
            *(
                F.lit(min_active[name]).cast("bigint").alias(name)
                for name in ("cost", "origin")
            )
        )
        unsettled = nodes.filter(F.struct("cost", "origin") > bound).withColumnRenamed(
            "node", "dst"
        )
        remaining_edges = lookup(
            blocks.filter("src != dst"), unsettled, [*by, "dst"], "left_semi"
        )
        previous_blocks, (blocks, is_single_block) = blocks, _regroup(
            remaining_edges, nodes, block_edges, by
        )
        if previous_blocks is not input_blocks:
            drop_scratch_table(previous_blocks)
        replicas = materialize(block_nodes(blocks, by))
        steps = 1 if is_single_block else _STEPS_PER_WRITE
        state = replicas.join(nodes, node_keys).withColumn("fresh", F.lit(True))
        finalized.append(nodes.join(replicas, node_keys, "left_anti"))


def _regroup(
    edges: DataFrame, nodes: DataFrame, block_edges: int, by: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Repartition edges into full blocks by source label. Return the blocks and whether there is only one.

    Nodes with the same origin form a connected segment ordered by hop count, so the next label traverses it at one
    block per step. Segments merge as labels propagate. Even for a chain with randomly ordered URLs, the number of
    repartitioning rounds is therefore about the logarithm of its length plus the number of blocks that it fills.
    """
    src_labels = nodes.withColumnRenamed("node", "src")
    sort_keys = [*by, "origin", "hops", "src", "dst"]
    labelled_edges, metrics = materialize_with_metrics(
        lookup(edges, src_labels, [*by, "src"]).select(*sort_keys)
    )
    num_partitions = metrics["rows"] // block_edges + 1
    sorted_edges = labelled_edges.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    blocks = _save_blocks(sorted_edges.drop("origin", "hops"), block_edges)
    drop_scratch_table(labelled_edges)
    return blocks, num_partitions == 1


def _save_blocks(sorted_edges: DataFrame, block_edges: int) -> DataFrame:
    return materialize(
        sorted_edges.selectExpr(
            f"monotonically_increasing_id() DIV {block_edges} AS block", "*"
        )
    )


def _relax_blocks(
    blocks: DataFrame, state: DataFrame, group_keys: Sequence[str], hop_cost: int
) -> DataFrame:
    """Propagate newly updated labels to convergence within each block."""
    labels = state.select(*group_keys, "node", *_LABEL, "fresh")

    def relax_block(edges: pa.Table, nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("node")
        ids, costs, origins, hops, active = (
            nodes[name].to_numpy().copy() for name in ("node", *_LABEL, "fresh")
        )
        origins, ranks = np.unique(origins, return_inverse=True)
        packed = (costs << _ORIGIN_BITS) + ranks
        graph = BlockGraph(
            len(ids),
            *(np.searchsorted(ids, edges[col].to_numpy()) for col in ("src", "dst")),
        )
        graph.spread(
            packed, hops, active, hop_cost << _ORIGIN_BITS, UNREACHED << _ORIGIN_BITS
        )
        relaxed = dict(
            zip(
                _LABEL,
                (packed >> _ORIGIN_BITS, origins[packed % (1 << _ORIGIN_BITS)], hops),
            )
        )
        return pa.table({name: nodes[name] for name in (*group_keys, "node")} | relaxed)

    # toDF assigns new column ids to the edges, which is required to cogroup two views of the same table.
    edges = blocks.select(*group_keys, "src", "dst").toDF(*group_keys, "src", "dst")
    schema = labels.drop("fresh").schema.toNullable()
    return (
        edges.groupBy(*group_keys)
        .cogroup(labels.groupBy(*group_keys))
        .applyInArrow(relax_block, schema)
    )


def _reconcile_labels(labels: DataFrame, by: Sequence[str]) -> DataFrame:
    """Set all replicas of a node to its minimum label. Each window partition has at most one row per block."""
    node_window = f"OVER (PARTITION BY {', '.join([*by, 'node'])})"
    with_best = labels.selectExpr(
        "*",
        f"min(struct(cost, origin, hops)) {node_window} AS best",
        f"block = min(block) {node_window} AS first_copy",
    )
    is_updated = "best.cost != cost OR best.origin != origin"
    return with_best.selectExpr(
        *by, "block", "node", "best.*", f"{is_updated} AS fresh", "first_copy"
    )
