"""Minimum-cost binary labelling of a small graph using a minimum cut (Greig, Porteous and Seheult, 1989)."""

from collections.abc import Iterable, Sequence


def min_cut_source_side(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the nodes that maximize total gain minus the capacity of edges to unselected nodes.

    A positive gain is the capacity from the source to a node; a negative gain, from the node to the sink. Dinic's
    algorithm finds a maximum flow, and the nodes still reachable from the source form the smallest optimal set.
    """
    excess = list(gains)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    while True:
        sources = [node for node, amount in enumerate(excess) if amount > 0]
        level_graph = _build_level_graph(sources, residual)
        if all(excess[node] >= 0 for node in level_graph):
            return [node in level_graph for node in range(len(excess))]
        for source in sources:
            _push_blocking_flow(source, level_graph, residual, excess)


def _build_level_graph(
    sources: list[int], residual: list[dict[int, int]]
) -> dict[int, list[int]]:
    """Map each node reachable from ``sources`` to its neighbours in the next BFS level."""
    levels = dict.fromkeys(sources, 0)
    level_graph = {}
    queue = list(sources)
    for node in queue:
        level_graph[node] = []
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in levels:
                levels[neighbour] = levels[node] + 1
                queue.append(neighbour)
            if capacity and levels[neighbour] > levels[node]:
                level_graph[node].append(neighbour)
    return level_graph


def _push_blocking_flow(
    source: int,
    level_graph: dict[int, list[int]],
    residual: list[dict[int, int]],
    excess: list[int],
) -> None:
    """Push excess from ``source`` along the level graph to nodes with remaining sink capacity, pruning dead ends."""
    path = [source]
    while path and excess[source]:
        node = path[-1]
        if excess[node] < 0:
            path_edges = list(zip(path, path[1:]))
            flow = min(
                excess[source], -excess[node], *(residual[u][v] for u, v in path_edges)
            )
            excess[source] -= flow
            excess[node] += flow
            for u, v in path_edges:
                residual[u][v] -= flow
                residual[v][u] += flow
            path = [source]
        elif not level_graph[node]:
            path.pop()
            if path:
                level_graph[path[-1]].pop()
        elif residual[node][level_graph[node][-1]]:
            path.append(level_graph[node][-1])
        else:
            level_graph[node].pop()
