"""Task-local graph algorithms on a bounded block of edges stored as NumPy arrays. Node ids are zero-based."""

import heapq

import numpy as np

# Minimum frontier size for a vectorized sweep to be worthwhile. Chains keep a small frontier active for many
# iterations, so they are processed with a heap instead.
_WIDE_FRONTIER_SIZE = 64
_MAX_SWEEPS = 32


class BlockGraph:
    def __init__(self, num_nodes: int, sources: np.ndarray, targets: np.ndarray):
        order = np.argsort(sources)
        self._nodes = num_nodes
        self._sources = sources[order]
        self._targets = targets[order]
        self._starts = np.searchsorted(self._sources, np.arange(num_nodes + 1))

    def spread(
        self,
        labels: np.ndarray,
        hops: np.ndarray,
        frontier: np.ndarray,
        step: int,
        ceiling: int,
    ) -> None:
        """Propagate minimum labels from the nodes in the ``frontier`` mask, updating ``labels`` and ``hops`` in place.

        Traversing an edge adds ``step`` to a label below ``ceiling``. Edges are relaxed in vectorized sweeps while the
        frontier is large, then Dijkstra's algorithm completes the propagation.
        """
        for _ in range(_MAX_SWEEPS):
            if np.count_nonzero(frontier) < _WIDE_FRONTIER_SIZE:
                break
            sources = self._sources[frontier[self._sources]]
            targets = self._targets[frontier[self._sources]]
            candidates = labels[sources] + step * (labels[sources] < ceiling)
            previous_labels = labels.copy()
            np.minimum.at(labels, targets, candidates)
            frontier = labels < previous_labels
            is_relaxed = frontier[targets] & (candidates == labels[targets])
            hops[targets[is_relaxed]] = hops[sources[is_relaxed]] + 1
        heap = sorted(
            zip(
                labels[frontier].tolist(),
                hops[frontier].tolist(),
                np.flatnonzero(frontier).tolist(),
            )
        )
        labels, hops, offsets, targets = map(
            memoryview, (labels, hops, self._starts, self._targets)
        )
        while heap:
            label, hop_count, node = heapq.heappop(heap)
            if label == labels[node]:
                candidate = label + step * (label < ceiling)
                for target in targets[offsets[node] : offsets[node + 1]]:
                    if candidate < labels[target]:
                        labels[target], hops[target] = candidate, hop_count + 1
                        heapq.heappush(heap, (candidate, hop_count + 1, target))

    def leaders(self) -> np.ndarray:
        """Return the representative of each node's strongly connected component, using Kosaraju's algorithm."""
        offsets = memoryview(self._starts)
        targets = memoryview(self._targets)
        leaders = memoryview(np.full(self._nodes, -1))
        for root in reversed(
            BlockGraph(self._nodes, self._targets, self._sources)._finishing_order()
        ):
            stack = [root]
            while stack:
                if leaders[node := stack.pop()] < 0:
                    leaders[node] = root
                    stack += targets[offsets[node] : offsets[node + 1]]
        return np.asarray(leaders)

    def _finishing_order(self) -> list[int]:
        next_edges, end_offsets, targets = map(
            memoryview, (self._starts.copy(), self._starts[1:], self._targets)
        )
        postorder, visited = [], bytearray(self._nodes)
        for root in range(self._nodes):
            stack = [] if visited[root] else [root]
            while stack:
                visited[node := stack[-1]] = True
                if (edge := next_edges[node]) == end_offsets[node]:
                    postorder.append(stack.pop())
                    continue
                next_edges[node] += 1
                if not visited[targets[edge]]:
                    stack.append(targets[edge])
        return postorder
