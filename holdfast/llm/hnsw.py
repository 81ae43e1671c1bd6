"""A hierarchical navigable small-world (HNSW) graph over one shard's vectors, stored in flat arrays.

Nodes are numbered so that each layer contains a prefix of the nodes in the layer below; node 0 is the entry point.
Each layer is an adjacency array with a fixed number of slots per node, where -1 marks an empty slot. Searches and
insertions traverse the graph in batches so that each step is vectorised with NumPy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BATCH = 256


@dataclass(frozen=True)
class HnswGraph:
    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> HnswGraph:
        """Build a graph from distinct ``vectors``. They must be in random order, as position determines node height."""
        layers = [np.full((len(vectors), 2 * degree), -1, np.int32)]
        while len(layers[-1]) > degree:
            layers.append(np.full((len(layers[-1]) // degree, degree), -1, np.int32))
        graph, start = cls(vectors, layers), 1
        while start < len(vectors):
            # Nodes in the same batch cannot link to each other, so keep batches small relative to the graph.
            layer_end = min(len(layer) for layer in layers if len(layer) > start)
            end = min(start + 1 + start // 8, start + _BATCH, layer_end)
            graph._insert(np.arange(start, end), degree, beam)
            start = end
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return up to ``beam`` approximate nearest neighbours per query, sorted by distance and padded with -1."""
        entry_points = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[:0:-1]:
            entry_points = self._explore(layer, queries, entry_points, 1)
        return self._explore(self.layers[0], queries, entry_points, beam)

    def squared_distances(
        self, queries: np.ndarray, nodes: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Return squared distances from each query to its row of ``nodes``, with infinity where ``mask`` is false."""
        deltas = self.vectors[nodes[mask]]
        deltas -= np.repeat(queries, mask.sum(axis=1), axis=0)
        distances = np.full(nodes.shape, np.inf)
        distances[mask] = np.einsum("ij,ij->i", deltas, deltas)
        return distances

    def _explore(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Run a best-first search of one layer, expanding each beam's nearest unexpanded node until none remain."""
        nodes = np.pad(
            entry_points[:, :beam],
            ((0, 0), (0, max(0, beam - entry_points.shape[1]))),
            constant_values=-1,
        )
        unexpanded = nodes >= 0
        distances = self.squared_distances(queries, nodes, unexpanded)
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, -1] = visited[np.arange(len(queries))[:, None], nodes] = True
        while len(rows := np.flatnonzero(unexpanded.any(axis=1))):
            nearest = unexpanded[rows].argmax(axis=1)
            unexpanded[rows, nearest] = False
            neighbours = layer[nodes[rows, nearest]]
            unvisited = ~visited[rows[:, None], neighbours]
            visited[rows[:, None], neighbours] = True
            neighbour_distances = self.squared_distances(
                queries[rows], neighbours, unvisited
            )
            merged = np.hstack((distances[rows], neighbour_distances))
            top_k = (
                np.argsort(merged, axis=1, kind="stable")[:, :beam]
                + merged.shape[1] * np.arange(len(rows))[:, None]
            )
            distances[rows] = merged.take(top_k)
            nodes[rows] = np.hstack((nodes[rows], neighbours)).take(top_k)
            unexpanded[rows] = np.hstack((unexpanded[rows], unvisited)).take(top_k)
        return nodes

    def _insert(self, nodes: np.ndarray, degree: int, beam: int) -> None:
        candidates = np.zeros((len(nodes), 1), np.int32)
        for layer in reversed(self.layers):
            in_layer = nodes[0] < len(layer)
            candidates = self._explore(
                layer,
                self.vectors[nodes],
                candidates,
                max(beam, degree) if in_layer else 1,
            )
            if in_layer:
                layer[nodes, :degree] = neighbours = self._choose(
                    nodes, candidates, degree
                )
                self._link_back(
                    layer,
                    neighbours[neighbours >= 0],
                    np.repeat(nodes, (neighbours >= 0).sum(axis=1)),
                )

    def _link_back(
        self, layer: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add reverse edges from ``sources`` to the newly inserted ``targets``, pruning lists that overflow."""
        order = np.argsort(sources, kind="stable")
        nodes, group_starts, row_indices = np.unique(
            sources[order], return_index=True, return_inverse=True
        )
        column_indices = np.arange(len(order)) - group_starts[row_indices]
        new_links = np.full((len(nodes), column_indices.max() + 1), -1, np.int32)
        new_links[row_indices, column_indices] = targets[order]
        candidates = -np.sort(-np.hstack((layer[nodes], new_links)), axis=1)
        max_degree = layer.shape[1]
        layer[nodes] = candidates[:, :max_degree]
        overflow_rows = np.flatnonzero(candidates[:, max_degree] >= 0)
        for start in range(0, len(overflow_rows), _BATCH):
            rows = overflow_rows[start : start + _BATCH]
            layer[nodes[rows]] = self._choose(nodes[rows], candidates[rows], max_degree)

    def _choose(
        self, nodes: np.ndarray, candidates: np.ndarray, max_degree: int
    ) -> np.ndarray:
        """Select neighbours with the HNSW diversity heuristic.

        Prefer candidates closer to the node than to any selected neighbour, then fill the remaining slots by distance.
        """
        deltas = self.vectors[candidates]
        deltas -= self.vectors[nodes, None]
        dot_products = deltas @ deltas.transpose(0, 2, 1)
        distances = np.where(
            candidates >= 0, dot_products.diagonal(axis1=1, axis2=2), np.inf
        )
        rows = np.arange(len(nodes))
        remaining = distances.copy()
        selected = np.zeros(candidates.shape, bool)
        for _ in range(max_degree):
            nearest = remaining.argmin(axis=1)
            selected[rows, nearest] |= np.isfinite(remaining[rows, nearest])
            remaining[
                2 * dot_products[rows, nearest] > distances[rows, nearest, None]
            ] = np.inf
        return np.take_along_axis(
            candidates, np.lexsort((distances, ~selected))[:, :max_degree], axis=1
        )
