"""A hierarchical navigable small-world graph over unit vectors (Malkov and Yashunin, 2016).

Searches and inserts are vectorized in batches, so that each NumPy call processes hundreds of
queries or nodes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from ranlens.llm.arrays import find_group_offsets, lengths_to_segment_ids, concat_ranges

NO_NODE = -1

_VISITED_BYTES = 32 << 20
_MAX_GATHERED_VALUES = 1 << 21
_INSERT_BATCH_SIZE = 512


class HnswIndex:
    """An HNSW index. ``vectors`` must be in random order, as each layer is a prefix of the next."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors = vectors.astype(np.float32)
        self.layers = layers

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> HnswIndex:
        """Build an index with ``degree`` edges per node and capacity for as many reverse edges."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] >= 2 * degree:
            layer_sizes.append(layer_sizes[-1] // degree)
        graph = cls(vectors, [])
        for size in reversed(layer_sizes):
            graph.layers.append(np.full((size, 2 * degree), NO_NODE, np.int32))
            start = 1
            while start < size:
                stop = min(
                    size, start + min(max(degree, start // 4), _INSERT_BATCH_SIZE)
                )
                graph._insert(np.arange(start, stop), degree, beam)
                start = stop
        return graph

    def search(
        self, queries: np.ndarray, beam: int, among: int | None = None
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each query batch's start offset, with ``beam`` neighbors and cosines per query.

        Unused beam slots are seeded with extra entry points, so a beam as wide as the graph is
        exhaustive. During construction, only the first ``among`` nodes have been inserted.
        """
        among = among or len(self.vectors)
        beam = min(beam, among)
        values_per_query = (
            max(4 * beam, self.layers[-1].shape[1]) * self.vectors.shape[1]
        )
        batch_size = max(
            1,
            min(
                _VISITED_BYTES // len(self.vectors),
                _MAX_GATHERED_VALUES // values_per_query,
            ),
        )
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size].astype(np.float32)
            entry_point = np.zeros((len(batch), 1), np.int32)
            for layer in self.layers[:-1]:
                entry_point, _ = self._walk(layer, batch, entry_point)
            entry_points = (entry_point + np.arange(beam, dtype=np.int32)) % among
            yield start, *self._walk(self.layers[-1], batch, entry_points)

    def _walk(
        self, layer: np.ndarray, queries: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search on one layer, expanding the best unexpanded nodes until none remain."""
        num_queries, beam = nodes.shape
        num_expand = max(1, beam // 8)
        cosines = self._cosines(queries, nodes)
        unexpanded = np.ones(nodes.shape, bool)
        active = np.arange(num_queries)
        visited = np.zeros((num_queries, len(layer) + 1), bool)
        visited[active[:, None], nodes] = visited[:, NO_NODE] = True
        while len(active := active[unexpanded[active].any(axis=1)]):
            rows = active[:, None]
            priority = np.where(unexpanded[active], cosines[active], -np.inf)
            best = np.argpartition(priority, -num_expand, axis=1)[:, -num_expand:]
            unexpanded[rows, best] = False
            neighbors = layer[nodes[rows, best]]
            unvisited = np.empty(neighbors.shape, bool)
            for i in range(num_expand):
                unvisited[:, i] = ~visited[rows, neighbors[:, i]]
                visited[rows, neighbors[:, i]] = True
            neighbors = neighbors.reshape(len(active), -1)
            unvisited = unvisited.reshape(len(active), -1)
            neighbor_cosines = np.where(
                unvisited, self._cosines(queries[active], neighbors), -np.inf
            )
            ranked = np.argpartition(
                np.hstack([cosines[active], neighbor_cosines]), -beam, axis=1
            )
            for state, update in (
                (nodes, neighbors),
                (cosines, neighbor_cosines),
                (unexpanded, unvisited),
            ):
                combined = np.hstack([state[active], update])
                state[active] = np.take_along_axis(combined, ranked[:, -beam:], axis=1)
        return nodes, cosines

    def _insert(self, new_nodes: np.ndarray, degree: int, beam: int) -> None:
        """Insert nodes into the bottom layer, connecting them to existing nodes and each other."""
        layer = self.layers[-1]
        vectors = self.vectors[new_nodes]
        candidates = np.vstack(
            [nodes for _, nodes, _ in self.search(vectors, beam, among=new_nodes[0])]
        )
        batch_neighbors = new_nodes[
            np.argsort(-vectors @ vectors.T, axis=1)[:, :degree]
        ]
        earlier_neighbors = np.where(
            batch_neighbors < new_nodes[:, None], batch_neighbors, NO_NODE
        )
        selected = self._diverse(
            new_nodes, np.hstack([candidates, earlier_neighbors]), degree
        )
        layer[new_nodes, : selected.shape[1]] = selected

        source = np.repeat(new_nodes, selected.shape[1])
        target = selected.ravel()
        order = np.lexsort((-self._cosines(vectors, selected).ravel(), target))
        order = order[target[order] != NO_NODE]
        self._link_back(source[order], target[order])

    def _link_back(self, source: np.ndarray, target: np.ndarray) -> None:
        """Add reverse edges from each ``target`` to its sources, which are sorted nearest first."""
        layer = self.layers[-1]
        max_degree = layer.shape[1]
        offsets = find_group_offsets(target)
        nodes = target[offsets[:-1]]
        counts = np.diff(offsets)
        row = lengths_to_segment_ids(counts)
        rank = concat_ranges(0, counts)
        neighbors = np.hstack(
            [layer[nodes], np.full((len(nodes), max_degree // 2), NO_NODE, np.int32)]
        )
        within_limit = rank < max_degree // 2
        neighbors[row[within_limit], max_degree + rank[within_limit]] = source[
            within_limit
        ]
        neighbors = -np.sort(-neighbors, axis=1)
        layer[nodes] = neighbors[:, :max_degree]
        # Prune overflowing nodes to well below the maximum degree so that pruning is rarely needed.
        if (overflow := neighbors[:, max_degree] != NO_NODE).any():
            pruned = self._diverse(
                nodes[overflow], neighbors[overflow], max_degree * 3 // 4
            )
            layer[nodes[overflow]] = NO_NODE
            layer[nodes[overflow], : pruned.shape[1]] = pruned

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select neighbors nearest first, pruning candidates closer to an already selected one.

        This preserves paths out of tight clusters. Pruned candidates fill any remaining slots.
        """
        batch_size = max(
            1, _MAX_GATHERED_VALUES // (candidates.shape[1] * self.vectors.shape[1])
        )
        if len(nodes) > batch_size:
            slices = (
                slice(start, start + batch_size)
                for start in range(0, len(nodes), batch_size)
            )
            return np.vstack(
                [self._diverse(nodes[s], candidates[s], count) for s in slices]
            )
        cosines = self._cosines(self.vectors[nodes], candidates)
        order = np.argsort(np.where(candidates == NO_NODE, np.inf, -cosines), axis=1)
        candidates, cosines = (
            np.take_along_axis(a, order, axis=1) for a in (candidates, cosines)
        )
        candidate_vectors = self.vectors[candidates]
        dominates = (
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
            >= cosines[:, None, :]
        )
        is_pruned = candidates == NO_NODE
        for i in range(1, candidates.shape[1]):
            is_pruned[:, i:] |= dominates[:, i - 1, i:] & ~is_pruned[:, i - 1, None]
        selected = np.argsort(is_pruned, axis=1, kind="stable")[:, :count]
        return np.take_along_axis(candidates, selected, axis=1)

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
