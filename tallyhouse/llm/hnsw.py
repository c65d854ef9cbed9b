"""Hierarchical navigable small world (HNSW) graph (Malkov and Yashunin, 2018) for a single vector shard.

Nodes are in random order and each layer contains a prefix of them, so a layer is stored as a flat
array with one adjacency list per node, and node 0 is the entry point. Inserts and searches are
batched so that NumPy vectorizes the inner loops. The similarity metric is the inner product.
"""

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import segment_ids, concat_ranges, run_lengths

NO_NODE = -1

# Number of queries per batch, and number of nodes each query expands per step.
_BATCH, _EXPANDED_PER_STEP = 256, 4


def layer_sizes(num_nodes: int, degree: int) -> list[int]:
    """Return the number of nodes in each layer, bottom layer first."""
    sizes = [num_nodes]
    while sizes[-1] >= degree:
        sizes.append(sizes[-1] // degree)
    return sizes


def scale_to_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Apply max-abs scaling, globally or along ``axis``, so that float32 products cannot overflow."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


class Graph(NamedTuple):
    """HNSW graph holding the vectors and the adjacency lists of all layers, bottom layer first.

    Each list has ``2 * degree`` neighbour slots plus a final slot for the node's successor, unless it is
    already a neighbour. The successor links form a ring that keeps every node reachable after pruning.
    """

    vectors: np.ndarray
    links: np.ndarray
    degree: int

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, breadth: int) -> "Graph":
        """Build a graph from distinct, shuffled vectors, selecting each node's links from ``breadth`` candidates."""
        sizes = layer_sizes(len(vectors), degree)
        graph = cls(
            scale_to_float32(vectors),
            np.full(sum(sizes) * (2 * degree + 1), NO_NODE, np.int32),
            degree,
        )
        inserted = 1
        for level, size in reversed(list(enumerate(sizes))):
            while inserted < size:
                # Nodes in the same batch cannot link to each other, so keep batches small relative to the graph.
                batch = np.arange(
                    inserted, min(size, inserted + min(_BATCH, 1 + inserted // 8))
                )
                graph._insert(batch, level, breadth)
                inserted += len(batch)
        for layer in graph.layers():
            successors = np.roll(np.arange(len(layer)), -1)
            layer[:, -1] = np.where(
                (layer == successors[:, None]).any(axis=1), NO_NODE, successors
            )
        return graph

    def layers(self) -> list[np.ndarray]:
        """Return the adjacency lists of each layer as views of ``links``."""
        ends = np.cumsum(layer_sizes(len(self.vectors), self.degree))
        return np.split(self.links.reshape(ends[-1], -1), ends[:-1])

    def search(self, queries: np.ndarray, breadth: int) -> np.ndarray:
        """Return the ``breadth`` approximate nearest nodes per query, nearest first and padded with ``NO_NODE``."""
        queries = scale_to_float32(queries, axis=1)
        layers = self.layers()
        results = []
        for start in range(0, len(queries), _BATCH):
            batch = queries[start : start + _BATCH]
            nodes = np.zeros((len(batch), 1), np.int32)
            # Descend with multiple entry points so that a single dense cluster cannot fill the beam.
            for layer in layers[:0:-1]:
                nodes, _ = self._search_layer(layer, batch, nodes, -(-breadth // 3))
            results.append(self._search_layer(layers[0], batch, nodes, breadth)[0])
        return np.concatenate(results)

    def _insert(self, batch: np.ndarray, max_level: int, breadth: int) -> None:
        nodes = np.zeros((len(batch), 1), np.int32)
        for level, layer in reversed(list(enumerate(self.layers()))):
            nodes, scores = self._search_layer(
                layer, self.vectors[batch], nodes, breadth if level <= max_level else 1
            )
            if level <= max_level:
                neighbours = self._diverse(nodes, scores, self.degree)
                layer[batch, : neighbours.shape[1]] = neighbours
                self._link_back(layer, batch, neighbours)

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        breadth: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first beam search, expanding each query's nearest open nodes until none remain."""
        rows = np.arange(len(queries))
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NODE] = visited[rows[:, None], entry_points] = True
        nodes = np.pad(
            entry_points,
            [(0, 0), (0, breadth - entry_points.shape[1])],
            constant_values=NO_NODE,
        )
        scores = self._scores(queries, nodes)
        is_open = nodes != NO_NODE
        while len(rows := rows[is_open[rows].any(axis=1)]):
            discovered = []
            for _ in range(min(_EXPANDED_PER_STEP, breadth)):
                beam_idx = is_open[rows].argmax(axis=1)
                neighbours = layer[nodes[rows, beam_idx]]
                neighbours[
                    visited[rows[:, None], neighbours]
                    | ~is_open[rows, beam_idx][:, None]
                ] = NO_NODE
                visited[rows[:, None], neighbours], is_open[rows, beam_idx] = (
                    True,
                    False,
                )
                discovered.append(neighbours)
            candidates = np.hstack(discovered)
            all_scores = np.hstack(
                [scores[rows], self._scores(queries[rows], candidates)]
            )
            top_idx = np.argsort(-all_scores, axis=1)[:, :breadth]
            scores[rows] = np.take_along_axis(all_scores, top_idx, 1)
            nodes[rows] = np.take_along_axis(
                np.hstack([nodes[rows], candidates]), top_idx, 1
            )
            is_open[rows] = np.take_along_axis(
                np.hstack([is_open[rows], candidates != NO_NODE]), top_idx, 1
            )
        return nodes, scores

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        products = self.vectors.take(nodes, axis=0) @ queries[:, :, None]
        return np.where(nodes == NO_NODE, -np.inf, products[:, :, 0])

    def _diverse(self, nodes: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
        """Select neighbours nearest first, deprioritizing those closer to a selected node than to the base node."""
        vectors = self.vectors.take(nodes, axis=0)
        dominates = vectors @ vectors.swapaxes(1, 2) > scores[:, None, :]
        is_pruned = nodes == NO_NODE
        for i in range(nodes.shape[1] - 1):
            is_pruned[:, i + 1 :] |= dominates[:, i, i + 1 :] & ~is_pruned[:, i, None]
        return np.take_along_axis(
            nodes, np.argsort(is_pruned, axis=1, kind="stable")[:, :count], 1
        )

    def _link_back(
        self, layer: np.ndarray, batch: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add reverse edges from each neighbour to the new nodes that rank it highest, then prune its links."""
        rank, source = np.nonzero(neighbours.T != NO_NODE)
        order = np.argsort(neighbours[source, rank], kind="stable")
        targets = neighbours[source, rank][order]
        sources = batch[source[order]]
        counts = run_lengths(targets)
        candidates = np.full((len(counts), counts.max()), NO_NODE, np.int32)
        candidates[segment_ids(counts), concat_ranges(0, counts)] = sources

        targets = np.unique(targets)
        for start in range(0, len(targets), _BATCH):
            target_batch = targets[start : start + _BATCH]
            nodes = np.hstack(
                [
                    layer[target_batch, :-1],
                    candidates[start : start + _BATCH, : self.degree],
                ]
            )
            scores = self._scores(self.vectors[target_batch], nodes)
            order = np.argsort(-scores, axis=1)
            nodes = np.take_along_axis(nodes, order, 1)
            scores = np.take_along_axis(scores, order, 1)
            layer[target_batch, :-1] = self._diverse(nodes, scores, 2 * self.degree)
