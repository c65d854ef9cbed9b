"""BK-trees (Burkhard and Keller, 1973) for Hamming distance search over 64-bit values, stored as flat arrays.

Children are keyed by their distance to the parent. By the triangle inequality, a query at distance ``d``
from a node only needs to search the subtrees keyed ``d - radius`` to ``d + radius``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import counts_to_offsets, concat_ranges, is_run_start

# Number of node visits per batch. Traversal is depth-first, which keeps the stack of pending batches small.
_VISIT_BATCH_SIZE = 2**14


class Forest(NamedTuple):
    """One BK-tree per key. Nodes are numbered in level order, so node ``i`` is the root for ``keys[i]``.

    Bit ``d - 1`` of a node's ``edges`` is set if it has a child at distance ``d``. A node's children
    are stored contiguously, sorted by distance.
    """

    keys: np.ndarray
    values: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, values: np.ndarray) -> "Forest":
        """Insert each value into the tree for its key, building all trees one level at a time."""
        tree_keys, slots = np.unique(keys, return_inverse=True)
        node_values = np.empty_like(values)
        edges = np.zeros_like(values)
        num_nodes = 0
        while len(values):
            # The smallest value in each slot becomes the node; the rest go into its subtrees.
            order = np.lexsort((values, slots))
            values = values[order]
            is_first = is_run_start(slots[order])
            node = num_nodes + np.cumsum(is_first) - 1
            node_values[node[is_first]], num_nodes = values[is_first], node[-1] + 1
            distance = np.bitwise_count(values ^ node_values[node])
            values = values[distance > 0]
            node = node[distance > 0]
            bit = distance[distance > 0] - 1
            np.bitwise_or.at(edges, node, np.uint64(1) << bit)
            slots = node * 64 + bit
        return cls(tree_keys, node_values[:num_nodes], edges[:num_nodes])

    def search(
        self, keys: np.ndarray, values: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search the tree for each query's key, yielding batches of (query index, node index) within ``radius``."""
        low_bit_masks = np.array(
            [
                2 ** min(max(bits, 0), 64) - 1
                for bits in range(-radius - 1, 65 + radius)
            ],
            np.uint64,
        )
        lower_masks = low_bit_masks[:65]
        upper_masks = low_bit_masks[-65:]
        first_child = len(self.keys) + counts_to_offsets(np.bitwise_count(self.edges))

        queries = np.flatnonzero(np.isin(keys, self.keys))
        stack = [(queries, np.searchsorted(self.keys, keys[queries]))]
        while stack:
            queries, nodes = stack.pop()
            distance = np.bitwise_count(values[queries] ^ self.values[nodes]).astype(
                np.intp
            )
            edges = self.edges[nodes]
            match_idx = np.flatnonzero(distance <= radius)
            yield queries[match_idx], nodes[match_idx]

            non_leaf = np.flatnonzero(edges)
            queries = queries[non_leaf]
            nodes = nodes[non_leaf]
            distance = distance[non_leaf]
            edges = edges[non_leaf]
            num_skipped = np.bitwise_count(edges & lower_masks[distance])
            num_to_visit = np.bitwise_count(edges & upper_masks[distance]) - num_skipped
            queries = np.repeat(queries, num_to_visit)
            nodes = concat_ranges(first_child[nodes] + num_skipped, num_to_visit)
            for start in range(0, len(queries), _VISIT_BATCH_SIZE):
                stack.append(
                    (
                        queries[start : start + _VISIT_BATCH_SIZE],
                        nodes[start : start + _VISIT_BATCH_SIZE],
                    )
                )
