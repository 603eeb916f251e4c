"""Vectorized construction and search of Burkhard-Keller (BK) trees over 64-bit fingerprints.

A node's children are keyed by their Hamming distance to it. By the triangle inequality, if a query
is at distance ``d`` from a node, only subtrees with edge labels from ``d - r`` to ``d + r`` can
contain matches within radius ``r``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from starwright.llm.batches import offsets_to_group_ids, concat_ranges

_NUM_DISTANCES = 65
_MAX_FRONTIER = 2**17


class BKForest(NamedTuple):
    """BK-trees stored in flat arrays. Tree ``i`` starts with its root at offset ``bounds[i]``.

    ``parents`` holds parent indices relative to the root. ``edges`` holds each node's distance to
    its parent, or 0 for a root.
    """

    nodes: np.ndarray
    bounds: np.ndarray
    parents: np.ndarray
    edges: np.ndarray

    def search(
        self, queries: np.ndarray, tree_ids: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query, node) index arrays for matches within ``radius`` in each query's tree."""
        children = np.flatnonzero(self.edges)
        parents = self.bounds[offsets_to_group_ids(self.bounds)] + self.parents
        edge_keys = (parents * _NUM_DISTANCES + self.edges)[children]
        order = np.argsort(edge_keys)
        edge_keys = edge_keys[order]
        children = children[order]

        stack = [(np.arange(len(queries)), self.bounds[tree_ids])]
        while stack:
            query_idx, node_idx = stack.pop()
            distance = hamming_distance(queries[query_idx], self.nodes[node_idx])
            yield query_idx[distance <= radius], node_idx[distance <= radius]

            base_key = node_idx * _NUM_DISTANCES
            start = np.searchsorted(
                edge_keys, base_key + np.maximum(distance - radius, 0)
            )
            end = np.searchsorted(
                edge_keys, base_key + np.minimum(distance + radius + 1, _NUM_DISTANCES)
            )
            query_idx = np.repeat(query_idx, end - start)
            node_idx = children[concat_ranges(start, end - start)]
            for i in range(0, len(query_idx), _MAX_FRONTIER):
                stack.append(
                    (query_idx[i : i + _MAX_FRONTIER], node_idx[i : i + _MAX_FRONTIER])
                )


def build_forest(nodes: np.ndarray, offsets: np.ndarray) -> BKForest:
    """Build one tree per group of distinct fingerprints, equivalent to inserting them in order."""
    roots = offsets[offsets_to_group_ids(offsets)]
    parents = roots.copy()
    edges = np.zeros(len(nodes), np.int8)
    pending = np.flatnonzero(roots != np.arange(len(nodes)))
    while len(pending):
        edges[pending] = hamming_distance(nodes[pending], nodes[parents[pending]])
        edge_keys = parents[pending] * _NUM_DISTANCES + edges[pending]
        _, first_indices, inverse = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        inserted = pending[first_indices][inverse]
        has_collision = inserted != pending
        pending = pending[has_collision]
        parents[pending] = inserted[has_collision]
    return BKForest(nodes, offsets, (parents - roots).astype(np.int32), edges)


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
