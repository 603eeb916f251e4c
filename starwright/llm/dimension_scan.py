"""Adaptive dimension sampling over one segment of an inverted file index (Gao and Long, 2023).

After a random rotation, the first ``d`` of ``D`` dimensions account for about ``d / D`` of any
squared distance. A candidate is pruned as soon as its partial distance is too large, at a fixed
significance level, to be in a query's top ``k``. The remaining candidates are scored exactly.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from starwright.llm.batches import find_run_starts

_BLOCK_DIMENSIONS = 32
_TILE_ROWS = 256
_PAIR_BYTES = 2**18
# In standard deviations: each test prunes a candidate tied with the k-th about 0.1% of the time.
_SIGNIFICANCE = 3.0
# Absorbs float32 rounding error so that it never decides near ties.
_TOLERANCE = 1e-5


class TopKScan:
    """Track the running top ``k`` for each query in a batch, as ``scores`` and ``ids``.

    Inner products are converted to distances on the unit sphere: vectors are scaled by the maximum
    norm and padded to unit length with one extra dimension, which is 0 for queries.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        rotation: np.ndarray,
        max_norm: float,
    ) -> None:
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.compared = self.completed = 0
        self._query_ids = query_ids
        self._queries = queries
        self._rotation, self._norm = rotation, max_norm
        self._lengths = np.maximum(
            np.linalg.norm(queries, axis=1), np.finfo(float).tiny
        )
        self._blocks = self._column_blocks(
            queries / self._lengths[:, None], np.zeros(len(queries))
        )

        total_dims = len(rotation)
        scanned_dims = np.cumsum([block.shape[1] for block in self._blocks])
        relative_std = np.sqrt(
            (total_dims - scanned_dims) / (2 * scanned_dims * (total_dims + 2))
        )
        self._limits = (
            scanned_dims / total_dims * (1 + _SIGNIFICANCE * relative_std) ** 2
        )

    def visit(
        self, query_indices: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Scan one inverted list for the queries at ``query_indices`` in the batch."""
        for start in range(0, len(ids) if len(query_indices) else 0, _TILE_ROWS):
            tile = slice(start, start + _TILE_ROWS)
            pair_queries, pair_rows = self._survivors(query_indices, vectors[tile])
            self.compared += len(query_indices) * len(ids[tile])
            self.completed += len(pair_queries)
            not_self = self._query_ids[pair_queries] != ids[tile][pair_rows]
            pair_queries = pair_queries[not_self]
            pair_rows = pair_rows[not_self]
            self._admit(
                pair_queries,
                ids[tile][pair_rows],
                _paired_inner_products(
                    self._queries, pair_queries, vectors[tile], pair_rows
                ),
            )

    def _column_blocks(
        self, scaled: np.ndarray, extra_dim: np.ndarray
    ) -> list[np.ndarray]:
        rotated = np.column_stack([scaled, extra_dim]) @ self._rotation
        blocks = np.array_split(
            rotated, -(-rotated.shape[1] // _BLOCK_DIMENSIONS), axis=1
        )
        return [np.ascontiguousarray(block, np.float32) for block in blocks]

    def _survivors(
        self, query_indices: np.ndarray, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, row) pairs that no block prunes. Only the first block tests all pairs."""
        scaled = vectors / self._norm
        blocks = self._column_blocks(
            scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        )
        kth_dist = (
            2
            - 2
            * self.scores[query_indices, -1]
            / self._lengths[query_indices]
            / self._norm
        )

        for block_idx, (full_query_block, vector_block) in enumerate(
            zip(self._blocks, blocks)
        ):
            query_block = full_query_block[query_indices]
            query_sq_norms = (query_block**2).sum(axis=1)
            vector_sq_norms = (vector_block**2).sum(axis=1)
            threshold = (kth_dist * self._limits[block_idx] + _TOLERANCE).astype(
                np.float32
            )
            if block_idx == 0:
                partial_dist = (
                    query_sq_norms[:, None]
                    + vector_sq_norms
                    - 2 * query_block @ vector_block.T
                )
                passed = np.flatnonzero(partial_dist <= threshold[:, None])
                pair_queries = passed // len(vector_block)
                partial_dist = partial_dist.take(passed)
                pair_rows = passed - pair_queries * len(vector_block)
            else:
                partial_dist += (
                    query_sq_norms[pair_queries] + vector_sq_norms[pair_rows]
                )
                partial_dist -= 2 * _paired_inner_products(
                    query_block, pair_queries, vector_block, pair_rows
                )
                passed = np.flatnonzero(partial_dist <= threshold[pair_queries])
                pair_queries = pair_queries[passed]
                pair_rows = pair_rows[passed]
                partial_dist = partial_dist[passed]
        return query_indices[pair_queries], pair_rows

    def _admit(
        self, pair_queries: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        k = self.scores.shape[1]
        affected_queries = np.unique(pair_queries)
        pair_queries = np.concatenate([pair_queries, np.repeat(affected_queries, k)])
        ids = np.concatenate([ids, self.ids[affected_queries].ravel()])
        scores = np.concatenate([scores, self.scores[affected_queries].ravel()])
        order = np.lexsort((ids, -scores, pair_queries))
        top_k = order[find_run_starts(pair_queries[order])[:, None] + np.arange(k)]
        self.ids[affected_queries], self.scores[affected_queries] = (
            ids[top_k],
            scores[top_k],
        )


def scan_lists(
    scan: TopKScan,
    probes: tuple[np.ndarray, np.ndarray],
    list_ids: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
) -> None:
    """Scan the (query, inverted list) pairs in ``probes``, which has each query's best list first.

    Those lists are scanned before all others to tighten the pruning thresholds early.
    """
    query_indices, probed_lists = probes
    is_first_probe = np.zeros(len(query_indices), bool)
    is_first_probe[find_run_starts(query_indices)] = True
    rows_by_list = np.argsort(list_ids, kind="stable")
    sorted_list_ids = list_ids[rows_by_list]
    for probe_indices in (
        np.flatnonzero(is_first_probe),
        np.flatnonzero(~is_first_probe),
    ):
        probe_indices = probe_indices[
            np.argsort(probed_lists[probe_indices], kind="stable")
        ]
        for start, end in pairwise(
            [*find_run_starts(probed_lists[probe_indices]), len(probe_indices)]
        ):
            list_id = probed_lists[probe_indices[start]]
            rows = rows_by_list[
                slice(*np.searchsorted(sorted_list_ids, [list_id, list_id + 1]))
            ]
            scan.visit(
                query_indices[probe_indices[start:end]], ids[rows], vectors[rows]
            )


def _paired_inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the inner product of each pair of rows. Results do not depend on row position."""
    products = np.empty(len(left_rows), left.dtype)
    chunk_size = _PAIR_BYTES // left[0].nbytes + 1
    for start in range(0, len(products), chunk_size):
        chunk = slice(start, start + chunk_size)
        pairs = left.take(left_rows[chunk], axis=0), right.take(
            right_rows[chunk], axis=0
        )
        products[chunk] = np.einsum("ij,ij->i", *pairs)
    return products
