"""Approximate maximum inner product search using an inverted file (IVF) index and adaptive scans.

Inverted lists are packed into segments of bounded size, and a large list can span several. Each
query is routed once to every segment containing a list it probes. A task scans one segment for one
block of queries.

Both input tables need ``vec_id`` and ``embedding``. A row is dropped if its id is null, or its
vector is null, zero or has a null or non-finite component. Shorter vectors are zero-padded. Other
columns are ignored, and the result is empty if either table is empty.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    flatten_lists,
    get_list_offsets,
    offsets_to_group_ids,
    concat_ranges,
    find_run_starts,
)
from starwright.llm.dimension_scan import TopKScan, scan_lists
from starwright.llm.tables import hash_sample
from starwright.operators.lookup import lookup, with_size_estimate
from starwright.sources.scratch import materialize

_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_BATCH_ROWS = 512


class VectorIndex(NamedTuple):
    """IVF index: rows with their ``list`` id, unit centroids, list sizes and a rotation matrix."""

    rows: DataFrame
    centres: np.ndarray
    sizes: np.ndarray
    rotation: np.ndarray


def build_index(
    vectors: DataFrame,
    *,
    max_sample: int = 32_768,
    max_lists: int = 1024,
    seed: int = 0,
) -> VectorIndex:
    """Index all rows, fitting centroids with spherical k-means on at most ``max_sample`` of them.

    The number of inverted lists is the square root of the row count, capped at ``max_lists``.
    """
    valid_df = _filter_valid_vectors(vectors)
    count, dim = valid_df.agg(F.count("*"), F.max(F.size("embedding"))).first()
    sample = hash_sample(valid_df, "vec_id", max_sample).toArrow()["embedding"]
    centroids = _fit_centroids(
        _to_matrix(sample, dim or 1), min(math.isqrt(count), max_lists)
    )

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix in _iter_matrices(batches, dim):
            yield batch.append_column(
                "list", pa.array((matrix @ centroids.T).argmax(axis=1))
            )

    indexed_df = materialize(
        valid_df.mapInArrow(assign_lists, f"{valid_df.schema.toDDL()}, list long")
    )
    sizes = np.zeros(len(centroids), np.int64)
    for list_id, size in indexed_df.groupBy("list").count().collect():
        sizes[list_id] = size
    gaussian = np.random.default_rng(seed).standard_normal(
        (centroids.shape[1] + 1,) * 2
    )
    return VectorIndex(indexed_df, centroids, sizes, np.linalg.qr(gaussian).Q)


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    *,
    probes: int | None = None,
    segment_rows: int = 16_384,
    block_queries: int = 1024,
) -> DataFrame:
    """Return the approximate top ``k`` per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Ranks start at 1. The score is the double-precision inner product of the original vectors, and
    ties go to the smaller id. Rows with the query's id are excluded; other duplicate rows count
    separately. Queries are deduplicated by id, keeping the greatest vector. Each query probes the
    ``probes`` closest lists (by default from ``choose_probes``), and more if they have too few rows.
    """
    max_embedding = F.max("embedding").alias("embedding")
    unique_queries = materialize(
        _filter_valid_vectors(queries).groupBy("vec_id").agg(max_embedding)
    )
    routed_df = _route_queries(
        index,
        unique_queries,
        probes or choose_probes(index, unique_queries, k),
        k,
        segment_rows,
    )
    num_blocks = F.ceil(F.count("*") / block_queries).alias("blocks")
    block_counts_df = with_size_estimate(routed_df.groupBy("segment").agg(num_blocks))
    routed_df = lookup(routed_df, block_counts_df, ["segment"], "inner")
    routed_df = routed_df.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), "blocks")
    ).drop("blocks")

    list_offset, list_size = (
        F.expr(f"array({', '.join(f'{value}L' for value in values)})[list]")
        for values in (sizes_to_offsets(index.sizes), [*index.sizes, 1])
    )
    position = list_offset + F.pmod(F.xxhash64("vec_id", "embedding"), list_size)
    indexed_df = index.rows.withColumn("segment", F.floor(position / segment_rows))
    indexed_df = lookup(indexed_df, block_counts_df, ["segment"], "inner")
    indexed_df = indexed_df.withColumn(
        "block", F.expr("explode(sequence(0, blocks - 1))")
    ).drop("blocks")
    rotation = index.rotation

    def search(query_block: pa.Table, segment: pa.Table) -> pa.Table:
        return _search_segment(query_block, segment, k, rotation)

    cogrouped = routed_df.groupBy("segment", "block").cogroup(
        indexed_df.groupBy("segment", "block")
    )
    top_k_df = _select_top_k(cogrouped.applyInArrow(search, _RESULT_SCHEMA), k)
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def choose_probes(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.97,
    max_queries: int = 256,
) -> int:
    """Estimate the minimum number of lists to probe to reach the target ``recall``.

    Ground truth comes from a brute-force search for at most ``max_queries`` distinct queries.
    """
    ground_truth = _find_exact_neighbours(index, queries, k, max_queries)
    return math.ceil(ground_truth.agg(F.percentile("turn", recall)).first()[0] or 1)


def measure_recall(
    index: VectorIndex,
    queries: DataFrame,
    results: DataFrame,
    k: int,
    *,
    max_queries: int = 1024,
) -> float:
    """Return the recall of ``results`` against brute force on at most ``max_queries`` queries.

    A row tied with the true ``k``-th neighbour is a hit. Recall is 1 if there are no neighbours.
    """
    ground_truth = _find_exact_neighbours(index, queries, k, max_queries).groupBy(
        "query_id"
    )
    thresholds_df = materialize(
        ground_truth.agg(F.min("score").alias("bar"), F.count("*").alias("wanted"))
    )
    is_hit = F.col("score") >= F.col("bar") - 1e-9 * F.abs("bar")
    hits = results.join(F.broadcast(thresholds_df), "query_id").filter(is_hit).count()
    expected_hits = thresholds_df.agg(F.sum("wanted")).first()[0]
    return hits / expected_hits if expected_hits else 1.0


def _find_exact_neighbours(
    index: VectorIndex, queries: DataFrame, k: int, max_queries: int
) -> DataFrame:
    """Return the exact top ``k`` for sampled queries. ``turn`` is the probe rank of a row's list."""
    centroids = index.centres
    dim = index.centres.shape[1]
    unique_queries = (
        _filter_valid_vectors(queries)
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("vec_id"))
    )
    sample = hash_sample(unique_queries, "vec_id", max_queries).toArrow()
    query_ids = sample["vec_id"].to_numpy()
    query_matrix = _to_matrix(sample["embedding"], dim)
    list_ranks = np.argsort(_get_probe_order(query_matrix, centroids), axis=1) + 1

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scores, ids, probe_ranks = (
            np.empty((len(query_matrix), 0), dtype) for dtype in ("f8", "i8", "i8")
        )
        for batch, matrix in _iter_matrices(batches, dim):
            batch_ids = np.broadcast_to(
                batch["vec_id"].to_numpy(), (len(query_matrix), len(matrix))
            )
            batch_scores = np.where(
                batch_ids == query_ids[:, None], -np.inf, query_matrix @ matrix.T
            )
            scores, ids = np.hstack([scores, batch_scores]), np.hstack([ids, batch_ids])
            probe_ranks = np.hstack(
                [probe_ranks, list_ranks[:, batch["list"].to_numpy()]]
            )
            top_k = np.argpartition(-scores, min(k, scores.shape[1]) - 1, axis=1)[:, :k]
            scores, ids, probe_ranks = (
                np.take_along_axis(arr, top_k, 1) for arr in (scores, ids, probe_ranks)
            )
        results = _found(query_ids, ids, scores)
        yield results.append_column("turn", pa.array(probe_ranks[scores > -np.inf]))

    return _select_top_k(
        index.rows.mapInArrow(search_brute_force, f"{_RESULT_SCHEMA}, turn long"), k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    df = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    return df.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Return a float64 matrix with ``dim`` columns, zero-padding or truncating each vector.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    sizes = np.diff(get_list_offsets(embeddings))
    matrix = np.zeros((len(sizes), sizes.max(initial=dim)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = flatten_lists(embeddings)
    return matrix[:, :dim]


def _iter_matrices(
    batches: Iterator[pa.RecordBatch], dim: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for offset in range(0, batch.num_rows, _BATCH_ROWS):
            chunk = batch.slice(offset, _BATCH_ROWS)
            yield chunk, _to_matrix(chunk["embedding"], dim)


def _fit_centroids(
    sample: np.ndarray, num_lists: int, iterations: int = 10
) -> np.ndarray:
    """Run spherical k-means on deduplicated vectors, initialized from the first in hash order."""
    unit_vectors = (sample / np.linalg.norm(sample, axis=1, keepdims=True)).astype(
        np.float32
    )
    unit_vectors = unit_vectors[
        np.sort(np.unique(unit_vectors, axis=0, return_index=True)[1])
    ]
    centroids = unit_vectors[:num_lists].copy()
    for _ in range(iterations if len(centroids) else 0):
        sums = np.zeros_like(centroids)
        for chunk in np.array_split(unit_vectors, len(unit_vectors) // _BATCH_ROWS + 1):
            nearest = (chunk @ centroids.T).argmax(axis=1)
            sums += (nearest == np.arange(len(centroids))[:, None]) @ chunk
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids.astype(np.float64)


def _get_probe_order(queries: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argsort(-queries @ centroids.T, axis=1, kind="stable")


def _route_queries(
    index: VectorIndex, queries: DataFrame, probes: int, k: int, segment_rows: int
) -> DataFrame:
    """Return one row per query and target ``segment``, with the ``lists`` to probe there."""
    centroids = index.centres
    sizes = index.sizes
    offsets = sizes_to_offsets(index.sizes)
    first_segment = offsets[:-1] // segment_rows
    segments_per_list = np.where(
        sizes > 0, (offsets[1:] - 1) // segment_rows - first_segment + 1, 0
    )
    num_segments = offsets[-1] // segment_rows + 1

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix in _iter_matrices(batches, centroids.shape[1]):
            probe_order = _get_probe_order(matrix, centroids)
            rows_before = np.cumsum(sizes[probe_order], axis=1) - sizes[probe_order]
            probe_mask = (np.arange(len(centroids)) < probes) | (rows_before <= 2 * k)
            for chunk in np.array_split(
                np.arange(len(matrix)), len(matrix) * num_segments // 2**16 + 1
            ):
                query_idx, probe_idx = np.nonzero(probe_mask[chunk])
                list_ids = probe_order[chunk[query_idx], probe_idx]
                segment_ids = concat_ranges(
                    first_segment[list_ids], segments_per_list[list_ids]
                )
                query_idx, list_ids = (
                    np.repeat(arr, segments_per_list[list_ids])
                    for arr in (chunk[query_idx], list_ids)
                )
                sort_order = np.argsort(
                    route_keys := query_idx * num_segments + segment_ids, kind="stable"
                )
                run_starts = find_run_starts(route_keys[sort_order])
                yield (
                    batch.take(query_idx[sort_order][run_starts])
                    .append_column(
                        "segment", pa.array(segment_ids[sort_order][run_starts])
                    )
                    .append_column(
                        "lists",
                        to_list_array(
                            list_ids[sort_order], [*run_starts, len(list_ids)]
                        ),
                    )
                )

    schema = f"{queries.schema.toDDL()}, segment long, lists array<long>"
    return materialize(queries.mapInArrow(route, schema))


def _search_segment(
    query_block: pa.Table, segment: pa.Table, k: int, rotation: np.ndarray
) -> pa.Table:
    query_ids = query_block["vec_id"].to_numpy()
    queries, vectors = (
        _to_matrix(table["embedding"], len(rotation) - 1)
        for table in (query_block, segment)
    )
    scan = TopKScan(
        query_ids, queries, k, rotation, np.linalg.norm(vectors, axis=1).max(initial=0)
    )
    probes = offsets_to_group_ids(
        get_list_offsets(query_block["lists"])
    ), flatten_lists(query_block["lists"])
    scan_lists(
        scan, probes, segment["list"].to_numpy(), segment["vec_id"].to_numpy(), vectors
    )
    return pa.table(_found(query_ids, scan.ids, scan.scores))


def _found(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    query_idx, result_idx = np.nonzero(scores > -np.inf)
    return pa.record_batch(
        {
            "query_id": query_ids[query_idx],
            "vec_id": ids[query_idx, result_idx],
            "score": scores[query_idx, result_idx],
        }
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return candidates.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )
