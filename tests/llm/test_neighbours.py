from collections import defaultdict

import numpy as np
import pytest

from starwright.llm.dimension_scan import TopKScan
from starwright.llm.neighbours import (
    build_index,
    choose_probes,
    measure_recall,
    nearest_neighbours,
)
from starwright.llm.queries import nearest_embeddings
from tests.llm.corpus import read_input_rows, with_clashing_columns
from tests.support.rows import assert_rows, make_df

COLUMNS = "vec_id long, embedding array<double>"


def check_and_compute_recall(
    result_df, vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Check ranks, ordering and exact scores, then return recall@k."""
    neighbours_by_query = defaultdict(list)
    for row in sorted(result_df.collect()):
        neighbours_by_query[row.query_id].append(row)
    assert list(neighbours_by_query) == list(query_ids)
    hits = 0
    for query_id, rows in neighbours_by_query.items():
        scores = (vectors * vectors[query_id]).sum(axis=1)
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [scores[r.vec_id] for r in rows], 1e-12
        )
        scores[query_id] = -np.inf
        hits += len(
            {row.vec_id for row in rows} & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / (k * len(query_ids))


def test_scan_prunes_most_candidates_with_high_recall():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(20_000, 96))
    queries = rng.normal(size=(50, 96))
    rotation = np.linalg.qr(rng.normal(size=(97, 97))).Q
    scan = TopKScan(
        np.full(50, -1), queries, 10, rotation, np.linalg.norm(vectors, axis=1).max()
    )
    scan.visit(np.arange(50), np.arange(20_000), vectors)
    ground_truth = np.argsort(-queries @ vectors.T, axis=1)[:, :10]
    assert (
        np.mean(
            [
                len({*actual} & {*expected})
                for actual, expected in zip(scan.ids, ground_truth)
            ]
        )
        > 9.9
    )
    assert scan.completed < 0.03 * scan.compared


def test_recall_across_segments_with_varying_norms_and_heavily_duplicated_vector():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 48))[rng.integers(0, 40, 3000)]
    vectors = (vectors + rng.normal(0, 0.3, vectors.shape)) * rng.uniform(
        0.2, 5, (3000, 1)
    )
    vectors[::3] = vectors[0]
    vectors_df = with_clashing_columns(make_df(COLUMNS, enumerate(vectors.tolist())))
    index = build_index(vectors_df, max_sample=1000)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    assert (
        index.sizes.sum() == 3000
        and choose_probes(index, queries_df, 10) < len(index.sizes) / 2
    )
    result_df = nearest_neighbours(
        index, queries_df, 10, segment_rows=400, block_queries=32
    )
    assert check_and_compute_recall(result_df, vectors, range(0, 3000, 20), 10) >= 0.9


def test_measured_recall_matches_brute_force():
    vectors = np.random.default_rng(2).normal(size=(900, 16))
    vectors_df = make_df(COLUMNS, enumerate(vectors.tolist()))
    index = build_index(vectors_df)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    result_df = nearest_neighbours(index, queries_df, 10, probes=3)
    recall = check_and_compute_recall(result_df, vectors, range(0, 900, 20), 10)
    assert recall < 0.9 and measure_recall(
        index, queries_df, result_df, 10
    ) == pytest.approx(recall)


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id():
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (0, [1.0, 2.0]),
        (3, [2.0, 0.0]),
        (2, [2.0]),
        (2, [2.0]),
        (1, [-1.0, -1.0, 5.0]),
    ]
    vectors_df = make_df(
        COLUMNS,
        [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, start=10)],
    )
    queries_df = vectors_df.filter("vec_id IN (0, 2) OR vec_id >= 10")
    assert_rows(
        nearest_neighbours(build_index(vectors_df), queries_df, 20, probes=1),
        "query_id rank vec_id score",
        [(0, 1, 2, 2.0), (0, 2, 2, 2.0), (0, 3, 3, 2.0), (0, 4, 1, -3.0)]
        + [(2, 1, 3, 4.0), (2, 2, 0, 2.0), (2, 3, 1, -2.0)],
    )


def test_returns_empty_for_empty_index_no_queries_or_only_self_match():
    empty_df = make_df(COLUMNS, [])
    single_row_df = make_df(COLUMNS, [(0, [1.0])])
    for vectors_df, queries_df in (
        (empty_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert nearest_neighbours(build_index(vectors_df), queries_df, 5).isEmpty()


def test_nearest_embeddings_query_meets_recall_target(spark, data_dirs):
    input_rows = sorted(
        read_input_rows(data_dirs["sf0.1"], "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in input_rows])
    result_df = nearest_embeddings(spark, data_dirs["sf0.1"])
    assert (
        check_and_compute_recall(result_df, vectors, range(0, len(input_rows), 20), 20)
        >= 0.9
    )
