import numpy as np
import pytest
from xxhash import xxh64_intdigest

from starwright.llm.bk_trees import build_forest, hamming_distance
from starwright.llm.queries import simhash_groups
from starwright.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    find_near_duplicate_groups,
)
from starwright.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    read_input_rows,
    lowercase_words,
    generate_text,
    count_document_shuffles,
    with_clashing_columns,
)
from tests.support.rows import assert_rows, make_df


def fingerprint(text: str | None, shingle_size: int = 3) -> int:
    tokens = lowercase_words(text)
    shingles = [
        tokens[i : i + shingle_size]
        for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_component_labels(num_nodes: int, edges) -> list[int]:
    parents = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parents[high] = low
    return [find_root(node) for node in range(num_nodes)]


def brute_force_clusters(
    fingerprints: np.ndarray | list[int], radius: int
) -> list[int]:
    fingerprints = np.array(fingerprints, np.uint64)
    return reference_component_labels(
        len(fingerprints),
        np.argwhere(hamming_distance(fingerprints[:, None], fingerprints) <= radius),
    )


def make_clustered_fingerprints() -> np.ndarray:
    """Generate fingerprints forming a dense cluster, a long chain of neighbours and outliers."""
    rng = np.random.default_rng(0)

    def sample_bit_masks(num_positions: int, count: int) -> np.ndarray:
        return np.uint64(1) << (63 - 3 * rng.integers(0, num_positions, count)).astype(
            np.uint64
        )

    dense_cluster = np.bitwise_xor.reduce(
        [sample_bit_masks(18, 900) for _ in range(5)]
    ) ^ np.uint64(0xABCDEF)
    chain = np.bitwise_xor.accumulate(
        np.uint64(1) << rng.integers(0, 64, 300, np.uint64)
    )[::2]
    outliers = rng.integers(0, 2**64, 300, np.uint64)
    return np.unique(np.concatenate([dense_cluster, chain, outliers]).view(np.int64))


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_radius_search_matches_brute_force(radius):
    fingerprints = make_clustered_fingerprints()
    bounds = np.array([0, 1, 400, len(fingerprints)])
    tree_ids = np.arange(len(fingerprints)) % 3
    hits = build_forest(fingerprints, bounds).search(fingerprints, tree_ids, radius)
    actual_pairs = sorted(pair for probes, nodes in hits for pair in zip(probes, nodes))
    pairs_in_radius = np.argwhere(
        hamming_distance(fingerprints[:, None], fingerprints) <= radius
    )
    assert actual_pairs == [
        (p, n)
        for p, n in pairs_in_radius
        if bounds[tree_ids[p]] <= n < bounds[tree_ids[p] + 1]
    ]


@pytest.mark.parametrize(
    ("radius", "max_shard", "broadcast"), [(2, 16, "-1"), (3, 4096, "10m")]
)
def test_hamming_edge_components_match_brute_force(
    radius, max_shard, broadcast, spark_settings
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": broadcast})
    fingerprints = make_clustered_fingerprints()
    fingerprints_df = make_df(
        "fingerprint long", [(value,) for value in fingerprints.tolist()]
    )
    edges = np.searchsorted(
        fingerprints, find_hamming_edges(fingerprints_df, radius, max_shard).collect()
    )
    assert reference_component_labels(len(fingerprints), edges) == brute_force_clusters(
        fingerprints, radius
    )


def test_fingerprints_and_clusters_match_reference_for_edge_case_and_long_texts():
    long_text = generate_text(1, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "two  words",
        long_text,
        f"{long_text} more",
        long_text.upper(),
    ]
    rows = index_by_id(find_near_duplicate_groups(documents(texts)))
    fingerprints = np.array([fingerprint(text) for text in texts], np.uint64).view(
        np.int64
    )
    assert [rows[n].fingerprint for n in range(len(texts))] == fingerprints.tolist()
    assert [rows[n].component_id for n in range(len(texts))] == brute_force_clusters(
        fingerprints, 2
    )
    assert (
        rows[2].component_id == 0
        and rows[len(texts) - 2].component_id == len(texts) - 3
    )


def test_near_duplicates_are_clustered_transitively():
    base_text = generate_text(2, 1500)
    texts = [f"{base_text} {generate_text(n, 1 + n % 25)}" for n in range(200)]
    fingerprints = [fingerprint(text) for text in texts]
    cluster_ids = brute_force_clusters(fingerprints, 2)
    assert 1 < len(set(cluster_ids)) < len(set(fingerprints))
    assert any(
        (fingerprints[n] ^ fingerprints[root]).bit_count() > 2
        for n, root in enumerate(cluster_ids)
    )
    assert_rows(
        find_near_duplicate_groups(documents(texts)),
        "doc_id component_id",
        enumerate(cluster_ids),
    )


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids():
    a, b, c, d = (generate_text(seed, 100) for seed in range(4))
    rows = [
        (None, a),
        (7, a),
        (5, a),
        (5, a),
        (5, b),
        (None, c),
        (None, c),
        (9, d),
        (8, None),
    ]
    docs = with_clashing_columns(make_df("doc_id long, text string", [*rows, (10, "")]))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df, "doc_id text", [(5, a), (5, b), (None, c), (9, d), (8, None)]
    )


def test_texts_are_shuffled_once(spark, data_dirs, spark_settings):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = read_table(spark, data_dirs["sf0.001"], "documents")
    assert count_document_shuffles(drop_near_duplicates(docs)) == 1


def test_empty_input_returns_no_clusters():
    assert find_near_duplicate_groups(documents([])).isEmpty()
    assert drop_near_duplicates(documents([])).isEmpty()


def test_simhash_groups_query_matches_brute_force(spark, data_dirs):
    input_rows = sorted(
        read_input_rows(data_dirs["sf0.01"], "documents"), key=lambda row: row["doc_id"]
    )
    fingerprints = [fingerprint(row["text"]) for row in input_rows]
    cluster_ids = brute_force_clusters(fingerprints, 2)
    assert len(set(cluster_ids)) < len(input_rows)
    assert_rows(
        simhash_groups(spark, data_dirs["sf0.01"]),
        "doc_id fingerprint component_id",
        [
            (row["doc_id"], f"{fp:016x}", input_rows[root]["doc_id"])
            for row, fp, root in zip(input_rows, fingerprints, cluster_ids)
        ],
    )
