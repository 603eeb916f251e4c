"""Near-duplicate detection: group documents by the Hamming distance of their SimHash fingerprints.

Fingerprints are deduplicated, then assigned to shards of bounded size such that any pair within
the radius shares a shard. Each shard is indexed as a BK-tree and probed with its own members.
Each task emits only the edges needed to connect its matches, never all pairs in a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starwright.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    flatten_lists,
    get_list_offsets,
    map_texts,
    offsets_to_group_ids,
    concat_ranges,
)
from starwright.llm.bk_trees import BKForest, build_forest
from starwright.llm.tables import row_key
from starwright.llm.words import split_words
from starwright.operators.components import connected_components
from starwright.operators.frames import union_by_name
from starwright.operators.lookup import lookup
from starwright.operators.sizing import fits_broadcast
from starwright.sources.scratch import materialize

HASH_SEED = 42

_SHARD_KEYS = ["mask", "bits"]
_PROBES_PER_ROW = 1024


def find_near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 3, radius: int = 2, max_shard: int = 4096
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed long) and ``component_id`` for every row.

    Rows are connected if their fingerprints differ in at most ``radius`` bits. ``component_id`` is
    the minimum ``doc_id`` in the connected component, and is null only if all of its ids are null.
    A text shorter than a shingle is treated as a single shingle. Null texts and texts without
    words have fingerprint 0 and are matched like any other. ``max_shard`` limits the size of each
    BK-tree and does not affect the result.
    """
    fingerprints = materialize(fingerprint_texts(docs, shingle_words))
    representatives = _find_group_representatives(fingerprints, radius, max_shard)
    representative_key = F.coalesce("leader", "key")
    return lookup(fingerprints, representatives, ["fingerprint"]).select(
        "key.doc_id", "fingerprint", representative_key["doc_id"].alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, radius: int = 2, max_shard: int = 4096
) -> DataFrame:
    """Keep the row with the lowest id in each group from ``find_near_duplicate_groups``.

    All columns are preserved. Rows with the same id and text are deduplicated to a single row.
    """
    fingerprints = materialize(fingerprint_texts(docs, shingle_words))
    representatives = _find_group_representatives(fingerprints, radius, max_shard)
    duplicates = lookup(fingerprints, representatives, ["fingerprint"], "inner").filter(
        "key != leader"
    )
    keyed_docs = docs.select(row_key("text").alias("key"), F.struct("*").alias("row"))
    representative_docs = keyed_docs.join(duplicates.select("key"), "key", "left_anti")
    return representative_docs.dropDuplicates(["key"]).select("row.*")


def fingerprint_texts(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's ``key`` and SimHash ``fingerprint``.

    A fingerprint bit is set if it is set in more than half of the text's shingle hashes.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    keyed_docs = docs.select(row_key("text").alias("key"), "text")
    return map_texts(
        keyed_docs,
        lambda texts: [_compute_fingerprints(texts, shingle_words)],
        "fingerprint long",
        keep=["key"],
    )


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, max_shard: int
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect the distinct ``fingerprint`` values.

    The edges produce the same connected components as all pairs within ``radius`` would. The
    BK-trees are broadcast if their measured size allows it, and are otherwise joined to the
    probes with a shuffle.
    """
    if not 0 <= radius <= 16:
        raise ValueError("the radius must be from 0 to 16 bits")

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forest = build_forest(
                flatten_lists(batch["nodes"]), get_list_offsets(batch["nodes"])
            )
            with_parents = batch.append_column(
                "parents", to_list_array(forest.parents, forest.bounds)
            )
            yield with_parents.append_column(
                "edges", to_list_array(forest.edges, forest.bounds)
            )

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _find_spanning_edges(batch, radius)

    schema = (
        "mask long, bits long, nodes array<long>, parents array<int>, edges array<byte>"
    )
    trees = materialize(
        _build_shards(fingerprints, radius, max_shard).mapInArrow(build_trees, schema)
    )
    chunk_starts = F.sequence(F.lit(1), F.size("nodes"), F.lit(_PROBES_PER_ROW))
    chunks = F.transform(
        chunk_starts, lambda start: F.slice("nodes", start, _PROBES_PER_ROW)
    )
    probes = trees.select(*_SHARD_KEYS, F.explode(chunks).alias("probes"))
    joined = probes.join(
        F.broadcast(trees) if fits_broadcast(trees) else trees, _SHARD_KEYS
    )
    return joined.mapInArrow(search_trees, "a long, b long")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_words(pc.ascii_lower(texts))
    word_offsets = sizes_to_offsets(words.ends - words.starts + 1)
    normalized = words.data[words.inside | np.roll(words.inside, 1)]
    normalized[word_offsets[1:] - 1] = ord(" ")

    word_counts = np.diff(words.bounds)
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    first_words = concat_ranges(words.bounds[:-1], shingle_counts)
    starts = word_offsets[first_words]
    ends = word_offsets[first_words + np.repeat(widths, shingle_counts)] - 1
    data = normalized.tobytes()
    shingles = (data[start:end] for start, end in zip(starts.tolist(), ends.tolist()))
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(first_words)
    )

    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
    bin_offsets = offsets_to_group_ids(sizes_to_offsets(shingle_counts)) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()


def _find_group_representatives(
    fingerprints: DataFrame, radius: int, max_shard: int
) -> DataFrame:
    """Map each ``fingerprint`` in a multi-row group to its representative's key (``leader``)."""
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("no_id"), "key")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("rank"), F.count("*").alias("rows")
        )
    )
    components = connected_components(find_hamming_edges(distinct, radius, max_shard))
    group_members = materialize(
        distinct.join(components, F.col("fingerprint") == F.col("node"), "left")
        .filter(F.col("component").isNotNull() | (F.col("rows") > 1))
        .select(
            "fingerprint", "rank", F.coalesce("component", "fingerprint").alias("group")
        )
    )
    representatives = group_members.groupBy("group").agg(
        F.min("rank")["key"].alias("leader")
    )
    return lookup(group_members, representatives, ["group"], "inner").select(
        "fingerprint", "leader"
    )


def _build_shards(fingerprints: DataFrame, radius: int, max_shard: int) -> DataFrame:
    """Group fingerprints with equal ``bits`` under a ``mask`` into shards of two or more ``nodes``.

    Shards larger than ``max_shard`` are split again with wider masks, which preserves every pair
    within the radius. Splitting always terminates, because eventually too few unmasked bits
    remain to distinguish that many fingerprints.
    """
    max_shard = max(max_shard, 2 ** (radius + 1))
    pending, masks = fingerprints.select(
        "fingerprint", F.lit(0).cast("long").alias("mask")
    ), [0]
    shard_dfs = []
    while masks:
        mask_entries = ", ".join(
            f"{mask}L, array({_expand_mask(mask, radius)})" for mask in masks
        )
        assigned = pending.select(
            "fingerprint", F.expr(f"explode(map({mask_entries})[mask]) AS mask")
        )
        assigned = assigned.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        if shard_dfs:
            assigned = assigned.distinct()
        oversized = materialize(
            assigned.groupBy(*_SHARD_KEYS).count().filter(F.col("count") > max_shard)
        )
        masks = oversized.agg(F.collect_set("mask")).first()[0]
        if masks:
            pending = materialize(lookup(assigned, oversized, _SHARD_KEYS, "left_semi"))
            assigned = lookup(assigned, oversized, _SHARD_KEYS, "left_anti")
        nodes = F.sort_array(F.collect_list("fingerprint")).alias("nodes")
        shard_dfs.append(
            assigned.repartition(*_SHARD_KEYS).groupBy(*_SHARD_KEYS).agg(nodes)
        )
    return union_by_name(*shard_dfs).filter(F.size("nodes") > 1)


def _expand_mask(mask: int, radius: int) -> str:
    """Return SQL literals for ``mask`` extended with each pair of blocks of its unmasked bits.

    There are ``radius + 2`` blocks, so fingerprints that differ in at most ``radius`` bits match
    in at least two of them.
    """
    free_bits = [
        1 << bit if bit < 63 else -(1 << bit)
        for bit in range(64)
        if not mask >> bit & 1
    ]
    blocks = [sum(free_bits[block :: radius + 2]) for block in range(radius + 2)]
    return ", ".join(
        f"{mask | block_a | block_b}L" for block_a, block_b in combinations(blocks, 2)
    )


def _find_spanning_edges(batch: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    """Probe each row's BK-tree and connect each match to its component's minimum fingerprint."""
    nodes = flatten_lists(batch["nodes"])
    probes = flatten_lists(batch["probes"])
    topology = (
        get_list_offsets(batch["nodes"]),
        flatten_lists(batch["parents"]),
        flatten_lists(batch["edges"]),
    )
    distinct, node_ids = np.unique(nodes, return_inverse=True)
    probe_ids = np.searchsorted(distinct, probes)
    roots = np.arange(len(distinct))
    tree_ids = offsets_to_group_ids(get_list_offsets(batch["probes"]))
    for probe_idx, node_idx in BKForest(nodes, *topology).search(
        probes, tree_ids, radius
    ):
        roots = _union_sets(roots, probe_ids[probe_idx], node_ids[node_idx])
    has_parent = roots != np.arange(len(distinct))
    return pa.record_batch(
        {"a": distinct[roots[has_parent]], "b": distinct[has_parent]}
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each (``left``, ``right``) pair using vectorized union-find.

    Return the updated ``roots``, which maps each element to the smallest member of its set.
    """
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
    return roots
