"""Connected components by randomised contraction.

Follows Boegeholz, Brand and Todor, "In-database connected component analysis" (2020): each
iteration rehashes the nodes and merges every node into its lowest-hash neighbour. This removes a
constant fraction of the connected nodes on average, so a chain takes a logarithmic number of
progressively cheaper iterations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.nulls import all_not_null
from starwright.operators.lookup import SkewProfile, lookup, with_size_estimate
from starwright.sources.scratch import materialize


def group_by_shared_attributes(
    df: DataFrame, id_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Return ``component`` and ``size`` for each ID that shares non-null attributes with another.

    Each ID is linked only to the smallest ID with the same attributes, so the edge count never
    exceeds the row count, however many IDs match.
    """
    df = df.select(id_col, *attributes).filter(all_not_null(id_col, *attributes))
    shared = (
        df.groupBy(*attributes)
        .agg(F.min(id_col).alias("a"), F.max(id_col).alias("greatest"))
        .filter(F.col("a") != F.col("greatest"))
        .drop("greatest")
    )
    edges = (
        lookup(df, with_size_estimate(shared), attributes, "inner")
        .filter(F.col(id_col) != F.col("a"))
        .select("a", F.col(id_col).alias("b"))
        .distinct()
    )
    return connected_components(edges).withColumnRenamed("node", id_col)


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected component of every node in the undirected ``edges`` (``a``, ``b``).

    Returns ``node``, ``component`` (the smallest node in the component) and its ``size``.
    """
    edges = materialize(edges)
    merge_history: list[DataFrame] = []
    while not merge_history or not edges.isEmpty():
        merges = materialize(_choose_merges(edges, seed=len(merge_history)))
        edges = materialize(_contract_edges(edges, merges))
        merge_history.append(merges)

    # Resolve roots in reverse order, so that each join is only as large as its own iteration.
    roots = merge_history.pop()
    for merges in reversed(merge_history):
        target_roots = roots.select(
            F.col("node").alias("target"), F.col("target").alias("root")
        )
        resolved = lookup(merges, target_roots, ["target"])
        roots = materialize(
            resolved.select("node", F.coalesce("root", "target").alias("target"))
        )

    summary = roots.groupBy("target").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup(roots, summary, ["target"], "inner").drop("target")


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``target``: the lowest-hash node among itself and its neighbours."""
    endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("target"),
        )
        for endpoint in ("a", "b")
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*endpoints).alias("choice"),
        )
        .groupBy("node")
        .agg(F.min("choice")["target"].alias("target"))
    )


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    """Remap edge endpoints to their merge targets, dropping self-loops and duplicates."""
    remapped = edges
    for endpoint in ("a", "b"):
        targets = merges.select(
            F.col("node").alias(endpoint), F.col("target").alias(f"new_{endpoint}")
        )
        remapped = lookup(
            remapped, targets, [endpoint], "inner", skew=SkewProfile(edges)
        )
    return (
        remapped.filter(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )
