"""Deduplicate to one row per key by aggregation, so hot keys are reduced before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the lexicographic maximum of ``order_cols`` for each key. Nulls sort lowest."""
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*order_cols)).alias("_row"))
        .select(*keys, "_row.*")
    )


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the lexicographic minimum of ``order_cols`` for each key. Nulls sort lowest."""
    return (
        df.groupBy(*keys)
        .agg(F.min(F.struct(*order_cols)).alias("_row"))
        .select(*keys, "_row.*")
    )


def find_superseding_rows(
    incoming: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Return each key's maximum ``incoming`` row if it sorts above all its ``existing`` rows.

    ``outranked`` holds the ``order_cols`` of the maximum existing row, or null if there is none.
    """
    incoming_row, existing_row = (
        F.struct(*order_cols).alias(name) for name in ("_row", "outranked")
    )
    return (
        incoming.select(*keys, incoming_row)
        .unionByName(existing.select(*keys, existing_row), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(F.max("_row").alias("_row"), F.max("outranked").alias("outranked"))
        .filter(F.col("outranked").isNull() | (F.col("_row") > F.col("outranked")))
        .select(*keys, "_row.*", "outranked")
    )
