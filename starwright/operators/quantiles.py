"""Exact order statistics for low-cardinality measures, computed from a histogram.

Spark's exact ``percentile`` holds a group's values in memory. Here each group is first aggregated
to one row per distinct value. Body mass index is derived from whole centimetres and kilograms, so
its histogram has only a few thousand rows regardless of the number of athletes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def build_cumulative_histogram(
    df: DataFrame, group_cols: Sequence[str], measure: str
) -> DataFrame:
    """Build a cumulative histogram with one row per group and distinct ``value``.

    Each row has a count (``copies``), a cumulative count (``last_place``) and the group ``total``.
    """
    group_window = Window.partitionBy(*group_cols)
    return (
        df.groupBy(*group_cols, F.col(measure).alias("value"))
        .agg(F.count("*").alias("copies"))
        .withColumn("last_place", F.sum("copies").over(group_window.orderBy("value")))
        .withColumn("total", F.sum("copies").over(group_window))
    )


def value_at_rank(rank: Column) -> Column:
    """Return an aggregate that selects the value at 1-based ``rank`` in a cumulative histogram."""
    return F.min(F.when(F.col("last_place") >= rank, F.col("value")))
