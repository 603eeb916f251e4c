"""Aggregate functions for pre-aggregated counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(count_col: str, condition: Column | None = None) -> Column:
    """Sum ``count_col``, optionally filtered by ``condition``, returning 0 instead of null."""
    counts = (
        F.col(count_col) if condition is None else F.when(condition, F.col(count_col))
    )
    return F.coalesce(F.sum(counts), F.lit(0))
