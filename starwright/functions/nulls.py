"""Null-check predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Check whether all ``columns`` are non-null.

    Unlike ``dropna``, this is pushed down to the Parquet scan and lets the optimizer convert outer
    joins to inner joins.
    """
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
