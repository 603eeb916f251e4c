"""Helpers for reports that union several DataFrames into one result."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_placeholder_rows(
    df: DataFrame, column: str, values: Iterable[str | int]
) -> DataFrame:
    """Add one row per value, with all other columns null, so empty groups are still reported."""
    single_row = df.sparkSession.range(1, numPartitions=1)
    return union_by_name(
        df, single_row.select(F.explode(F.lit(list(values))).alias(column))
    )
