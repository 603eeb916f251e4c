"""Source data profiling and detection of conflicts that would make a merge ambiguous."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.aggregates import total
from starwright.operators.dimensions import find_conflicting_members
from starwright.operators.frames import union_by_name, with_placeholder_rows
from starwright.operators.lookup import lookup, with_size_estimate
from starwright.schemas import DIMENSIONS, BUSINESS_KEYS, NUMBER_COLUMNS, TEXT_COLUMNS
from starwright.sources.inputs import read_as_silver, read_source


def column_profile(source: DataFrame) -> DataFrame:
    """Profile each result column: null count, exact distinct count, range and maximum length."""
    return union_by_name(
        _profile_columns(source, NUMBER_COLUMNS), _profile_columns(source, TEXT_COLUMNS)
    )


def _profile_columns(source: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile columns of compatible types in one scan and one shuffle of their distinct values."""
    unpivoted = source.unpivot([], list(columns), "column_name", "value")
    value_counts = unpivoted.groupBy("column_name", "value").count()
    return (
        with_placeholder_rows(value_counts, "column_name", columns)
        .groupBy("column_name")
        .agg(
            total("count").alias("row_count"),
            total("count", F.col("value").isNull()).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.min("value").cast("string").alias("min_value"),
            F.max("value").cast("string").alias("max_value"),
            F.max(F.length(F.col("value").cast("string"))).alias("max_length"),
        )
    )


def member_conflicts(silver: DataFrame) -> DataFrame:
    """Find business keys with conflicting attributes in all four dimensions.

    If ``latest_variants`` exceeds 1, rows tie on recency and an upsert picks the greatest variant.
    """
    conflicts = [
        find_conflicting_members(silver, dimension).select(
            F.lit(dimension.name).alias("dimension"),
            F.col(dimension.business_key).cast("string").alias("business_key"),
            "variants",
            "row_count",
            "latest_variants",
        )
        for dimension in DIMENSIONS
    ]
    return union_by_name(*conflicts)


def grain_conflicts(silver: DataFrame) -> DataFrame:
    """Find duplicates at the fact grain, with their first medal and the one that a merge keeps.

    Most keys are unique, so counting by hash finds candidate duplicates without shuffling strings.
    The final filter removes false positives caused by hash collisions.
    """
    hashed = silver.withColumn("entry_hash", F.xxhash64(*BUSINESS_KEYS))
    duplicate_hashes = (
        hashed.groupBy("entry_hash").count().filter(F.col("count") > 1).drop("count")
    )
    return (
        lookup(
            hashed, with_size_estimate(duplicate_hashes), ["entry_hash"], "left_semi"
        )
        .groupBy(*BUSINESS_KEYS, "medal")
        .agg(
            F.count("*").alias("rows"),
            F.min("load_no").alias("first_load_no"),
            F.max("load_no").alias("last_load_no"),
        )
        .groupBy(*BUSINESS_KEYS)
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("medal_variants"),
            F.min(F.struct("first_load_no", "medal"))["medal"].alias("first_medal"),
            F.max(F.struct("last_load_no", "medal"))["medal"].alias("kept_medal"),
        )
        .filter(F.col("row_count") > 1)
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the result columns of the source in ``data_dir``."""
    return column_profile(read_source(spark, data_dir))


def dim_member_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension members with conflicting attributes in the source in ``data_dir``."""
    return member_conflicts(read_as_silver(spark, data_dir))


def fact_grain_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates at the fact grain in the source in ``data_dir``."""
    return grain_conflicts(read_as_silver(spark, data_dir))
