"""Star schema integrity checks and reconciliation against the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.aggregates import total
from starwright.functions.nulls import all_not_null
from starwright.operators.frames import union_by_name, with_placeholder_rows
from starwright.operators.star import Star
from starwright.schemas import DIMENSIONS, BUSINESS_KEYS
from starwright.sources.inputs import read_as_silver, read_star

_DIMENSION_NAMES = [dimension.name for dimension in DIMENSIONS]


def key_checks(star: Star) -> DataFrame:
    """Report each dimension's surrogate key range and gaps, and null or duplicate business keys."""
    dim_rows = _union_dimensions(star)
    member_stats = dim_rows.groupBy("dimension", "member").agg(
        F.count("*").alias("rows"),
        F.min("key").alias("min_key"),
        F.max("key").alias("max_key"),
    )
    # Gaps and islands: each island ends at a key with no successor; a gap follows all but the last.
    predecessor_keys = dim_rows.select(
        "dimension", F.try_subtract("key", F.lit(1)).alias("key")
    )
    island_ends = dim_rows.join(predecessor_keys, ["dimension", "key"], "left_anti")
    island_ends = island_ends.select("dimension", F.col("key").alias("run_end"))
    return (
        with_placeholder_rows(
            union_by_name(member_stats, island_ends), "dimension", _DIMENSION_NAMES
        )
        .groupBy("dimension")
        .agg(
            total("rows").alias("row_count"),
            F.min("min_key").alias("min_key"),
            F.max("max_key").alias("max_key"),
            F.greatest(F.count("run_end") - 1, F.lit(0)).alias("key_gaps"),
            total("rows", F.col("member").isNull()).alias("null_members"),
            F.count_if(F.col("member").isNotNull() & (F.col("rows") > 1)).alias(
                "repeated_members"
            ),
        )
    )


def foreign_key_checks(star: Star) -> DataFrame:
    """Count resolved, null and orphaned foreign keys, and unused members, for each dimension.

    The fact table is scanned once and aggregated per key before being matched to the dimensions.
    """
    foreign_keys = [
        F.col(dimension.key).alias(dimension.name) for dimension in DIMENSIONS
    ]
    references = (
        star.fact()
        .unpivot([], foreign_keys, "dimension", "key")
        .withColumn("is_member", F.lit(False))
    )
    members = _union_dimensions(star).select(
        "dimension", "key", F.lit(True).alias("is_member")
    )
    is_orphan = F.col("key").isNotNull() & ~F.col("stored")
    key_counts = (
        union_by_name(references, members)
        .groupBy("dimension", "key")
        .agg(
            F.count_if(~F.col("is_member")).alias("facts"),
            F.bool_or("is_member").alias("stored"),
        )
    )
    return (
        with_placeholder_rows(key_counts, "dimension", _DIMENSION_NAMES)
        .groupBy("dimension")
        .agg(
            total("facts", F.col("stored")).alias("resolved_rows"),
            total("facts", F.col("key").isNull()).alias("null_rows"),
            total("facts", is_orphan).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
            F.count_if(F.col("facts") == 0).alias("unused_members"),
        )
    )


def reconciliation(silver: DataFrame, star: Star) -> DataFrame:
    """Count matching, medal-mismatched, source-only and gold-only entries per date."""
    source, gold = F.col("source"), F.col("gold")
    on_both_sides = source.isNotNull() & gold.isNotNull()
    same_medal = source["medal"].eqNullSafe(gold["medal"])
    return (
        union_by_name(
            silver.select(*BUSINESS_KEYS, F.struct("load_no", "medal").alias("source")),
            star.flatten(BUSINESS_KEYS).select(
                *BUSINESS_KEYS, F.struct("medal").alias("gold")
            ),
        )
        .filter(all_not_null(*BUSINESS_KEYS))
        .groupBy(*BUSINESS_KEYS)
        .agg(F.max("source").alias("source"), F.max("gold").alias("gold"))
        .groupBy("date_id")
        .agg(
            F.count_if(on_both_sides & same_medal).alias("agreeing"),
            F.count_if(on_both_sides & ~same_medal).alias("medal_differs"),
            F.count_if(gold.isNull()).alias("source_only"),
            F.count_if(source.isNull()).alias("gold_only"),
        )
    )


def _union_dimensions(star: Star) -> DataFrame:
    """Union all dimensions as ``dimension``, ``key`` and ``member`` (business key as a string)."""
    return union_by_name(
        *(
            star.dimension(dimension).select(
                F.lit(dimension.name).alias("dimension"),
                F.col(dimension.key).alias("key"),
                F.col(dimension.business_key).cast("string").alias("member"),
            )
            for dimension in DIMENSIONS
        )
    )


def dim_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the keys of the existing dimensions in ``data_dir``."""
    return key_checks(read_star(spark, data_dir))


def fact_referential_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the referential integrity of the existing fact table in ``data_dir``."""
    return foreign_key_checks(read_star(spark, data_dir))


def source_gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the source in ``data_dir`` with the existing star schema."""
    return reconciliation(read_as_silver(spark, data_dir), read_star(spark, data_dir))
