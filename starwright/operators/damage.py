"""Star schema integrity checks: duplicate dimension members and facts with null or orphan keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.nulls import all_not_null
from starwright.operators.lookup import SkewProfile, lookup, with_size_estimate
from starwright.operators.star import Star
from starwright.schemas import FACT_SCHEMA, FACT_GRAIN, Dimension
from starwright.sources.scratch import materialize

SUPERSEDED = "superseded"
KEPT = "kept"


def map_duplicate_keys(existing: DataFrame, dimension: Dimension) -> DataFrame:
    """Map each redundant surrogate key of a duplicated member to its smallest, the ``survivor``.

    Rows with a null business key cannot be identified as duplicates and are skipped.
    """
    business_key = dimension.business_key
    key = dimension.key
    members = existing.filter(all_not_null(business_key)).select(business_key, key)
    duplicates = (
        members.groupBy(business_key)
        .agg(F.min(key).alias("survivor"), F.count("*").alias("rows"))
        .filter(F.col("rows") > 1)
        .drop("rows")
    )
    return (
        lookup(members, with_size_estimate(duplicates), [business_key], "inner")
        .filter(F.col(key) != F.col("survivor"))
        .select(key, "survivor")
    )


def remap_fact_keys(
    fact: DataFrame, key_mappings: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Replace the keys in ``key_mappings`` with their survivors and deduplicate to the fact grain.

    Each row has the maximum medal of its ``merged_rows``, and ``repointed`` if any was remapped.
    """
    df = fact.withColumn("repointed", F.lit(False))
    skew = SkewProfile(fact)
    for dimension, mapping in key_mappings.items():
        updates = {
            dimension.key: F.coalesce("survivor", dimension.key),
            "repointed": F.col("repointed") | F.col("survivor").isNotNull(),
        }
        df = (
            lookup(df, mapping, [dimension.key], skew=skew)
            .withColumns(updates)
            .drop("survivor")
        )
    merged = df.groupBy(*FACT_GRAIN).agg(
        F.max("medal").alias("medal"),
        F.count("*").alias("merged_rows"),
        F.bool_or("repointed").alias("repointed"),
    )
    return merged.select(*FACT_SCHEMA.names, "merged_rows", "repointed")


def classify_null_key_facts(fact: DataFrame) -> DataFrame:
    """Return each distinct fact with a null key, its row count (``copies``) and a ``verdict``.

    A fact is superseded if exactly one key is null and a complete fact matches all other columns,
    meaning the same result was reloaded once its dimension member existed. Otherwise it is kept.
    """
    columns = FACT_SCHEMA.names
    incomplete = materialize(
        fact.filter(~all_not_null(*FACT_GRAIN))
        .groupBy(*columns)
        .agg(F.count("*").alias("copies"))
    )
    # Expand each complete fact into the four variants with one null key that it would supersede.
    null_key_variants = [
        F.struct(
            *(
                F.lit(None).cast("long").alias(key) if key == null_key else key
                for key in FACT_GRAIN
            )
        )
        for null_key in FACT_GRAIN
    ]
    candidates = fact.filter(all_not_null(*FACT_GRAIN)).select(
        "medal", F.inline(F.array(*null_key_variants))
    )
    superseded = lookup(
        candidates, incomplete.drop("copies"), columns, "left_semi", null_safe=True
    )
    verdict = F.when(F.bool_or(F.col("copies").isNull()), SUPERSEDED).otherwise(KEPT)
    return (
        incomplete.unionByName(superseded, allowMissingColumns=True)
        .groupBy(*columns)
        .agg(F.max("copies").alias("copies"), verdict.alias("verdict"))
    )


def orphan_keys(star: Star, dimension: Dimension) -> DataFrame:
    """Return the fact table's distinct foreign keys that have no matching row in ``dimension``."""
    foreign_keys = (
        star.fact().select(dimension.key).filter(all_not_null(dimension.key)).distinct()
    )
    return foreign_keys.join(star.dimension(dimension), dimension.key, "left_anti")


def with_broken_keys(
    fact: DataFrame, orphans: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Add ``broken_keys``: the comma-separated dimensions in which the fact has an orphan key."""
    df, skew = fact, SkewProfile(fact)
    for dimension, keys in orphans.items():
        tagged_keys = keys.withColumn(dimension.name, F.lit(dimension.name))
        df = lookup(df, tagged_keys, [dimension.key], skew=skew)
    broken_keys = F.concat_ws(",", *(dimension.name for dimension in orphans))
    return df.select(*fact.columns, broken_keys.alias("broken_keys"))
