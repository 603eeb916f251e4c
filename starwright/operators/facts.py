"""Merge results into the fact table at its four-key grain, using null-safe key matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.frames import union_by_name
from starwright.operators.lookup import lookup, with_size_estimate
from starwright.schemas import FACT_GRAIN

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
UNCHANGED = "unchanged"


def compute_fact_changes(existing: DataFrame, keyed_silver: DataFrame) -> DataFrame:
    """Compute the upserts for ``keyed_silver``: one row per grain key, with an ``action``.

    Each entry takes the medal from its latest load, or the maximum if that load has several.
    Unchanged entries are omitted, so the merge is idempotent. Both tables are matched in a single
    aggregation, which combines duplicate rows before the shuffle.
    """
    incoming = keyed_silver.select(
        *FACT_GRAIN, F.struct("load_no", "medal").alias("offer")
    )
    # The struct distinguishes a null medal from a missing row.
    existing_medals = existing.select(*FACT_GRAIN, F.struct("medal").alias("held"))
    incoming_medal = F.struct("offer.medal")
    action = F.when(F.col("least").isNull(), INSERTED).when(
        (F.col("least") != incoming_medal) | (F.col("greatest") != incoming_medal),
        UPDATED,
    )
    return (
        incoming.unionByName(existing_medals, allowMissingColumns=True)
        .groupBy(*FACT_GRAIN)
        .agg(
            F.max("offer").alias("offer"),
            F.min("held").alias("least"),
            F.max("held").alias("greatest"),
        )
        .filter(F.col("offer").isNotNull() & action.isNotNull())
        .select("offer.medal", *FACT_GRAIN, action.alias("action"))
    )


def apply_changes(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into the fact table. Existing duplicates are all updated and retained."""
    inserts = changes.filter(F.col("action") == INSERTED).select("medal", *FACT_GRAIN)
    updates = changes.filter(F.col("action") == UPDATED).withColumnRenamed(
        "medal", "new_medal"
    )
    medal = F.when(F.col("action").isNull(), F.col("medal")).otherwise(
        F.col("new_medal")
    )
    joined = lookup(existing, with_size_estimate(updates), FACT_GRAIN, null_safe=True)
    return union_by_name(
        joined.withColumn("medal", medal).select(*existing.columns), inserts
    )


def compute_restatement_changes(
    existing: DataFrame, keys: DataFrame, keyed_silver: DataFrame
) -> DataFrame:
    """Extend ``compute_fact_changes`` with deletes for facts in ``keys`` absent from silver."""
    sides = {"stored": existing, "restated": keys, "named": keyed_silver}
    deletes = (
        union_by_name(
            *(
                df.select(*FACT_GRAIN, F.lit(side).alias("side"))
                for side, df in sides.items()
            )
        )
        .groupBy(*FACT_GRAIN)
        .agg(*(F.bool_or(F.col("side") == side).alias(side) for side in sides))
        .filter("stored AND restated AND NOT named")
        .select(*FACT_GRAIN, F.lit(DELETED).alias("action"))
    )
    return union_by_name(compute_fact_changes(existing, keyed_silver), deletes)


def apply_restatement(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to the fact table. A delete also removes all duplicates."""
    deletes = with_size_estimate(
        changes.filter(F.col("action") == DELETED).select(*FACT_GRAIN)
    )
    return apply_changes(
        lookup(existing, deletes, FACT_GRAIN, "left_anti", null_safe=True), changes
    )


def compare_facts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two fact snapshots into ``old_medal``, ``new_medal`` and ``action`` per grain key."""
    is_new = F.col("is_new")
    action = (
        F.when(F.every(is_new), INSERTED)
        .when(F.every(~is_new), DELETED)
        .when(F.col("old_medal").eqNullSafe(F.col("new_medal")), UNCHANGED)
        .otherwise(UPDATED)
    )
    return (
        union_by_name(
            before.withColumn("is_new", F.lit(False)),
            after.withColumn("is_new", F.lit(True)),
        )
        .groupBy(*FACT_GRAIN)
        .agg(
            F.max(F.when(~is_new, F.col("medal"))).alias("old_medal"),
            F.max(F.when(is_new, F.col("medal"))).alias("new_medal"),
            action.alias("action"),
        )
    )
