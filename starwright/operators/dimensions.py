"""SCD Type 1 upserts: overwrite existing members and assign the next surrogate keys to new ones.

A null business key is treated as a regular member, so it is inserted once instead of once per run.
A dimension that stores the recency columns is only overwritten by more recent rows, which makes it
independent of the order in which batches are merged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.operators.frames import union_by_name
from starwright.operators.lookup import lookup, with_size_estimate, prefilter_by_keys
from starwright.operators.numbering import number_rows
from starwright.operators.sizing import fits_broadcast
from starwright.schemas import RECENCY_COLUMNS, Dimension
from starwright.sources.scratch import materialize


@dataclass(frozen=True)
class MemberChanges:
    """The change set of a merge. ``members`` has each incoming member with its existing or new key.

    ``stored_once`` is true if each changed member has exactly one existing row, with a non-null key.
    """

    members: DataFrame
    new_keys: range
    changed: int
    stored_once: bool


def classify_members(
    existing: DataFrame, silver: DataFrame, dimension: Dimension
) -> DataFrame:
    """Deduplicate ``silver`` to the latest row per business key and flag new and changed members.

    Existing members get their smallest surrogate key, and ``is_changed`` if they would overwrite
    any of their ``stored_rows``. New members have a null key and ``is_new`` set. Recency ties are
    broken by value, so the result is independent of input order. A single aggregation over both
    tables deduplicates and matches, avoiding a join that a hot key could skew.
    """
    business_key = dimension.business_key
    key = dimension.key
    order_cols = [*dimension.recency, *dimension.values]
    incoming = silver.select(business_key, *order_cols)
    if dimension.has_few_members:
        # Deduplicate first: max over a struct sorts its input, whereas distinct only hashes it.
        incoming = incoming.distinct()
    values = _stored_values(existing, dimension)
    existing_values = prefilter_by_keys(existing, silver, [business_key]).select(
        business_key, key, values.alias("held")
    )
    min_existing = F.min("held")
    max_existing = F.max("held")
    if _has_recency_columns(existing, dimension):
        is_changed = values > F.col("least")
    else:
        is_changed = (values != F.col("least")) | F.col("is_divided")
    return (
        incoming.select(business_key, F.struct(*order_cols).alias("latest"))
        .unionByName(existing_values, allowMissingColumns=True)
        .groupBy(business_key)
        .agg(
            F.max("latest").alias("latest"),
            F.min(key).alias(key),
            F.count("held").alias("stored_rows"),
            min_existing.alias("least"),
            (min_existing != max_existing).alias("is_divided"),
        )
        .filter(F.col("latest").isNotNull())
        .select(key, business_key, "latest.*", "stored_rows", "least", "is_divided")
        .withColumns(
            {"is_new": F.col(key).isNull(), "is_changed": is_changed.eqNullSafe(True)}
        )
        .drop("least", "is_divided")
    )


def assign_surrogate_keys(
    new_members: DataFrame, dimension: Dimension, greatest: int
) -> DataFrame:
    """Assign consecutive keys after the ``greatest`` existing one, in business key order."""
    key = dimension.key
    numbered = number_rows(new_members.drop(key), [dimension.business_key], key)
    return numbered.withColumn(key, F.col(key) + greatest)


def compute_member_changes(
    existing: DataFrame, silver: DataFrame, dimension: Dimension
) -> MemberChanges:
    """Compare the members in ``silver`` with the existing ones. Only new members are sorted."""
    cols_to_drop = [name for name in dimension.recency if name not in existing.columns]
    members = materialize(
        classify_members(existing, silver, dimension).drop(*cols_to_drop)
    )
    change_flags = members.select("is_new", "is_changed", "stored_rows")
    combined = union_by_name(change_flags, existing.select(dimension.key))
    num_new, num_changed, num_irregular, max_key = combined.agg(
        F.count_if("is_new"),
        F.count_if("is_changed"),
        F.count_if(F.expr("is_changed AND (is_new OR stored_rows > 1)")),
        F.coalesce(F.max(dimension.key), F.lit(0)),
    ).first()
    if num_new:
        inserts = assign_surrogate_keys(members.filter("is_new"), dimension, max_key)
        members = members.filter("NOT is_new").unionByName(inserts)
    return MemberChanges(
        members,
        range(max_key + 1, max_key + num_new + 1),
        num_changed,
        not num_irregular,
    )


def apply_member_changes(
    existing: DataFrame, changes: MemberChanges, dimension: Dimension
) -> tuple[DataFrame, DataFrame]:
    """Return the updated ``existing`` rows and the new members, preserving all keys and rows.

    ``existing`` must include every row of each changed business key; duplicates are all updated.
    New members are returned separately because they are already sorted by key.
    """
    business_key = dimension.business_key
    key = dimension.key
    updated = existing
    values = _stored_values(existing, dimension)
    changed = changes.members.filter("is_changed")
    if (
        changes.stored_once
        and not fits_broadcast(changed)
        and existing.count() == changes.changed
    ):
        # Skip the join: each row is replaced by one changed member, which already has its key.
        updated = changed.select(*existing.columns)
    elif changes.changed:
        incoming = changed.select(business_key, values.alias("offered"))
        merge_fn = (
            F.greatest if _has_recency_columns(existing, dimension) else F.coalesce
        )
        updated = (
            lookup(
                existing, with_size_estimate(incoming), [business_key], null_safe=True
            )
            .select(key, business_key, merge_fn("offered", values).alias("kept"))
            .select(key, business_key, "kept.*")
        )
    return updated, changes.members.filter("is_new").select(*existing.columns)


def get_updated_keys(
    existing: DataFrame, changes: MemberChanges, dimension: Dimension
) -> DataFrame:
    """Return the surrogate keys of all ``existing`` rows that belong to changed members."""
    if changes.stored_once:
        return changes.members.filter("is_changed").select(dimension.key)
    business_key = dimension.business_key
    changed = with_size_estimate(
        changes.members.filter("is_changed").select(business_key)
    )
    return lookup(
        existing, changed, [business_key], "left_semi", null_safe=True
    ).select(dimension.key)


def find_rows_with_missing_members(
    existing: DataFrame, silver: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the ``silver`` rows whose non-null business key is missing from the dimension.

    These are usually few, so they are found from the keys alone before any attribute is shuffled.
    """
    business_key = dimension.business_key
    incoming_keys, existing_keys = (
        df.select(business_key).distinct() for df in (silver, existing)
    )
    missing_keys = with_size_estimate(
        incoming_keys.join(existing_keys, business_key, "left_anti")
    )
    return lookup(silver, missing_keys, [business_key], "left_semi")


def find_conflicting_members(silver: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the business keys that have more than one distinct set of attributes.

    ``variants`` counts the attribute sets, ``row_count`` the rows, and ``latest_variants`` the sets
    among the most recent rows. If that exceeds 1, recency alone cannot resolve the conflict.
    """
    business_key = dimension.business_key
    return (
        silver.groupBy(business_key, *dimension.attributes)
        .agg(
            F.count("*").alias("rows"),
            F.max(F.struct(*RECENCY_COLUMNS)).alias("last_seen"),
        )
        .groupBy(business_key, "last_seen")
        .agg(F.count("*").alias("sets"), F.sum("rows").alias("rows"))
        .groupBy(business_key)
        .agg(
            F.sum("sets").alias("variants"),
            F.sum("rows").alias("row_count"),
            F.max_by("sets", "last_seen").alias("latest_variants"),
        )
        .filter(F.col("variants") > 1)
    )


def _has_recency_columns(existing: DataFrame, dimension: Dimension) -> bool:
    return set(dimension.recency) <= set(existing.columns)


def _stored_values(existing: DataFrame, dimension: Dimension) -> Column:
    """Return a struct of the columns a merge overwrites in ``existing``, in sort precedence."""
    recency = dimension.recency if _has_recency_columns(existing, dimension) else ()
    return F.struct(*recency, *dimension.values)
