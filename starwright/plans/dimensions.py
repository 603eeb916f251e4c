"""Upserts for the four gold dimensions. Initial and incremental loads share the same code."""

from __future__ import annotations

from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession

from starwright.operators.dimensions import (
    apply_member_changes,
    assign_surrogate_keys,
    find_conflicting_members,
    compute_member_changes,
    get_updated_keys,
    classify_members,
)
from starwright.operators.frames import union_by_name
from starwright.operators.star import build_key_map
from starwright.schemas import ATHLETE, COUNTRY, DATE, EVENT, Dimension
from starwright.sources.buckets import BucketedTable
from starwright.sources.inputs import read_as_silver
from starwright.sources.lakehouse import Lakehouse

# How to handle a business key with conflicting attributes within one merge.
OnConflict = Literal["latest", "error"]


class ConflictingMembersError(ValueError):
    """Raised when a member has conflicting attributes and ``on_conflict`` is ``"error"``."""


def merge_dimension(
    table: BucketedTable,
    silver: DataFrame,
    dimension: Dimension,
    batch: int | None = None,
    on_conflict: OnConflict = "latest",
    **notes: Any,
) -> DataFrame:
    """Upsert ``silver`` into a dimension table, creating the table if it does not exist.

    Only key ranges with new or changed members are written. A ``batch`` that was already applied is
    skipped, so a restart can never restore stale attributes. Returns a key map covering the members
    in ``silver``, so the fact load does not have to join the whole dimension.
    """
    table.register()
    existing_df = table.read()
    if batch is not None and table.last_batch() >= batch:
        return build_key_map(existing_df, dimension)
    if on_conflict == "error" and (
        conflict := find_conflicting_members(silver, dimension).first()
    ):
        raise ConflictingMembersError(
            f"{dimension.table} cannot choose attributes for {conflict}"
        )

    if batch is not None:
        notes["batch"] = batch
    if not table.exists():
        members_df = classify_members(existing_df, silver, dimension).select(
            *existing_df.columns
        )
        members_df = assign_surrogate_keys(members_df, dimension, greatest=0)
        table.widen_for(members_df)
        table.rewrite_buckets((), existing_df, settled=members_df, **notes)
        return members_df.select(dimension.business_key, dimension.key)

    changes = compute_member_changes(existing_df, silver, dimension)
    buckets = table.buckets_of_keys(changes.new_keys)
    existing_buckets = set(table.snapshot().folders)
    if changes.changed and len(existing_buckets) == 1:
        buckets |= existing_buckets
    elif changes.changed:
        buckets |= table.buckets_of(get_updated_keys(existing_df, changes, dimension))
    if buckets:
        changed_df = changes.members.filter("is_changed")
        join_key = dimension.key if changes.stored_once else dimension.business_key
        affected_df, unchanged_df = table.sift_buckets(buckets, changed_df, [join_key])
        updated_df, inserted_df = apply_member_changes(affected_df, changes, dimension)
        table.rewrite_buckets(
            buckets, updated_df, union_by_name(unchanged_df, inserted_df), **notes
        )
    elif notes:
        table.note(**notes)
    return changes.members.select(dimension.business_key, dimension.key)


def dim_athlete_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the athlete dimension from the full source, with surrogate keys from 1 in id order."""
    with Lakehouse.trial(spark) as lake:
        return _merge_source(lake, data_dir, ATHLETE)


def dim_athlete_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert athletes into the existing dimension with their latest name and measurements."""
    return _upsert_existing_dimension(spark, data_dir, ATHLETE)


def dim_country_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert teams into the existing dimension with their latest country code."""
    return _upsert_existing_dimension(spark, data_dir, COUNTRY)


def dim_event_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert events into the existing dimension with their latest sport."""
    return _upsert_existing_dimension(spark, data_dir, EVENT)


def dim_date_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert dates into the existing dimension with their latest day, month and year."""
    return _upsert_existing_dimension(spark, data_dir, DATE)


def _upsert_existing_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    with Lakehouse.trial(spark) as lake:
        lake.adopt_dimensions(data_dir, [dimension])
        return _merge_source(lake, data_dir, dimension)


def _merge_source(lake: Lakehouse, data_dir: str, dimension: Dimension) -> DataFrame:
    table = lake.dimension(dimension)
    merge_dimension(table, read_as_silver(lake.spark, data_dir), dimension)
    return table.read()
