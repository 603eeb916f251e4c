"""Upserts for the gold fact table: look up the four surrogate keys, then merge at the grain."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.facts import INSERTED, apply_changes, compute_fact_changes
from starwright.operators.frames import union_by_name
from starwright.operators.star import (
    KeyMaps,
    lookup_date_keys,
    get_latest_results,
    with_surrogate_keys,
)
from starwright.schemas import BUSINESS_KEYS, FACT_GRAIN
from starwright.sources.buckets import has_bucket_write_skew
from starwright.sources.inputs import read_as_silver, read_star
from starwright.sources.lakehouse import Lakehouse
from starwright.sources.scratch import materialize


def merge_fact(
    lake: Lakehouse,
    silver: DataFrame,
    key_maps: KeyMaps | None = None,
    *,
    all_known: bool = False,
    **notes: Any,
) -> DataFrame:
    """Merge ``silver`` into the fact table, creating it if needed, and return the changes.

    ``key_maps`` defaults to those of the current dimensions. Only facts for the dates in ``silver``
    are compared, and only changed buckets are rewritten. Set ``all_known`` when all members already
    exist in the dimensions, as after a dimension upsert, to save a shuffle on new dates.
    """
    table = lake.fact
    key_maps = key_maps or lake.star().key_maps()
    table.register()
    span = table.span_of(lookup_date_keys(silver, key_maps))
    existing_df = table.read_span(span)
    # A daily run contains only new dates, so it is insert-only and needs no comparison.
    is_insert_only = not table.exists() or (span.buckets and existing_df.isEmpty())
    if is_insert_only and all_known:
        changes_df = get_latest_results(silver, key_maps)
    else:
        changes_df = compute_fact_changes(
            existing_df, with_surrogate_keys(silver, key_maps)
        )
    if is_insert_only:
        unchanged_df = table.carry_over(span.buckets)
        inserted_df = changes_df.select("medal", *FACT_GRAIN)
        if has_bucket_write_skew(silver, span.buckets):
            table.rewrite_buckets(
                span.buckets, unchanged_df, settled=inserted_df, **notes
            )
        else:
            table.rewrite_buckets(
                span.buckets, union_by_name(unchanged_df, inserted_df), **notes
            )
        return table.read_span(span).withColumn("action", F.lit(INSERTED))

    changes_df = materialize(changes_df)
    if buckets := table.buckets_of(changes_df):
        table.rewrite_buckets(
            buckets, apply_changes(table.carry_over(buckets), changes_df), **notes
        )
    elif notes:
        table.note(**notes)
    return changes_df


def fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the full source into the existing fact table without modifying the dimensions."""
    with Lakehouse.trial(spark) as lake:
        lake.adopt_star(data_dir)
        merge_fact(lake, read_as_silver(spark, data_dir))
        return lake.fact.read()


def fact_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source row's medal and business keys, with its existing surrogate keys."""
    keyed_df = with_surrogate_keys(
        read_as_silver(spark, data_dir), read_star(spark, data_dir).key_maps()
    )
    return keyed_df.select("medal", *FACT_GRAIN, *BUSINESS_KEYS)
