"""Maintain a star schema from a stream, including late-arriving rows and corrections.

The tables match the batch star schema, plus the date and load that each row's values came from.
Only a more recent row overwrites them, so only the surrogate keys depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starwright.operators.frames import union_by_name
from starwright.operators.latest import find_superseding_rows
from starwright.operators.lookup import lookup, with_size_estimate, prefilter_by_keys
from starwright.operators.sieve import split_by_bloom_filter
from starwright.operators.silver import to_silver
from starwright.operators.star import (
    PRECEDENCE_COLUMNS,
    KeyMaps,
    Star,
    build_key_map,
    get_latest_results,
)
from starwright.plans.dimensions import merge_dimension
from starwright.schemas import (
    ALL_MEMBER_COLUMNS,
    DIMENSIONS,
    FACT_SCHEMA,
    FACT_GRAIN,
    Dimension,
    schema_of,
)
from starwright.session import run_concurrently
from starwright.sources.buckets import BucketedTable
from starwright.sources.lakehouse import Lakehouse
from starwright.sources.scratch import materialize
from starwright.streaming.feeds import MicroBatch, for_each_batch


def live_dimension(lake: Lakehouse, dimension: Dimension) -> BucketedTable:
    """Return the dimension table written by ``maintain_dimension``."""
    return _dimension_table(lake, "live", dimension)


def maintain_dimension(
    lake: Lakehouse,
    stream_df: DataFrame,
    dimension: Dimension,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch into one dimension. Assigned surrogate keys never change."""
    table = live_dimension(lake, dimension)
    silver_df = to_silver(stream_df).select(
        *(n for n in table.schema.names if n != dimension.key)
    )

    def upsert_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        _merge_members(table, batch_df, dimension, batch)

    return for_each_batch(
        silver_df, lake, f"live_{dimension.table}", upsert_batch, every
    )


def live_star(lake: Lakehouse) -> Star:
    """Return the tables written by ``maintain_star``, usable with all star reports and audits."""
    return Star(
        fact=lambda: live_fact(lake).read().select(*FACT_SCHEMA.names),
        dimension=lambda dimension: _dimension_table(
            lake, "live_star", dimension
        ).read(),
    )


def maintain_star(
    lake: Lakehouse, stream_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch into the four dimensions and then the fact table."""
    fact_table = live_fact(lake)
    silver_df = to_silver(stream_df).select(*ALL_MEMBER_COLUMNS, "load_no", "medal")

    def upsert_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        if batch.is_in(fact_table):
            return
        # Materialize the batch so that each of the five merges reads only the columns it needs.
        staged_df = materialize(batch_df)

        def upsert_dimension(dimension: Dimension) -> DataFrame:
            return _merge_members(
                _dimension_table(lake, "live_star", dimension),
                staged_df,
                dimension,
                batch,
            )

        _merge_facts(
            fact_table,
            staged_df,
            run_concurrently(lake.spark, upsert_dimension, DIMENSIONS),
            batch,
        )

    return for_each_batch(silver_df, lake, "live_star", upsert_batch, every)


def _merge_members(
    table: BucketedTable, silver_df: DataFrame, dimension: Dimension, batch: MicroBatch
) -> DataFrame:
    if batch.is_in(table):
        return build_key_map(table.read(), dimension)
    return merge_dimension(table, silver_df, dimension, **batch.notes)


def _merge_facts(
    table: BucketedTable, silver_df: DataFrame, key_maps: KeyMaps, batch: MicroBatch
) -> None:
    """Upsert the batch against facts with matching keys, rewriting only changed date buckets.

    A few late rows can touch nearly every date, so unaffected facts bypass the shuffle.
    """
    incoming_df = get_latest_results(silver_df, key_maps)
    if not table.exists():
        table.rewrite(incoming_df, **batch.notes)
        return

    incoming_df = materialize(incoming_df)
    existing_df = with_size_estimate(
        prefilter_by_keys(
            table.read_span(table.span_of(incoming_df)), incoming_df, FACT_GRAIN
        )
    )
    maybe_matched_df, inserts_df = split_by_bloom_filter(
        incoming_df, existing_df, FACT_GRAIN
    )
    upserts_df = materialize(
        find_superseding_rows(
            maybe_matched_df, existing_df, FACT_GRAIN, PRECEDENCE_COLUMNS
        ).drop("outranked")
    )
    changes_df = union_by_name(inserts_df, upserts_df)
    if buckets := table.buckets_of(changes_df):
        maybe_affected_df, unaffected_df = table.sift_buckets(
            buckets, upserts_df, FACT_GRAIN
        )
        retained_df = lookup(
            maybe_affected_df,
            upserts_df.select(*FACT_GRAIN),
            FACT_GRAIN,
            "left_anti",
            null_safe=True,
        )
        table.rewrite_buckets(
            buckets,
            union_by_name(retained_df, changes_df),
            unaffected_df,
            **batch.notes,
        )
    else:
        table.note(**batch.notes)


def _dimension_table(
    lake: Lakehouse, prefix: str, dimension: Dimension
) -> BucketedTable:
    schema = schema_of(*dimension.schema.names, *dimension.recency)
    return lake.dimension_table(f"{prefix}_{dimension.table}", schema, dimension.key)


def live_fact(lake: Lakehouse) -> BucketedTable:
    """Return the fact table written by ``maintain_star``, including each medal's load number."""
    return lake.fact_table(
        "live_star_fact_results", schema_of(*FACT_SCHEMA.names, "load_no")
    )
