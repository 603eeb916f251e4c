"""Propagate redelivered files to the star schema, regardless of the high-water mark.

An incremental run reads only later dates and never deletes, so it would miss a redelivery's updates
and deletes. A restatement replaces the files' rows in bronze and silver, then recomputes the facts
for every business key in the old or new rows. The affected keys are persisted before any row is
deleted, and progress is committed to the fact table last, so a failure loses no data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.deliveries import is_rejected
from starwright.operators.facts import apply_restatement, compute_restatement_changes
from starwright.operators.frames import union_by_name
from starwright.operators.lookup import lookup, with_size_estimate
from starwright.operators.silver import to_silver
from starwright.operators.star import with_surrogate_keys
from starwright.plans.dimensions import merge_dimension
from starwright.plans.extract import get_bronze_upper_bound
from starwright.plans.ingest import delivery_ledger
from starwright.plans.silver import read_merged_bronze, refresh_silver
from starwright.plans.warehouse import process_pending_batches
from starwright.schemas import DIMENSIONS, SOURCE_BUSINESS_KEYS, Dimension, schema_of
from starwright.session import run_concurrently
from starwright.sources.lakehouse import Lakehouse
from starwright.sources.scratch import materialize
from starwright.sources.snapshots import UNPARTITIONED


def restate_redeliveries(lake: Lakehouse) -> DataFrame:
    """Apply the files redelivered since the last restatement to the warehouse.

    Returns the facts that were ``inserted``, ``updated`` or ``deleted``. No dimension member is
    removed, and surrogate keys and the high-water mark are unchanged. A redelivery keeps its file's
    original load order, so it cannot overwrite a later file's corrections. Restating is idempotent.
    """
    process_pending_batches(lake)
    last_restated_load = lake.fact.snapshot().notes.get("restated_load", 0)
    file_loads = materialize(_get_loads_per_file(delivery_ledger(lake)))
    redelivered = file_loads.filter(
        F.col("last_load_no") > F.greatest("first_load_no", F.lit(last_restated_load))
    )
    load_no = redelivered.agg(F.max("last_load_no")).first()[0]
    if load_no is None:
        return lake.fact.read([]).withColumn("action", F.lit(None).cast("string"))

    file_names = redelivered.select("file_name")
    recent_rows = lake.source.read().filter(
        (F.col("load_no") > last_restated_load) & F.col("date_id").isNotNull()
    )
    # Restated rows get a negative batch number so they never collide with an extracted batch.
    batch_columns = {
        "batch_no": F.lit(UNPARTITIONED - load_no),
        "lower_mark": F.lit(None).cast("string"),
    }
    new_rows = lookup(recent_rows, file_names, ["file_name"], "left_semi").withColumns(
        batch_columns
    )
    old_rows = lookup(read_merged_bronze(lake), file_names, ["file_name"], "left_semi")

    affected = _record_affected_entries(
        lake, union_by_name(old_rows, new_rows), last_restated_load
    )
    batches, min_date, max_date = affected.agg(
        F.collect_set("batch_no"), F.min("date_id"), F.max("date_id")
    ).first()
    if batches:
        retained = lookup(
            lake.bronze.read(batches), file_names, ["file_name"], "left_anti"
        )
        rows = union_by_name(retained, new_rows).withColumn("batch", F.col("batch_no"))
        lake.bronze.swap_partitions(
            batches, rows, reach=max(get_bronze_upper_bound(lake) or "", max_date)
        )
        refresh_silver(lake, batches)
        _upsert_members(lake, to_silver(union_by_name(old_rows, new_rows)), min_date)

    affected_keys = affected.select(*SOURCE_BUSINESS_KEYS).distinct()
    rows_in_range = read_merged_bronze(lake).filter(
        F.col("date_id").between(min_date, max_date)
    )
    current_rows = lookup(
        rows_in_range, affected_keys, SOURCE_BUSINESS_KEYS, "left_semi", null_safe=True
    )
    with_load_order = lookup(current_rows, file_loads, ["file_name"])
    with_load_order = with_load_order.withColumn(
        "load_no", F.coalesce("first_load_no", "load_no")
    )
    return _restate_fact(lake, affected_keys, to_silver(with_load_order), load_no)


def _get_loads_per_file(ledger: DataFrame) -> DataFrame:
    """Return each file's first accepted load and the load of its current delivery."""
    return (
        ledger.filter(~is_rejected())
        .groupBy("file_name")
        .agg(
            F.min("load_no").alias("first_load_no"),
            F.max_by("load_no", "delivery_no").alias("last_load_no"),
        )
    )


def _record_affected_entries(
    lake: Lakehouse, rows: DataFrame, last_restated_load: int
) -> DataFrame:
    """Persist the business keys and batches of ``rows``, plus any from a failed restatement."""
    table = lake.table(
        "bronze", "restated_entries", schema_of(*SOURCE_BUSINESS_KEYS, "batch_no")
    )
    entries = rows.select(*table.schema.names)
    if table.snapshot().notes.get("after_load") == last_restated_load:
        entries = entries.unionByName(table.read())
    table.replace(entries.distinct(), after_load=last_restated_load)
    return table.read()


def _upsert_members(lake: Lakehouse, restated: DataFrame, min_date: str) -> None:
    """Upsert the members in ``restated``, including later rows so newer attributes are kept."""
    recent_rows = lake.silver.read().filter(F.col("date_id") >= min_date)

    def upsert(dimension: Dimension) -> None:
        join_keys = [dimension.business_key]
        affected_members = with_size_estimate(restated.select(*join_keys).distinct())
        rows = lookup(
            recent_rows, affected_members, join_keys, "left_semi", null_safe=True
        )
        merge_dimension(lake.dimension(dimension), rows, dimension)

    run_concurrently(lake.spark, upsert, DIMENSIONS)


def _restate_fact(
    lake: Lakehouse, affected_keys: DataFrame, current_rows: DataFrame, load_no: int
) -> DataFrame:
    """Atomically rewrite the buckets in which the facts for ``affected_keys`` change."""
    table = lake.fact
    key_maps = lake.star().key_maps()
    fact_keys = materialize(
        with_surrogate_keys(
            affected_keys.withColumnRenamed("team", "country"), key_maps
        )
    )
    existing = table.read_span(table.span_of(fact_keys))
    changes = materialize(
        compute_restatement_changes(
            existing, fact_keys, with_surrogate_keys(current_rows, key_maps)
        )
    )
    if buckets := table.buckets_of(changes):
        restated = apply_restatement(table.carry_over(buckets), changes)
        table.rewrite_buckets(buckets, restated, restated_load=load_no)
    else:
        table.note(restated_load=load_no)
    return changes
