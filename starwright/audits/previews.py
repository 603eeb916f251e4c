"""Dry runs that preview the changes from a load without modifying any table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.operators import deliveries
from starwright.operators.dimensions import MemberChanges, compute_member_changes
from starwright.operators.facts import INSERTED, UPDATED, compute_fact_changes
from starwright.operators.lookup import lookup
from starwright.operators.marks import is_above_watermark, get_watermark
from starwright.operators.silver import to_silver
from starwright.operators.star import Star, with_surrogate_keys
from starwright.schemas import (
    DATE,
    DELIVERY_KEYS,
    DIMENSIONS,
    RESULT_COLUMNS,
    SOURCE_BUSINESS_KEYS,
    Dimension,
)
from starwright.session import run_concurrently
from starwright.sources.inputs import (
    SOURCE_TABLE,
    read_lines,
    read_watermarks,
    read_source,
    read_star,
)
from starwright.sources.scratch import materialize


def run_preview(source: DataFrame, marks: DataFrame, star: Star) -> DataFrame:
    """Count the inserts and updates that the next run would apply to each gold table.

    A spike in either usually indicates bad source data and is best caught before the run. The
    fact table scan is limited to the key range of the pending dates.
    """
    pending = to_silver(
        source.filter(is_above_watermark(get_watermark(marks, SOURCE_TABLE)))
    )

    def preview_dimension(dimension: Dimension) -> MemberChanges:
        # Ignore derived columns: a run refreshes stale values, but that is not a member change.
        return compute_member_changes(
            star.dimension(dimension), pending, replace(dimension, derived=())
        )

    changes = run_concurrently(source.sparkSession, preview_dimension, DIMENSIONS)
    key_maps = {d: changes[d].members.select(d.business_key, d.key) for d in DIMENSIONS}
    min_date_key, max_date_key = (
        key_maps[DATE].agg(F.min(DATE.key), F.max(DATE.key)).first()
    )
    facts_in_range = star.fact().filter(
        F.col(DATE.key).between(min_date_key, max_date_key)
    )
    existing_facts = lookup(
        facts_in_range, key_maps[DATE].select(DATE.key), [DATE.key], "left_semi"
    )
    fact_counts = compute_fact_changes(
        existing_facts, with_surrogate_keys(pending, key_maps)
    ).agg(
        *(
            F.count_if(F.col("action") == action).alias(action)
            for action in (INSERTED, UPDATED)
        )
    )
    dim_summaries = [
        F.struct(
            F.lit(dimension.table).alias("table_name"),
            F.lit(len(dim_changes.new_keys)).cast("long").alias(INSERTED),
            F.lit(dim_changes.changed).cast("long").alias(UPDATED),
        )
        for dimension, dim_changes in changes.items()
    ]
    fact_summary = F.struct(
        F.lit("fact_results").alias("table_name"), INSERTED, UPDATED
    )
    return fact_counts.select(F.inline(F.array(*dim_summaries, fact_summary)))


def redelivery_changes(lines: DataFrame) -> DataFrame:
    """Return the entries that each valid redelivery ``added``, ``dropped`` or ``corrected``.

    A valid delivery has no bad records and is compared with the file's previous valid delivery.
    Merges never delete, so a dropped entry stays in the fact table until explicitly removed.
    """
    headers = deliveries.read_headers(lines)
    redelivered_files = headers.groupBy("file_name").count().filter("count > 1")
    parsed = deliveries.parse_lines(
        lines, headers.join(redelivered_files, "file_name", "left_semi")
    )
    parsed = materialize(parsed)
    file_window = Window.partitionBy("file_name").orderBy("delivery_no")
    # A delivery is the later side of its own comparison and the earlier side of the next one.
    redelivery_no = F.when(
        F.lag("delivery_no").over(file_window).isNotNull(), F.col("delivery_no")
    )
    next_delivery_no = F.lead("delivery_no").over(file_window)
    comparison_sides = materialize(
        deliveries.count_bad_records(parsed)
        .filter(F.col("bad_records") == 0)
        .select(
            *DELIVERY_KEYS,
            redelivery_no.alias("later"),
            next_delivery_no.alias("earlier"),
        )
        .unpivot(list(DELIVERY_KEYS), ["earlier", "later"], "side", "redelivery_no")
        .filter(F.col("redelivery_no").isNotNull())
    )
    change_type = (
        F.when(~F.bool_or("earlier"), "added")
        .when(~F.bool_or("later"), "dropped")
        .when(F.bool_or(F.col("earlier") != F.col("later")), "corrected")
    )
    return (
        lookup(
            deliveries.select_typed_records(parsed),
            comparison_sides,
            DELIVERY_KEYS,
            "inner",
        )
        .groupBy(
            "file_name", F.col("redelivery_no").alias("delivery_no"), *RESULT_COLUMNS
        )
        .agg(
            *(
                F.bool_or(F.col("side") == side).alias(side)
                for side in ("earlier", "later")
            )
        )
        .groupBy(*DELIVERY_KEYS, *SOURCE_BUSINESS_KEYS)
        .agg(change_type.alias("change"))
        .filter(F.col("change").isNotNull())
    )


def warehouse_run_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the next run against the existing star schema in ``data_dir``."""
    source = read_source(spark, data_dir)
    marks = read_watermarks(spark, data_dir)
    return run_preview(source, marks, read_star(spark, data_dir))


def source_redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes introduced by redelivered files in ``data_dir``."""
    return redelivery_changes(read_lines(spark, data_dir))
