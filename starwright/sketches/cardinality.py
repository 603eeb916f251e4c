"""Approximate distinct counts of athletes and events using mergeable HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType

from starwright.functions.aggregates import total
from starwright.operators.deliveries import LOADED
from starwright.plans.ingest import delivery_ledger
from starwright.schemas import schema_of
from starwright.sources.inputs import read_as_silver, read_source
from starwright.sources.lakehouse import Lakehouse

# A sketch has 2**14 registers, about 16 kB, for a standard error below 1 percent.
_HLL_LG_CONFIG_K = 14


def distinct_per_sport(silver: DataFrame) -> DataFrame:
    """Count rows and estimate distinct events and athletes per sport, shuffling only sketches."""
    return silver.groupBy("sport").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_estimate(_event_sketch()).alias("approx_events"),
        F.hll_sketch_estimate(_athlete_sketch()).alias("approx_athletes"),
    )


def track_growth(lake: Lakehouse, source: DataFrame) -> DataFrame:
    """Update the stored sketches and return cumulative row, athlete and event counts per load.

    Each load is summarised in one small row. Loads are appended whole and in order, so this reads
    only loads after the last summarised one, plus any in which a redelivery has since superseded a
    file. The cumulative window processes only one row per load.
    """
    schema = (
        schema_of("load_no")
        .add("rows", LongType())
        .add("athletes", BinaryType())
        .add("events", BinaryType())
    )
    table = lake.table("source", "load_sketches", schema)
    existing_df = table.read()
    last_load_no = existing_df.agg(F.max("load_no")).first()[0]
    needs_refresh = F.lit(True)
    if last_load_no is not None:
        is_rewritten = F.col("load_no").isin(
            _find_rewritten_loads(existing_df, delivery_ledger(lake))
        )
        needs_refresh = is_rewritten | (F.col("load_no") > last_load_no)
    sketches_df = (
        source.filter(needs_refresh)
        .groupBy("load_no")
        .agg(
            F.count("*").alias("rows"),
            _athlete_sketch().alias("athletes"),
            _event_sketch().alias("events"),
        )
    )
    table.replace(existing_df.filter(~needs_refresh).unionByName(sketches_df))

    cumulative_window = Window.orderBy("load_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return table.read().select(
        "load_no",
        F.sum("rows").over(cumulative_window).alias("rows_so_far"),
        F.hll_sketch_estimate(
            F.hll_union_agg("athletes").over(cumulative_window)
        ).alias("athletes_so_far"),
        F.hll_sketch_estimate(F.hll_union_agg("events").over(cumulative_window)).alias(
            "events_so_far"
        ),
    )


def _find_rewritten_loads(sketches_df: DataFrame, ledger_df: DataFrame) -> list[int]:
    """Find loads whose row count differs from the ledger's; redeliveries only ever remove rows."""
    loaded_count = total("record_count", F.col("status") == LOADED).alias("left")
    joined_df = sketches_df.join(
        ledger_df.groupBy("load_no").agg(loaded_count), "load_no"
    )
    return [
        row.load_no
        for row in joined_df.filter("left != rows").select("load_no").collect()
    ]


def _athlete_sketch() -> Column:
    return F.hll_sketch_agg("id", _HLL_LG_CONFIG_K)


def _event_sketch() -> Column:
    # Hash the event names because the sketch ignores empty strings.
    return F.hll_sketch_agg(
        F.when(F.col("event").isNotNull(), F.xxhash64("event")), _HLL_LG_CONFIG_K
    )


def approx_distinct_per_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct events and athletes per sport for the source table in ``data_dir``."""
    return distinct_per_sport(read_as_silver(spark, data_dir))


def approx_dimension_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate source table growth in ``data_dir``, storing sketches in a temporary lakehouse."""
    with Lakehouse.trial(spark) as lake:
        return track_growth(lake, read_source(spark, data_dir))
