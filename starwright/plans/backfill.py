"""Backfill of late-arriving rows and corrections at or below the watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.dimensions import find_rows_with_missing_members
from starwright.operators.silver import to_silver
from starwright.plans.dimensions import merge_dimension
from starwright.plans.extract import read_watermark
from starwright.plans.fact import merge_fact
from starwright.plans.warehouse import process_pending_batches
from starwright.schemas import DIMENSIONS, Dimension
from starwright.session import run_concurrently
from starwright.sources.inputs import read_source
from starwright.sources.lakehouse import Lakehouse


def backfill(lake: Lakehouse, source: DataFrame) -> DataFrame:
    """Merge rows at or below the watermark into the fact table; return the inserts and updates.

    Dimension members that appear only in late rows are inserted. Existing members are not updated,
    since their attributes may come from later dates. The backfill is idempotent and does not move
    the watermark.
    """
    process_pending_batches(lake)
    backfill_df = to_silver(
        source.filter(F.col("date_id") <= F.lit(read_watermark(lake)))
    )

    def add_missing_members(dimension: Dimension) -> None:
        table = lake.dimension(dimension)
        merge_dimension(
            table,
            find_rows_with_missing_members(table.read(), backfill_df, dimension),
            dimension,
        )

    run_concurrently(lake.spark, add_missing_members, DIMENSIONS)
    return merge_fact(lake, backfill_df)


def late_rows_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the existing warehouse from ``data_dir`` in a trial lakehouse; return the changes."""
    with Lakehouse.trial(spark) as lake:
        lake.adopt_warehouse(data_dir)
        return backfill(lake, read_source(spark, data_dir))
