"""Run the warehouse pipeline: high-water mark, bronze, silver, the four dimensions, then facts.

Every table records its last committed batch. A failed run aborts and the next one resumes from
those checkpoints, so no batch is lost or merged twice and surrogate keys stay stable.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.silver import to_silver
from starwright.plans.dimensions import OnConflict, merge_dimension
from starwright.plans.extract import (
    Batch,
    OnMalformedWatermark,
    extract,
    count_committed_batches,
    may_overlap,
    set_mark,
)
from starwright.plans.fact import merge_fact
from starwright.plans.ingest import load_deliveries
from starwright.plans.silver import append_silver, read_bronze_up_to
from starwright.schemas import (
    ALL_MEMBER_COLUMNS,
    DIMENSIONS,
    BUSINESS_KEYS,
    MEMBER_COLUMNS,
    Dimension,
)
from starwright.session import run_concurrently
from starwright.sources.inputs import read_lines, read_source
from starwright.sources.lakehouse import Lakehouse
from starwright.sources.scratch import passing_intermediates

log = logging.getLogger(__name__)


def run_warehouse(
    lake: Lakehouse,
    source: DataFrame | None = None,
    on_conflict: OnConflict = "latest",
    on_malformed_watermark: OnMalformedWatermark = "warn",
) -> Batch | None:
    """Load the warehouse incrementally and return the new batch, or None if there are no new rows.

    ``source`` is any DataFrame with the source schema, such as a database table, and defaults to
    the lakehouse's source table. Initial and incremental loads share the same code path. A run
    scans the dimensions, but shuffles and writes only the data affected by the new rows.
    """
    batch = extract(
        lake, lake.source.read() if source is None else source, on_malformed_watermark
    )
    process_pending_batches(lake, on_conflict)
    return batch


def run_from_mark(
    lake: Lakehouse, watermark: str, source: DataFrame | None = None
) -> Batch | None:
    """Reset the high-water mark and run, to backfill rows skipped because it was malformed.

    Previously loaded rows are not duplicated, and surrogate keys are unchanged.
    """
    process_pending_batches(lake)
    set_mark(lake, watermark)
    return run_warehouse(lake, source)


def process_pending_batches(
    lake: Lakehouse, on_conflict: OnConflict = "latest"
) -> None:
    """Process every extracted batch not yet merged into the fact table, oldest first."""
    for table in lake.core_tables():
        table.register()
    for batch in range(lake.fact.last_batch() + 1, count_committed_batches(lake) + 1):
        with passing_intermediates(lake.spark):
            _load_batch(lake, batch, on_conflict)
        log.info("batch %d has reached gold", batch)


def _load_batch(lake: Lakehouse, batch: int, on_conflict: OnConflict) -> None:
    silver = recent_rows = append_silver(lake, batch)
    if may_overlap(lake, batch):
        # Include newer rows already loaded, or late-arriving rows would apply stale attributes.
        min_date = silver.agg(F.min("date_id")).first()[0]
        recent_rows = to_silver(read_bronze_up_to(lake, batch)).filter(
            F.col("date_id") >= F.lit(min_date)
        )

    def merge_members(dimension: Dimension) -> DataFrame:
        return merge_dimension(
            lake.dimension(dimension), recent_rows, dimension, batch, on_conflict
        )

    key_maps = run_concurrently(lake.spark, merge_members, DIMENSIONS)
    merge_fact(lake, silver, key_maps, all_known=True, batch=batch)


def warehouse_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load from the source in ``data_dir`` and return the flattened star schema."""
    with Lakehouse.trial(spark) as lake:
        run_warehouse(lake, read_source(spark, data_dir))
        return lake.star().flatten(ALL_MEMBER_COLUMNS)


def warehouse_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the warehouse in ``data_dir`` and return the flattened star schema."""
    with Lakehouse.trial(spark) as lake:
        lake.adopt_warehouse(data_dir)
        run_warehouse(lake, read_source(spark, data_dir))
        return lake.star().flatten(MEMBER_COLUMNS)


def files_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files in ``data_dir`` into an empty warehouse; return facts by business key."""
    with Lakehouse.trial(spark) as lake:
        load_deliveries(lake, read_lines(spark, data_dir))
        run_warehouse(lake)
        return lake.star().flatten(BUSINESS_KEYS)


def warehouse_daily_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a daily cycle: append delivered files to the existing source, then load the warehouse."""
    with Lakehouse.trial(spark) as lake:
        lake.adopt_warehouse(data_dir)
        lake.adopt_source(data_dir)
        load_deliveries(lake, read_lines(spark, data_dir))
        run_warehouse(lake)
        return lake.star().flatten(MEMBER_COLUMNS)
