"""Write the silver layer, either incrementally or as a full rebuild."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from starwright.operators.silver import sort_silver, to_silver
from starwright.session import small_splits
from starwright.sources.inputs import read_source
from starwright.sources.lakehouse import Lakehouse
from starwright.sources.snapshots import UNPARTITIONED


def append_silver(lake: Lakehouse, batch: int) -> DataFrame:
    """Append a bronze batch to silver unless already present, and return its silver rows.

    Row order is preserved. Sorting a single batch would cost a shuffle without sorting the table.
    """
    rows = to_silver(lake.bronze.read([batch]))
    if lake.silver.last_batch() < batch:
        with small_splits(lake.spark):
            lake.silver.put_partitions({batch: rows}, batch=batch)
    # A rebuild drops the per-batch partitions, so a batch replayed after it must come from bronze.
    return (
        lake.silver.read([batch]) if batch in lake.silver.snapshot().folders else rows
    )


def rebuild_silver(lake: Lakehouse, bronze: DataFrame | None = None) -> None:
    """Rebuild all of silver from ``bronze``, globally sorted by date and id.

    ``bronze`` defaults to every batch already merged into gold. Later batches are left for the next
    run, which must merge them one at a time.
    """
    if bronze is None:
        bronze = read_merged_bronze(lake)
    lake.silver.replace(sort_silver(to_silver(bronze)), batch=lake.fact.last_batch())


def refresh_silver(lake: Lakehouse, batches: Collection[int]) -> None:
    """Recompute ``batches`` from bronze, or all of silver if a rebuild left it unpartitioned."""
    if UNPARTITIONED in lake.silver.snapshot().folders:
        rebuild_silver(lake)
    else:
        rows = to_silver(lake.bronze.read(batches), "batch_no")
        lake.silver.swap_partitions(
            batches, rows.withColumnRenamed("batch_no", "batch")
        )


def read_merged_bronze(lake: Lakehouse) -> DataFrame:
    """Read bronze, excluding extracted batches not yet merged into gold."""
    return read_bronze_up_to(lake, lake.fact.last_batch())


def read_bronze_up_to(lake: Lakehouse, last_batch: int) -> DataFrame:
    """Read the restated rows and the extracted batches up to and including ``last_batch``."""
    return lake.bronze.read(
        {batch for batch in lake.bronze.snapshot().folders if batch <= last_batch}
    )


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver in a trial lakehouse, with the whole source as bronze, and return it."""
    with Lakehouse.trial(spark) as lake:
        rebuild_silver(lake, read_source(spark, data_dir))
        return lake.silver.read()
