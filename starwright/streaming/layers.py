"""Streaming ingestion into the source, bronze and silver tables. Late data is never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starwright.operators.frames import union_by_name
from starwright.operators.grouping import aggregate_by_key
from starwright.operators.lookup import with_size_estimate
from starwright.operators.silver import to_silver
from starwright.plans.ingest import load_deliveries
from starwright.schemas import RESULT_COLUMNS, SILVER_SCHEMA, schema_of
from starwright.sources.csv_files import number_lines, stream_csv_files
from starwright.sources.lakehouse import Lakehouse
from starwright.sources.snapshots import Table
from starwright.streaming.feeds import MicroBatch, for_each_batch, checkpointed_writer
from starwright.streaming.history import append_batch, read_matching_history


def load_arriving_lines(
    lake: Lakehouse, lines_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Load a stream of lines into the source table. A delivery must not span micro-batches.

    Deliveries may arrive out of order. The ledger records rejected deliveries and makes batch
    replays idempotent.
    """

    def load_batch(batch_df: DataFrame, _batch: MicroBatch) -> None:
        load_deliveries(lake, batch_df)

    return for_each_batch(lines_df, lake, "source_lines", load_batch, every)


def load_arriving_files(
    lake: Lakehouse, landing_dir: str, every: str | None = None
) -> StreamingQuery:
    """Stream CSV files from ``<landing_dir>/<delivery number>/``, quarantining bad records."""

    def load_batch(batch_df: DataFrame, _batch: MicroBatch) -> None:
        load_deliveries(lake, number_lines(batch_df), quarantine=True)

    return for_each_batch(
        stream_csv_files(lake.spark, landing_dir),
        lake,
        "source_files",
        load_batch,
        every,
    )


def distinct_bronze(lake: Lakehouse) -> Table:
    """Return the deduplicated bronze table written by ``append_new_records``."""
    return lake.table("bronze", "distinct_results", schema_of(*RESULT_COLUMNS), "batch")


def append_new_records(
    lake: Lakehouse, stream_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append distinct records to bronze, deduplicating against the full history."""
    table = distinct_bronze(lake)

    def filter_new_records(df: DataFrame) -> DataFrame:
        counts_df = df.groupBy(*RESULT_COLUMNS).agg(F.count("seen").alias("seen"))
        return counts_df.filter(F.col("seen") == 0)

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        if batch.is_in(table):
            return
        history_df = with_size_estimate(
            read_matching_history(table, batch_df)
        ).withColumn("seen", F.lit(True))
        append_batch(
            table,
            batch,
            aggregate_by_key(
                union_by_name(batch_df, history_df), RESULT_COLUMNS, filter_new_records
            ),
        )

    return for_each_batch(
        stream_df.select(*RESULT_COLUMNS), lake, "distinct_bronze", write_batch, every
    )


def read_live_silver(lake: Lakehouse) -> DataFrame:
    """Read all rows committed by ``append_live_silver``."""
    return lake.spark.read.schema(SILVER_SCHEMA).parquet(_live_silver_folder(lake))


def append_live_silver(
    lake: Lakehouse, stream_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Transform incoming rows and append them to silver, exactly once via Spark's file sink."""
    writer = checkpointed_writer(to_silver(stream_df), lake, "live_silver", every)
    return writer.format("parquet").start(_live_silver_folder(lake))


def _live_silver_folder(lake: Lakehouse) -> str:
    return f"{lake.root}/silver/live_results"
