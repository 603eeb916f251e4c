"""Helpers for reading landing directories as streams and starting streaming queries.

Each job stores its checkpoint in the lakehouse alongside its output tables and resumes from it.
There is no event-time watermark, because a result may be corrected years later.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from starwright.schemas import SOURCE_SCHEMA
from starwright.sources.lakehouse import Lakehouse
from starwright.sources.scratch import passing_intermediates
from starwright.sources.snapshots import Table


def stream_parquet(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType = SOURCE_SCHEMA,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read Parquet files under ``landing_dir`` recursively as a stream."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def checkpointed_writer(
    stream_df: DataFrame, lake: Lakehouse, job_name: str, every: str | None
) -> DataStreamWriter:
    """Return a checkpointed writer with trigger interval ``every``, or availableNow if unset."""
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{lake.root}/checkpoints/{job_name}"
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


@dataclass(frozen=True)
class MicroBatch:
    """Identifies a micro-batch by its checkpoint's query ID (``stream``) and 1-based ``number``."""

    stream: str
    number: int

    @property
    def notes(self) -> dict[str, str | int]:
        """The metadata that must be committed together with this batch's rows."""
        return {"stream": self.stream, "batch": self.number}

    def is_in(self, table: Table) -> bool:
        """Return whether this batch is committed to ``table``, refreshing its catalog entry if so.

        Spark only ever replays the last batch. A lost checkpoint restarts numbering under a new
        query ID, whose batches contain different rows, so that case raises an error.
        """
        metadata = table.snapshot().notes
        last_batch = metadata.get("batch", 0)
        query_id = metadata.get("stream")
        if query_id == self.stream and self.number == last_batch:
            table.register()
            return True
        if query_id in (None, self.stream) and self.number > last_batch:
            return False
        raise RuntimeError(
            f"the checkpoint is at batch {self.number} of stream {self.stream}, "
            f"but its table at batch {last_batch} of stream {query_id}"
        )


def for_each_batch(
    stream_df: DataFrame,
    lake: Lakehouse,
    job_name: str,
    handler: Callable[[DataFrame, MicroBatch], None],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``handler`` on each micro-batch.

    Spark can replay the last batch after a restart, so ``handler`` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = lake.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with passing_intermediates(lake.spark):
            handler(batch_df, MicroBatch(query_id, batch_id + 1))

    writer = checkpointed_writer(stream_df, lake, job_name, every).outputMode(
        output_mode
    )
    return writer.foreachBatch(process_batch).start()
