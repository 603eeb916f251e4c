"""Streaming state backed by an append-only table.

A state store would keep a second copy of every record indefinitely and shuffle all duplicates of a
record to one task. A table avoids both, provided each micro-batch reads only the relevant rows.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.operators.lookup import prefilter_by_keys
from starwright.sources.snapshots import Table
from starwright.streaming.feeds import MicroBatch

DATE_RANGES = 128
BATCHES_PER_FOLD = 100


def read_matching_history(table: Table, batch: DataFrame) -> DataFrame:
    """Read a superset of the rows in ``table`` whose date and athlete appear in ``batch``.

    The batch's distinct dates are sorted and split into at most ``DATE_RANGES`` ranges. The range
    predicates are pushed down so that Parquet can skip row groups for other dates.
    """
    history_df = table.read()
    if not table.exists():
        return history_df
    date_id = F.col("date_id")
    ranges = (
        batch.select("date_id")
        .distinct()
        .withColumn("range", F.ntile(DATE_RANGES).over(Window.orderBy("date_id")))
        .groupBy("range", date_id.isNull())
        .agg(F.min(date_id), F.max(date_id))
        .collect()
    )
    predicates = (
        date_id.isNull() if start is None else date_id.between(start, end)
        for *_, start, end in ranges
    )
    return prefilter_by_keys(
        history_df.filter(reduce(or_, predicates, F.lit(False))),
        batch,
        ["date_id", "id"],
    )


def append_batch(table: Table, batch: MicroBatch, df: DataFrame) -> None:
    """Append ``df`` as a partition keyed by the batch number.

    Each run of ``BATCHES_PER_FOLD`` batches is compacted into one partition clustered by date.
    This limits the file count and improves data skipping, while rewriting each row only once.
    """
    batch_number = batch.number
    prior_batches = range(batch_number - BATCHES_PER_FOLD, batch_number)
    if (
        batch_number % BATCHES_PER_FOLD == 1
        and prior_batches[-1] in table.snapshot().folders
    ):
        compacted_df = (
            table.read(prior_batches)
            .hint("rebalance", "date_id")
            .sortWithinPartitions("date_id")
        )
        table.put_partitions({prior_batches[0]: compacted_df}, dropped=prior_batches)
    table.put_partitions({batch_number: df}, **batch.notes)
