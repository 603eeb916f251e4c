"""Incremental extraction of source rows above the stored watermark into numbered bronze batches."""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import DATE_ID_PATTERN, is_fixed_width_date_id
from starwright.operators import marks
from starwright.schemas import LINEAGE_COLUMNS, SOURCE_SCHEMA, schema_of
from starwright.session import small_splits
from starwright.sources.inputs import SOURCE_TABLE, read_source
from starwright.sources.lakehouse import Lakehouse

log = logging.getLogger(__name__)

# A malformed id such as DT210 sorts above all valid ids, so as the watermark it would block every
# later date. An extraction can "warn" and use it anyway, "refuse" to continue, or "skip" to the
# maximum valid id and leave the rows above that pending.
OnMalformedWatermark = Literal["warn", "refuse", "skip"]


class MalformedWatermarkError(ValueError):
    """Raised in ``"refuse"`` mode when the watermark is, or would become, malformed."""


@dataclass(frozen=True)
class Batch:
    """A bronze batch: the rows above ``lower_mark``, up to and including ``upper_mark``."""

    number: int
    lower_mark: str | None
    upper_mark: str


def extract(
    lake: Lakehouse,
    source: DataFrame,
    on_malformed_watermark: OnMalformedWatermark = "warn",
) -> Batch | None:
    """Write pending rows as a batch, then advance the watermark. Return None if there are none."""
    batch = write_batch(lake, source, on_malformed_watermark)
    if batch is not None:
        set_mark(lake, batch.upper_mark)
        log.info("extracted %s", batch)
    return batch


def write_batch(
    lake: Lakehouse,
    source: DataFrame,
    on_malformed_watermark: OnMalformedWatermark = "warn",
) -> Batch | None:
    """Write pending rows to bronze without advancing the watermark.

    The upper watermark is fixed first, so later dates that arrive mid-run wait for the next run. A
    batch left by an extraction that stopped before storing its watermark is overwritten, not
    appended to. Rows already in bronze, after a watermark rewind or a restated file, are excluded.
    """
    lower = read_watermark(lake)
    eligible_df = (
        source.filter(is_fixed_width_date_id())
        if on_malformed_watermark == "skip"
        else source
    )
    upper = marks.get_next_watermark(eligible_df, lower)
    watermark = lower if upper is None else upper
    if watermark is not None and not re.fullmatch(DATE_ID_PATTERN, watermark):
        message = f"the mark {watermark!r} is malformed and may shut out later dates"
        if on_malformed_watermark == "refuse":
            raise MalformedWatermarkError(message)
        log.warning("%s; set-mark puts it right", message)
    if upper is None:
        return None
    batch_no = _count_committed_batches(lake, lower) + 1
    batch_df = marks.filter_between_watermarks(_with_file_name(source), lower, upper)
    snapshot = lake.bronze.snapshot()
    bronze_upper = get_bronze_upper_bound(lake)
    notes = {
        "batch": batch_no,
        "lower_mark": lower,
        "reach": max(bronze_upper or "", upper),
    }
    if bronze_upper is not None and (lower is None or lower < bronze_upper):
        extracted_df = lake.bronze.read(snapshot.folders_but([batch_no]))
        batch_df = marks.exclude_extracted_rows(
            batch_df, marks.filter_between_watermarks(extracted_df, lower, upper)
        )
        notes["overlapping_batch"] = batch_no
    audit_cols = {
        "lower_mark": F.lit(lower).cast("string"),
        "batch_no": F.lit(batch_no),
    }
    with small_splits(lake.spark):
        lake.bronze.put_partitions(
            {batch_no: batch_df.withColumns(audit_cols)}, **notes
        )
    return Batch(batch_no, lower, upper)


def _with_file_name(source: DataFrame) -> DataFrame:
    if "file_name" not in source.columns:
        source = source.withColumn("file_name", F.lit(None).cast("string"))
    schema = schema_of(*SOURCE_SCHEMA.names, "file_name")
    return source.select(*schema.names).to(schema)


def get_bronze_upper_bound(lake: Lakehouse) -> str | None:
    """Return an upper bound on ``date_id`` in bronze, or None if bronze was never written."""
    return lake.bronze.snapshot().notes.get("reach")


def may_overlap(lake: Lakehouse, batch_no: int) -> bool:
    """Check whether earlier batches may contain dates as late as those in batch ``batch_no``."""
    return batch_no <= lake.bronze.snapshot().notes.get("overlapping_batch", 0)


def read_watermark(lake: Lakehouse) -> str | None:
    return marks.get_watermark(lake.marks.read(), SOURCE_TABLE)


def set_mark(lake: Lakehouse, watermark: str) -> None:
    """Store ``watermark``. After a rewind, the next run extracts only the missing rows above it."""
    lake.marks.replace(marks.with_watermark(lake.marks.read(), SOURCE_TABLE, watermark))


def count_committed_batches(lake: Lakehouse) -> int:
    """Count the committed bronze batches, meaning those whose watermark has been stored."""
    return _count_committed_batches(lake, read_watermark(lake))


def _count_committed_batches(lake: Lakehouse, watermark: str | None) -> int:
    notes = lake.bronze.snapshot().notes
    if "batch" not in notes:
        return 0
    # A batch already loaded into silver stays committed even if the watermark is later rewound.
    is_uncommitted = (
        notes["lower_mark"] == watermark and lake.silver.last_batch() < notes["batch"]
    )
    return notes["batch"] - 1 if is_uncommitted else notes["batch"]


def bronze_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract from ``data_dir`` into a trial lakehouse; return the batch with both watermarks."""
    with Lakehouse.trial(spark) as lake:
        lake.adopt_marks(data_dir)
        extract(lake, read_source(spark, data_dir))
        batch_df = lake.bronze.read().drop(*LINEAGE_COLUMNS)
        return batch_df.withColumn(
            "new_mark", F.lit(read_watermark(lake)).cast("string")
        )
