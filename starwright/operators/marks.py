"""High watermarks for incremental extraction, tracking the maximum ``date_id`` extracted so far.

Watermarks are compared as strings, which matches date order only for fixed-width ids. Rows at or
below the watermark, including late arrivals, and rows with a null ``date_id`` are never selected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.sources.scratch import materialize


def get_watermark(watermarks_df: DataFrame, source_name: str) -> str | None:
    """Return the source's watermark, or None (no lower bound) if it is missing or null."""
    rows = (
        watermarks_df.filter(F.col("source_name") == source_name)
        .select("last_load")
        .take(2)
    )
    if len(rows) > 1:
        raise ValueError(f"several high-water marks are stored for {source_name!r}")
    return rows[0].last_load if rows else None


def with_watermark(
    watermarks_df: DataFrame, source_name: str, watermark: str
) -> DataFrame:
    """Return ``watermarks_df`` with the source's watermark upserted and the others unchanged."""
    update_df = watermarks_df.sparkSession.range(1, numPartitions=1).select(
        F.lit(source_name).alias("source_name"), F.lit(watermark).alias("last_load")
    )
    return watermarks_df.filter(
        ~F.col("source_name").eqNullSafe(source_name)
    ).unionByName(update_df)


def is_above_watermark(watermark: Column | str | None) -> Column:
    """Check whether ``date_id`` is above ``watermark``. A literal is pushed down to the scan."""
    date_id = F.col("date_id")
    watermark = F.lit(watermark)
    return date_id.isNotNull() & (watermark.isNull() | (date_id > watermark))


def get_next_watermark(source: DataFrame, watermark: str | None) -> str | None:
    """Return the maximum ``date_id`` above ``watermark``, or None if no rows are pending."""
    # Hash-based deduplication is several times faster than a string comparison on every row.
    dates_df = source.filter(is_above_watermark(watermark)).select("date_id").distinct()
    return dates_df.agg(F.max("date_id")).first()[0]


def filter_between_watermarks(
    source: DataFrame, lower: str | None, upper: str
) -> DataFrame:
    """Return the rows between the ``lower`` (exclusive) and ``upper`` (inclusive) watermarks."""
    return source.filter(is_above_watermark(lower) & (F.col("date_id") <= upper))


def exclude_extracted_rows(df: DataFrame, extracted_df: DataFrame) -> DataFrame:
    """Remove one occurrence from ``df`` per row of ``extracted_df``, keeping other duplicates.

    Rows from loads after the last extracted one cannot match, so they skip the shuffle.
    """
    last_load = extracted_df.agg(F.max("load_no")).first()[0]
    if last_load is None:
        return df
    is_later = (F.col("load_no") > last_load).eqNullSafe(True)
    remaining_df = df.filter(~is_later).exceptAll(extracted_df.select(*df.columns))
    return df.filter(is_later).unionByName(remaining_df)


def compute_watermarks_by_load(source: DataFrame) -> DataFrame:
    """Compute each load's ``lower_mark`` and ``upper_mark``, assuming one extraction per load.

    The running maximum processes only one row per load, regardless of load size.
    """
    load_window = Window.orderBy("load_no")
    return materialize(
        source.groupBy("load_no")
        .agg(F.max("date_id").alias("greatest"))
        .select("load_no", F.max("greatest").over(load_window).alias("upper_mark"))
        .select(
            "load_no",
            F.lag("upper_mark").over(load_window).alias("lower_mark"),
            "upper_mark",
        )
    )
