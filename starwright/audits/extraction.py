"""Audits of which rows watermark-based extraction picks up and which it silently skips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.aggregates import total
from starwright.functions.dates import calendar_date, is_fixed_width_date_id
from starwright.operators.lookup import SkewProfile, lookup, with_size_estimate
from starwright.operators.marks import (
    is_above_watermark,
    compute_watermarks_by_load,
    get_watermark,
)
from starwright.operators.sieve import split_by_bloom_filter
from starwright.schemas import RESULT_COLUMNS, SOURCE_BUSINESS_KEYS
from starwright.sources.inputs import SOURCE_TABLE, read_watermarks, read_source
from starwright.sources.scratch import materialize


def mark_status(source: DataFrame, marks: DataFrame) -> DataFrame:
    """Return one row with the watermark, max date id, and pending, behind and undated counts."""
    watermark = get_watermark(marks, SOURCE_TABLE)
    is_pending = is_above_watermark(watermark)
    is_undated = F.col("date_id").isNull()
    return (
        source.groupBy("date_id")
        .count()
        .agg(
            F.lit(watermark).cast("string").alias("last_load"),
            F.max("date_id").alias("max_date"),
            total("count", is_pending).alias("rows_pending"),
            F.count_if(is_pending).alias("dates_pending"),
            total("count", ~is_pending & ~is_undated).alias("rows_behind"),
            total("count", is_undated).alias("rows_unmarked"),
        )
    )


def run_ledger(source: DataFrame) -> DataFrame:
    """Simulate an extraction after each load, returning watermarks and row counts by outcome."""
    is_extracted = is_above_watermark(F.col("lower_mark"))
    is_undated = F.col("date_id").isNull()
    load_counts = source.groupBy("load_no", "date_id").count()
    return (
        lookup(load_counts, compute_watermarks_by_load(source), ["load_no"], "inner")
        .groupBy("load_no", "lower_mark", "upper_mark")
        .agg(
            total("count").alias("rows_arrived"),
            total("count", is_extracted).alias("rows_extracted"),
            total("count", ~is_extracted & ~is_undated).alias("rows_late"),
            total("count", is_undated).alias("rows_unmarked"),
        )
    )


def missed_rows(source: DataFrame) -> DataFrame:
    """Return the rows that incremental extraction would miss if run after every load.

    Late duplicates of extracted rows are excluded, as no data is lost. ``kind`` is ``unmarked``
    for a null date id, ``correction`` if the business key was extracted, else ``new_entry``.
    """
    df = lookup(
        source,
        compute_watermarks_by_load(source).drop("upper_mark"),
        ["load_no"],
        "inner",
    )
    is_extracted = is_above_watermark(F.col("lower_mark"))
    skipped = materialize(df.filter(~is_extracted))

    # Prefilter extracted rows by the skipped business keys to avoid shuffling the whole source.
    candidates, _ = split_by_bloom_filter(
        df.filter(is_extracted), skipped, SOURCE_BUSINESS_KEYS
    )
    candidates = with_size_estimate(candidates.select(*RESULT_COLUMNS).distinct())
    extracted_keys = (
        candidates.select(*SOURCE_BUSINESS_KEYS)
        .distinct()
        .withColumn("known", F.lit(True))
    )

    missed = lookup(skipped, candidates, RESULT_COLUMNS, "left_anti", null_safe=True)
    kind = F.when(F.col("date_id").isNull(), "unmarked").when(
        F.col("known"), "correction"
    )
    return lookup(
        missed,
        extracted_keys,
        SOURCE_BUSINESS_KEYS,
        null_safe=True,
        skew=SkewProfile(skipped),
    ).select(
        "load_no",
        *SOURCE_BUSINESS_KEYS,
        "medal",
        F.col("lower_mark").alias("mark_at_arrival"),
        kind.otherwise("new_entry").alias("kind"),
    )


def date_id_checks(source: DataFrame) -> DataFrame:
    """Check that each date id is safe as a string watermark and maps to one valid date."""
    is_valid = F.col("date").isNotNull()
    count_desc_date_asc = F.when(is_valid, F.struct(-F.col("count"), "date"))
    return (
        source.groupBy("date_id", "day", "month", "year")
        .count()
        .withColumn("date", calendar_date())
        .groupBy("date_id")
        .agg(
            total("count").alias("row_count"),
            is_fixed_width_date_id().alias("well_formed"),
            F.count("*").alias("calendar_variants"),
            total("count", ~is_valid).alias("invalid_rows"),
            F.min_by("date", count_desc_date_asc).alias("usual_date"),
        )
    )


def watermark_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much source data in ``data_dir`` is pending for the next run."""
    return mark_status(read_source(spark, data_dir), read_watermarks(spark, data_dir))


def extract_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count extracted and skipped rows per load for the source in ``data_dir``."""
    return run_ledger(read_source(spark, data_dir))


def late_rows_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source rows in ``data_dir`` that only a backfill or a stream would load."""
    return missed_rows(read_source(spark, data_dir))


def date_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the date ids of the source in ``data_dir``."""
    return date_id_checks(read_source(spark, data_dir))
