"""Jobs that write deduplicated or validated copies of the source without modifying it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.grouping import aggregate_by_key
from starwright.operators.silver import with_quality_flags, has_quality_issue, to_silver
from starwright.schemas import RESULT_COLUMNS
from starwright.session import run_concurrently
from starwright.sources.inputs import read_source
from starwright.sources.lakehouse import Lakehouse


def remove_repeats(lake: Lakehouse, source: DataFrame) -> DataFrame:
    """Write and return deduplicated records with their ``copies`` count and first and last load.

    A correction differs from the original record in at least one column, so both are kept.
    """

    def count_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy(*RESULT_COLUMNS).agg(
            F.count("*").alias("copies"),
            F.min("load_no").alias("first_load_no"),
            F.max("load_no").alias("last_load_no"),
        )

    table = lake.table("silver", "distinct_records")
    table.replace(aggregate_by_key(source, RESULT_COLUMNS, count_duplicates))
    return table.read()


def validate(lake: Lakehouse, source: DataFrame) -> DataFrame:
    """Write valid rows to silver and flagged rows to quarantine; return the quarantined rows."""
    flagged_df = with_quality_flags(source)
    quarantine = lake.table("quarantine", "faulty_results")
    outputs = {
        quarantine: flagged_df.filter(has_quality_issue()),
        lake.table("silver", "validated_results"): to_silver(
            flagged_df.filter(~has_quality_issue())
        ),
    }
    run_concurrently(lake.spark, lambda table: table.replace(outputs[table]), outputs)
    return quarantine.read()


def source_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the source in ``data_dir``, where files or records may have been re-appended."""
    with Lakehouse.trial(spark) as lake:
        return remove_repeats(lake, read_source(spark, data_dir))


def silver_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the source from ``data_dir`` in a trial lakehouse; return the quarantined rows."""
    with Lakehouse.trial(spark) as lake:
        return validate(lake, read_source(spark, data_dir))
