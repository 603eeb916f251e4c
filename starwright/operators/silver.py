"""Source-to-silver transformations and row-level data quality checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.dates import calendar_date
from starwright.functions.measures import body_mass_index, is_medal
from starwright.functions.nulls import all_not_null
from starwright.operators.sizing import deterministic_salt
from starwright.schemas import SILVER_SCHEMA

QUALITY_FLAGS = ("missing_key", "bad_date", "bad_measure", "bad_medal")


def to_silver(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Add ``bmi`` and rename ``team`` to ``country``, keeping every row. Supports streaming."""
    derived_df = df.withColumn("bmi", body_mass_index()).withColumnRenamed(
        "team", "country"
    )
    return derived_df.select(*SILVER_SCHEMA.names, *extra_cols)


def sort_silver(silver: DataFrame) -> DataFrame:
    """Sort globally by day, then id, with nulls first.

    A deterministic salt breaks ties, so the rows of a hot (day, id) key can be split across
    adjacent range partitions instead of overloading a single task.
    """
    salted_df = silver.withColumn("_origin", deterministic_salt(silver))
    return salted_df.sort("day", "id", "_origin").drop("_origin")


def with_quality_flags(source: DataFrame) -> DataFrame:
    """Add the four ``QUALITY_FLAGS`` columns, which are never null.

    They flag rows that would produce a null fact key, an invalid date, a meaningless body mass
    index, or a medal that reports would count inconsistently.
    """
    return source.withColumns(
        {
            "missing_key": ~all_not_null("id", "date_id", "event", "team"),
            "bad_date": calendar_date().isNull(),
            "bad_measure": F.coalesce(F.least("height", "weight") <= 0, F.lit(False)),
            "bad_medal": F.coalesce(~is_medal(), F.lit(False)),
        }
    )


def has_quality_issue() -> Column:
    return F.expr(" OR ".join(QUALITY_FLAGS))
