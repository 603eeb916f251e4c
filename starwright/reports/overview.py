"""Overview reports built on silver: top countries and events per sport."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.sources.inputs import read_as_silver


def count_medal_rows_by_country(silver: DataFrame) -> DataFrame:
    """Count the rows with a non-null medal per country. Also supports streaming DataFrames."""
    return silver.groupBy("country").agg(F.count("medal").alias("total_medals"))


def rank_top_countries(totals: DataFrame, places: int = 10) -> DataFrame:
    """Rank the top ``totals``, breaking ties by name. The limit is applied before the window."""
    sort_order = [F.desc("total_medals"), F.asc("country")]
    top_totals = totals.orderBy(*sort_order).limit(places)
    return top_totals.withColumn(
        "place", F.row_number().over(Window.orderBy(*sort_order))
    )


def top_countries(silver: DataFrame, places: int = 10) -> DataFrame:
    """Return the countries with the most medal rows."""
    return rank_top_countries(count_medal_rows_by_country(silver), places)


def events_per_sport(silver: DataFrame) -> DataFrame:
    """Rank sports by distinct event count, descending. The window processes one row per sport."""
    rank_window = Window.orderBy(F.desc("total_events"), F.asc("sport"))
    return (
        silver.groupBy("sport")
        .agg(F.count_distinct("event").alias("total_events"))
        .withColumn("place", F.row_number().over(rank_window))
    )


def report_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten countries with the most medal rows for the source in ``data_dir``."""
    return top_countries(read_as_silver(spark, data_dir))


def report_events_per_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sports ranked by event count for the source in ``data_dir``."""
    return events_per_sport(read_as_silver(spark, data_dir))
