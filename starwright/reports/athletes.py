"""Reports that track athletes over time. They read silver, which retains age and edition.

Rows are pre-aggregated to one per athlete and year or start, so an id shared by many entrants does
not skew a window or the final aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.functions.measures import any_medal
from starwright.functions.nulls import all_not_null
from starwright.functions.text import ascii_upper
from starwright.operators.latest import max_row_per_key
from starwright.schemas import RECENCY_COLUMNS
from starwright.sources.inputs import read_as_silver

PLAUSIBLE_AGE_RANGE = (10, 79)
AGE_BAND_YEARS = 5


def careers(silver: DataFrame) -> DataFrame:
    """Return each athlete's first and last year, editions, starts, podiums and main sport.

    A start is a distinct edition and event, and counts as a podium if any of its rows has a medal.
    The main sport is the one with the most starts.
    """
    athlete_rows = silver.filter(all_not_null("id"))
    is_start = all_not_null("games", "event")
    totals = (
        athlete_rows.groupBy("id", "games", "event")
        .agg(
            F.min("year").alias("first"),
            F.max("year").alias("last"),
            any_medal().alias("podium"),
        )
        .groupBy("id")
        .agg(
            F.min("first").alias("first_year"),
            F.max("last").alias("last_year"),
            F.count_distinct("games").alias("editions"),
            F.count_if(is_start).alias("starts"),
            F.count_if(is_start & F.col("podium")).alias("podiums"),
        )
    )
    main_sports = (
        athlete_rows.filter(is_start & all_not_null("sport"))
        .groupBy("id", "sport")
        .agg(F.count_distinct("games", "event").alias("starts"))
        .groupBy("id")
        .agg(F.min(F.struct(-F.col("starts"), "sport"))["sport"].alias("main_sport"))
    )
    return totals.join(main_sports, "id", "left")


def country_switches(silver: DataFrame) -> DataFrame:
    """Count switches and athletes per NOC pair, comparing each athlete's successive appearances."""
    rows = silver.filter(all_not_null("id", "year", "noc")).withColumn(
        "to_noc", ascii_upper("noc")
    )
    return (
        max_row_per_key(rows, ["id", "year"], [*RECENCY_COLUMNS, "to_noc"])
        .withColumn(
            "from_noc", F.lag("to_noc").over(Window.partitionBy("id").orderBy("year"))
        )
        .filter(F.col("from_noc") != F.col("to_noc"))
        .groupBy("from_noc", "to_noc")
        .agg(F.count("*").alias("switches"), F.count_distinct("id").alias("athletes"))
    )


def return_cohorts(silver: DataFrame) -> DataFrame:
    """Compute yearly athlete retention for each cohort, defined by season and debut year."""
    # Every athlete in a cohort appears in its debut year, so the maximum count is the cohort size.
    cohort_size = F.max("athletes").over(Window.partitionBy("season", "debut_year"))
    return (
        silver.filter(all_not_null("id", "season", "year"))
        .select("id", "season", "year")
        .distinct()
        .withColumn(
            "debut_year", F.min("year").over(Window.partitionBy("id", "season"))
        )
        .groupBy("season", "debut_year", "year")
        .agg(F.count("*").alias("athletes"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("return_share", F.col("athletes") / F.col("cohort_size"))
    )


def podium_rates_by_age(silver: DataFrame) -> DataFrame:
    """Compute the share of starts that won a medal, by sport and age band at the time."""
    start_columns = ("id", "sport", "games", "event", "age")
    return (
        silver.filter(
            all_not_null(*start_columns) & F.col("age").between(*PLAUSIBLE_AGE_RANGE)
        )
        .groupBy(*start_columns)
        .agg(any_medal().alias("podium"))
        .groupBy(
            "sport", (F.col("age") - F.col("age") % AGE_BAND_YEARS).alias("age_from")
        )
        .agg(F.count("*").alias("starts"), F.count_if("podium").alias("podiums"))
        .withColumn("podium_rate", F.col("podiums") / F.col("starts"))
    )


def athlete_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one career summary per athlete for the source in ``data_dir``."""
    return careers(read_as_silver(spark, data_dir))


def athlete_country_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return athletes' switches between nations for the source in ``data_dir``."""
    return country_switches(read_as_silver(spark, data_dir))


def athlete_return_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return athlete retention by debut cohort for the source in ``data_dir``."""
    return return_cohorts(read_as_silver(spark, data_dir))


def medal_rate_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return podium rates by sport and age band for the source in ``data_dir``."""
    return podium_rates_by_age(read_as_silver(spark, data_dir))
