"""Reports that compare editions. They read silver because gold does not store the edition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.functions.measures import count_awards
from starwright.functions.nulls import all_not_null
from starwright.operators.lookup import lookup, with_size_estimate
from starwright.sources.inputs import read_as_silver


def participation(silver: DataFrame) -> DataFrame:
    """Return exact distinct counts of athletes, women, nations, sports and events per edition."""
    return (
        silver.withColumn("is_woman", F.col("sex").isin("F", "f"))
        .groupingSets(
            [["games", column] for column in ("id", "noc", "sport", "event")],
            *("games", "id", "noc", "sport", "event"),
        )
        .agg(F.bool_or("is_woman").alias("is_woman"))
        .groupBy("games")
        .agg(
            F.count("id").alias("athletes"),
            F.count_if(F.col("id").isNotNull() & F.col("is_woman")).alias("women"),
            F.count("noc").alias("nations"),
            F.count("sport").alias("sports"),
            F.count("event").alias("event_count"),
        )
        .withColumn("women_share", F.try_divide("women", "athletes"))
    )


def medal_trend(silver: DataFrame) -> DataFrame:
    """Return awards per nation and edition, with ``gain`` over that season's previous edition."""
    awards = (
        silver.filter(all_not_null("season", "year", "noc"))
        .groupBy("season", "year", "noc")
        .agg(count_awards().alias("awards"))
    )
    gain = F.col("awards") - F.col("previous_awards")
    return with_previous_edition(awards).withColumn("gain", gain)


def with_previous_edition(awards: DataFrame) -> DataFrame:
    """Add ``previous_year`` and ``previous_awards``, given one row per season, year and nation.

    A nation that missed the previous edition gets 0 awards. Both are null in a season's first year.
    """
    prior_years_window = (
        Window.partitionBy("season")
        .orderBy(F.col("year").cast("long"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    nation_window = Window.partitionBy("season", "noc").orderBy("year")
    previous_awards = F.when(
        F.lag("year").over(nation_window) == F.col("previous_year"),
        F.lag("awards").over(nation_window),
    ).when(F.col("previous_year").isNotNull(), 0)
    with_previous_year = awards.withColumn(
        "previous_year", F.max("year").over(prior_years_window)
    )
    return with_previous_year.withColumn("previous_awards", previous_awards)


def programme_changes(silver: DataFrame) -> DataFrame:
    """Return events ``added``, ``dropped`` or ``returned`` since that season's previous edition."""
    event_rows = silver.filter(all_not_null("season", "year", "event"))
    season_window = Window.partitionBy("season").orderBy("year")
    editions = (
        event_rows.select("season", "year")
        .distinct()
        .withColumns(
            {
                "previous": F.lag("year").over(season_window),
                "next": F.lead("year").over(season_window),
            }
        )
    )
    event_window = Window.partitionBy("event", "season").orderBy("year")
    occurrences = (
        event_rows.select("event", "season", "year")
        .distinct()
        .withColumn("last_held", F.lag("year").over(event_window))
        .withColumn("next_held", F.lead("year").over(event_window))
    )
    # Each occurrence can emit two changes: added or returned in this edition, dropped in the next.
    added_or_returned = F.when(
        ~F.col("last_held").eqNullSafe(F.col("previous")),
        F.when(F.col("last_held").isNull(), "added").otherwise("returned"),
    )
    dropped = F.when(~F.col("next_held").eqNullSafe(F.col("next")), "dropped")
    changes = F.array(
        F.struct("year", added_or_returned.alias("status")),
        F.struct(F.col("next").alias("year"), dropped.alias("status")),
    )
    return (
        lookup(occurrences, with_size_estimate(editions), ["season", "year"], "inner")
        .select("season", "event", F.inline(changes))
        .filter(F.col("status").isNotNull())
        .select("season", "year", "event", "status")
    )


def title_streaks(silver: DataFrame) -> DataFrame:
    """Find streaks where a nation won gold at two or more consecutive occurrences of an event."""
    occurrence_no = F.dense_rank().over(Window.partitionBy("event").orderBy("year"))
    title_no = F.row_number().over(Window.partitionBy("event", "noc").orderBy("year"))
    return (
        silver.filter(all_not_null("event", "year"))
        .select(
            "event", "year", F.when(F.col("medal") == "Gold", F.col("noc")).alias("noc")
        )
        .distinct()
        # Gaps and islands: both numbers rise by one in a streak, so their difference identifies it.
        .withColumn("streak", occurrence_no - title_no)
        .filter(F.col("noc").isNotNull())
        .groupBy("event", "noc", "streak")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count("*").alias("titles"),
        )
        .filter(F.col("titles") > 1)
        .drop("streak")
    )


def participation_by_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return participation counts per edition for the source in ``data_dir``."""
    return participation(read_as_silver(spark, data_dir))


def country_medal_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each nation's change in awards between editions for the source in ``data_dir``."""
    return medal_trend(read_as_silver(spark, data_dir))


def event_programme_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the programme changes between editions for the source in ``data_dir``."""
    return programme_changes(read_as_silver(spark, data_dir))


def event_title_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold medal streaks for the source in ``data_dir``."""
    return title_streaks(read_as_silver(spark, data_dir))
