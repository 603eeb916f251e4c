"""Medal reports built on the star schema.

Nations are compared by awards: a medal counts once per year, event and team, regardless of how many
team members or duplicate fact rows have it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.functions.aggregates import total
from starwright.functions.measures import is_medal, medal_counts
from starwright.functions.nulls import all_not_null
from starwright.operators.frames import with_placeholder_rows
from starwright.operators.grouping import aggregate_by_key
from starwright.operators.latest import min_row_per_key
from starwright.operators.lookup import lookup
from starwright.operators.star import Star
from starwright.schemas import ATHLETE
from starwright.sources.inputs import read_star
from starwright.sources.scratch import materialize

_AWARD_COLUMNS = ("year", "event", "country", "noc")


def medal_table(star: Star) -> DataFrame:
    """Rank nations per year by golds, then silvers, then bronzes. Exact ties share a rank."""
    rank_window = Window.partitionBy("year").orderBy(
        F.desc("gold"), F.desc("silver"), F.desc("bronze")
    )
    return (
        _distinct_medals(star, *_AWARD_COLUMNS)
        .groupBy("year", "noc")
        .agg(*medal_counts(), F.count("*").alias("total"))
        .withColumn("place", F.rank().over(rank_window))
    )


def daily_standings(star: Star) -> DataFrame:
    """Return cumulative standings per year and date for every nation with an award so far.

    The windows process one row per date and nation. Each nation's total is forward-filled until its
    next award, so days on which it wins nothing appear without cross joining dates and nations.
    """
    year_window = Window.partitionBy("year")
    day_window = Window.partitionBy("year", "day_no")
    nation_window = Window.partitionBy("year", "noc").orderBy("won_on")
    last_day = F.coalesce(
        F.lead("won_on").over(nation_window) - 1, F.max("won_on").over(year_window)
    )
    is_award_day = F.col("day_no") == F.col("won_on")
    return (
        _distinct_medals(star, *_AWARD_COLUMNS, "date_id")
        .groupBy(*_AWARD_COLUMNS, "medal")
        .agg(F.min("date_id").alias("date_id"))
        .groupBy("year", "date_id", "noc")
        .agg(F.count("*").alias("won"))
        .withColumn("won_on", F.dense_rank().over(year_window.orderBy("date_id")))
        .withColumns(
            {"medals_so_far": F.sum("won").over(nation_window), "last_day": last_day}
        )
        .withColumn("day_no", F.explode(F.sequence("won_on", "last_day")))
        .select(
            "year",
            F.max("date_id").over(day_window).alias("date_id"),
            "noc",
            F.when(is_award_day, F.col("won")).otherwise(0).alias("medals_today"),
            "medals_so_far",
            F.rank().over(day_window.orderBy(F.desc("medals_so_far"))).alias("place"),
        )
    )


def sport_dominance(star: Star) -> DataFrame:
    """Return each sport's top nation and Herfindahl index of award shares (1 if one wins all)."""
    nation_awards = F.col("won").cast("double")
    total_awards = F.sum("won").cast("double")
    return (
        _distinct_medals(star, "sport", *_AWARD_COLUMNS)
        .groupBy("sport", "noc")
        .agg(F.count("*").alias("won"))
        .groupBy("sport")
        .agg(
            F.sum("won").alias("awards"),
            F.count("*").alias("nations"),
            F.min(F.struct(-F.col("won"), "noc"))["noc"].alias("top_noc"),
            (F.max(nation_awards) / total_awards).alias("top_share"),
            (
                F.sum(nation_awards * nation_awards) / (total_awards * total_awards)
            ).alias("concentration"),
        )
    )


def top_athletes(star: Star, places: int = 5) -> DataFrame:
    """Return each sport's top athletes, ranked by medals, then golds, then id.

    Spark applies the rank limit in every task before the shuffle, so a large sport is never sent to
    one partition in full. Names are looked up only for the top-ranked athletes.
    """
    rank_window = Window.partitionBy("sport").orderBy(
        F.desc("medals"), F.desc("golds"), "id"
    )
    top_ranked = materialize(
        _distinct_medals(star, "sport", "id", "year", "event")
        .groupBy("sport", "id")
        .agg(
            F.count("*").alias("medals"),
            F.count_if(F.col("medal") == "Gold").alias("golds"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
    )
    athletes = lookup(
        star.dimension(ATHLETE), top_ranked.select("id").distinct(), ["id"], "left_semi"
    )
    names = min_row_per_key(athletes, ["id"], [ATHLETE.key, "name"])
    return top_ranked.join(names, "id").select(
        "sport", "place", "id", "name", "medals", "golds"
    )


def medal_rollup(star: Star) -> DataFrame:
    """Roll up entries, medal rows and distinct athletes by year, sport and nation.

    ``depth`` is the number of grouping columns, which distinguishes a subtotal from a null member.
    Each athlete's first row per group is flagged, so distinct counts can be computed as sums.
    """
    levels = ("year", "sport", "noc")
    measures = ("entries", "medal_rows", "athletes")
    athlete_window = Window.partitionBy("id").orderBy(*levels)
    groups = [F.struct("id", *levels[:depth]) for depth in range(len(levels) + 1)]
    first_row_flags = {
        f"first_at_{depth}": F.col("id").isNotNull()
        & ~F.lag(group).over(athlete_window).eqNullSafe(group)
        for depth, group in enumerate(groups)
    }

    def aggregate_per_athlete(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*levels, "id")
            .agg(
                F.count("*").alias("entries"),
                F.count_if(is_medal()).alias("medal_rows"),
            )
            .withColumns(
                {
                    name: is_first.cast("int")
                    for name, is_first in first_row_flags.items()
                }
            )
        )

    facts = materialize(star.flatten([*levels, "id"]).select(*levels, "id", "medal"))
    depth = len(levels) - F.bit_count(F.grouping_id())
    subtotals = (
        aggregate_by_key(facts, ["id"], aggregate_per_athlete, growth=len(groups))
        .groupBy(*levels)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("entries", "medal_rows", *first_row_flags)
            )
        )
        .rollup(*levels)
        .agg(
            depth.alias("depth"),
            F.sum("entries").alias("entries"),
            F.sum("medal_rows").alias("medal_rows"),
            F.get(F.array(*map(F.sum, first_row_flags)), depth).alias("athletes"),
        )
    )
    # A rollup over empty input has no grand total row, but the report always includes one.
    return (
        with_placeholder_rows(subtotals, "depth", [0])
        .groupBy("depth", *levels)
        .agg(*(total(name).alias(name) for name in measures))
    )


def _distinct_medals(star: Star, *columns: str) -> DataFrame:
    """Return distinct combinations of medal and the given dimension columns, excluding nulls."""
    medals = star.flatten(columns, where=is_medal()).filter(all_not_null(*columns))
    return medals.select(*columns, "medal").distinct()


def star_medal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edition's medal table for the star schema in ``data_dir``."""
    return medal_table(read_star(spark, data_dir))


def star_daily_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edition's daily standings for the star schema in ``data_dir``."""
    return daily_standings(read_star(spark, data_dir))


def star_sport_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sport's dominant nation for the star schema in ``data_dir``."""
    return sport_dominance(read_star(spark, data_dir))


def star_top_athletes_per_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sport's top five athletes by medals for the star schema in ``data_dir``."""
    return top_athletes(read_star(spark, data_dir))


def star_medal_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the medal rollup for the star schema in ``data_dir``."""
    return medal_rollup(read_star(spark, data_dir))
