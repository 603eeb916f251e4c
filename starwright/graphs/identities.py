"""Entity resolution for dimension members: athletes with multiple IDs and renamed teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.nulls import all_not_null
from starwright.functions.text import ascii_lower
from starwright.operators.components import group_by_shared_attributes
from starwright.operators.lookup import lookup, with_size_estimate
from starwright.sources.inputs import read_as_silver
from starwright.sources.scratch import materialize


def same_persons(silver: DataFrame) -> DataFrame:
    """Map each athlete ID to that person's canonical (smallest) ID and number of IDs.

    IDs match if any of their records share a name, sex and birth year, ignoring case and leading or
    trailing spaces in the name. Matching is transitive: an ID with several names links all of them.
    """
    match_keys = silver.select(
        "id",
        F.nullif(ascii_lower(F.trim("name")), F.lit("")).alias("name"),
        "sex",
        (F.col("year").cast("long") - F.col("age")).alias("born"),
    )
    components = group_by_shared_attributes(match_keys, "id", ["name", "sex", "born"])
    athlete_ids = silver.filter(all_not_null("id")).select("id").distinct()
    return athlete_ids.join(components, "id", "left").select(
        "id",
        F.coalesce("component", "id").alias("person_id"),
        F.coalesce("size", F.lit(1)).alias("id_count"),
    )


def same_teams(silver: DataFrame) -> DataFrame:
    """Group teams by shared NOC codes and map each to its group's smallest name and size.

    This handles team names with a suffix, renamed nations and nations whose code changed.
    """
    team_codes = silver.filter(all_not_null("country")).select(
        F.col("country").alias("team"), "noc"
    )
    team_codes = materialize(team_codes.distinct())
    components = with_size_estimate(
        group_by_shared_attributes(team_codes, "team", ["noc"])
    )
    team_groups = lookup(team_codes, components, ["team"]).select(
        "team",
        "noc",
        F.coalesce("component", "team").alias("group_team"),
        F.coalesce("size", F.lit(1)).alias("teams"),
    )
    code_counts = team_groups.groupBy("group_team").agg(
        F.count_distinct("noc").alias("codes")
    )
    return lookup(
        team_groups.drop("noc").distinct(),
        with_size_estimate(code_counts),
        ["group_team"],
        "inner",
    )


def athlete_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source data in ``data_dir`` and group athlete IDs by person."""
    return same_persons(read_as_silver(spark, data_dir))


def team_code_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source data in ``data_dir`` and group team names by nation."""
    return same_teams(read_as_silver(spark, data_dir))
