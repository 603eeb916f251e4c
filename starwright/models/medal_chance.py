"""Predict each entry's probability of winning a medal from earlier editions.

A logistic regression uses the past performance of the nation and the athlete, and the field size.
To avoid target leakage, past performance covers only earlier years, in both training and scoring,
and never includes a scored year.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.functions.measures import any_medal
from starwright.functions.nulls import all_not_null
from starwright.operators.lookup import SkewProfile, lookup, with_size_estimate
from starwright.sources.inputs import read_as_silver
from starwright.sources.scratch import materialize

FIRST_SCORED_YEAR = 2019

# Pseudo-counts that smooth short histories towards the overall win rate.
_NATION_PRIOR_ENTRIES = 30
_ATHLETE_PRIOR_ENTRIES = 2

_ENTRY_KEYS = ("id", "year", "event", "noc")

# All features are on a log scale.
_FEATURES = ("id_record", "noc_record", "field_entries", "field_nations")


def medal_chances(
    silver: DataFrame, first_scored_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Return the latest editions' entries with their outcome (``won``) and predicted ``chance``.

    Trains on all entries before ``first_scored_year`` and scores the rest.
    """
    is_scored = F.col("year") >= first_scored_year
    entries = materialize(
        silver.filter(all_not_null(*_ENTRY_KEYS))
        .groupBy(*_ENTRY_KEYS)
        .agg(any_medal().alias("won"))
        .withColumn("label", F.when(~is_scored, F.col("won").cast("double")))
    )
    win_rate = entries.agg(F.avg("label")).first()[0]
    if win_rate in (None, 0.0, 1.0):
        # Without both classes in the training data, fall back to a constant probability.
        probability = F.lit(0.5 if win_rate is None else win_rate)
        return entries.filter(is_scored).select(
            *_ENTRY_KEYS, "won", probability.alias("chance")
        )

    features = materialize(_with_features(entries, win_rate))
    examples = features.withColumn("features", array_to_vector(F.array(*_FEATURES)))
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(examples.filter(~is_scored))
    scored = model.transform(examples.filter(is_scored))
    return scored.select(
        *_ENTRY_KEYS, "won", vector_to_array("probability")[1].alias("chance")
    )


def _with_features(entries: DataFrame, win_rate: float) -> DataFrame:
    team_counts = materialize(
        entries.groupBy("event", "year", "noc").agg(
            F.count("*").alias("entries"), *_outcome_counts()
        )
    )
    field_sizes = team_counts.groupBy("event", "year").agg(
        F.log(F.sum("entries")).alias("field_entries"),
        F.log(F.count("*")).alias("field_nations"),
    )
    nations = team_counts.groupBy("noc", "year").agg(
        *(F.sum(c).alias(c) for c in ("wins", "losses"))
    )
    athletes = entries.groupBy("id", "year").agg(*_outcome_counts())
    feature_tables = {
        "id": _record(athletes, "id", win_rate, _ATHLETE_PRIOR_ENTRIES),
        "event": with_size_estimate(field_sizes),
        "noc": with_size_estimate(
            _record(nations, "noc", win_rate, _NATION_PRIOR_ENTRIES)
        ),
    }
    df, skew = entries, SkewProfile(entries)
    for key, table in feature_tables.items():
        df = lookup(df, table, [key, "year"], "inner", skew=skew)
    return df


def _outcome_counts() -> list[Column]:
    return [F.sum("label").alias("wins"), F.sum(1 - F.col("label")).alias("losses")]


def _record(
    yearly_counts: DataFrame, key: str, win_rate: float, prior_entries: int
) -> DataFrame:
    """Compute smoothed log odds of a win per ``key`` and year, from earlier training years only."""
    prior_years = (
        Window.partitionBy(key)
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    wins, losses = (
        F.coalesce(F.sum(c).over(prior_years), F.lit(0.0)) for c in ("wins", "losses")
    )
    odds = (wins + prior_entries * win_rate) / (losses + prior_entries * (1 - win_rate))
    return yearly_counts.select(key, "year", F.log(odds).alias(f"{key}_record"))


def medal_chance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the earlier editions in the ``data_dir`` source and score the latest ones."""
    return medal_chances(read_as_silver(spark, data_dir))
