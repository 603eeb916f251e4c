"""Forecast each nation's awards at the latest edition of each season from its entry list.

A nation's ``presence`` is its share of each event's entries, summed over all events. Its historical
awards per unit of presence give an expected count, which a regression combines with its previous
result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.functions.aggregates import total
from starwright.functions.measures import MEDALS, count_awards
from starwright.functions.nulls import all_not_null
from starwright.operators.lookup import lookup
from starwright.reports.editions import with_previous_edition
from starwright.sources.inputs import read_as_silver
from starwright.sources.scratch import materialize

# Smooth each history with this much presence at the average rate, so new nations get a forecast.
_PRIOR_PRESENCE = 0.5
# The prior uses only the expected count and has the weight of about _PRIOR_AWARDS past awards.
_PRIOR_COEFFICIENTS = (1.0, 0.0)
_PRIOR_AWARDS = 30


def forecast_awards(silver: DataFrame) -> DataFrame:
    """Return each nation's actual ``awards`` and ``forecast`` at each season's latest edition.

    To avoid target leakage, no forecast uses medals from any season's latest edition.
    """
    editions = materialize(
        _with_expected_awards(with_previous_edition(_aggregate_nation_editions(silver)))
    )
    features = [F.col("expected"), F.coalesce("previous_awards", "expected")]
    training = editions.filter(~F.col("is_target") & F.col("previous_year").isNotNull())
    prediction = sum(
        feature * coef
        for feature, coef in zip(features, _fit_ridge(training, features))
    )
    forecast = F.greatest(prediction, F.lit(0.0)).alias("forecast")
    return editions.filter("is_target").select(
        "season", "noc", "year", "awards", forecast
    )


def _fit_ridge(training: DataFrame, features: list[Column]) -> list[float]:
    """Fit a ridge regression shrunk towards ``_PRIOR_COEFFICIENTS`` and return its coefficients.

    Fewer training editions keep the result closer to the prior; with none, it equals the prior.
    """
    # Use inverse-variance weights, since the variance of a count grows with its mean.
    weight = 1 / (1 + F.col("expected"))
    products = [
        weight * left * right
        for left in features
        for right in (*features, F.col("awards"))
    ]
    sums = training.agg(
        *(F.coalesce(F.sum(product), F.lit(0.0)) for product in products)
    ).first()
    moments = np.reshape(sums, (len(features), -1))
    gram_matrix = moments[:, :-1] + _PRIOR_AWARDS * np.eye(len(features))
    rhs = moments[:, -1] + _PRIOR_AWARDS * np.array(_PRIOR_COEFFICIENTS)
    return np.linalg.solve(gram_matrix, rhs).tolist()


def _aggregate_nation_editions(silver: DataFrame) -> DataFrame:
    """Aggregate ``awards`` and ``presence`` per nation and edition."""
    entries = silver.filter(all_not_null("season", "year", "noc"))
    event_keys = ["event", "season", "year"]
    entry_shares = materialize(
        entries.groupBy(*event_keys).agg((1 / F.count("*")).alias("share_of_an_entry"))
    )
    return (
        lookup(entries, entry_shares, event_keys)
        .groupBy("season", "year", "noc")
        .agg(
            count_awards().alias("awards"), total("share_of_an_entry").alias("presence")
        )
    )


def _with_expected_awards(editions: DataFrame) -> DataFrame:
    prior_years = (
        Window.partitionBy("noc")
        .orderBy(F.col("year").cast("long"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    awards, presence = (
        F.coalesce(
            F.sum(F.when(~F.col("is_target"), F.col(name))).over(prior_years),
            F.lit(0.0),
        )
        for name in ("awards", "presence")
    )
    # An event's entries add up to a presence of 1 and win one medal of each type between them.
    rate = (awards + _PRIOR_PRESENCE * len(MEDALS)) / (presence + _PRIOR_PRESENCE)
    latest_year = F.max("year").over(Window.partitionBy("season"))
    flagged = editions.withColumn("is_target", F.col("year") == latest_year)
    return flagged.withColumn("expected", F.col("presence") * rate)


def medal_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast awards for the latest summer and winter editions in the ``data_dir`` source."""
    return forecast_awards(read_as_silver(spark, data_dir))
