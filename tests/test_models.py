"""Tests for the models against simple baselines on held-out editions, and on edge cases."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starwright.models.body_types import (
    body_type_clusters,
    body_types,
    fit_weighted_kmeans,
)
from starwright.models.medal_chance import (
    FIRST_SCORED_YEAR,
    medal_chance_model,
    medal_chances,
)
from starwright.models.medal_forecast import forecast_awards, medal_count_forecast
from starwright.sources.inputs import read_as_silver
from tests.support.brute_force import (
    MEDAL_RANKS,
    complete,
    group_rows,
    read_source_rows,
)
from tests.support.rows import assert_rows, result, make_silver_df

ENTRY_KEY_COLUMNS = ["id", "year", "event", "noc"]


def load_entries(data_dir):
    entries = group_rows(
        complete(read_source_rows(data_dir), *ENTRY_KEY_COLUMNS), *ENTRY_KEY_COLUMNS
    )
    labelled = [
        (*key, any(r["medal"] in MEDAL_RANKS for r in rows))
        for key, rows in entries.items()
    ]
    return pd.DataFrame(labelled, columns=[*ENTRY_KEY_COLUMNS, "won"])


def compute_roc_auc(scores, labels):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1"])
def test_medal_probabilities_outperform_historical_rate_baselines(
    spark, data_dirs, tables
):
    scored_pdf = medal_chance_model(spark, data_dirs[tables]).toArrow().to_pandas()
    train_pdf = load_entries(data_dirs[tables]).query(f"year < {FIRST_SCORED_YEAR}")
    base_rate = train_pdf.won.mean()
    nation_rates = scored_pdf.noc.map(train_pdf.groupby("noc").won.mean()).fillna(
        base_rate
    )
    assert compute_roc_auc(scored_pdf.chance, scored_pdf.won) > compute_roc_auc(
        nation_rates, scored_pdf.won
    )
    assert ((scored_pdf.chance - scored_pdf.won) ** 2).mean() < (
        (base_rate - scored_pdf.won) ** 2
    ).mean()


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_every_holdout_entry_gets_valid_probability(spark, data_dirs, tables):
    predictions = medal_chance_model(spark, data_dirs[tables]).collect()
    expected_pdf = load_entries(data_dirs[tables]).query(f"year >= {FIRST_SCORED_YEAR}")
    assert Counter(row[:5] for row in predictions) == Counter(
        expected_pdf.itertuples(index=False)
    )
    assert all(0 <= row.chance <= 1 for row in predictions)


def test_holdout_labels_do_not_leak_into_probabilities(spark, data_dirs):
    silver_df = read_as_silver(spark, data_dirs["sf0.001"])
    altered_medal = F.when(F.col("year") >= FIRST_SCORED_YEAR, "Gold").otherwise(
        F.col("medal")
    )
    original, altered = (
        {row[:4]: row.chance for row in medal_chances(df).collect()}
        for df in (silver_df, silver_df.withColumn("medal", altered_medal))
    )
    assert original and altered == pytest.approx(original, abs=1e-9)


def load_awards_by_nation(data_dir):
    """Return award counts as a nested dict keyed by season, year and NOC."""
    rows = complete(read_source_rows(data_dir), "season", "year", "noc")
    awards = {}
    for (season, year, noc), nation_rows in group_rows(
        rows, "season", "year", "noc"
    ).items():
        medal_rows = [
            row
            for row in complete(nation_rows, "event", "team")
            if row["medal"] in MEDAL_RANKS
        ]
        editions = awards.setdefault(season, {})
        editions.setdefault(year, {})[noc] = len(
            group_rows(medal_rows, "event", "team", "medal")
        )
    return awards


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_previous_edition_baseline(spark, data_dirs, tables):
    forecasts = medal_count_forecast(spark, data_dirs[tables]).collect()
    previous_awards = {
        s: years[sorted(years)[-2]]
        for s, years in load_awards_by_nation(data_dirs[tables]).items()
    }
    baseline_error = sum(
        abs(r.awards - previous_awards[r.season].get(r.noc, 0)) for r in forecasts
    )
    assert (
        sum(abs(row.awards - row.forecast) for row in forecasts)
        <= 0.95 * baseline_error
    )


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_forecast_covers_every_nation_in_latest_editions(spark, data_dirs, tables):
    forecasts = medal_count_forecast(spark, data_dirs[tables]).collect()
    assert Counter(row[:4] for row in forecasts) == Counter(
        (season, noc, max(years), awards)
        for season, years in load_awards_by_nation(data_dirs[tables]).items()
        for noc, awards in years[max(years)].items()
    )
    assert all(row.forecast >= 0 for row in forecasts)


def test_latest_edition_medals_do_not_leak_into_forecast(spark, data_dirs):
    silver_df = read_as_silver(spark, data_dirs["sf0.001"])
    original = {row[:3]: row.forecast for row in forecast_awards(silver_df).collect()}
    is_latest = F.concat_ws(" ", "season", "year").isin(
        [f"{s} {year}" for s, _, year in original]
    )
    altered_df = forecast_awards(
        silver_df.withColumn("medal", F.when(~is_latest, F.col("medal")))
    )
    assert original and {
        row[:3]: row.forecast for row in altered_df.collect()
    } == pytest.approx(original)


@pytest.mark.parametrize("tables", ["sf0.01", "awkward"])
def test_body_type_clustering_converges(spark, data_dirs, tables):
    clustered = body_type_clusters(spark, data_dirs[tables]).collect()
    measurements = complete(
        read_source_rows(data_dirs[tables]), "id", "height", "weight"
    )
    valid_rows = [
        r
        for r in measurements
        if 120 <= r["height"] <= 230 and 25 <= r["weight"] <= 220
    ]
    assert sorted(row[:3] for row in clustered) == sorted(
        group_rows(valid_rows, "id", "height", "weight")
    )

    clusters = sorted(
        {(row.centre_height, row.centre_weight, row.body_type) for row in clustered}
    )
    assert [label for *_, label in clusters] == [1, 2, 3, 4, 5, 6]
    points, labels = np.array([row[1:3] for row in clustered]), np.array(
        [r.body_type - 1 for r in clustered]
    )
    centroids, points = np.array(clusters)[:, :2] / points.std(
        axis=0
    ), points / points.std(axis=0)

    squared_distances = ((points - centroids[labels]) ** 2).sum(axis=1)
    assert squared_distances == pytest.approx(
        ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )
    assert squared_distances.sum() <= 0.3 * ((points - points.mean(axis=0)) ** 2).sum()
    cluster_means = np.array(
        [points[labels == label].mean(axis=0) for label in range(6)]
    )
    assert np.linalg.norm(cluster_means - centroids, axis=1).max() <= 0.1


def test_kmeans_converges_with_initially_empty_clusters():
    points = np.array([[0, 0], [0, 1], [9, 0], [9, 1], [30, 0]], float)
    initial_centroids = np.array([[-99, -99], [-98, -99], [-98, -99]])
    inertia, centroids = fit_weighted_kmeans(
        points, np.array([3.0, 1, 1, 1, 1]), initial_centroids
    )
    assert (
        sorted(centroids.tolist()) == [[0, 0.25], [9, 0.5], [30, 0]] and inertia == 1.25
    )


def test_clustering_warns_on_low_explained_variance(caplog):
    rows = [
        result(height=height, weight=weight)
        for height in (150, 200)
        for weight in (50, 90)
    ]
    assert body_types(make_silver_df(*rows), types=2).count() == 4
    assert "leave more than 0.3 of the variance" in caplog.text


def test_forecast_shrinks_towards_prior_with_sparse_history():
    def get_forecast(*medals):
        rows = [
            result(year=2001 + 4 * n, medal=medal)
            for n, medal in enumerate([*medals, None])
        ]
        return forecast_awards(make_silver_df(*rows)).first().forecast

    # A sole entrant has an exposure (presence) of 1, with a prior of 1.5 awards over 0.5 exposure.
    assert get_forecast() == pytest.approx(3) and get_forecast("Gold") == pytest.approx(
        2.5 / 1.5
    )
    assert 0.95 * 3.5 / 2.5 < get_forecast("Gold", "Gold") < 3.5 / 2.5


def test_cluster_count_is_capped_by_distinct_measurements():
    silver_df = make_silver_df(
        result(id=1, weight=60), result(id=2, weight=60), result(id=3, weight=90)
    )
    clustered_df = body_types(silver_df).withColumn(
        "centre", F.round("centre_weight", 6)
    )
    assert_rows(
        clustered_df, "id body_type centre", [(1, 1, 60.0), (2, 1, 60.0), (3, 2, 90.0)]
    )
    assert_rows(
        body_types(silver_df.where("id < 3")),
        "body_type centre_height",
        [(1, 200.0)] * 2,
    )
    assert body_types(make_silver_df(result(height=1))).isEmpty()
