"""Tests that each strength rating iteration shuffles scores without reshuffling entries."""

import pytest

from starwright.graphs.strength import strength_scores
from tests.support.crowds import SKEW_ROW_COUNT, generate_bulk_rows
from tests.support.traffic import traffic_of


@pytest.mark.parametrize("event", ["n DIV 199", "IF(n % 8 = 0, n, n DIV 199)"])
def test_additional_iterations_do_not_reshuffle_entries(spark, spark_settings, event):
    medal_expr = "array('Gold', 'Silver', 'Bronze', NULL)[pmod(hash(n), 4)]"
    silver_df = generate_bulk_rows(
        id="IF(n % 8 = 0, 0, n % 211)", event=event, medal=medal_expr
    )
    broadcast_scores = dict(strength_scores(silver_df, iterations=3).collect())

    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with traffic_of(spark) as two_iter_metrics:
        strength_scores(silver_df, iterations=2).collect()
    with traffic_of(spark) as three_iter_metrics:
        scores = dict(strength_scores(silver_df, iterations=3).collect())
    assert scores == pytest.approx(broadcast_scores, rel=1e-9)
    assert (
        three_iter_metrics.shuffled_rows - two_iter_metrics.shuffled_rows
        < SKEW_ROW_COUNT / 2
    )
