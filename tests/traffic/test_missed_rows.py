"""Auditing late rows behind the watermark shuffles only the source rows they could duplicate or correct."""

from starwright.audits.extraction import missed_rows
from tests.support.crowds import SKEW_ROW_COUNT, generate_bulk_rows
from tests.support.rows import bag
from tests.support.traffic import traffic_of


def test_missed_rows_above_broadcast_threshold_do_not_shuffle_source(
    spark, spark_settings
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "2k"})
    late_df = generate_bulk_rows(
        1500,
        id="IF(n < 500, -1 - n, n)",
        medal="IF(n < 900, 'Gold', NULL)",
        load_no="2",
    )
    with traffic_of(spark) as metrics:
        kind_counts = bag(missed_rows(generate_bulk_rows().union(late_df)), "kind")
    assert kind_counts == {"new_entry": 500, "correction": 400}
    assert metrics.shuffled_rows < SKEW_ROW_COUNT / 2
