"""An incremental batch is compared only with the stored dimension members it references."""

from starwright.operators.dimensions import classify_members
from starwright.operators.silver import to_silver
from starwright.schemas import ATHLETE
from tests.support.crowds import SKEW_ROW_COUNT, generate_bulk_rows
from tests.support.rows import bag
from tests.support.traffic import traffic_of


def test_batch_too_large_to_broadcast_does_not_shuffle_dimension(spark, spark_settings):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    stored_df = to_silver(generate_bulk_rows()).selectExpr(
        "id AS dim_athlete_key", "id", *ATHLETE.values
    )
    batch_df = to_silver(
        generate_bulk_rows(2000, id="IF(n < 500, -1 - n, n)", age="IF(n < 900, 30, 24)")
    )
    with traffic_of(spark) as metrics:
        status_counts = bag(
            classify_members(stored_df, batch_df, ATHLETE), "is_new", "is_changed"
        )
    assert status_counts == {
        (True, False): 500,
        (False, True): 400,
        (False, False): 1100,
    }
    assert metrics.shuffled_rows < SKEW_ROW_COUNT / 4
