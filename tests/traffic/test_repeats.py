"""Deduplication bounds the amount of source data each task holds."""

from starwright.plans.cleaning import remove_repeats
from tests.support.crowds import generate_bulk_rows
from tests.support.rows import bag
from tests.support.traffic import traffic_of


def test_deduplication_bounds_task_size_and_preaggregates_hot_key(
    spark, lake, spark_settings
):
    spark_settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"})
    source_df = generate_bulk_rows(
        60_000, id="IF(n < 40000, n DIV 2, NULL)", name="NULL", load_no="n % 2 + 1"
    )
    with traffic_of(spark) as metrics:
        deduplicated_df = remove_repeats(lake, source_df)
    record_counts = bag(deduplicated_df, "copies", "first_load_no", "last_load_no")
    assert record_counts == {(2, 1, 2): 20_000, (20_000, 1, 2): 1}
    assert max(bag(deduplicated_df, "_metadata.file_name").values()) < 1000
    assert metrics.shuffled_rows < 41_000
