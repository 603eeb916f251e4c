"""Streaming deduplication compares each batch with few stored records and bounds task size."""

from starwright.streaming.feeds import stream_parquet
from starwright.streaming.layers import append_new_records, distinct_bronze
from tests.support.crowds import SKEW_ROW_COUNT, generate_bulk_rows
from tests.support.rows import assert_rows, bag
from tests.support.traffic import traffic_of


def test_large_batch_does_not_shuffle_history(spark, lake, spark_settings):
    spark_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "512k",
        }
    )
    landing_path = f"{lake.root}/landing"
    for batch_df in (
        generate_bulk_rows(),
        generate_bulk_rows(2000, id="IF(n < 500, -1 - n, n)"),
    ):
        batch_df.write.mode("append").parquet(landing_path)
        with traffic_of(spark) as metrics:
            append_new_records(
                lake, stream_parquet(spark, landing_path)
            ).awaitTermination()
    deduplicated_df = distinct_bronze(lake).read()
    assert_rows(deduplicated_df, "id", range(-500, SKEW_ROW_COUNT))
    assert metrics.shuffled_rows < SKEW_ROW_COUNT / 4
    assert max(bag(deduplicated_df, "_metadata.file_name").values()) < 2500
