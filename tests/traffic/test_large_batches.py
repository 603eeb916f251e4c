"""Large batches use all cores and avoid unnecessary shuffles and output files."""

import pytest
from pyspark.sql import functions as F

from starwright.operators import sieve
from starwright.operators.silver import to_silver
from starwright.plans.dimensions import merge_dimension
from starwright.plans.extract import extract, set_mark
from starwright.plans.warehouse import run_warehouse
from starwright.schemas import ATHLETE
from starwright.sources import buckets, lakehouse
from starwright.sources.scratch import materialize
from tests.support.crowds import (
    SKEW_ROW_COUNT,
    LOW_BROADCAST_THRESHOLD_CONF,
    generate_bulk_rows,
)
from tests.support.rows import assert_rows, bag
from tests.support.traffic import traffic_of


def test_extract_uses_multiple_tasks_when_new_rows_are_in_few_files(spark, lake):
    num_files = 7 * spark.sparkContext.defaultParallelism
    extracted_df = generate_bulk_rows(10 * num_files, date_id="'DT00001'").repartition(
        num_files
    )
    pending_df = generate_bulk_rows(8000, date_id="'DT00002'").repartition(4)
    set_mark(lake, "DT00001")
    extract(lake, materialize(extracted_df.union(pending_df)))
    assert_rows(
        lake.bronze.read().groupBy(F.input_file_name()).count(), "count", [2000] * 4
    )
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_merge_does_not_rejoin_changed_members_to_stored_rows(
    spark, lake, spark_settings
):
    spark_settings(LOW_BROADCAST_THRESHOLD_CONF)
    table = lake.dimension(ATHLETE)
    merge_dimension(table, to_silver(generate_bulk_rows()), ATHLETE)
    with traffic_of(spark) as metrics:
        merge_dimension(
            table, to_silver(generate_bulk_rows(age="IF(n % 2 = 0, 30, 24)")), ATHLETE
        )
    # Incoming and stored members are shuffled for comparison, then the changed half is repartitioned by bucket.
    assert metrics.shuffled_rows < 2.6 * SKEW_ROW_COUNT
    expected = [(n + 1, n, 24 if n % 2 else 30) for n in range(SKEW_ROW_COUNT)]
    assert_rows(table.read(), "dim_athlete_key id age", expected)


@pytest.mark.parametrize("key, member", [(1, 9), (9, 0), (None, 0)])
def test_merge_preserves_rows_with_duplicate_or_null_keys(
    lake, spark_settings, key, member
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    table = lake.dimension(ATHLETE)
    members_df = to_silver(generate_bulk_rows(3))
    bad_key_df = to_silver(generate_bulk_rows(1, id=str(member))).withColumn(
        ATHLETE.key, F.lit(key).cast("long")
    )
    table.rewrite(members_df.withColumn(ATHLETE.key, F.col("id") + 1).union(bad_key_df))
    merge_dimension(table, to_silver(generate_bulk_rows(2, age="30")), ATHLETE)
    expected = [(1, 0, 30), (2, 1, 30), (3, 2, 24), (key, member, 24 if member else 30)]
    assert_rows(table.read(), "dim_athlete_key id age", expected)


def test_large_initial_load_permanently_increases_bucket_width(
    lake, spark_settings, monkeypatch
):
    spark_settings(LOW_BROADCAST_THRESHOLD_CONF)
    monkeypatch.setattr(lakehouse, "MEMBERS_PER_BUCKET", 50)
    merge_dimension(
        lake.dimension(ATHLETE), to_silver(generate_bulk_rows(3200)), ATHLETE
    )
    assert len(lake.dimension(ATHLETE).snapshot().folders) == 16

    table = lake.dimension(ATHLETE)
    merge_dimension(
        table, to_silver(generate_bulk_rows(200, id="3100 + n", age="30")), ATHLETE
    )
    assert len(table.snapshot().folders) == 17
    expected = [(n + 1, n, 24 if n < 3100 else 30) for n in range(3300)]
    assert_rows(table.read(), "dim_athlete_key id age", expected)


def test_large_fact_batch_with_few_buckets_is_not_repartitioned(
    spark, lake, spark_settings, monkeypatch
):
    spark_settings(LOW_BROADCAST_THRESHOLD_CONF)
    monkeypatch.setattr(buckets, "ROWS_PER_PIECE", 1000)
    lake = lakehouse.Lakehouse(spark, lake.root, lake.prefix, dates_per_bucket=16)
    with traffic_of(spark) as metrics:
        run_warehouse(lake, generate_bulk_rows())
    # Dimension rows are shuffled for deduplication, key assignment and the join; fact rows only for the join.
    assert metrics.shuffled_rows < 4.1 * SKEW_ROW_COUNT

    run_warehouse(lake, generate_bulk_rows(2000, date_id="'DT00002'"))
    expected = [
        (n + 1, date_key)
        for date_key, row_count in ((1, SKEW_ROW_COUNT), (2, 2000))
        for n in range(row_count)
    ]
    assert_rows(lake.fact.read(), "dim_athlete_key dim_date_key", expected)


@pytest.mark.parametrize("max_bits", [2**28, 1024])
def test_bitmap_filter_on_dense_keys_has_no_false_negatives(
    spark, spark_settings, monkeypatch, max_bits
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(sieve, "MAX_BITS", max_bits)
    df = spark.range(-100, 5000).selectExpr("nullif(id, 0) AS key")
    keys_df = spark.range(-70, 5000, 7).selectExpr("int(nullif(id, 0)) AS key")
    candidates, excluded = map(bag, sieve.split_by_bitmap(df, keys_df, "key"))
    assert candidates + excluded == bag(df)
    assert not excluded.keys() & bag(keys_df).keys()
    assert (candidates == bag(keys_df)) == (max_bits > 5000)
