"""Scalability tests: balanced partitions under data skew and query plans that minimize I/O."""

import re

import pytest
from pyspark.sql import functions as F

from starwright.audits.previews import warehouse_run_preview
from starwright.operators import deliveries
from starwright.operators.dimensions import classify_members
from starwright.operators.lookup import (
    SALTS_PER_TASK,
    SkewProfile,
    lookup,
    prefilter_by_keys,
)
from starwright.operators.marks import filter_between_watermarks
from starwright.operators.silver import sort_silver
from starwright.plans.fact import fact_key_lookup
from starwright.reports.medals import star_medal_table
from starwright.reports.overview import report_top_countries
from starwright.schemas import ATHLETE
from starwright.sources.inputs import read_as_silver, read_lines, read_source, read_star
from starwright.sources.scratch import materialize
from tests.support.rows import assert_rows, bag

ROW_COUNT = 96_000


@pytest.fixture
def like_a_cluster(spark_settings):
    spark_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        }
    )


def make_skewed_df(spark, hot_key):
    """Return a DataFrame with many partitions in which a third of the rows equal ``hot_key``."""
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key).cast("long")).otherwise(
        F.col("id") % 5000
    )
    return spark.range(ROW_COUNT, numPartitions=128).select(key.alias("key"))


def get_max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_distributes_hot_key_that_skews_plain_join(
    spark, like_a_cluster, hot_key
):
    skewed_df = make_skewed_df(spark, hot_key)
    lookup_df = spark.range(5000).select(F.col("id").alias("key"), "id")
    assert get_max_partition_fraction(skewed_df.join(lookup_df, "key", "left")) > 1 / 3
    # Hashing gives the largest of 16 partitions about twice its share of the hot key's salts.
    assert get_max_partition_fraction(lookup(skewed_df, lookup_df, ["key"])) < 1.5 / 16


def test_duplicates_in_single_input_split_are_distributed(
    spark, like_a_cluster, plan_of
):
    skewed_df = materialize(
        make_skewed_df(spark, 7).selectExpr("key", "1 AS day", "key AS id").coalesce(1)
    )
    assert len(skewed_df.inputFiles()) == 1
    joined_df = skewed_df
    skew = SkewProfile(skewed_df)
    for join_key in ("key", "id"):
        joined_df = lookup(
            joined_df, spark.range(5000).toDF(join_key), [join_key], "inner", skew=skew
        )
        assert get_max_partition_fraction(joined_df) < 1.5 / 16
    assert joined_df.columns == skewed_df.columns and joined_df.count() == ROW_COUNT
    assert "file_path" not in plan_of(joined_df)
    assert get_max_partition_fraction(sort_silver(skewed_df)) < 2.5 / 16


@pytest.mark.parametrize("partitions", [2000, 20_000])
def test_salt_count_scales_with_key_frequency(spark, spark_settings, partitions):
    spark_settings({"spark.sql.shuffle.partitions": str(partitions)})
    key_expr = (
        "CASE WHEN id % 1000 = 1 THEN -1 WHEN id % 3 = 0 THEN -2 ELSE id END AS key"
    )
    skewed_df = spark.range(600_000, numPartitions=2).selectExpr(key_expr)
    salt_counts_df = (
        spark.range(-2, 600_000)
        .toDF("key")
        .select("key", SkewProfile(skewed_df).salts("key").alias("n"))
    )
    salt_counts = dict(salt_counts_df.filter("n > 1").collect())
    assert salt_counts.keys() == {-1, -2}
    for hot_key, fraction in {-1: 1 / 1000, -2: 1 / 3}.items():
        assert (
            SALTS_PER_TASK
            <= salt_counts[hot_key] / (fraction * partitions)
            < 2 * SALTS_PER_TASK
        )


def test_salting_after_distinct_avoids_nondeterministic_first(
    spark, like_a_cluster, plan_of
):
    distinct_df = materialize(
        spark.range(ROW_COUNT).selectExpr("7L AS key", "id % 999").coalesce(1)
    ).distinct()
    plan = plan_of(lookup(distinct_df, spark.range(5000).toDF("key"), ["key"]))
    assert "_salt" in plan and "first(" not in plan


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, like_a_cluster, how, null_safe):
    skewed_df = make_skewed_df(spark, None).union(make_skewed_df(spark, 7))
    lookup_df = spark.range(4000).select(
        F.nullif(F.col("id") % 3000, F.lit(0)).alias("key"), "id"
    )
    join_condition = (
        skewed_df.key.eqNullSafe(lookup_df.key)
        if null_safe
        else skewed_df.key == lookup_df.key
    )
    salted_df = lookup(skewed_df, lookup_df, ["key"], how, null_safe=null_safe)
    expected_df = skewed_df.join(lookup_df, join_condition, how).drop(lookup_df.key)
    assert bag(salted_df.groupBy(salted_df.columns).count()) == bag(
        expected_df.groupBy(expected_df.columns).count()
    )


def test_large_table_is_prefiltered_with_broadcast_semi_join(spark, plan_of):
    large_df = spark.range(5_000_000).select(F.nullif("id", F.lit(0)).alias("key"))
    filtered_df = prefilter_by_keys(
        large_df, spark.sql("VALUES (3L), (3L), (NULL)").toDF("key"), ["key"]
    )
    assert_rows(filtered_df, "key", [3, None])
    assert "BroadcastHashJoin LeftSemi" in plan_of(filtered_df)


def test_silver_sort_splits_hot_day_and_id_across_partitions(spark, like_a_cluster):
    skewed_df = make_skewed_df(spark, 7).select(
        F.lit(1).alias("day"), F.col("key").alias("id")
    )
    assert get_max_partition_fraction(sort_silver(skewed_df)) < 2.5 / 16


def test_watermark_filter_is_pushed_down(spark, data_dirs, plan_of):
    plan = plan_of(
        filter_between_watermarks(
            read_source(spark, data_dirs["sf0.001"]), "DT00100", "DT00200"
        )
    )
    assert "GreaterThan(date_id,DT00100), LessThanOrEqual(date_id,DT00200)" in plan


def test_preview_reads_only_facts_for_pending_dates(spark, data_dirs, plan_of):
    plan = plan_of(warehouse_run_preview(spark, data_dirs["sf0.001"]))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(dim_date_key,", plan)


def test_read_headers_does_not_sort_lines(spark, data_dirs, plan_of, monkeypatch):
    monkeypatch.setattr(deliveries, "materialize", lambda df: df)
    assert "Sort" not in plan_of(
        deliveries.read_headers(read_lines(spark, data_dirs["sf0.001"]))
    )


def test_top_countries_prunes_columns_and_avoids_full_sort(spark, data_dirs, plan_of):
    plan = plan_of(report_top_countries(spark, data_dirs["sf0.001"]))
    assert "ReadSchema: struct<team:string,medal:string>" in plan
    assert "TakeOrderedAndProject" in plan


def test_medal_report_pushes_down_filter_and_skips_athlete_dimension(
    spark, data_dirs, plan_of
):
    plan = plan_of(star_medal_table(spark, data_dirs["sf0.001"]))
    assert "In(medal, [Bronze,Gold,Silver])" in plan
    assert "dim_athlete" not in plan


def test_members_are_partially_aggregated_before_single_shuffle(
    spark, data_dirs, plan_of
):
    dimension_df = read_star(spark, data_dirs["sf0.001"]).dimension(ATHLETE)
    plan = plan_of(
        classify_members(
            dimension_df, read_as_silver(spark, data_dirs["sf0.001"]), ATHLETE
        )
    )
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert "partial_max" in plan


def test_dimension_is_broadcast_only_below_threshold(
    spark, data_dirs, plan_of, spark_settings
):
    plan = plan_of(fact_key_lookup(spark, data_dirs["sf0.001"]))
    assert len(re.findall(r"\(\d+\) BroadcastHashJoin", plan)) == 4
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    assert "Broadcast" not in plan_of(fact_key_lookup(spark, data_dirs["sf0.001"]))
