"""Tests for SCD Type 1 upserts and surrogate key generation."""

import pytest
from pyspark.sql import functions as F

from starwright.operators.numbering import number_rows
from starwright.plans.dimensions import ConflictingMembersError, merge_dimension
from starwright.schemas import ATHLETE, COUNTRY
from starwright.sources.lakehouse import Lakehouse
from tests.support.lakes import stopping_at, store_members
from tests.support.rows import (
    assert_rows,
    bag,
    make_df,
    make_row_for_day,
    result,
    make_silver_df,
)

TEAM_COLUMNS = "dim_country_key country noc"


def merge_teams(lake, *rows, **options):
    return merge_dimension(
        lake.dimension(COUNTRY), make_silver_df(*rows), COUNTRY, **options
    )


def teams(lake):
    return lake.spark.table(f"{lake.prefix}gold.dim_country")


@pytest.mark.parametrize("is_stored_empty", [False, True])
def test_initial_surrogate_keys_start_at_one_in_business_key_order(
    lake, is_stored_empty
):
    if is_stored_empty:
        store_members(lake, COUNTRY)
    merge_teams(lake, *(result(team=team) for team in ("b", None, "B", "a", "a")))
    assert_rows(
        teams(lake), "dim_country_key country", enumerate([None, "B", "a", "b"], 1)
    )


def test_merge_updates_matched_inserts_new_and_preserves_other_members(lake):
    store_members(
        lake, COUNTRY, (9, "Known", "OLD"), (40, "Absent", "ABS"), (2, "Known", "OLD")
    )
    keys_df = merge_teams(
        lake, result(team="Known", noc=None), result(team="New", noc="NEW")
    )
    assert_rows(
        teams(lake),
        TEAM_COLUMNS,
        [
            (2, "Known", None),
            (9, "Known", None),
            (40, "Absent", "ABS"),
            (41, "New", "NEW"),
        ],
    )
    assert_rows(keys_df, "country dim_country_key", [("Known", 2), ("New", 41)])


def test_merge_is_idempotent_including_null_business_key(lake):
    for _ in range(2):
        merge_teams(lake, result(team=None), result())
        assert_rows(
            teams(lake), TEAM_COLUMNS, [(1, None, "NOL"), (2, "Norland", "NOL")]
        )


def test_all_attributes_come_from_latest_row_by_date_then_load_then_value(lake):
    rows = [
        make_row_for_day(1, load_no=9, name="Late but old", age=99),
        make_row_for_day(2, load_no=2, name="Superseded", age=99),
        make_row_for_day(2, load_no=3, name="Ada", age=99),
        make_row_for_day(2, load_no=3, name="Bea", age=None, weight=100),
        make_row_for_day(3, date_id=None, load_no=9, name="Undated"),
    ]
    merge_dimension(lake.dimension(ATHLETE), make_silver_df(*rows), ATHLETE)
    assert_rows(lake.dimension(ATHLETE).read(), "name age bmi", [("Bea", None, 25.0)])


def test_strict_merge_rejects_conflicts_but_allows_duplicates(lake):
    merge_teams(lake, make_row_for_day(1), make_row_for_day(2), on_conflict="error")
    with pytest.raises(ConflictingMembersError, match="Norland"):
        merge_teams(
            lake,
            make_row_for_day(3, noc="ONE"),
            make_row_for_day(4, noc=None),
            on_conflict="error",
        )
    assert_rows(teams(lake), TEAM_COLUMNS, [(1, "Norland", "NOL")])


def test_replayed_batch_does_not_restore_stale_attributes(lake):
    merge_teams(lake, make_row_for_day(1, noc="OLD"), batch=1)
    merge_teams(lake, make_row_for_day(2, noc="NEW"), batch=2)
    keys_df = merge_teams(lake, make_row_for_day(1, noc="OLD"), batch=1)
    assert_rows(teams(lake), "noc", ["NEW"])
    assert_rows(keys_df, "country dim_country_key", [("Norland", 1)])


def test_merge_writes_only_buckets_with_new_or_changed_members(lake):
    lake = Lakehouse(lake.spark, lake.root, lake.prefix, members_per_bucket=10)
    table = lake.dimension(ATHLETE)
    merge_dimension(
        table, make_silver_df(*(result(id=n) for n in range(1, 39))), ATHLETE
    )
    before = table.snapshot().folders

    batch_df = make_silver_df(
        make_row_for_day(2, id=5),
        make_row_for_day(2, id=15, age=25),
        make_row_for_day(2, id=0),
        make_row_for_day(2, id=99),
    )
    merge_dimension(table, batch_df, ATHLETE)
    after = table.snapshot()
    assert {bucket for bucket in before if before[bucket] == after.folders[bucket]} == {
        0,
        2,
    }
    catalog_df = lake.spark.table(table.name)
    assert_rows(
        catalog_df.filter("id != dim_athlete_key"),
        "dim_athlete_key id",
        [(39, 0), (40, 99)],
    )
    assert_rows(catalog_df, "age", [24] * 39 + [25])

    merge_dimension(table, batch_df, ATHLETE)
    assert table.snapshot() == after


def test_member_duplicated_across_two_buckets_is_updated_in_both(lake):
    existing_rows = [
        (-7, "Known", "NOL"),
        (10**6, "Other", "OTH"),
        (10**10, "Known", "OLD"),
    ]
    lake.dimension(COUNTRY).rewrite(make_df(COUNTRY.schema, existing_rows))
    merge_teams(lake, result(team="Known"))
    assert_rows(teams(lake), "noc", ["NOL", "OTH", "NOL"])


def test_interrupted_merge_leaves_previous_version_readable(lake):
    store_members(lake, COUNTRY, (1, "Norland", "OLD"))
    with stopping_at("dim_country"):
        merge_teams(lake, result(noc="NEW"))
    assert (
        bag(teams(lake))
        == bag(lake.dimension(COUNTRY).read())
        == {(1, "Norland", "OLD"): 1}
    )


@pytest.mark.parametrize("input_partitions", [1, 13])
def test_row_numbers_are_consecutive_regardless_of_partitioning(
    spark, spark_settings, input_partitions
):
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("value"))
    numbered_df = number_rows(df.repartition(input_partitions), ["value"], "number")
    assert len(numbered_df.inputFiles()) == min(input_partitions, 8)
    assert_rows(numbered_df, "number value", enumerate(range(5000), 1))
