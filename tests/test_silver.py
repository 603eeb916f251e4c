"""Tests for deriving, sorting and validating the silver layer."""

from collections import Counter
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from starwright.operators.silver import QUALITY_FLAGS, with_quality_flags
from starwright.plans.cleaning import remove_repeats, validate
from starwright.plans.silver import rebuild_silver
from starwright.plans.warehouse import run_warehouse
from starwright.sources.snapshots import UNPARTITIONED
from tests.support.lakes import local_path
from tests.support.rows import (
    assert_rows,
    bag,
    make_row_for_day,
    result,
    make_silver_df,
    make_source_df,
)
from tests.support.sql import to_tuples


def test_bmi_is_null_only_for_missing_measurement_or_zero_height():
    measurements = [(200, 90), (0, 90), (None, 90), (200, None), (-200, -90), (200, 0)]
    silver_df = make_silver_df(
        *(result(id=n, height=h, weight=w) for n, (h, w) in enumerate(measurements))
    )
    assert_rows(silver_df, "id bmi", enumerate([22.5, None, None, None, -22.5, 0.0]))


def test_rebuilt_silver_is_sorted_by_day_and_id_across_files(lake, spark_settings):
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = Random(1)
    keys = [
        (rng.choice([None, 1, 2]), rng.choice([None, *range(9)])) for _ in range(400)
    ]
    bronze_df = make_source_df(
        *(result(day=day, id=athlete_id) for day, athlete_id in keys)
    )
    rebuild_silver(lake, bronze_df)
    rebuild_silver(lake, bronze_df)

    files = sorted(
        local_path(lake.silver.snapshot().folders[UNPARTITIONED]).glob("*.parquet")
    )
    written_keys = [
        row
        for file in files
        for row in to_tuples(pq.read_table(file, columns=["day", "id"]))
    ]
    assert len(files) > 1
    assert written_keys == sorted(
        keys, key=lambda row: [-1 if v is None else v for v in row]
    )
    assert bag(lake.spark.table(lake.silver.name), "day", "id") == Counter(keys)


def test_incremental_runs_continue_after_silver_rebuild(lake):
    run_warehouse(lake, make_source_df(make_row_for_day(1)))
    rebuild_silver(lake)
    run_warehouse(lake, make_source_df(make_row_for_day(1), make_row_for_day(2)))
    assert_rows(lake.spark.table(lake.silver.name), "date_id", ["DT00001", "DT00002"])


def test_each_quality_violation_sets_its_flag():
    cases = [
        ("", {"event": "", "height": None, "weight": None, "medal": "Bronze"}),
        ("", {"day": 29, "month": 2, "year": 2000}),
        ("", {"day": 10, "month": 10, "year": 1582}),
        ("missing_key", {"team": None}),
        ("bad_date", {"day": 29, "month": 2, "year": 1900}),
        ("bad_date", {"year": 0}),
        ("bad_date", {"month": None}),
        ("bad_measure", {"height": None, "weight": 0}),
        ("bad_medal", {"medal": "gold"}),
        ("missing_key bad_medal", {"id": None, "medal": ""}),
    ]
    flagged_df = with_quality_flags(
        make_source_df(
            *(result(name=expected_flags, **row) for expected_flags, row in cases)
        )
    )
    actual_flags = F.concat_ws(
        " ", *(F.when(F.col(flag), flag) for flag in QUALITY_FLAGS)
    )
    assert_rows(
        flagged_df.withColumn("raised", actual_flags),
        "name raised",
        [(f, f) for f, _ in cases],
    )


def test_validation_routes_each_row_to_exactly_one_table(lake):
    valid_row = result(id=1)
    invalid_row = result(id=2, height=-1)
    validate(lake, make_source_df(valid_row, valid_row, invalid_row, invalid_row))
    assert_rows(
        lake.spark.table(f"{lake.prefix}silver.validated_results"), "id", [1, 1]
    )
    assert_rows(
        lake.spark.table(f"{lake.prefix}quarantine.faulty_results"), "id", [2, 2]
    )


def test_deduplication_keeps_corrections_and_empty_strings_distinct(lake):
    source_df = make_source_df(
        result(), result(load_no=7), result(medal=""), result(medal="Gold")
    )
    assert_rows(
        remove_repeats(lake, source_df),
        "medal copies first_load_no last_load_no",
        [(None, 2, 1, 7), ("", 1, 1, 1), ("Gold", 1, 1, 1)],
    )
