"""End-to-end tests for initial loads, incremental loads, failure recovery and backfills."""

from shutil import copytree

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from starwright import Lakehouse, backfill, run_warehouse
from starwright.audits.star import foreign_key_checks
from starwright.operators.marks import with_watermark
from starwright.plans.extract import read_watermark
from starwright.plans.warehouse import warehouse_daily_cycle
from starwright.schemas import ATHLETE, COUNTRY, FACT_SCHEMA, WATERMARKS_SCHEMA
from tests.support.brute_force import nulls_lowest
from tests.support.lakes import (
    gold,
    local_path,
    reopen_lakehouse,
    stopping_at,
    get_table_versions,
)
from tests.support.rows import (
    HEADER,
    assert_rows,
    make_df,
    make_lines_df,
    make_row_for_day,
    make_csv_record,
    make_source_df,
)

DAY_1 = [make_row_for_day(1, id=5, name="Before"), make_row_for_day(1, id=7)]
DAY_2 = [
    make_row_for_day(2, id=5, name="After", medal="Gold"),
    make_row_for_day(2, id=3, team="Aland"),
]
DAY_3 = [make_row_for_day(3, id=1), make_row_for_day(1, id=8, load_no=3)]
CUMULATIVE_SNAPSHOTS = [DAY_1, DAY_1 + DAY_2, DAY_1 + DAY_2 + DAY_3]


@pytest.fixture(scope="module")
def uninterrupted(spark):
    with Lakehouse.trial(spark) as lake:
        for rows in CUMULATIVE_SNAPSHOTS:
            run_warehouse(reopen_lakehouse(lake), make_source_df(*rows))
        yield lake


def test_incremental_runs_continue_key_sequence_overwrite_attributes_and_skip_late_rows(
    uninterrupted,
):
    assert_rows(
        uninterrupted.dimension(ATHLETE).read(),
        "dim_athlete_key id name",
        [(1, 5, "After"), (2, 7, "Ada Vale"), (3, 3, "Ada Vale"), (4, 1, "Ada Vale")],
    )


def test_bronze_and_silver_retain_every_batch(uninterrupted):
    for layer in (uninterrupted.bronze, uninterrupted.silver):
        assert set(layer.snapshot().folders) == {1, 2, 3}
        assert_rows(layer.read(), "id", [5, 7, 5, 3, 1])


def test_run_without_new_rows_writes_nothing(uninterrupted):
    versions_before = get_table_versions(uninterrupted)
    assert (
        run_warehouse(uninterrupted, make_source_df(*CUMULATIVE_SNAPSHOTS[-1])) is None
    )
    assert get_table_versions(uninterrupted) == versions_before


def test_run_registers_existing_star_schema_under_new_catalog_prefix(
    spark, uninterrupted
):
    lake = Lakehouse(spark, uninterrupted.root, prefix=f"again_{uninterrupted.prefix}")
    run_warehouse(lake, make_source_df())
    winners_df = spark.sql(
        f"""SELECT name, bmi, country FROM {lake.prefix}gold.fact_results
        JOIN {lake.prefix}gold.dim_athlete USING (dim_athlete_key)
        JOIN {lake.prefix}gold.dim_country USING (dim_country_key) WHERE medal = 'Gold'"""
    )
    assert_rows(winners_df, "name bmi country", [("After", 20.0, "Norland")])


@pytest.mark.parametrize("table", ["silver/results", "dim_country", "fact_results"])
def test_next_run_fully_recovers_interrupted_run(lake, uninterrupted, table):
    first_df, second_df, third_df = (
        make_source_df(*rows) for rows in CUMULATIVE_SNAPSHOTS
    )
    run_warehouse(lake, first_df)
    with stopping_at(table):
        run_warehouse(lake, second_df)
    assert (read_watermark(lake), lake.fact.last_batch()) == ("DT00002", 1)
    assert_rows(foreign_key_checks(lake.star()), "orphan_rows", [0] * 4)

    run_warehouse(reopen_lakehouse(lake), third_df)
    assert gold(lake) == gold(uninterrupted)


def test_missing_gold_layer_is_rebuilt_from_bronze_with_same_keys(lake, uninterrupted):
    for layer in ("source", "bronze"):
        copytree(local_path(uninterrupted.root) / layer, local_path(lake.root) / layer)
    # After a rebuild, silver contains every batch but is no longer partitioned by batch.
    lake.silver.replace(uninterrupted.silver.read(), batch=3)
    run_warehouse(lake, make_source_df())
    assert gold(lake) == gold(uninterrupted)


def test_watermark_reset_reloads_later_dates(lake):
    run_warehouse(lake, make_source_df(*DAY_1))
    run_warehouse(lake, make_source_df(*DAY_2))
    lake.marks.replace(with_watermark(lake.marks.read(), "source_data", "DT00001"))
    run_warehouse(lake, make_source_df(*DAY_2, make_row_for_day(2, id=9, load_no=3)))
    assert_rows(lake.star().flatten(["id"]), "id", [5, 7, 5, 3, 9])


def test_backfill_merges_late_rows_without_updating_existing_members(lake):
    run_warehouse(lake, make_source_df(*DAY_1, *DAY_2))
    late_rows = [
        make_row_for_day(1, id=5, name="Stale", medal="Bronze", load_no=3),
        make_row_for_day(1, id=2, name="Missed", load_no=3),
        make_row_for_day(2, id=None, load_no=3),
    ]
    source_df = make_source_df(*DAY_1, *DAY_2, *late_rows, make_row_for_day(3, id=4))
    assert_rows(
        backfill(lake, source_df),
        "dim_athlete_key medal action",
        [(2, "Bronze", "updated"), (4, None, "inserted"), (None, None, "inserted")],
    )
    assert_rows(
        lake.dimension(ATHLETE).read(),
        "id name",
        [(3, "Ada Vale"), (5, "After"), (7, "Ada Vale"), (2, "Missed")],
    )
    assert read_watermark(lake) == "DT00002"

    backfilled_versions = get_table_versions(lake)
    assert backfill(lake, source_df).isEmpty()
    assert get_table_versions(lake) == backfilled_versions


def test_daily_cycle_merges_pending_and_delivered_rows_into_existing_star_schema(
    spark, tmp_path
):
    csv_records = [
        make_csv_record(date_id="DT00002", id=5, name="Sent", medal="Silver"),
        make_csv_record(id=8),
    ]
    csv_records += 2 * [make_csv_record(date_id="DT00003", id="NA")]
    # The second delivery is intentionally truncated.
    lines = {("a.csv", 1): [HEADER, *csv_records], ("a.csv", 2): [HEADER, "cut,off"]}
    tables = {
        "source_data": make_source_df(*DAY_1, *DAY_2),
        "csv_lines": make_lines_df(lines),
        "watermark_table": make_df(WATERMARKS_SCHEMA, [("source_data", "DT00001")]),
        "prior_dim_athlete": make_df(
            ATHLETE.schema, [(40, 5, "Stored"), (30, 5, "Twice")]
        ),
        "prior_fact": make_df(FACT_SCHEMA, 2 * [("Bronze", 40, None, None, None)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert_rows(
        warehouse_daily_cycle(spark, str(tmp_path)),
        "medal dim_athlete_key name date_id",
        2 * [("Bronze", 40, "Sent", None)]
        + [("Silver", 30, "Sent", "DT00002"), (None, 42, "Ada Vale", "DT00002")]
        + [(None, None, None, "DT00003")],
    )


ENTRY_STRATEGY = st.fixed_dictionaries(
    {
        "id": st.sampled_from([None, 1, 2]),
        "team": st.sampled_from([None, "", "A", "a", "B"]),
        "noc": st.sampled_from([None, "X", "Y"]),
        "medal": st.sampled_from([None, "Gold", "Silver"]),
        "load_no": st.integers(1, 2),
    }
)


@settings(max_examples=3, deadline=None, database=None, phases=[Phase.generate])
@given(
    st.lists(st.lists(ENTRY_STRATEGY, min_size=5, max_size=20), min_size=2, max_size=2)
)
def test_runs_match_row_by_row_reference_implementation(spark, daily_batches):
    with Lakehouse.trial(spark) as lake:
        for day, entries in enumerate(daily_batches, start=1):
            run_warehouse(
                lake,
                make_source_df(*(make_row_for_day(day, **entry) for entry in entries)),
            )

    country_keys, noc_codes, medals = {}, {}, {}
    for day, entries in enumerate(daily_batches, start=1):
        for team in sorted({entry["team"] for entry in entries}, key=nulls_lowest):
            country_keys.setdefault(team, len(country_keys) + 1)
        for entry in sorted(
            entries, key=lambda e: nulls_lowest(e["load_no"], e["noc"])
        ):
            noc_codes[entry["team"]] = entry["noc"]
        for entry in sorted(
            entries, key=lambda e: nulls_lowest(e["load_no"], e["medal"])
        ):
            medals[day, entry["id"], entry["team"]] = entry["medal"]

    assert_rows(
        lake.dimension(COUNTRY).read(),
        "dim_country_key country noc",
        [(key, team, noc_codes[team]) for team, key in country_keys.items()],
    )
    assert_rows(
        lake.star().flatten(["id", "country"]),
        "dim_date_key id country medal",
        [(*fact_key, medal) for fact_key, medal in medals.items()],
    )
