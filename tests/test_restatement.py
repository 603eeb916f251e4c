"""Tests for restating redelivered files and reprocessing from an earlier watermark."""

from shutil import copytree

import pytest

from starwright.audits.lineage import fact_changes_since, fact_support
from starwright.cli.commands import main
from starwright.plans.extract import read_watermark
from starwright.plans.ingest import load_deliveries
from starwright.plans.restatement import restate_redeliveries
from starwright.plans.silver import rebuild_silver
from starwright.plans.warehouse import run_from_mark, run_warehouse
from starwright.schemas import ATHLETE, FACT_SCHEMA
from starwright.sources.lakehouse import Lakehouse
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
    bag,
    make_lines_df,
    make_row_for_day,
    make_csv_record,
    make_source_df,
)


def send(lake, delivery_no, **files):
    deliveries = {
        (name, delivery_no): [HEADER, *records] for name, records in files.items()
    }
    load_deliveries(lake, make_lines_df(deliveries))


def test_redelivery_updates_inserts_and_deletes_only_rows_from_its_file(lake):
    def run_command(name):
        main(["--lakehouse", lake.root, "--prefix", lake.prefix, name], lake.spark)

    initial_records = [
        make_csv_record(id=1, medal="Gold"),
        make_csv_record(id=2),
        make_csv_record(id=3, medal="Gold"),
        make_csv_record(id="NA"),
    ]
    send(
        lake,
        1,
        a=initial_records,
        b=[
            make_csv_record(id=3, medal="Bronze"),
            make_csv_record(date_id="DT00002", age=25),
        ],
    )
    run_command("run")
    fact_before_df = lake.fact.read()
    buckets_before = lake.fact.snapshot().folders
    send(
        lake,
        2,
        a=[
            make_csv_record(id=1),
            make_csv_record(id=0),
            make_csv_record(id=5, date_id="NA"),
        ],
    )
    run_command("restate")

    assert_rows(
        fact_changes_since(fact_before_df, lake.star()),
        "id old_medal new_medal action",
        [
            (None, None, None, "deleted"),
            (0, None, None, "inserted"),
            (1, "Gold", None, "updated"),
            (1, None, None, "unchanged"),
            (2, None, None, "deleted"),
            (3, "Gold", "Bronze", "updated"),
        ],
    )
    for layer_df in (lake.bronze.read(), lake.spark.table(lake.silver.name)):
        assert_rows(layer_df, "id", [0, 1, 1, 3])
    expected_athletes = [(1, None, 24), (2, 1, 25), (3, 2, 24), (4, 3, 24), (5, 0, 24)]
    assert_rows(
        lake.dimension(ATHLETE).read(), "dim_athlete_key id age", expected_athletes
    )
    assert (
        lake.fact.snapshot().folders[2] == buckets_before[2]
        and read_watermark(lake) == "DT00002"
    )

    restated_versions = get_table_versions(lake)
    assert (
        restate_redeliveries(lake).isEmpty()
        and get_table_versions(lake) == restated_versions
    )


def test_redelivery_preserves_later_corrections_and_is_not_reingested(lake):
    send(lake, 1, a=[make_csv_record(medal="Silver")])
    send(lake, 1, b=[make_csv_record(medal="Bronze")])
    run_warehouse(lake)
    rebuild_silver(lake)
    send(
        lake,
        2,
        a=[make_csv_record(medal="Silver"), *[make_csv_record(date_id="DT00002")] * 2],
    )
    assert_rows(restate_redeliveries(lake), "action", ["inserted"])

    run_warehouse(lake)
    support_df = fact_support(lake.star(), lake.silver.read())
    assert_rows(support_df, "medal silver_rows", [("Bronze", 2), (None, 2)])


@pytest.mark.parametrize("table", ["silver/results", "fact_results"])
def test_interrupted_restatement_is_completed_by_next_restatement(lake, table):
    send(lake, 1, a=[make_csv_record(id=1), make_csv_record(id=2)])
    run_warehouse(lake)
    facts_before = bag(lake.fact.read())
    send(lake, 2, a=[make_csv_record(id=2), make_csv_record(id=3)])
    with stopping_at(table):
        restate_redeliveries(lake)
    assert bag(lake.spark.table(lake.fact.name), *FACT_SCHEMA.names) == facts_before

    send(lake, 3, a=[])
    assert_rows(restate_redeliveries(reopen_lakehouse(lake)), "action", ["deleted"] * 2)
    assert all(
        lake.spark.table(layer.name).isEmpty() for layer in (lake.silver, lake.fact)
    )
    assert lake.bronze.read().isEmpty()


def test_watermark_reset_loads_each_row_once_and_preserves_keys_and_latest_attributes(
    lake,
):
    # The last date_id intentionally has no zero padding.
    loaded_rows = [
        make_row_for_day(1),
        make_row_for_day(2),
        make_row_for_day(2),
        make_row_for_day(3, age=30),
        make_row_for_day(3, id=7, date_id="DT3"),
    ]
    run_warehouse(lake, make_source_df(*loaded_rows))
    late_rows = [
        make_row_for_day(1, load_no=4),
        make_row_for_day(2),
        make_row_for_day(2, load_no=4, medal="Gold"),
        make_row_for_day(4, id=0),
    ]
    run_from_mark(lake, "DT00001", make_source_df(*loaded_rows, *late_rows))

    single_row_facts = [
        (date_id, None, 1) for date_id in ("DT00001", "DT00003", "DT00004", "DT3")
    ]
    support_df = fact_support(lake.star(), lake.silver.read())
    assert_rows(
        support_df,
        "date_id medal silver_rows",
        [*single_row_facts, ("DT00002", "Gold", 4)],
    )
    assert lake.bronze.read().count() == 8
    expected_athletes = [(1, 1, 30), (2, 7, 24), (3, 0, 24)]
    assert_rows(
        lake.dimension(ATHLETE).read(), "dim_athlete_key id age", expected_athletes
    )

    with Lakehouse.trial(lake.spark) as restored_lake:
        for layer in ("source", "bronze", "silver"):
            copytree(
                local_path(lake.root) / layer, local_path(restored_lake.root) / layer
            )
        run_warehouse(restored_lake, make_source_df())
        assert gold(restored_lake) == gold(lake)
