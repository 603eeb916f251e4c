"""Tests for atomic publishing: an interrupted job leaves each table fully old or fully new."""

from itertools import count
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from starwright.plans.dimensions import merge_dimension
from starwright.plans.fact import fact_upsert, merge_fact
from starwright.plans.repairs import merge_duplicate_members
from starwright.plans.silver import rebuild_silver
from starwright.schemas import ATHLETE, DATE, FACT_SCHEMA, SILVER_SCHEMA
from starwright.session import run_concurrently
from starwright.sources.lakehouse import Lakehouse
from tests.support.lakes import reopen_lakehouse
from tests.support.rows import (
    make_arrow_table,
    bag,
    make_row_for_day,
    make_silver_df,
    make_source_df,
)

FACT_ROWS = [
    ("Gold", 1, 1, None, None),
    (None, 2, 1, None, None),
    (None, 2, 3, None, None),
]
INCOMING_ROWS = [
    make_row_for_day(1, id=100, medal="Bronze"),
    make_row_for_day(2, id=100),
    make_row_for_day(2, id=200),
]
JOBS = {
    "fact": lambda lake: merge_fact(lake, make_silver_df(*INCOMING_ROWS)),
    "members": lambda lake: merge_dimension(
        lake.dimension(ATHLETE), make_silver_df(*INCOMING_ROWS), ATHLETE
    ),
    "athlete repair": lambda lake: merge_duplicate_members(lake, [ATHLETE]),
    "star repair": merge_duplicate_members,
    "silver": lambda lake: rebuild_silver(lake, make_source_df(*INCOMING_ROWS)),
}


def get_catalog_tables(lake):
    return [lake.fact, lake.dimension(ATHLETE), lake.dimension(DATE), lake.silver]


def read_catalog_tables(lake):
    def read_rows(table):
        return bag(
            lake.spark.sql(f"SELECT {', '.join(table.schema.names)} FROM {table.name}")
        )

    return list(
        run_concurrently(lake.spark, read_rows, get_catalog_tables(lake)).values()
    )


def register_existing_tables(lake, base_dir, as_files):
    arrow_tables = [
        make_arrow_table(FACT_SCHEMA, FACT_ROWS),
        make_arrow_table(ATHLETE.schema, [(1, 100), (2, 100)]),
        make_arrow_table(DATE.schema, [(1, "DT00001"), (2, "DT00002"), (3, "DT00002")]),
        make_arrow_table(SILVER_SCHEMA, [("DT00009",)]),
    ]
    for index, (table, arrow_table) in enumerate(
        zip(get_catalog_tables(lake), arrow_tables)
    ):
        file_path = base_dir / str(index) / "rows.parquet"
        file_path.parent.mkdir(exist_ok=True)
        pq.write_table(arrow_table, file_path)
        table.adopt(str(file_path if as_files else file_path.parent))


def intercept_catalog_changes(callback):
    """Return a patch that calls ``callback`` before every CREATE, ALTER or DROP statement."""
    original_sql = SparkSession.sql

    def run_sql_with_callback(spark, statement):
        if statement.startswith(("CREATE", "ALTER", "DROP")):
            callback()
        return original_sql(spark, statement)

    return patch.object(SparkSession, "sql", run_sql_with_callback)


@pytest.mark.parametrize("as_files", [True, False])
@pytest.mark.parametrize("job", JOBS)
def test_readers_see_old_or_new_version_between_ddl_statements(
    lake, tmp_path, job, as_files
):
    register_existing_tables(lake, tmp_path, as_files)
    before, snapshots = read_catalog_tables(lake), []
    assert (
        before == [bag(table.read()) for table in get_catalog_tables(lake)]
        and before[0].total() == 3
    )
    with intercept_catalog_changes(lambda: snapshots.append(read_catalog_tables(lake))):
        JOBS[job](lake)

    after = read_catalog_tables(lake)
    assert snapshots and before != after == [
        bag(table.read()) for table in get_catalog_tables(lake)
    ]
    for snapshot in snapshots:
        assert all(
            rows in valid_states for rows, *valid_states in zip(snapshot, before, after)
        )
        facts, members = snapshot[:2]
        assert {fact[1] for fact in facts} <= {None, *(member[0] for member in members)}


@pytest.mark.parametrize("job", ["fact", "athlete repair", "silver"])
def test_rerun_syncs_catalog_after_failure_at_any_ddl_statement(spark, tmp_path, job):
    for max_statements in count():
        statement_counter = count()

        def fail_at_limit():
            if next(statement_counter) >= max_statements:
                raise InterruptedError

        with Lakehouse.trial(spark) as lake:
            register_existing_tables(lake, tmp_path, as_files=max_statements % 2)
            try:
                with intercept_catalog_changes(fail_at_limit):
                    JOBS[job](lake)
                break
            except InterruptedError:
                JOBS[job](reopen_lakehouse(lake))
            assert read_catalog_tables(lake) == [
                bag(table.read()) for table in get_catalog_tables(lake)
            ]
    assert max_statements >= 3


def test_catalog_retains_only_last_two_versions(spark, lake):
    for day in range(1, 5):
        lake.silver.put_partitions({day: make_silver_df(make_row_for_day(day))})
    tables_df = spark.sql(f"SHOW TABLES IN {lake.prefix}silver").filter(
        "NOT isTemporary"
    )
    assert set(bag(tables_df, "tableName")) == {"results", "results__v3", "results__v4"}
    assert spark.table(lake.silver.name).count() == 4


def test_temporary_lakehouse_drops_schemas_but_result_stays_readable(spark, data_dirs):
    schemas_before = bag(spark.sql("SHOW SCHEMAS"))
    merged_df = fact_upsert(spark, data_dirs["sf0.001"])
    assert bag(spark.sql("SHOW SCHEMAS")) == schemas_before
    assert not merged_df.isEmpty()
