"""Tests for repairing an existing star schema. The integrity violations are synthetic."""

from starwright.audits.star import foreign_key_checks
from starwright.plans.repairs import (
    clean_null_keys,
    merge_duplicate_members,
    quarantine_orphans,
)
from starwright.schemas import ATHLETE, COUNTRY, DATE, EVENT
from tests.support.lakes import (
    reopen_lakehouse,
    stopping_at,
    store_facts,
    store_members,
    get_table_versions,
)
from tests.support.rows import assert_rows, bag


def store_dimensions(lake):
    store_members(lake, ATHLETE, (1, 100), (2, 100), (3, None), (4, None))
    store_members(lake, DATE, (1, "DT00001"), (50, "DT00001"))
    store_members(lake, EVENT, (1, "Sculls"))
    store_members(lake, COUNTRY, (1, "Norland"))


def read_quarantine_table(lake, name):
    return lake.spark.table(f"{lake.prefix}quarantine.{name}").drop("fact_version")


def test_duplicate_members_merge_into_lowest_surrogate_key(lake):
    store_dimensions(lake)
    store_facts(lake, (None, 1, 1, 1, 1), ("Gold", 2, 50, 1, 1), (None, 4, 1, 1, 1))
    merged_df = merge_duplicate_members(lake)
    assert bag(merged_df) == {("Gold", 1, 1, 1, 1, 2): 1, (None, 4, 1, 1, 1, 1): 1}
    assert bag(lake.fact.read()) == {("Gold", 1, 1, 1, 1): 1, (None, 4, 1, 1, 1): 1}
    assert_rows(lake.dimension(ATHLETE).read(), "dim_athlete_key", [1, 3, 4])
    assert_rows(lake.dimension(DATE).read(), "dim_date_key", [1])

    versions_after_repair = get_table_versions(lake)
    merge_duplicate_members(lake)
    assert get_table_versions(lake) == versions_after_repair


def test_interrupted_merge_preserves_referential_integrity(lake):
    store_dimensions(lake)
    store_facts(lake, ("Gold", 2, 1, 1, 1))
    for table in ("fact_results", "dim_athlete"):
        with stopping_at(table):
            merge_duplicate_members(reopen_lakehouse(lake), [ATHLETE])
        assert_rows(foreign_key_checks(lake.star()), "resolved_rows", [1] * 4)
    merge_duplicate_members(reopen_lakehouse(lake), [ATHLETE])
    assert_rows(lake.dimension(ATHLETE).read(), "dim_athlete_key", [1, 3, 4])


def test_null_key_facts_are_superseded_or_deduplicated_across_retries(lake):
    complete_fact = ("Gold", 1, 1, 1, 1)
    superseded_fact = ("Gold", 1, None, 1, 1)
    other_medal_fact = (None, None, 1, 1, 1)
    two_null_keys_fact = ("Gold", None, 1, None, 1)
    store_facts(
        lake,
        *2 * [complete_fact, superseded_fact, other_medal_fact, two_null_keys_fact],
    )
    with stopping_at("fact_results"):
        clean_null_keys(lake)

    clean_null_keys(reopen_lakehouse(lake))
    assert bag(lake.fact.read()) == {
        complete_fact: 2,
        other_medal_fact: 1,
        two_null_keys_fact: 1,
    }
    assert bag(read_quarantine_table(lake, "superseded_facts")) == {
        (*superseded_fact, 2): 1
    }

    versions_after_repair = get_table_versions(lake)
    assert_rows(clean_null_keys(lake), "copies verdict", [(1, "kept")] * 2)
    assert get_table_versions(lake) == versions_after_repair


def test_orphans_are_quarantined_exactly_once_across_retries(lake):
    store_dimensions(lake)
    valid_fact = (None, 1, 1, 1, 1)
    null_key_fact = (None, None, 1, 1, 1)
    orphan_fact = ("Gold", 5, 1, 2, 1)
    store_facts(lake, valid_fact, null_key_fact, orphan_fact, orphan_fact)
    with stopping_at("fact_results"):
        quarantine_orphans(lake)

    quarantine_orphans(reopen_lakehouse(lake))
    assert bag(lake.fact.read()) == {valid_fact: 1, null_key_fact: 1}
    assert bag(read_quarantine_table(lake, "orphan_facts")) == {
        (*orphan_fact, "athlete,event"): 2
    }

    versions_after_repair = get_table_versions(lake)
    assert quarantine_orphans(lake).isEmpty()
    assert get_table_versions(lake) == versions_after_repair
