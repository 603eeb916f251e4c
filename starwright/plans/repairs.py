"""Repair data quality issues that earlier loads left in an existing star schema.

Each repair is idempotent and orders its writes so that the star schema stays consistent after a
partial failure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.nulls import all_not_null
from starwright.operators import damage
from starwright.operators.damage import SUPERSEDED
from starwright.operators.frames import union_by_name
from starwright.operators.star import Star
from starwright.schemas import ATHLETE, DIMENSIONS, FACT_GRAIN, Dimension
from starwright.session import run_concurrently
from starwright.sources.lakehouse import Lakehouse
from starwright.sources.scratch import materialize


def merge_duplicate_members(
    lake: Lakehouse, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Deduplicate dimension members, and facts on their four keys, so each result counts once.

    Returns the repaired facts with ``merged_rows``, the number of stored rows merged into each. The
    fact table is written before the dimensions, so a failure never leaves dangling foreign keys.
    """
    star = _sync_catalog_and_read_star(lake)

    def find_duplicate_keys(dimension: Dimension) -> DataFrame:
        return materialize(
            damage.map_duplicate_keys(star.dimension(dimension), dimension)
        )

    def remove_duplicates(dimension: Dimension) -> None:
        table = lake.dimension(dimension)
        if buckets := table.buckets_of(duplicate_keys[dimension]):
            deduplicated = table.read_buckets(buckets).join(
                duplicate_keys[dimension], dimension.key, "left_anti"
            )
            table.rewrite_buckets(buckets, deduplicated)

    duplicate_keys = run_concurrently(lake.spark, find_duplicate_keys, dimensions)
    repaired = materialize(damage.remap_fact_keys(star.fact(), duplicate_keys))
    if not repaired.filter((F.col("merged_rows") > 1) | F.col("repointed")).isEmpty():
        lake.fact.rewrite(repaired)
    run_concurrently(lake.spark, remove_duplicates, dimensions)
    return repaired.drop("repointed")


def clean_null_keys(lake: Lakehouse) -> DataFrame:
    """Quarantine superseded null-key facts, deduplicate the rest and return the classification."""
    classified = materialize(
        damage.classify_null_key_facts(_sync_catalog_and_read_star(lake).fact())
    )
    is_superseded = F.col("verdict") == SUPERSEDED
    if buckets := lake.fact.buckets_of(
        classified.filter(is_superseded | (F.col("copies") > 1))
    ):
        superseded = classified.filter(is_superseded).drop("verdict")
        _quarantine_facts(lake, "superseded_facts", superseded)

        complete_facts = lake.fact.carry_over(buckets).filter(all_not_null(*FACT_GRAIN))
        null_key_facts = (
            lake.fact.read_buckets(buckets)
            .filter(~all_not_null(*FACT_GRAIN))
            .distinct()
        )
        retained = null_key_facts.subtract(superseded.drop("copies"))
        lake.fact.rewrite_buckets(buckets, union_by_name(complete_facts, retained))
    return classified


def quarantine_orphans(lake: Lakehouse) -> DataFrame:
    """Quarantine and return the facts with a foreign key that matches no dimension row.

    If left in place, they would join to any new member that is later assigned that surrogate key.
    """
    star = _sync_catalog_and_read_star(lake)

    def find_orphan_keys(dimension: Dimension) -> DataFrame:
        return materialize(damage.orphan_keys(star, dimension))

    orphan_keys = run_concurrently(lake.spark, find_orphan_keys, DIMENSIONS)
    is_orphan = F.col("broken_keys") != ""
    orphans = materialize(
        damage.with_broken_keys(star.fact(), orphan_keys).filter(is_orphan)
    )
    if buckets := lake.fact.buckets_of(orphans):
        _quarantine_facts(lake, "orphan_facts", orphans)
        existing_facts = damage.with_broken_keys(
            lake.fact.carry_over(buckets), orphan_keys
        )
        lake.fact.rewrite_buckets(buckets, existing_facts.filter(~is_orphan))
    return orphans


def _sync_catalog_and_read_star(lake: Lakehouse) -> Star:
    """Refresh catalog entries that a failure left on an old snapshot and return the star schema."""
    for table in (lake.fact, *map(lake.dimension, DIMENSIONS)):
        table.register()
    return lake.star()


def _quarantine_facts(lake: Lakehouse, table_name: str, facts: DataFrame) -> None:
    """Quarantine ``facts`` before they are removed.

    Rows are partitioned by the fact table version they came from, so retrying a failed repair
    neither loses nor duplicates them.
    """
    quarantine = lake.table("quarantine", table_name, facts.schema, "fact_version")
    quarantine.put_partitions({lake.fact.snapshot().version: facts})


def dim_athlete_duplicate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the athletes of the star schema in ``data_dir``, using a trial lakehouse."""
    with Lakehouse.trial(spark) as lake:
        lake.adopt_dimensions(data_dir, [ATHLETE])
        lake.adopt_fact(data_dir)
        return merge_duplicate_members(lake, [ATHLETE])


def star_duplicate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the members of all four dimensions in ``data_dir``, using a trial lakehouse."""
    with Lakehouse.trial(spark) as lake:
        lake.adopt_star(data_dir)
        return merge_duplicate_members(lake)


def fact_null_key_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the null-key facts of the star schema in ``data_dir``, using a trial lakehouse."""
    with Lakehouse.trial(spark) as lake:
        lake.adopt_fact(data_dir)
        return clean_null_keys(lake)


def fact_orphan_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the orphan facts of the star schema in ``data_dir``, using a trial lakehouse."""
    with Lakehouse.trial(spark) as lake:
        lake.adopt_star(data_dir)
        return quarantine_orphans(lake)
