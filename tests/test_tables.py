"""Tests for table publishing, catalog registration and intermediate table storage."""

from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starwright.schemas import ATHLETE, schema_of
from starwright.session import run_concurrently
from starwright.sources.lakehouse import Lakehouse
from starwright.sources.scratch import (
    materialize,
    passing_intermediates,
    get_checkpoint_dir,
)
from starwright.sources.snapshots import UNPARTITIONED
from starwright.sources.storage import Folder
from tests.support.lakes import local_path, store_facts
from tests.support.rows import assert_rows, bag


@pytest.fixture
def table(lake):
    return lake.table("gold", "numbers", schema_of("id"))


def test_missing_table_reads_as_empty_with_schema(table):
    assert not table.exists()
    assert (table.read().dtypes, table.read().count()) == ([("id", "bigint")], 0)


def test_table_can_be_overwritten_by_query_on_itself(spark, table):
    table.replace(spark.range(1))
    first_snapshot_df = table.read()
    for _ in range(6):
        table.replace(table.read().select((F.col("id") + 1).alias("id")))
    assert table.snapshot().version == 7
    assert bag(table.read()) == bag(spark.table(table.name)) == {6: 1}
    assert bag(first_snapshot_df) == {0: 1}


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(2), batch=1)
    failing_df = spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull())
    with pytest.raises(PySparkException):
        table.replace(failing_df, batch=2)
    assert table.last_batch() == 1
    assert_rows(spark.table(table.name), "id", [0, 1])


def test_catalog_reflects_added_replaced_and_dropped_partitions(spark, lake):
    table = lake.table("gold", "parts", schema_of("id"), "part")
    table.put_partitions({1: spark.range(1), 2: spark.range(2), 3: spark.range(3, 4)})
    assert spark.table(table.name).count() == 4
    table.put_partitions({1: spark.range(7, 8), 4: spark.range(9, 10)}, dropped=[2])
    assert_rows(spark.table(table.name), "part id", [(1, 7), (3, 3), (4, 9)])
    assert_rows(table.read([3, 4]), "id", [3, 9])


def test_swap_partitions_rejects_rows_for_retained_partition(spark, lake):
    table = lake.table("gold", "parts", schema_of("id"), "part")
    table.put_partitions({1: spark.range(1), 2: spark.range(1)})
    with pytest.raises(ValueError, match="not being replaced"):
        table.swap_partitions([1], spark.range(1).withColumn("part", F.lit(2)))


def test_published_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("pointer", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("pointer", "second")
    assert folder.read_text("pointer") == "first"


def test_external_data_is_read_in_place_and_never_marked_obsolete(
    spark, lake, table, tmp_path
):
    external_path = str(tmp_path / "standing")
    with pytest.raises(FileNotFoundError):
        table.adopt(external_path)
    spark.range(3).write.parquet(external_path)
    table.adopt(external_path)
    assert_rows(spark.table(table.name), "id", range(3))
    with pytest.raises(FileExistsError):
        table.adopt(external_path)

    table.replace(spark.range(1))
    replaced_path = table.snapshot().folders[UNPARTITIONED]
    table.replace(spark.range(2))
    assert lake.obsolete_folders() == [replaced_path]
    assert_rows(spark.read.parquet(external_path), "id", range(3))


def test_only_replaced_buckets_of_a_write_become_obsolete(lake):
    store_facts(lake, (None, 1, 1, 1, 1), (None, 1, 2, 1, 1))
    buckets_before = lake.fact.snapshot().folders
    lake.fact.rewrite_buckets({1}, lake.fact.read([1]))
    assert lake.obsolete_folders() == [buckets_before[1]]
    lake.fact.rewrite_buckets({2}, lake.fact.read([2]))
    assert lake.obsolete_folders() == [buckets_before[2].rpartition("/")[0]]


def test_tables_missing_from_data_dir_start_empty(spark, lake, tmp_path):
    with pytest.raises(FileNotFoundError):
        lake.adopt_warehouse(str(tmp_path / "data"))
    spark.range(2).toDF(ATHLETE.key).write.parquet(
        str(tmp_path / "data/prior_dim_athlete.parquet")
    )
    lake.adopt_warehouse(str(tmp_path / "data"))
    assert (lake.dimension(ATHLETE).read().count(), lake.fact.read().count()) == (2, 0)


def test_two_lakehouses_cannot_share_a_catalog_name(spark, lake, tmp_path):
    empty_df = lake.dimension(ATHLETE).read()
    lake.dimension(ATHLETE).replace(empty_df)
    with pytest.raises(ValueError, match="own prefix"):
        Lakehouse(spark, str(tmp_path / "other"), lake.prefix).dimension(
            ATHLETE
        ).replace(empty_df)


def test_lakehouse_path_supports_spaces_and_quotes(spark, lake, tmp_path):
    lake = Lakehouse(spark, str(tmp_path / "Ada's lake"), f"odd_{lake.prefix}")
    unpartitioned, partitioned = (
        lake.table("gold", "t" + (c or ""), schema_of("id"), c) for c in (None, "part")
    )
    for df in (spark.range(1), spark.range(2)):
        unpartitioned.replace(df)
        partitioned.put_partitions({1: df})
    assert (
        spark.table(unpartitioned.name).count()
        == spark.table(partitioned.name).count()
        == 2
    )


def test_prefix_must_be_valid_identifier(spark, tmp_path):
    with pytest.raises(ValueError, match="prefix"):
        Lakehouse(spark, str(tmp_path), "gold.x; --")


def test_checkpoint_dir_comes_from_cluster_config():
    mock_spark = Mock(**{"sparkContext.master": "yarn"})
    mock_spark.conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    assert get_checkpoint_dir(mock_spark) == "hdfs:///shared"

    mock_spark.conf = {}
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)


def test_context_exit_deletes_only_intermediates_created_inside_it(spark):
    def create_intermediate_file(_item=None):
        return local_path(materialize(spark.range(1)).inputFiles()[0])

    retained_files = [create_intermediate_file()]
    with passing_intermediates(spark):
        scoped_files = [
            create_intermediate_file(),
            *run_concurrently(spark, create_intermediate_file, "ab").values(),
        ]
        assert all(file.exists() for file in scoped_files)
    retained_files.append(create_intermediate_file())

    assert not any(file.exists() for file in scoped_files)
    checkpoint_dir = local_path(get_checkpoint_dir(spark))
    assert all(
        file.exists() and file.is_relative_to(checkpoint_dir) for file in retained_files
    )
