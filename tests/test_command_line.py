"""Tests for the CLI commands, run in-process with the test SparkSession."""

import pytest

from starwright.cli.commands import EXIT_PARTIAL_REJECTION, main
from starwright.cli.reports import REPORTS
from starwright.plans.extract import MalformedWatermarkError, read_watermark
from starwright.session import run_concurrently
from starwright.sources.inputs import SOURCE_TABLE, table_path
from starwright.sources.lakehouse import Lakehouse
from tests.support.lakes import local_path
from tests.support.rows import (
    HEADER,
    assert_rows,
    bag,
    make_row_for_day,
    make_csv_record,
    result,
    make_source_df,
)


def command(lake, *arguments):
    lakehouse_args = ["--lakehouse", lake.root, "--prefix", lake.prefix]
    return main([*lakehouse_args, *map(str, arguments)], lake.spark)


@pytest.fixture(scope="module")
def standing(spark, data_dirs):
    with Lakehouse.trial(spark) as lake:
        assert command(lake, "adopt", data_dirs["sf0.001"]) == 0
        assert command(lake, "--dates-per-bucket", 16, "run") == 0
        yield lake


def test_end_to_end_from_csv_ingestion_to_report(lake, tmp_path, capsys):
    delivery_dir = tmp_path / "landing" / "1"
    delivery_dir.mkdir(parents=True)
    (delivery_dir / "good.csv").write_text(
        f"{HEADER}\n{make_csv_record(team='Aland', medal='Gold')}\n"
    )
    # This file is intentionally truncated.
    (delivery_dir / "bad.csv").write_text(f"{HEADER}\ncut,off\n")

    assert command(lake, "load-files", delivery_dir.parent, "--files", "good.csv") == 0
    assert command(lake, "load-files", delivery_dir.parent) == EXIT_PARTIAL_REJECTION
    assert "bad.csv" in capsys.readouterr().out
    assert command(lake, "run") == command(lake, "report", "top-countries") == 0
    assert "Aland" in capsys.readouterr().out


def test_every_report_can_be_written(spark, standing, tmp_path):
    def write_and_count_report(name):
        command(standing, "report", name, "--output", tmp_path / name)
        return spark.read.parquet(str(tmp_path / name)).count()

    counts = run_concurrently(spark, write_and_count_report, REPORTS)
    assert [name for name, row_count in counts.items() if row_count == 0] == [
        "deliveries"
    ]


def test_maintenance_leaves_no_orphan_facts_or_duplicate_members(spark, standing):
    for step in ("backfill", "repair duplicates", "repair orphans", "repair null-keys"):
        assert command(standing, *step.split()) == 0
    assert_rows(
        REPORTS["fact-keys"].run(standing, make_source_df()), "orphan_rows", [0] * 4
    )
    assert_rows(
        REPORTS["dimension-keys"].run(standing, make_source_df()),
        "repeated_members",
        [0] * 4,
    )

    assert (
        command(standing, "rebuild-silver") == command(standing, "export", "wide") == 0
    )
    wide_df = spark.table(f"{standing.prefix}gold.wide_results")
    assert wide_df.count() == standing.fact.read().count()


def test_csv_export_paths_are_stable_across_runs(lake, capsys):
    command(lake, "export", "csv")
    export_dirs = capsys.readouterr().out.split()
    command(lake, "export", "csv")
    assert capsys.readouterr().out.split() == export_dirs
    assert len(export_dirs) == 3 and all(
        local_path(folder).is_dir() for folder in export_dirs
    )


def test_replaced_folder_is_listed_as_obsolete_but_not_deleted(lake, capsys):
    command(lake, "set-mark", "DT00001")
    (old_dir,) = lake.marks.snapshot().folders.values()
    command(lake, "set-mark", "DT00002")
    command(lake, "obsolete")
    assert capsys.readouterr().out.split() == [old_dir] and local_path(old_dir).is_dir()


def test_malformed_watermark_raises_or_warns_and_is_recoverable(lake, caplog):
    def run_pipeline(rows, *options):
        make_source_df(*rows).createOrReplaceTempView(f"{lake.prefix}source")
        caplog.clear()
        command(lake, "--source-table", f"{lake.prefix}source", "run", *options)
        return (
            set(bag(lake.silver.read(), "date_id")),
            "'DT1' is malformed" in caplog.text,
        )

    # The second date_id intentionally lacks zero padding.
    day_one_rows = [make_row_for_day(1), make_row_for_day(1, date_id="DT1")]
    with pytest.raises(MalformedWatermarkError):
        run_pipeline(day_one_rows, "--on-malformed-mark", "refuse")
    assert not lake.bronze.exists()
    assert (
        run_pipeline(day_one_rows)
        == run_pipeline([*day_one_rows, make_row_for_day(2)])
        == ({"DT00001", "DT1"}, True)
    )

    command(lake, "set-mark", "DT00001")
    recovered = run_pipeline(
        [*day_one_rows, make_row_for_day(2)], "--on-malformed-mark", "skip"
    )
    assert (
        recovered == ({"DT00001", "DT1", "DT00002"}, False)
        and read_watermark(lake) == "DT00002"
    )


def test_source_accepts_path_or_catalog_table(spark, lake, data_dirs):
    path = table_path(data_dirs["sf0.001"], SOURCE_TABLE)
    command(lake, "--source-path", path, "clean", "repeats")
    total_copies_df = (
        spark.table(f"{lake.prefix}silver.distinct_records").groupBy().sum("copies")
    )
    assert total_copies_df.first()[0] == spark.read.parquet(path).count()

    make_source_df(result(id=1), result(id=None)).createTempView(
        f"{lake.prefix}outside"
    )
    command(lake, "--source-table", f"{lake.prefix}outside", "clean", "faults")
    assert_rows(spark.table(f"{lake.prefix}silver.validated_results"), "id", [1])


def test_stream_processes_available_files_and_terminates(spark, lake, tmp_path):
    make_source_df(result(medal="Gold")).write.parquet(str(tmp_path / "landing"))
    assert command(lake, "stream", "medal-tally", tmp_path / "landing") == 0
    tally_df = spark.table(f"{lake.prefix}gold.live_medal_tally")
    assert_rows(tally_df, "country gold", [("Norland", 1)])
