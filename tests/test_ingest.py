"""Tests for ingesting deliveries into the source table. The malformed files are synthetic."""

import gzip

import pytest

from starwright.audits.previews import redelivery_changes
from starwright.plans.ingest import (
    MIN_PARTS_PER_LOAD,
    delivery_ledger,
    load_deliveries,
    load_files,
    quarantine_records,
)
from starwright.schemas import RESULT_COLUMNS
from starwright.sources.csv_files import read_csv_files
from tests.support.lakes import reopen_lakehouse, stopping_at, get_table_versions
from tests.support.rows import (
    HEADER,
    assert_rows,
    bag,
    make_lines_df,
    make_csv_record,
    result,
)


def write_landing_file(landing_dir, delivery_no, file_name, content: bytes):
    (landing_dir / str(delivery_no)).mkdir(parents=True, exist_ok=True)
    (landing_dir / str(delivery_no) / file_name).write_bytes(content)


def csv_bytes(*lines, end="\n"):
    return "".join(line + end for line in lines).encode()


def test_columns_map_by_name_in_any_order_and_case(lake):
    row = result(medal="Gold") | {"remarks": "photo finish"}
    columns = ["remarks", *reversed(RESULT_COLUMNS)]
    lines = [
        ",".join(f'"{c.upper()}"' for c in columns),
        ",".join(str(row[c]) for c in columns),
    ]
    load_deliveries(lake, make_lines_df({("a.csv", 1): lines}))
    assert bag(lake.source.read(), *RESULT_COLUMNS) == {
        tuple(map(row.get, RESULT_COLUMNS)): 1
    }


def test_one_bad_record_rejects_entire_delivery(lake):
    deliveries = {
        ("good.csv", 1): [HEADER, make_csv_record(id=1), "", make_csv_record(id=1)],
        ("words.csv", 1): [
            HEADER,
            make_csv_record(id=2),
            make_csv_record(id=3, height="tall"),
        ],
        ("short.csv", 1): [HEADER.removesuffix(",medal"), make_csv_record(id=4)],
        ("twice.csv", 1): [HEADER + ",ID"],
    }
    report_df = load_deliveries(lake, make_lines_df(deliveries))
    assert_rows(lake.source.read(), "id", [1, 1])
    assert_rows(
        report_df,
        "file_name record_count bad_records status",
        [
            ("good.csv", 2, 0, "loaded"),
            ("words.csv", 2, 1, "bad_records"),
            ("short.csv", 1, None, "bad_header"),
            ("twice.csv", 0, None, "bad_header"),
        ],
    )


def test_redelivery_replaces_only_rows_from_same_file(lake):
    initial_deliveries = {
        ("a.csv", 1): [HEADER, make_csv_record(id=1)],
        ("b.csv", 1): [HEADER, make_csv_record(id=2)],
    }
    load_deliveries(lake, make_lines_df(initial_deliveries))
    load_deliveries(
        lake, make_lines_df({("c.csv", 1): [HEADER, make_csv_record(id=3)]})
    )
    unrelated_partition = max(lake.source.snapshot().folders.items())

    load_deliveries(
        lake, make_lines_df({("a.csv", 2): [HEADER, make_csv_record(id=4)]})
    )
    assert_rows(lake.source.read(), "id load_no", [(2, 1), (3, 2), (4, 3)])
    assert unrelated_partition in lake.source.snapshot().folders.items()
    ledger_df = delivery_ledger(lake).filter("file_name = 'a.csv'")
    assert_rows(ledger_df, "delivery_no status", [(1, "replaced"), (2, "loaded")])


def test_redelivery_rewrites_only_one_partition_of_original_load(lake):
    load_deliveries(
        lake,
        make_lines_df(
            {(f"{n}.csv", 1): [HEADER, make_csv_record(id=n)] for n in range(60)}
        ),
    )
    partitions_before = lake.source.snapshot().folders.items()
    load_deliveries(
        lake, make_lines_df({("7.csv", 2): [HEADER, make_csv_record(id=7)]})
    )
    assert len(partitions_before) == MIN_PARTS_PER_LOAD
    assert len(partitions_before - lake.source.snapshot().folders.items()) == 1
    assert_rows(
        lake.source.read(), "id load_no", [(n, 1 + (n == 7)) for n in range(60)]
    )


def test_processed_deliveries_are_not_reread(lake, tmp_path):
    write_landing_file(
        tmp_path, 1, "a.csv.gz", gzip.compress(csv_bytes(HEADER, make_csv_record(id=1)))
    )
    load_files(lake, str(tmp_path), "*")
    write_landing_file(tmp_path, 1, "a.csv.gz", b"reading this would fail")
    assert load_files(lake, str(tmp_path), "*").isEmpty()
    write_landing_file(
        tmp_path, 1, "b[1]{x}*.csv", csv_bytes(HEADER, make_csv_record(id=2))
    )
    load_files(lake, str(tmp_path), "*")
    assert_rows(lake.source.read(), "id", [1, 2])


def test_bad_records_are_quarantined_exactly_once_across_retries(lake, tmp_path):
    write_landing_file(tmp_path / "landing", 1, "a.csv", csv_bytes(HEADER, "cut,off"))
    for table in ("csv_records", "source_data"):
        with stopping_at(table):
            load_files(lake, str(tmp_path / "landing"))
    load_files(lake, str(tmp_path / "landing"))
    assert_rows(
        lake.spark.table(f"{lake.prefix}quarantine.csv_records"),
        "line_text",
        ["cut,off"],
    )


def test_only_higher_numbered_valid_delivery_replaces_file(lake):
    load_deliveries(
        lake, make_lines_df({("a.csv", 2): [HEADER, make_csv_record(id=2)]})
    )
    stale_and_invalid = {
        ("a.csv", 1): [HEADER, make_csv_record(id=1)],
        ("a.csv", 3): [HEADER, "cut,off"],
    }
    load_deliveries(lake, make_lines_df(stale_and_invalid))
    assert_rows(lake.source.read(), "id", [2])

    load_deliveries(lake, make_lines_df({("a.csv", 4): [HEADER]}))
    assert lake.source.read().isEmpty()


def test_rerun_retries_interrupted_load_and_skips_completed_load(lake):
    lines_df = make_lines_df({("a.csv", 1): [HEADER, make_csv_record()]})
    with stopping_at("source_data"):
        load_deliveries(lake, lines_df)
    assert delivery_ledger(lake).isEmpty()

    load_deliveries(reopen_lakehouse(lake), lines_df)
    versions_after_load = get_table_versions(lake)
    assert load_deliveries(reopen_lakehouse(lake), lines_df).isEmpty()
    assert get_table_versions(lake) == versions_after_load
    assert_rows(lake.source.read(), "id load_no", [(1, 1)])


def test_bad_records_are_quarantined_once_with_first_failure_reason(lake):
    deliveries = {
        ("a.csv", 1): [
            HEADER,
            make_csv_record(),
            make_csv_record(weight="x", age="y"),
            make_csv_record(name='"open'),
            HEADER,
        ],
        ("b.csv", 1): ["id", "1"],
    }
    quarantine_records(lake, make_lines_df(deliveries))
    assert_rows(
        quarantine_records(lake, make_lines_df({("b.csv", 1): ["id", "1"]})),
        "file_name line_no reason bad_column",
        [
            ("a.csv", 3, "bad_number", "age"),
            ("a.csv", 4, "malformed", None),
            ("a.csv", 5, "bad_number", "day"),
            ("b.csv", 2, "bad_header", None),
        ],
    )


def test_files_are_loaded_from_landing_folder(lake, tmp_path):
    csv_with_bom = csv_bytes(
        "\ufeff" + HEADER, make_csv_record(id=1, name="Zoë"), end="\r\n"
    )
    write_landing_file(tmp_path, 1, "day 1+2%.csv", csv_with_bom)
    write_landing_file(
        tmp_path,
        1,
        "day3.csv.gz",
        gzip.compress(csv_bytes(HEADER, make_csv_record(id=2, name="Old"))),
    )
    write_landing_file(
        tmp_path,
        10,
        "day3.csv.gz",
        gzip.compress(csv_bytes(HEADER, make_csv_record(id=2, name="New"))),
    )
    write_landing_file(
        tmp_path, 1, "day4.csv", csv_bytes(HEADER, make_csv_record(id="three"))
    )
    write_landing_file(
        tmp_path, 1, "unwanted.csv", csv_bytes(HEADER, make_csv_record(id=4))
    )

    load_files(lake, str(tmp_path), "day*")
    assert_rows(
        lake.source.read(),
        "file_name delivery_no name medal",
        [("day 1+2%.csv", 1, "Zoë", None), ("day3.csv.gz", 10, "New", None)],
    )
    quarantined_df = lake.spark.table(f"{lake.prefix}quarantine.csv_records")
    assert_rows(quarantined_df, "file_name line_no bad_column", [("day4.csv", 2, "id")])


def test_files_outside_numbered_folders_are_not_read_as_deliveries(spark, tmp_path):
    write_landing_file(tmp_path, "1-draft", "a.csv", csv_bytes(HEADER))
    with pytest.raises(FileNotFoundError, match="no numbered delivery folder"):
        read_csv_files(spark, str(tmp_path))
    write_landing_file(tmp_path, 1, "notes.txt", b"")
    assert read_csv_files(spark, str(tmp_path)).isEmpty()


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 3001)]
    write_landing_file(tmp_path, 1, "long.csv", csv_bytes(*lines))
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    assert_rows(
        read_csv_files(small_split_session, str(tmp_path)),
        "line_no line_text",
        enumerate(lines, 1),
    )


def test_redelivery_is_compared_with_previous_valid_delivery():
    deliveries = {
        ("a.csv", 1): [
            HEADER,
            make_csv_record(id=1),
            make_csv_record(id=2),
            make_csv_record(id=3),
        ],
        ("a.csv", 2): [HEADER, "cut,off"],
        ("a.csv", 3): [
            HEADER,
            *2 * [make_csv_record(id=1)],
            make_csv_record(id=2, medal="Gold"),
            make_csv_record(id=4),
        ],
        ("b.csv", 1): [HEADER, make_csv_record(id=5)],
    }
    assert_rows(
        redelivery_changes(make_lines_df(deliveries)),
        "delivery_no id change",
        [(3, 2, "corrected"), (3, 3, "dropped"), (3, 4, "added")],
    )
