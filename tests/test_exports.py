"""Tests for the CSV and wide table exports used by consumers outside the warehouse."""

from itertools import product

from starwright.plans.exports import (
    export_dimensions,
    export_wide_table,
    read_exported_records,
    read_export,
)
from starwright.schemas import ATHLETE, COUNTRY, DATE, EVENT
from tests.support.lakes import local_path, store_facts, store_members
from tests.support.rows import assert_rows


def read_csv_texts(folder):
    return [
        path.read_bytes().decode() for path in sorted(local_path(folder).glob("*.csv"))
    ]


def to_csv_field(text):
    if text is None:
        return ""
    return (
        '"' + text.replace('"', '""') + '"'
        if text == "" or set(text) & set(',"\r\n')
        else text
    )


def test_strings_are_minimally_quoted_and_round_trip(lake):
    chars = ["", *'a \t,"\r\n\\#\0\ufeffя\U0001f3c5']
    texts = [
        None,
        "NA",
        "null",
        *sorted({"".join(combo) for combo in product(chars, repeat=3)}),
    ]
    rows = [(key, text, text) for key, text in enumerate(texts)]
    store_members(lake, COUNTRY, *rows)

    file_contents = read_csv_texts(export_dimensions(lake, lake.star())[COUNTRY])
    header = "country,noc,dim_country_key\n"
    assert all(text.startswith(header) for text in file_contents)
    csv_body = "\n" + "".join(text.removeprefix(header) for text in file_contents)
    records = [
        f"{to_csv_field(text)},{to_csv_field(text)},{key}\n" for key, text, _ in rows
    ]
    assert [record for record in records if "\n" + record not in csv_body] == []
    assert len(csv_body) == 1 + sum(map(len, records))
    assert_rows(read_export(lake, COUNTRY), "dim_country_key country noc", rows)
    assert_rows(
        read_exported_records(lake), "csv_record", [record[:-1] for record in records]
    )


def test_export_overwrites_previous_export(lake):
    for row in [(1, "DT00001", 1, 8, 2001), (2, "DT00002", None, -8, 2001)]:
        store_members(lake, DATE, row)
        folders = export_dimensions(lake, lake.star())
    assert_rows(read_export(lake, DATE), "dim_date_key date_id day month year", [row])
    assert "".join(read_csv_texts(folders[DATE])).endswith(
        "dim_date_key\nDT00002,,-8,2001,2\n"
    )
    assert read_csv_texts(folders[EVENT]) == ["event,sport,dim_event_key\n"]


def test_smaller_export_removes_stale_rows_and_preserves_unrelated_files(
    lake, spark_settings
):
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    store_members(lake, COUNTRY, *((key, "Old", "OLD") for key in range(100)))
    folder = export_dimensions(lake, lake.star())[COUNTRY]
    assert (
        folder == f"{lake.root}/export/dim_country" and len(read_csv_texts(folder)) > 1
    )
    (unrelated_file := local_path(folder) / "_notes.txt").write_text(
        "not from the export"
    )

    store_members(lake, COUNTRY, (7, "New", "NEW"))
    assert export_dimensions(lake, lake.star())[COUNTRY] == folder
    csv_df = lake.spark.read.csv(folder, header=True, recursiveFileLookup=True)
    assert_rows(csv_df, "country noc dim_country_key", [("New", "NEW", "7")])
    assert unrelated_file.exists()


def test_wide_table_is_overwritten_and_keeps_unmatched_facts(lake):
    store_members(lake, ATHLETE, (1, 100, "Ada"))
    store_facts(lake, ("Gold", 1, 1, 1, 1), (None, 2, None, 1, 1))
    export_wide_table(lake, lake.star())
    export_wide_table(lake, lake.star())
    assert_rows(
        lake.spark.table(f"{lake.prefix}gold.wide_results"),
        "medal dim_athlete_key name sport",
        [("Gold", 1, "Ada", None), (None, 2, None, None)],
    )
