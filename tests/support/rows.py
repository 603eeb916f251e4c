"""Builders and assertions for small test DataFrames. All names and results are synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starwright.operators.silver import to_silver
from starwright.schemas import LINES_SCHEMA, RESULT_COLUMNS, SOURCE_SCHEMA

HEADER = ",".join(RESULT_COLUMNS)

_DEFAULT_RESULT = {
    "date_id": "DT00001",
    "day": 1,
    "month": 8,
    "year": 2001,
    "id": 1,
    "name": "Ada Vale",
    "sex": "F",
    "age": 24,
    "height": 200,
    "weight": 80,
    "team": "Norland",
    "noc": "NOL",
    "games": "2001 Summer",
    "season": "Summer",
    "city": "Port Amber",
    "sport": "Rowing",
    "event": "Sculls",
    "medal": None,
    "load_no": 1,
}


def result(**overrides: Any) -> dict[str, Any]:
    """Return a default source row with ``overrides`` applied."""
    assert overrides.keys() <= _DEFAULT_RESULT.keys()
    return _DEFAULT_RESULT | overrides


def make_row_for_day(day: int, **overrides: Any) -> dict[str, Any]:
    """Return a source row for competition day ``day``, with ``load_no`` defaulting to ``day``."""
    return result(**{"date_id": f"DT{day:05d}", "load_no": day} | overrides)


def make_csv_record(**fields: Any) -> str:
    """Return a CSV record matching ``HEADER``, with ``fields`` inserted verbatim."""
    row = result(medal="NA") | fields
    return ",".join(str(row[name]) for name in RESULT_COLUMNS)


def make_arrow_table(
    schema: StructType, rows: Iterable[Mapping[str, Any] | tuple]
) -> pa.Table:
    records = [
        dict(zip(schema.names, row)) if isinstance(row, tuple) else row for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    schema: StructType | str, rows: Iterable[Mapping[str, Any] | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows), schema)


def make_source_df(*rows: Mapping[str, Any]) -> DataFrame:
    return make_df(SOURCE_SCHEMA, rows)


def make_silver_df(*rows: Mapping[str, Any]) -> DataFrame:
    return to_silver(make_source_df(*rows))


def make_lines_df(deliveries: Mapping[tuple[str, int], Iterable[str]]) -> DataFrame:
    """Build a DataFrame of numbered lines from deliveries keyed by (file name, delivery number)."""
    rows = [
        (*delivery_key, line_no, line)
        for delivery_key, lines in deliveries.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return make_df(LINES_SCHEMA, rows)


def bag(rows: DataFrame, *columns: str) -> Counter:
    """Collect the rows into a multiset of tuples, or of scalars if there is a single column."""
    selected_df = rows.select(*columns) if columns else rows
    return Counter(
        row[0] if len(row) == 1 else tuple(row) for row in selected_df.collect()
    )


def assert_rows(rows: DataFrame, columns: str, expected: Iterable[Any]) -> None:
    """Assert the space-separated ``columns`` match ``expected`` in any order, counting duplicates."""
    assert bag(rows, *columns.split()) == Counter(expected)
