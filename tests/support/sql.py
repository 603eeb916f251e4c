"""Helpers for comparing Spark results with DuckDB results on the same tables."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB with each table in ``data_dir`` registered as a view of the same name."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding errors."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sort_rows(to_tuples(actual)), _sort_rows(to_tuples(expected))
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def round_if_float(value: object) -> object:
        return float(f"{value:.6g}") if isinstance(value, float) else value

    return sorted(
        rows,
        key=lambda row: [(value is not None, round_if_float(value)) for value in row],
    )


def _values_match(actual: object, wanted: object) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return actual == wanted
