"""Pure Python reference implementations for computing expected results on small inputs."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cache
from typing import Any

import pyarrow.parquet as pq

from starwright.schemas import DIMENSIONS
from starwright.sources.inputs import (
    FACT_TABLE,
    SOURCE_TABLE,
    dimension_table,
    table_path,
)

Row = dict[str, Any]

MEDAL_RANKS = {"Gold": 3, "Silver": 2, "Bronze": 1}
ATTRIBUTES = {
    "id": ("name", "sex", "age", "height", "weight"),
    "date_id": ("day", "month", "year"),
    "event": ("sport",),
    "team": ("noc",),
}


@cache
def table_rows(data_dir: str, table: str) -> list[Row]:
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def read_source_rows(data_dir: str) -> list[Row]:
    return table_rows(data_dir, SOURCE_TABLE)


def read_denormalized_facts(data_dir: str) -> list[Row]:
    """Left join the stored facts to each dimension, with null columns for unmatched keys."""
    facts = table_rows(data_dir, FACT_TABLE)
    for dimension in DIMENSIONS:
        rows = table_rows(data_dir, dimension_table(dimension))
        members_by_key = {row[dimension.key]: row for row in rows}
        null_row = dict.fromkeys(dimension.schema.names)
        facts = [
            members_by_key.get(fact[dimension.key], null_row) | fact for fact in facts
        ]
    return facts


def nulls_lowest(*values: Any) -> list[tuple]:
    """Return a sort key that orders nulls first."""
    return [(value is not None, value) for value in values]


def complete(rows: Iterable[Row], *columns: str) -> list[Row]:
    return [row for row in rows if all(row[name] is not None for name in columns)]


def group_rows(rows: Iterable[Row], *columns: str) -> dict[tuple, list[Row]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in columns)].append(row)
    return groups


def distinct(rows: Iterable[Row], *columns: str) -> set[tuple]:
    """Return the distinct value combinations of ``columns`` that contain no nulls."""
    return set(group_rows(complete(rows, *columns), *columns))


def greatest(rows: Iterable[Row], *columns: str) -> Row:
    return max(rows, key=lambda row: nulls_lowest(*(row[name] for name in columns)))


def latest_attributes(rows: Iterable[Row], business_key: str) -> dict[Any, tuple]:
    """Return the latest attributes for each dimension member (SCD Type 1)."""
    columns = ATTRIBUTES[business_key]
    return {
        member: tuple(
            map(greatest(member_rows, "date_id", "load_no", *columns).get, columns)
        )
        for (member,), member_rows in group_rows(rows, business_key).items()
    }


def build_flat_star(rows: Sequence[Row]) -> list[tuple]:
    """Return one tuple per entry: the latest medal, then each business key and its attributes."""
    lookups = [latest_attributes(rows, business_key) for business_key in ATTRIBUTES]
    for lookup, columns in zip(lookups, ATTRIBUTES.values()):
        lookup[None] = (None,) * len(columns)
    return [
        (
            greatest(entry_rows, "load_no", "medal")["medal"],
            *(
                value
                for key, lookup in zip(entry_key, lookups)
                for value in (key, *lookup[key])
            ),
        )
        for entry_key, entry_rows in group_rows(rows, *ATTRIBUTES).items()
    ]
