"""Generators for two synthetic test datasets: one with edge-case rows and one with empty tables.

Values are drawn from small pools so that ties, duplicates and conflicts are common. Some are then
replaced with nulls and boundary values. The malformed CSV lines are intentional.
"""

from __future__ import annotations

from pathlib import Path
from random import Random
from typing import Any

import pyarrow.parquet as pq

from starwright.schemas import (
    DIMENSIONS,
    FACT_SCHEMA,
    LINES_SCHEMA,
    WATERMARKS_SCHEMA,
    NUMBER_COLUMNS,
    RESULT_COLUMNS,
    SOURCE_SCHEMA,
    Dimension,
)
from starwright.sources import inputs
from tests.support.rows import make_arrow_table

Row = dict[str, Any]

_SCHEMAS = {
    inputs.SOURCE_TABLE: SOURCE_SCHEMA,
    inputs.LINES_TABLE: LINES_SCHEMA,
    inputs.WATERMARKS_TABLE: WATERMARKS_SCHEMA,
    inputs.FACT_TABLE: FACT_SCHEMA,
    **{inputs.dimension_table(dimension): dimension.schema for dimension in DIMENSIONS},
}

_EXTREME_INTS = [0, -1, 2**31 - 1, -(2**31)]
# The last two values sort in opposite orders by code point and by UTF-16 code unit.
_EDGE_CASE_TEXTS = [
    "",
    " ",
    "NA",
    "a,b",
    'say "hi"',
    "#1",
    "back\\slash",
    "Ünal",
    "Ａ",
    "\U0001f3c5",
]
_EDGE_CASE_VALUES = {
    "date_id": ["", " DT00003", "00004", "DT00005 ", "DT00002\n", "DT0000٣"],
    "id": [0, -7, 2**40, 2**63 - 1, -(2**63)],
    "day": [31, 29, *_EXTREME_INTS],
    "month": [2, 13, *_EXTREME_INTS],
    "year": [1, 1582, 9999, 10000, *_EXTREME_INTS],
    "age": [9, 10, 79, 80, *_EXTREME_INTS],
    "height": [2, 120, 230, 1800, *_EXTREME_INTS],
    "weight": [25, 220, 700, *_EXTREME_INTS],
    "name": [" ATHLETE 3 ", "athlete 3\t", "x" * 1500, *_EDGE_CASE_TEXTS],
    "sex": ["f", "F ", ""],
    "noc": ["n1", "N1 ", "ß", "Team 1", ""],
    "medal": ["NA", "", "gold", "Gold ", "Tin"],
}
_EDGE_CASE_NUMBER_FIELDS = ["72.5", " 18 ", '"7"', "+3", "-0.9", "0" * 30 + "4", '"NA"']
_BAD_NUMBER_FIELDS = [
    '""',
    "1e3",
    ".5",
    "5.",
    "\t5",
    "9" * 20,
    "2147483648",
    "٣",
    " NA",
    "- 1",
]
_DAYS = 30


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    rng = Random(seed)
    dimension_rows = {
        dimension: _generate_stored_members(rng, dimension) for dimension in DIMENSIONS
    }
    tables = {
        inputs.SOURCE_TABLE: _generate_source(rng),
        inputs.LINES_TABLE: _generate_lines(rng),
        inputs.WATERMARKS_TABLE: [("other", None), (inputs.SOURCE_TABLE, "DT00014")],
        inputs.FACT_TABLE: _generate_facts(rng, dimension_rows),
        **{
            inputs.dimension_table(dimension): rows
            for dimension, rows in dimension_rows.items()
        },
    }
    tables[inputs.FACT_TABLE] += _generate_matching_facts(
        rng, tables[inputs.SOURCE_TABLE], dimension_rows
    )
    return _write(data_dir, tables)


def write_empty_tables(data_dir: Path) -> str:
    return _write(data_dir, {name: [] for name in _SCHEMAS})


def _write(data_dir: Path, tables: dict[str, list]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(_SCHEMAS[name], rows),
            inputs.table_path(str(data_dir), name),
        )
    return str(data_dir)


def _generate_result(rng: Random) -> Row:
    day = rng.randint(1, _DAYS)
    athlete = rng.randint(1, 80)
    team = rng.randint(1, 14)
    event = rng.randint(1, 9)
    year = 2001 + day // 3 * 2
    season = ("Summer", "Winter")[day // 3 % 2]
    height = rng.randint(155, 200)
    row = {
        "date_id": f"DT{day:05d}",
        "day": day,
        "month": 8,
        "year": year,
        "id": athlete if rng.random() < 0.7 else 1,
        "name": f"Athlete {athlete % 60}",
        "sex": "MF"[athlete % 2],
        "age": year - 1980 - rng.randint(0, 2),
        "height": height,
        "weight": height - rng.randint(95, 110),
        "team": f"Team {team}",
        "noc": f"N{team // 2}",
        "games": f"{year} {season}",
        "season": season,
        "city": "Port Amber",
        "sport": f"Sport {event % 3}",
        "event": f"Event {event}",
        "medal": rng.choice(["Gold", "Silver", "Bronze", None, None, None]),
    }
    for name in row:
        if rng.random() < 0.08:
            row[name] = rng.choice(
                [None, rng.choice(_EDGE_CASE_VALUES.get(name, _EDGE_CASE_TEXTS))]
            )
    return row | {"load_no": 5 * (day + rng.choice([0, 0, 0, 0, 0, 1, 9])) - 10}


def _generate_source(rng: Random) -> list[Row]:
    rows = [_generate_result(rng) for _ in range(700)]
    for row in rng.choices(rows, k=200):
        correction = rng.choice(
            [{}, {"medal": None}, {"medal": "Gold"}, {"weight": 66}]
        )
        rows.append(
            row | correction | {"load_no": row["load_no"] + rng.choice([0, 0, 5, 60])}
        )
    rng.shuffle(rows)
    return rows


def _generate_stored_members(rng: Random, dimension: Dimension) -> list[Row]:
    count = 70 if dimension.name == "athlete" else 18
    rows = []
    for key in rng.sample(range(-3, 2 * count), count):
        row = _generate_result(rng)
        bmi = rng.choice(
            [None, 10.0, 70.0, 70.5, *(rng.uniform(17, 30) for _ in range(6))]
        )
        row |= {dimension.key: key, "country": row["team"], "bmi": bmi}
        rows.append({name: row[name] for name in dimension.schema.names})
    for row in rows[:2]:
        row[dimension.business_key] = None
    return rows


def _generate_facts(
    rng: Random, dimension_rows: dict[Dimension, list[Row]]
) -> list[Row]:
    key_pools = {}
    for dimension, members in dimension_rows.items():
        keys = [member[dimension.key] for member in members]
        key_pools[dimension.key] = [*keys, None, max(keys) + 1]
    facts = [
        {key: rng.choice(pool) for key, pool in key_pools.items()}
        | {"medal": _generate_result(rng)["medal"]}
        for _ in range(500)
    ]
    overrides = [{}, {"medal": "Silver"}, *({key: None} for key in key_pools)]
    facts += [fact | rng.choice(overrides) for fact in rng.choices(facts, k=150)]
    return facts + rng.choices(facts, k=80)


def _generate_matching_facts(
    rng: Random, source_rows: list[Row], dimension_rows: dict[Dimension, list[Row]]
) -> list[Row]:
    """Generate facts from sampled source rows so that a merge has matching rows to update."""
    key_lookups = {
        d: {m[d.business_key]: m[d.key] for m in members}
        for d, members in dimension_rows.items()
    }
    return [
        {
            d.key: key_lookups[d].get((row | {"country": row["team"]})[d.business_key])
            for d in DIMENSIONS
        }
        | {"medal": rng.choice([row["medal"], "Bronze"])}
        for row in rng.choices(source_rows, k=400)
    ]


def _generate_lines(rng: Random) -> list[tuple]:
    rows = []
    for file_no in range(24):
        results = [_generate_result(rng) for _ in range(12)]
        for delivery_no in rng.sample(range(1, 6), rng.randint(1, 3)):
            delivery_rows = [
                row | rng.choice([{}, {}, {"medal": "Gold"}]) for row in results
            ]
            lines = _generate_delivery(
                rng, rng.choices(delivery_rows, k=rng.choice([0, 8, 12, 12]))
            )
            first_line_no = rng.choice([1, 1, 5])
            rows += [
                (f"f{file_no}.csv", delivery_no, *line)
                for line in enumerate(lines, first_line_no)
            ]
    rng.shuffle(rows)
    return rows


def _generate_delivery(rng: Random, results: list[Row]) -> list[str]:
    columns = [*RESULT_COLUMNS, *rng.choice([[], ["remarks"], ["remarks", "remarks"]])]
    rng.shuffle(columns)
    if rng.random() < 0.12:
        columns = rng.choice([columns[1:], [*columns, "medal"]])
    header = [rng.choice([name, name.upper(), f'"{name.title()}"']) for name in columns]

    inject_errors = rng.random() < 0.35
    lines = [",".join(header)]
    for row in results:
        line = ",".join(
            _generate_field(rng, name, row.get(name), inject_errors) for name in columns
        )
        if inject_errors and rng.random() < 0.3:
            line = rng.choice(
                [line[:20], line + ",", '"' + line, line + 'x"', lines[0], " "]
            )
        lines += rng.choice([[line], [line], [line, ""]])
    return lines


def _generate_field(rng: Random, name: str, value: Any, inject_errors: bool) -> str:
    if name in NUMBER_COLUMNS and rng.random() < 0.1:
        return rng.choice(
            _BAD_NUMBER_FIELDS if inject_errors else _EDGE_CASE_NUMBER_FIELDS
        )
    if value is None:
        return rng.choice(["", "NA"])
    text = str(value).replace("\n", "")
    if text == "" or set(text) & set('",') or rng.random() < 0.05:
        return '"' + text.replace('"', '""') + '"'
    return text
