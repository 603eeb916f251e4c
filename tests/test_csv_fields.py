"""Tests for CSV field splitting and type conversion. The malformed lines are synthetic."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from starwright.functions.csv_fields import parse_integer, split_fields
from tests.support.rows import make_df


def evaluate(column_fn, texts):
    df = make_df("text string", [(text,) for text in texts])
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def test_quoting_and_missing_values():
    expected = {
        "a,b": ["a", "b"],
        '"a,b",c': ["a,b", "c"],
        '"say ""hi""",""""': ['say "hi"', '"'],
        ',"",NA,"NA",': [None, "", None, None, None],
        " a ,na, NA": [" a ", "na", " NA"],
        'back\\,"slash\\"': ["back\\", "slash\\"],
    }
    assert evaluate(split_fields, expected) == expected


def test_malformed_quoting_returns_null():
    malformed_lines = ['"open,b', 'in"side,b', '"closed"late,b', ' "padded",b', 'a,"""']
    assert evaluate(split_fields, malformed_lines) == dict.fromkeys(malformed_lines)


def test_very_long_field_is_not_truncated():
    text = 'a,"' * 200_000
    line = '"' + text.replace('"', '""') + '",end'
    assert evaluate(split_fields, [line]) == {line: [text, "end"]}


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.lists(st.text('a", é\\'), min_size=1), min_size=20, max_size=40))
def test_quoted_fields_round_trip(records):
    lines = {
        ",".join('"' + f.replace('"', '""') + '"' for f in fields): fields
        for fields in records
    }
    assert evaluate(split_fields, lines) == lines


def test_parse_integer_truncates_decimals_and_trims_spaces():
    expected = {
        "72.9": 72,
        " 180 ": 180,
        "+3": 3,
        "-1.9": -1,
        "007": 7,
        "-2147483648": -(2**31),
    }
    assert evaluate(lambda col: parse_integer(col, IntegerType()), expected) == expected


def test_parse_integer_returns_null_for_invalid_input():
    invalid = [
        "",
        " ",
        "1e3",
        ".5",
        "5.",
        "1 2",
        "\t5",
        "5\n",
        "--1",
        "٣",
        "tall",
        "2147483648",
    ]
    assert evaluate(
        lambda col: parse_integer(col, IntegerType()), invalid
    ) == dict.fromkeys(invalid)


def test_parse_integer_supports_64_bit_ids():
    expected = {"9223372036854775807.9": 2**63 - 1, "9223372036854775808": None}
    assert evaluate(lambda col: parse_integer(col, LongType()), expected) == expected
