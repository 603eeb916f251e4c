"""Checking and typing delivered CSV files, given as one row per line.

Each header is reduced to the positions of the result columns and joined back to its lines, so the
lines of a delivery are checked wherever they lie and are never brought together in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.csv_fields import parse_integer, split_fields
from starwright.functions.text import ascii_lower
from starwright.operators.lookup import lookup, with_size_estimate
from starwright.schemas import (
    BAD_RECORDS_SCHEMA,
    DELIVERY_KEYS,
    LINES_SCHEMA,
    NUMBER_COLUMNS,
    RESULT_COLUMNS,
    RESULT_TYPES,
)
from starwright.sources.scratch import materialize

LOADED = "loaded"
SUPERSEDED = "replaced"
BAD_HEADER = "bad_header"
BAD_RECORDS = "bad_records"


def read_headers(lines: DataFrame) -> DataFrame:
    """Per delivery, what its lowest line says: ``width`` and the result columns' ``positions``.

    Names match in any case and order, and other columns are ignored. ``positions`` is null if the
    header is unreadable or lacks or repeats a result column.
    """
    names = F.transform(split_fields(F.col("line_text")), ascii_lower)
    wanted = F.lit(list(RESULT_COLUMNS))
    found = F.filter("names", lambda name: F.array_contains(wanted, name))
    positions = F.transform(
        wanted, lambda name: (F.array_position("names", name) - 1).cast("int")
    )
    lowest = with_size_estimate(
        lines.groupBy(*DELIVERY_KEYS).agg(F.min("line_no").alias("line_no"))
    )
    return materialize(
        lines.join(lowest, [*DELIVERY_KEYS, "line_no"], "left_semi")
        .withColumn("names", names)
        .select(
            *DELIVERY_KEYS,
            F.col("line_no").alias("header_line_no"),
            F.size("names").alias("width"),
            F.when(F.sort_array(found) == F.sort_array(wanted), positions).alias(
                "positions"
            ),
        )
    )


def parse_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Every line of the deliveries in ``headers``, split once, checked and typed.

    A record that cannot be loaded has the first ``reason``, any ``bad_column`` and its text.
    """
    is_record = (F.col("line_no") > F.col("header_line_no")) & (
        F.col("line_text") != ""
    )
    # As a plain column, the split would be repeated in every filter that mentions a field.
    fields = F.explode(F.array(split_fields(F.col("line_text"))))
    bad_header = F.col("positions").isNull()
    malformed = F.col("fields").isNull() | (F.size("fields") != F.col("width"))
    first_bad_number = F.coalesce(
        *(
            F.when(_raw_field(name).isNotNull() & F.col(name).isNull(), name)
            for name in NUMBER_COLUMNS
        )
    )
    reason = (
        F.when(~F.col("is_record"), None)
        .when(bad_header, BAD_HEADER)
        .when(malformed, "malformed")
        .when(F.col("bad_column").isNotNull(), "bad_number")
    )
    return (
        lookup(lines.select(*LINES_SCHEMA.names), headers, DELIVERY_KEYS, "inner")
        .select("*", is_record.alias("is_record"), fields.alias("fields"))
        .withColumns({name: _typed_field(name) for name in RESULT_COLUMNS})
        .withColumn("bad_column", F.when(~bad_header & ~malformed, first_bad_number))
        .withColumns({"reason": reason, "has_header": ~bad_header})
        .withColumn(
            "line_text", F.when(F.col("reason").isNotNull(), F.col("line_text"))
        )
        .drop("fields", "positions", "width", "header_line_no")
    )


def bad_records(parsed: DataFrame) -> DataFrame:
    """The ``parsed`` records that cannot be loaded."""
    return parsed.filter(F.col("reason").isNotNull()).select(*BAD_RECORDS_SCHEMA.names)


def select_typed_records(parsed: DataFrame) -> DataFrame:
    """The result columns of every ``parsed`` record. Only a faultless delivery's are sound."""
    return parsed.filter("is_record").select(*DELIVERY_KEYS, *RESULT_COLUMNS)


def count_bad_records(parsed: DataFrame) -> DataFrame:
    """Per delivery, its ``record_count`` and ``bad_records``, which is null under a bad header."""
    return parsed.groupBy(*DELIVERY_KEYS).agg(
        F.count_if("is_record").alias("record_count"),
        F.when(F.bool_or("has_header"), F.count("reason")).alias("bad_records"),
    )


def with_status(deliveries: DataFrame) -> DataFrame:
    """Set ``status`` on counted deliveries: each file's highest faultless one is the one loaded."""
    faultless_no = F.when(F.col("bad_records") == 0, F.col("delivery_no"))
    highest = F.max(faultless_no).over(Window.partitionBy("file_name"))
    return deliveries.withColumn(
        "status",
        F.when(F.col("bad_records").isNull(), BAD_HEADER)
        .when(F.col("bad_records") > 0, BAD_RECORDS)
        .when(F.col("delivery_no") == highest, LOADED)
        .otherwise(SUPERSEDED),
    )


def is_rejected() -> Column:
    return F.col("status").isin(BAD_HEADER, BAD_RECORDS)


def _raw_field(column: str) -> Column:
    return F.get("fields", F.get("positions", RESULT_COLUMNS.index(column)))


def _typed_field(column: str) -> Column:
    text = _raw_field(column)
    return (
        parse_integer(text, RESULT_TYPES[column]) if column in NUMBER_COLUMNS else text
    )
