"""Column expressions for strict RFC 4180 CSV parsing.

Spark's CSV reader maps columns by position and tolerates malformed quoting. Incoming files have
their own headers and must be rejected when malformed, so their lines are parsed here instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Raw field values parsed as null. A quoted empty field is parsed as an empty string instead.
_NULL_VALUES = ("", "NA", '"NA"')

# Possessive quantifiers never backtrack, so fields of any length match in constant stack space.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_NUMBER_PATTERN = r"\A *+([+-]?[0-9]++)(?:\.[0-9]++)? *+\z"


def split_fields(line: Column) -> Column:
    """Split a line into untrimmed fields (null if missing). Return null for malformed quoting."""
    matches = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})")
    )
    raw = F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), matches
    )
    return F.transform(raw, _parse_text_field)


def parse_integer(text: Column, integer_type: DataType) -> Column:
    """Parse the integer part of a field. Return null if missing, non-numeric or out of range."""
    return F.regexp_extract(text, _NUMBER_PATTERN, 1).try_cast(integer_type)


def _parse_text_field(raw: Column) -> Column:
    unquoted = F.replace(
        F.substring(raw, 2, F.length(raw) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(raw.isin(*_NULL_VALUES), None)
        .when(raw.startswith('"'), unquoted)
        .otherwise(raw)
    )
