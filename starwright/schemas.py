"""Table schemas for every layer, and the star schema metadata that drives the gold jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Column types of a result record, which is one athlete's entry in an event.
RESULT_TYPES: dict[str, DataType] = {
    "date_id": StringType(),
    "day": IntegerType(),
    "month": IntegerType(),
    "year": IntegerType(),
    "id": LongType(),
    "name": StringType(),
    "sex": StringType(),
    "age": IntegerType(),
    "height": IntegerType(),
    "weight": IntegerType(),
    "team": StringType(),
    "noc": StringType(),
    "games": StringType(),
    "season": StringType(),
    "city": StringType(),
    "sport": StringType(),
    "event": StringType(),
    "medal": StringType(),
}
RESULT_COLUMNS = tuple(RESULT_TYPES)
TEXT_COLUMNS = tuple(
    name for name in RESULT_COLUMNS if RESULT_TYPES[name] == StringType()
)
NUMBER_COLUMNS = tuple(name for name in RESULT_COLUMNS if name not in TEXT_COLUMNS)

_COLUMN_TYPES = RESULT_TYPES | {
    "load_no": IntegerType(),
    "lower_mark": StringType(),
    "batch_no": IntegerType(),
    "country": StringType(),
    "bmi": DoubleType(),
    "dim_athlete_key": LongType(),
    "dim_date_key": LongType(),
    "dim_event_key": LongType(),
    "dim_country_key": LongType(),
    "source_name": StringType(),
    "last_load": StringType(),
    "file_name": StringType(),
    "delivery_no": IntegerType(),
    "line_no": LongType(),
    "line_text": StringType(),
    "record_count": LongType(),
    "bad_records": LongType(),
    "status": StringType(),
    "reason": StringType(),
    "bad_column": StringType(),
}


def schema_of(*columns: str) -> StructType:
    """Build a schema from column names. A column has the same type in every table."""
    return StructType([StructField(name, _COLUMN_TYPES[name]) for name in columns])


# Ordering columns for a dimension member's rows; greater values are more recent.
RECENCY_COLUMNS = ("date_id", "load_no")


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 1 dimension: one member per business key, holding its latest attributes.

    ``derived`` columns are computed from the attributes and stored with them, so they are excluded
    from tie-breaking and change detection. ``has_few_members`` marks a low-cardinality dimension
    whose members each appear in many rows with the same values; it only affects performance.
    """

    name: str
    business_key: str
    attributes: tuple[str, ...]
    derived: tuple[str, ...] = ()
    has_few_members: bool = False

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def key(self) -> str:
        """The surrogate key column."""
        return f"dim_{self.name}_key"

    @property
    def values(self) -> tuple[str, ...]:
        """The columns that an upsert overwrites."""
        return (*self.attributes, *self.derived)

    @property
    def recency(self) -> tuple[str, ...]:
        """The ordering columns used to select a member's latest row."""
        return tuple(name for name in RECENCY_COLUMNS if name != self.business_key)

    @property
    def schema(self) -> StructType:
        return schema_of(self.key, self.business_key, *self.values)


ATHLETE = Dimension(
    "athlete", "id", ("name", "sex", "age", "height", "weight"), derived=("bmi",)
)
DATE = Dimension("date", "date_id", ("day", "month", "year"), has_few_members=True)
EVENT = Dimension("event", "event", ("sport",), has_few_members=True)
COUNTRY = Dimension("country", "country", ("noc",), has_few_members=True)
DIMENSIONS = (ATHLETE, DATE, EVENT, COUNTRY)

# The fact table's grain (one row per entry), expressed as business keys and as surrogate keys.
BUSINESS_KEYS = tuple(dimension.business_key for dimension in DIMENSIONS)
FACT_GRAIN = tuple(dimension.key for dimension in DIMENSIONS)
# Upstream of silver, the country column is named "team".
SOURCE_BUSINESS_KEYS = ("date_id", "id", "event", "team")

# Business keys and attributes of all dimensions, without and with the derived columns.
MEMBER_COLUMNS = tuple(
    name for d in DIMENSIONS for name in (d.business_key, *d.attributes)
)
ALL_MEMBER_COLUMNS = tuple(
    name for d in DIMENSIONS for name in (d.business_key, *d.values)
)

# A file may be redelivered, so a delivery is identified by file name and delivery number.
DELIVERY_KEYS = ("file_name", "delivery_no")
# Bronze lineage metadata. Rows that did not come from file ingestion have no file name.
LINEAGE_COLUMNS = ("file_name", "batch_no")

LINES_SCHEMA = schema_of(*DELIVERY_KEYS, "line_no", "line_text")
BAD_RECORDS_SCHEMA = schema_of(*LINES_SCHEMA.names, "reason", "bad_column")
LEDGER_SCHEMA = schema_of(
    *DELIVERY_KEYS, "record_count", "bad_records", "status", "load_no"
)
SOURCE_SCHEMA = schema_of(*RESULT_COLUMNS, "load_no")
LOADED_SOURCE_SCHEMA = schema_of(*DELIVERY_KEYS, *SOURCE_SCHEMA.names)
WATERMARKS_SCHEMA = schema_of("source_name", "last_load")
BRONZE_SCHEMA = schema_of(*SOURCE_SCHEMA.names, "lower_mark", *LINEAGE_COLUMNS)
SILVER_SCHEMA = schema_of(
    *("country" if name == "team" else name for name in SOURCE_SCHEMA.names), "bmi"
)
FACT_SCHEMA = schema_of("medal", *FACT_GRAIN)
