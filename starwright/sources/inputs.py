"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``.

``source_data`` is the typed source table, ``csv_lines`` holds delivered files line by line,
``watermark_table`` holds the watermarks, and the ``prior_`` tables are the existing star schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starwright.operators.silver import to_silver
from starwright.operators.star import Star
from starwright.schemas import (
    FACT_SCHEMA,
    LINES_SCHEMA,
    WATERMARKS_SCHEMA,
    SOURCE_SCHEMA,
    Dimension,
)

SOURCE_TABLE = "source_data"
LINES_TABLE = "csv_lines"
WATERMARKS_TABLE = "watermark_table"
FACT_TABLE = "prior_fact"


def dimension_table(dimension: Dimension) -> str:
    return f"prior_{dimension.table}"


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, SOURCE_TABLE, SOURCE_SCHEMA)


def read_as_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full source table and apply the silver transformation on the fly."""
    return to_silver(read_source(spark, data_dir))


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, LINES_TABLE, LINES_SCHEMA)


def read_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, WATERMARKS_TABLE, WATERMARKS_SCHEMA)


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """Read the existing star schema lazily. Only the tables that a job uses need to exist."""
    return Star(
        fact=lambda: _read(spark, data_dir, FACT_TABLE, FACT_SCHEMA),
        dimension=lambda dim: _read(spark, data_dir, dimension_table(dim), dim.schema),
    )


def _read(
    spark: SparkSession, data_dir: str, table: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, table))
