"""Star schema exports for downstream consumers: a denormalized table and CSV dimensions."""

from __future__ import annotations

import re
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starwright.operators.frames import union_by_name
from starwright.operators.star import Star
from starwright.schemas import (
    ALL_MEMBER_COLUMNS,
    COUNTRY,
    DATE,
    EVENT,
    Dimension,
    schema_of,
)
from starwright.session import run_concurrently
from starwright.sources.inputs import read_star
from starwright.sources.lakehouse import Lakehouse
from starwright.sources.storage import Folder

EXPORTED_DIMENSIONS = (COUNTRY, EVENT, DATE)

# RFC 4180 files in UTF-8, each with a header, that distinguish null from "".
_CSV_DIALECT = {"header": "true", "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}
_WRITE_OPTIONS = _CSV_DIALECT | {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # The writer quotes values starting with the comment character, so use one it quotes anyway.
    "comment": '"',
}
_READ_OPTIONS = _CSV_DIALECT | {
    "pathGlobFilter": "part-*.csv",
    "multiLine": "true",
    # With the default value, the reader would drop NUL characters that precede a quote.
    "charToEscapeQuoteEscaping": '"',
    # With a Unicode noncharacter as the null sentinel, only an unquoted empty field reads as null.
    "nullValue": f"{chr(0xFDD0)}null",
}
_EXPORT_FILE_PATTERN = re.compile(r"part-[0-9]{5,}\.csv")


def export_dimensions(lake: Lakehouse, star: Star) -> dict[Dimension, str]:
    """Export the country, event and date dimensions to CSV; return their stable folder paths.

    Files are named ``part-00000.csv`` and so on. Each export is fully staged, then renamed into
    place file by file. Leftover parts from earlier exports are replaced with header-only files, and
    nothing else in the folder is modified. If the renames are interrupted, rerun the export.
    """

    def export_dimension(dimension: Dimension) -> str:
        target = _export_folder(lake, dimension)
        columns = _export_schema(dimension).names
        with Folder(lake.spark, f"{lake.root}/staging").passing_subfolder(
            "export"
        ) as staging:
            df = star.dimension(dimension).select(*columns).hint("rebalance")
            df.write.options(**_WRITE_OPTIONS).csv(f"{staging}/files")
            staged_folder = Folder(lake.spark, f"{staging}/files")
            new_files = sorted(
                name for name in staged_folder.names_in(".") if name.endswith(".csv")
            )
            existing_names = target.names_in(".") if target.exists() else []
            old_files = filter(_EXPORT_FILE_PATTERN.fullmatch, existing_names)
            for index, (name, _) in enumerate(zip_longest(new_files, old_files)):
                if name is None:
                    staged_folder.publish_text(
                        name := "header.csv", ",".join(columns) + "\n"
                    )
                target.take_over(
                    f"{staged_folder.path}/{name}", f"part-{index:05d}.csv"
                )
        return target.path

    return run_concurrently(lake.spark, export_dimension, EXPORTED_DIMENSIONS)


def read_export(lake: Lakehouse, dimension: Dimension) -> DataFrame:
    """Read a dimension's CSV export: business key, attributes and surrogate key, in that order."""
    reader = lake.spark.read.schema(_export_schema(dimension)).options(**_READ_OPTIONS)
    return reader.csv(_export_folder(lake, dimension).path)


def read_exported_records(lake: Lakehouse) -> DataFrame:
    """Return each exported row's ``dimension``, ``surrogate_key`` and ``csv_record`` as written."""
    record_dfs = [
        read_export(lake, dimension).select(
            F.lit(dimension.name).alias("dimension"),
            F.col(dimension.key).alias("surrogate_key"),
            F.to_csv(F.struct("*"), _WRITE_OPTIONS).alias("csv_record"),
        )
        for dimension in EXPORTED_DIMENSIONS
    ]
    return union_by_name(*record_dfs)


def _export_folder(lake: Lakehouse, dimension: Dimension) -> Folder:
    return Folder(lake.spark, f"{lake.root}/export/{dimension.table}")


def _export_schema(dimension: Dimension) -> StructType:
    return schema_of(dimension.business_key, *dimension.values, dimension.key)


def export_wide_table(lake: Lakehouse, star: Star) -> DataFrame:
    """Overwrite and return the denormalized reporting table: facts joined to all dimensions."""
    table = lake.table("gold", "wide_results")
    table.replace(star.flatten(ALL_MEMBER_COLUMNS))
    return table.read()


def gold_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the existing dimensions from ``data_dir`` to CSV and return the records read back."""
    with Lakehouse.trial(spark) as lake:
        export_dimensions(lake, read_star(spark, data_dir))
        return read_exported_records(lake)


def star_wide_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema from ``data_dir`` as a denormalized table in a trial lakehouse."""
    with Lakehouse.trial(spark) as lake:
        return export_wide_table(lake, read_star(spark, data_dir))
