"""Read delivered CSV files as DataFrames of numbered lines.

Files land at ``<landing directory>/<delivery number>/<file name>``. A redelivered file keeps its
name and lands in a directory with a higher delivery number.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.operators.lookup import lookup, with_size_estimate
from starwright.schemas import DELIVERY_KEYS
from starwright.sources.scratch import materialize
from starwright.sources.storage import Folder

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def read_csv_files(
    spark: SparkSession,
    landing_dir: str,
    file_glob: str = "*.csv",
    known: DataFrame | None = None,
) -> DataFrame:
    """Read the landed files matching ``file_glob`` as numbered lines.

    Deliveries in ``known`` are filtered out of the listing, so their files are never opened.
    """
    folder = Folder(spark, landing_dir)
    delivery_dirs = [
        f"{folder.path}/{name}" for name in folder.names_in(".") if name.isdecimal()
    ]
    if not delivery_dirs:
        raise FileNotFoundError(
            f"there is no numbered delivery folder in {folder.path}"
        )
    files_df = spark.read.load(delivery_dirs, "binaryFile", pathGlobFilter=file_glob)
    files_df = files_df.select("path", *_delivery_columns_from_path())
    if known is not None:
        files_df = files_df.join(known, list(DELIVERY_KEYS), "left_anti")
    paths = [
        _GLOB_CHARACTER.sub(r"\\\g<0>", row.path)
        for row in files_df.select("path").collect()
    ]
    return number_lines(_with_file_metadata(spark.read.text(paths)))


def stream_csv_files(
    spark: SparkSession, landing_dir: str, file_glob: str = "*.csv"
) -> DataFrame:
    """Stream the lines of files as they land. Pass each micro-batch to ``number_lines``."""
    return _with_file_metadata(
        spark.readStream.text(f"{landing_dir}/[0-9]*/{file_glob}")
    )


def number_lines(text_df: DataFrame) -> DataFrame:
    """Assign 1-based line numbers per file, even when a large file is read in multiple blocks."""
    block_keys = [*DELIVERY_KEYS, "block_start"]
    lines_df = materialize(
        text_df.withColumn("position", F.monotonically_increasing_id())
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy(*DELIVERY_KEYS).orderBy("block_start")
    )
    offsets_df = (
        lines_df.groupBy(*block_keys)
        .agg(F.count("*").alias("lines"), F.max("position").alias("last_position"))
        .select(*block_keys, (cumulative_lines - F.col("last_position")).alias("shift"))
    )
    line_no = (F.col("position") + F.col("shift")).alias("line_no")
    return lookup(lines_df, with_size_estimate(offsets_df), block_keys, "inner").select(
        *DELIVERY_KEYS, line_no, "line_text"
    )


def _delivery_columns_from_path() -> tuple[Column, Column]:
    segments = F.split("_metadata.file_path", "/")
    # The path is percent-encoded; escape literal plus signs so they are not decoded as spaces.
    file_name = F.url_decode(
        F.replace(F.element_at(segments, -1), F.lit("+"), F.lit("%2B"))
    )
    return file_name.alias("file_name"), F.element_at(segments, -2).cast("int").alias(
        "delivery_no"
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the delivery keys and file block offset to each line."""
    return text_df.select(
        *_delivery_columns_from_path(),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line_text"),
    )
