"""Distribution sketches: approximate BMI percentiles and hot key detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.frames import union_by_name
from starwright.operators.lookup import find_frequent_values, lookup
from starwright.sources.inputs import read_as_silver, read_source
from starwright.sources.scratch import materialize

PERCENTILES = (5, 25, 50, 75, 95)
KEY_COLUMNS = ("id", "date_id", "event", "team")


def bmi_percentiles(silver: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Compute five approximate BMI percentiles per sport and sex.

    The rank error of each is at most ``relative_error`` times the group's row count.
    """
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    return (
        silver.filter((F.col("height") > 0) & (F.col("weight") > 0))
        .groupBy("sport", "sex")
        .agg(
            F.count("*").alias("row_count"),
            F.lit(list(PERCENTILES)).alias("pct"),
            F.percentile_approx("bmi", probabilities, round(1 / relative_error)).alias(
                "approx_bmi"
            ),
        )
        .select(
            "sport", "sex", "row_count", F.inline(F.arrays_zip("pct", "approx_bmi"))
        )
        .select("sport", "sex", "pct", "row_count", "approx_bmi")
    )


def hot_keys(source: DataFrame, inverse_support: int = 500) -> DataFrame:
    """Return the business keys that account for a large share of rows, with their row counts.

    A key is hot if it appears in at least ``1 / inverse_support`` of the rows. A frequent-items
    sketch finds at most ``2 * inverse_support`` candidates per column, with no row shuffle and no
    false negatives. A second pass counts only those candidates to remove false positives.
    """
    keys_df = source.select(*KEY_COLUMNS)
    candidates_df = materialize(find_frequent_values(keys_df, 0.5 / inverse_support))
    count_dfs = [
        lookup(
            keys_df,
            candidates_df.select(F.explode(name).alias(name)),
            [name],
            "left_semi",
        )
        .groupBy(name)
        .agg(F.count("*").alias("approx_rows"))
        .select(
            F.lit(name).alias("column_name"),
            F.col(name).cast("string").alias("key_value"),
            "approx_rows",
        )
        for name in KEY_COLUMNS
    ]
    return union_by_name(*count_dfs).filter(
        F.col("approx_rows") * inverse_support >= keys_df.count()
    )


def approx_bmi_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate BMI percentiles for the source table in ``data_dir``."""
    return bmi_percentiles(read_as_silver(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys (placeholders and dominant members) in the source table in ``data_dir``."""
    return hot_keys(read_source(spark, data_dir))
