"""Historical and pending changes to dimension members, which SCD Type 1 tables do not show."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.operators.frames import union_by_name
from starwright.operators.lookup import lookup
from starwright.operators.marks import is_above_watermark, compute_watermarks_by_load
from starwright.operators.numbering import number_rows
from starwright.schemas import ATHLETE, DIMENSIONS, Dimension
from starwright.session import run_concurrently
from starwright.sources.inputs import read_as_silver, read_star


def change_feed(
    stored: DataFrame, silver: DataFrame, dimension: Dimension = ATHLETE
) -> DataFrame:
    """Preview an upsert: each member is ``new``, ``absent``, ``changed`` or ``unchanged``.

    For duplicate members, the row with the lowest surrogate key is compared. ``changed_columns``
    lists the attributes that the upsert would overwrite with a different value.
    """
    business_key = dimension.business_key
    surrogate_key = dimension.key
    attributes = dimension.attributes
    differences = [
        F.when(~F.col("offered")[name].eqNullSafe(F.col("held")[name]), name)
        for name in attributes
    ]
    changed_columns = F.concat_ws(",", *differences)
    status = (
        F.when(F.col("held").isNull(), "new")
        .when(F.col("offered").isNull(), "absent")
        .when(changed_columns == "", "unchanged")
        .otherwise("changed")
    )
    return (
        union_by_name(
            silver.select(
                business_key, F.struct(*dimension.recency, *attributes).alias("offered")
            ),
            stored.select(
                business_key, F.struct(surrogate_key, *attributes).alias("held")
            ),
        )
        .groupBy(business_key)
        .agg(F.max("offered").alias("offered"), F.min("held").alias("held"))
        .withColumn("status", status)
        .select(
            business_key,
            F.col("held")[surrogate_key].alias(surrogate_key),
            "status",
            F.when(F.col("status") == "changed", changed_columns).alias(
                "changed_columns"
            ),
        )
    )


def athlete_history(silver: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each athlete, with validity ranges given as date ids.

    Rows are reduced to one per athlete and date before windowing, so the number of dates bounds
    the window partition size even for a shared id.
    """
    attributes = F.struct(*ATHLETE.attributes)
    athlete_window = Window.partitionBy("id").orderBy("date_id")
    return (
        silver.filter(F.col("id").isNotNull() & F.col("date_id").isNotNull())
        .groupBy("id", "date_id")
        .agg(
            F.max(F.struct("load_no", attributes.alias("version")))["version"].alias(
                "version"
            )
        )
        .withColumn("before", F.lag("version").over(athlete_window))
        .filter(~F.col("version").eqNullSafe(F.col("before")))
        .select(
            "id",
            F.row_number().over(athlete_window).alias("version_no"),
            "version.*",
            F.col("date_id").alias("valid_from"),
            F.lead("date_id").over(athlete_window).alias("valid_to"),
        )
    )


def replayed_keys(silver: DataFrame) -> DataFrame:
    """Reconstruct the surrogate keys an empty warehouse would assign if run after every load.

    Each run numbers its new members in order, so the overall order is by first load and then by
    business key. A single sort therefore replaces one run per load.
    """
    df = lookup(silver, compute_watermarks_by_load(silver), ["load_no"], "inner")
    extracted = df.filter(is_above_watermark(F.col("lower_mark")))

    def replay_dimension(dimension: Dimension) -> DataFrame:
        business_key = dimension.business_key
        first_loads = extracted.groupBy(business_key).agg(
            F.min("load_no").alias("first_load_no")
        )
        return number_rows(
            first_loads, ["first_load_no", business_key], "surrogate_key"
        ).select(
            F.lit(dimension.name).alias("dimension"),
            "surrogate_key",
            F.col(business_key).cast("string").alias("business_key"),
            "first_load_no",
        )

    return union_by_name(
        *run_concurrently(silver.sparkSession, replay_dimension, DIMENSIONS).values()
    )


def dim_athlete_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview an upsert of the source in ``data_dir`` into the existing athlete dimension."""
    stored = read_star(spark, data_dir).dimension(ATHLETE)
    return change_feed(stored, read_as_silver(spark, data_dir), ATHLETE)


def dim_athlete_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the athlete version history from the source in ``data_dir``."""
    return athlete_history(read_as_silver(spark, data_dir))


def dim_key_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover all surrogate keys from the source in ``data_dir``, e.g. if gold tables are lost."""
    return replayed_keys(read_as_silver(spark, data_dir))
