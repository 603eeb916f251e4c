"""Body mass index (BMI) reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.measures import any_medal, body_mass_index
from starwright.functions.nulls import all_not_null
from starwright.operators.latest import min_row_per_key
from starwright.operators.lookup import lookup, with_size_estimate
from starwright.operators.quantiles import build_cumulative_histogram, value_at_rank
from starwright.operators.star import Star
from starwright.schemas import ATHLETE
from starwright.sources.inputs import read_as_silver, read_star

PLAUSIBLE_BMI_RANGE = (10, 70)


def bmi_by_sport(star: Star) -> DataFrame:
    """Compute the mean and exact median BMI of medallists and non-medallists by sport and sex.

    Each athlete counts once per sport, using the BMI of their lowest surrogate key. Implausible
    values are excluded. The join on ``id`` has at most one row per athlete and sport.
    """
    profiles_df = min_row_per_key(
        star.dimension(ATHLETE), ["id"], [ATHLETE.key, "sex", "bmi"]
    )
    athletes_df = (
        star.flatten(["sport", "id"])
        .filter(all_not_null("sport", "id"))
        .groupBy("id", "sport")
        .agg(any_medal().alias("medallist"))
        .join(profiles_df.filter(F.col("bmi").between(*PLAUSIBLE_BMI_RANGE)), "id")
    )
    group_cols = ["sport", "sex", "medallist"]
    lower_median = value_at_rank(F.expr("(total + 1) DIV 2"))
    upper_median = value_at_rank(F.expr("total DIV 2 + 1"))
    return (
        build_cumulative_histogram(athletes_df, group_cols, "bmi")
        .groupBy(*group_cols)
        .agg(
            F.sum("copies").alias("athletes"),
            (F.sum(F.col("value") * F.col("copies")) / F.sum("copies")).alias(
                "mean_bmi"
            ),
            ((lower_median + upper_median) / 2).alias("median_bmi"),
        )
    )


def outlying_measurements(
    silver: DataFrame, iqr_multiplier: float = 3.0, min_measurements: int = 20
) -> DataFrame:
    """Return heights and weights whose BMI is an outlier for the sport and sex.

    An outlier is more than ``iqr_multiplier`` interquartile ranges outside the quartiles of the
    group's distinct measurements. Most are unit errors, such as pounds or millimetres.
    """
    group_cols = ["sport", "sex"]
    columns = [*group_cols, "id", "height", "weight"]
    valid_df = silver.filter(all_not_null(*columns) & (F.col("height") != 0)).select(
        *columns
    )
    quartiles_df = (
        build_cumulative_histogram(
            valid_df.distinct().withColumn("bmi", body_mass_index()), group_cols, "bmi"
        )
        .filter(F.col("total") >= min_measurements)
        .groupBy(*group_cols)
        .agg(
            value_at_rank(F.col("total") / 4).alias("q1"),
            value_at_rank(F.col("total") * 3 / 4).alias("q3"),
        )
    )
    margin = iqr_multiplier * (F.col("q3") - F.col("q1"))
    # Filter before deduplicating so that only the outliers are shuffled a second time.
    return (
        lookup(
            valid_df.withColumn("bmi", body_mass_index()),
            with_size_estimate(quartiles_df),
            group_cols,
            "inner",
        )
        .filter(~F.col("bmi").between(F.col("q1") - margin, F.col("q3") + margin))
        .distinct()
    )


def star_bmi_by_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare medallist and non-medallist BMI using the existing star schema in ``data_dir``."""
    return bmi_by_sport(read_star(spark, data_dir))


def bmi_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heights and weights with an outlier BMI in the source table in ``data_dir``."""
    return outlying_measurements(read_as_silver(spark, data_dir))
