"""Impute missing weights from height, so that BMI can be computed for more athletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.measures import (
    PLAUSIBLE_HEIGHT_CM,
    PLAUSIBLE_WEIGHT_KG,
    body_mass_index,
)
from starwright.operators.lookup import lookup
from starwright.sources.inputs import read_as_silver
from starwright.sources.scratch import materialize


def impute_weights(silver: DataFrame, min_examples: int = 20) -> DataFrame:
    """Predict weight and BMI for each distinct measurement that has a height but no weight.

    Uses the least-squares fit for the sport and sex if that group has at least ``min_examples``
    rows and two distinct heights, and otherwise falls back to the global fit. All fits are computed
    in a single aggregation.
    """
    group_cols = ["sport", "sex"]
    measurements = silver.filter(F.col("height").between(*PLAUSIBLE_HEIGHT_CM))
    measurements = measurements.select(
        "id", "year", *group_cols, "height", "weight"
    ).distinct()
    coefficients = F.struct(
        F.regr_intercept("weight", "height").alias("intercept"),
        F.regr_slope("weight", "height").alias("slope"),
    )
    fits = materialize(
        measurements.filter(F.col("weight").between(*PLAUSIBLE_WEIGHT_KG))
        .groupingSets([group_cols, []], *group_cols)
        .agg(
            (F.grouping_id() != 0).alias("is_overall"),
            F.count("*").alias("examples"),
            F.when(F.min("height") < F.max("height"), coefficients).alias("line"),
        )
    )
    group_fits = fits.filter(~F.col("is_overall") & (F.col("examples") >= min_examples))
    global_fit = fits.filter("is_overall").select("line").scalar()

    missing_weight = measurements.filter(F.col("weight").isNull()).drop("weight")
    return (
        lookup(
            missing_weight,
            group_fits.select(*group_cols, "line"),
            group_cols,
            null_safe=True,
        )
        .withColumn(
            "fitted_on", F.when(F.col("line").isNull(), "all").otherwise("group")
        )
        .withColumn("line", F.coalesce("line", global_fit))
        .withColumn("predicted_weight", F.expr("line.intercept + line.slope * height"))
        .withColumn("predicted_bmi", body_mass_index("predicted_weight"))
        .drop("line")
    )


def weight_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the missing weights in the ``data_dir`` source."""
    return impute_weights(read_as_silver(spark, data_dir))
