"""Column expressions for athlete body measurements and medals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only valid medal values, from highest to lowest rank.
MEDALS = ("Gold", "Silver", "Bronze")

# Inclusive bounds. Values outside them are treated as data entry or unit errors.
PLAUSIBLE_HEIGHT_CM = (120, 230)
PLAUSIBLE_WEIGHT_KG = (25, 220)


def body_mass_index(weight: Column | str = "weight") -> Column:
    """Compute BMI in kg/m^2. Return null if either input is null or ``height`` is 0."""
    height_m = F.col("height") / 100
    return F.try_divide(weight, height_m * height_m)


def is_medal() -> Column:
    """Check whether ``medal`` exactly matches one of ``MEDALS``. Return null for null input."""
    return F.col("medal").isin(*MEDALS)


def any_medal() -> Column:
    """Check whether any row in the group has a medal. The aggregate is never null."""
    return F.coalesce(F.bool_or(is_medal()), F.lit(False))


def count_awards() -> Column:
    """Count distinct (event, country, medal) tuples per group, so a team medal counts once."""
    # Nulling out non-medal rows lets partial aggregation deduplicate them before the shuffle.
    award_cols = [
        F.when(is_medal(), F.col(name)) for name in ("event", "country", "medal")
    ]
    return F.count_distinct(*award_cols)


def medal_counts() -> list[Column]:
    """Return ``gold``, ``silver`` and ``bronze`` aggregates that count the rows with each medal."""
    return [
        F.count_if(F.col("medal") == medal).alias(medal.lower()) for medal in MEDALS
    ]
