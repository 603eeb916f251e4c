"""Column expressions for competition dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed-width ID format, so lexicographic order matches chronological order.
DATE_ID_PATTERN = "DT[0-9]{5}"


def calendar_date() -> Column:
    """Build a date from ``day``, ``month`` and ``year``; null if invalid or not in years 1-9999."""
    year = F.col("year")
    month = F.col("month")
    day = F.col("day")
    month_start = F.when(
        year.between(1, 9999) & month.between(1, 12), F.make_date(year, month, F.lit(1))
    )
    return F.when(
        day.between(1, F.day(F.last_day(month_start))), F.date_add(month_start, day - 1)
    )


def is_fixed_width_date_id() -> Column:
    """Check whether ``date_id`` is ``DT`` followed by five digits."""
    return F.coalesce(F.col("date_id").rlike(rf"\A{DATE_ID_PATTERN}\z"), F.lit(False))
