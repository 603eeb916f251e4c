"""Helper for reusing an expensive subexpression within a column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Catalyst may inline a plain column into a lambda, where it is re-evaluated for each element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]
