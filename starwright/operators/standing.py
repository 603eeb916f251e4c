"""Repeated joins against the same DataFrame, for iterative algorithms."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.lookup import SkewProfile
from starwright.operators.sizing import (
    fits_broadcast,
    deterministic_salt,
    get_shuffle_partitions,
)

_SALT = "_salt"


@contextmanager
def standing_join(
    df: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins ``df`` to any lookup table with one row per ``key``.

    ``df`` is repartitioned once and cached until the context exits, so each join shuffles only the
    lookup table. Hot keys are salted as in ``lookup``.
    """
    if fits_broadcast(df):
        yield lambda lookup_df: df.join(lookup_df, key)
        return

    join_keys = [key]
    num_salts = SkewProfile(df).salts(key)
    if num_salts is not None:
        df = df.withColumn(_SALT, (deterministic_salt(df) % num_salts).cast("int"))
        join_keys.append(_SALT)
    partitioned_df = df.repartition(
        get_shuffle_partitions(df.sparkSession), *join_keys
    ).sortWithinPartitions(*join_keys)

    def join(lookup_df: DataFrame) -> DataFrame:
        if num_salts is not None:
            lookup_df = lookup_df.withColumn(
                _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
            )
        return partitioned_df.join(lookup_df, join_keys).drop(_SALT)

    partitioned_df.persist()
    try:
        # Spark uses a cached table's partitioning and ordering only once the cache is materialized.
        partitioned_df.count()
        yield join
    finally:
        partitioned_df.unpersist()
