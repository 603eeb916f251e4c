"""Aggregate by high-cardinality keys while keeping partition size bounded as the table grows.

Spark partially aggregates each input split before the shuffle. When nearly all keys are distinct,
this only buffers the whole split in memory, spilling to disk if it is large.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from starwright.operators.lookup import SkewProfile
from starwright.operators.sizing import estimate_partition_count


def aggregate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_fn: Callable[[DataFrame], DataFrame],
    growth: int = 1,
) -> DataFrame:
    """Compute ``agg_fn(df)``, where ``agg_fn`` must never combine rows with different ``keys``.

    The input is first repartitioned by key according to its size, with ``growth`` times as many
    partitions for an aggregation that widens rows. Hot keys skip the repartition, so they are still
    partially aggregated before the shuffle. ``df`` is scanned several times.
    """
    num_partitions = estimate_partition_count(df)
    if num_partitions <= 1:
        return agg_fn(df)
    num_partitions = max(
        num_partitions * growth, df.sparkSession.sparkContext.defaultParallelism
    )
    num_salts = SkewProfile(df).salts(*keys)
    if num_salts is None:
        return agg_fn(df.repartition(num_partitions, *keys))
    non_skewed = df.filter(num_salts == 1).repartition(num_partitions, *keys)
    skewed = df.filter(num_salts > 1)
    return agg_fn(non_skewed).unionByName(agg_fn(skewed))
