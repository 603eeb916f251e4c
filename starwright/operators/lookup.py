"""A skew-aware equi-join that keeps tasks balanced when one key holds a large share of the rows.

If the lookup table is small enough for Spark to broadcast, the input is not shuffled at all.
Otherwise a frequent-items sketch finds candidate hot keys, which are then counted exactly. Each hot
key is salted in proportion to its row count, and its few lookup rows are replicated for every salt.
Adaptive query execution (AQE) alone is not enough: it does not optimize a skewed join when either
side comes from an aggregation.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.operators.sieve import split_by_bloom_filter
from starwright.operators.sizing import (
    fits_broadcast,
    deterministic_salt,
    get_shuffle_partitions,
)
from starwright.sources.scratch import materialize

# A key is salted if its rows would fill this fraction of an average task, whatever the task count.
HOT_KEY_TASK_FRACTION = 0.5

# Salts are hash-partitioned, so an even load needs many salts per task's worth of rows.
SALTS_PER_TASK = 16

# The minimum support that Spark's freqItems accepts.
_MIN_SKETCH_SUPPORT = 1e-4

_SALT = "_salt"


def find_frequent_values(df: DataFrame, support: float) -> DataFrame:
    """Return one row with at most ``1 / support`` candidate frequent values per column.

    Every value with a frequency of at least ``support`` is included. All per-task sketches are
    merged in a single task, so the input is coalesced to one wave of tasks.
    """
    spark = df.sparkSession
    num_tasks = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return df.coalesce(num_tasks).freqItems(df.columns, support).toDF(*df.columns)


class SkewProfile:
    """The hot keys of a DataFrame, computed lazily and cached for each set of key columns."""

    def __init__(self, df: DataFrame) -> None:
        self.rows = df
        self._found: dict[tuple[str, ...], Column | None] = {}

    def salts(self, *keys: str) -> Column | None:
        """Return the salt count for each row's key (usually 1), or None if no key is hot."""
        if keys not in self._found:
            self._found[keys] = self._scan(keys)
        return self._found[keys]

    def _scan(self, keys: Sequence[str]) -> Column | None:
        hash_expr = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
        fingerprints = self.rows.selectExpr(f"{hash_expr} AS fingerprint")
        num_tasks = get_shuffle_partitions(self.rows.sparkSession)
        counts = _count_candidates(fingerprints, HOT_KEY_TASK_FRACTION / num_tasks)
        rows_per_task = sum(counts.values()) / num_tasks

        hashes_by_salt_count = defaultdict(list)
        for key_hash, count in counts.items():
            if key_hash is not None and count >= max(
                HOT_KEY_TASK_FRACTION * rows_per_task, 2
            ):
                num_salts = min(
                    count, math.ceil(SALTS_PER_TASK * count / rows_per_task)
                )
                # Round up to a power of two so each row is tested against only a few IN lists.
                hashes_by_salt_count[2 ** (num_salts - 1).bit_length()].append(key_hash)
        cases = [
            f"WHEN {hash_expr} IN {_format_in_list(hashes)} THEN {n}"
            for n, hashes in hashes_by_salt_count.items()
        ]
        return F.expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else None


def _count_candidates(fingerprints: DataFrame, support: float) -> dict[int | None, int]:
    """Return exact counts of the values that may reach ``support``, with all others under None.

    If ``support`` is too low for one sketch, the values are partitioned across several sketches.
    """
    num_sketches = math.ceil(_MIN_SKETCH_SUPPORT / support)
    columns = (
        f"IF(pmod(fingerprint, {num_sketches}) = {n}, fingerprint, 0) p{n}"
        for n in range(num_sketches)
    )
    sketches = find_frequent_values(
        fingerprints.selectExpr(*columns), max(support, _MIN_SKETCH_SUPPORT)
    )
    candidates = {value for sketch in sketches.first() for value in sketch}
    if not candidates:
        return {}
    candidate = F.expr(
        f"IF(fingerprint IN {_format_in_list(candidates)}, fingerprint, NULL) AS candidate"
    )
    return dict(fingerprints.groupBy(candidate).count().collect())


def _format_in_list(values: Iterable[int]) -> str:
    return f"({', '.join(f'{value}L' for value in values)})"


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: Literal["left", "inner", "left_semi", "left_anti"] = "left",
    *,
    null_safe: bool = False,
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df``, which has one or a few rows per key.

    The join keys appear once in the result. With ``null_safe``, null keys match each other. When
    chaining lookups, pass the first input's ``skew`` profile, as that input is cheaper to scan than
    the intermediate joins.
    """
    keys, skew = list(keys), skew or SkewProfile(df)
    num_salts = None if fits_broadcast(lookup_df) else skew.salts(*keys)
    if num_salts is not None:
        df = df.withColumn(_SALT, deterministic_salt(skew.rows) % num_salts)
        lookup_df = lookup_df.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        keys.append(_SALT)

    key_aliases = {key: f"_table_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) if null_safe else F.col(key) == F.col(alias)
        for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        _SALT, *key_aliases.values()
    )


def prefilter_by_keys(
    df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a subset of ``df`` that includes every row whose ``keys`` occur in ``batch_df``.

    For a large table, nearly all other rows are dropped during the scan and are never shuffled,
    even if the batch is too large to broadcast. A small table is returned unfiltered.
    """
    return df if fits_broadcast(df) else split_by_bloom_filter(df, batch_df, keys)[0]


def with_size_estimate(df: DataFrame) -> DataFrame:
    """Return ``df`` with a usable size estimate, for aggregates much smaller than their input.

    Spark estimates an aggregate to be as large as its input. Unless that estimate is already small
    enough to broadcast, ``df`` is materialized so that ``lookup`` sees its actual size.
    """
    return df if fits_broadcast(df) else materialize(df)
