"""Star schema joins: business keys to surrogate keys, and surrogate keys to attributes."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.operators.latest import max_row_per_key
from starwright.operators.lookup import SkewProfile, lookup
from starwright.operators.sizing import fits_broadcast
from starwright.schemas import (
    ATHLETE,
    COUNTRY,
    DATE,
    DIMENSIONS,
    EVENT,
    FACT_GRAIN,
    Dimension,
)

# Maps each dimension to a DataFrame with one surrogate key per business key.
KeyMaps = Mapping[Dimension, DataFrame]

# Among rows with the same fact keys, the one ranking highest on these columns supplies the medal.
PRECEDENCE_COLUMNS = ("load_no", "medal")

# Only the large dimensions may need a shuffle, so they are joined while the rows are narrowest.
_DIMENSIONS_BY_SIZE = (DATE, COUNTRY, EVENT, ATHLETE)


def build_key_map(dimension_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Map each business key to its surrogate key, taking the smallest if there are duplicates."""
    return dimension_df.groupBy(dimension.business_key).agg(
        F.min(dimension.key).alias(dimension.key)
    )


def with_surrogate_keys(silver: DataFrame, key_maps: KeyMaps) -> DataFrame:
    """Add a surrogate key for each dimension in ``key_maps`` without dropping or duplicating rows.

    A null or unknown business key gives a null surrogate key.
    """
    df, skew = silver, SkewProfile(silver)
    for dimension in sorted(key_maps, key=_DIMENSIONS_BY_SIZE.index):
        df = lookup(df, key_maps[dimension], [dimension.business_key], skew=skew)
    return df


def get_latest_results(silver: DataFrame, key_maps: KeyMaps) -> DataFrame:
    """Deduplicate to the fact grain, keeping the highest-ranking row's ``PRECEDENCE_COLUMNS``.

    Every athlete must be in the key map. The athlete join co-locates rows with the same fact keys,
    so deduplication needs no further shuffle. Rows with hot athlete keys stay distributed and get
    their surrogate keys through a broadcast join.
    """
    other_key_maps = {
        dim: key_map for dim, key_map in key_maps.items() if dim != ATHLETE
    }
    athlete_key_map = key_maps[ATHLETE]
    business_key = ATHLETE.business_key

    def join_and_deduplicate(df: DataFrame, key_map: DataFrame) -> DataFrame:
        keyed_df = with_surrogate_keys(df, other_key_maps).join(
            key_map, business_key, "left"
        )
        return max_row_per_key(
            keyed_df, [business_key, *FACT_GRAIN], PRECEDENCE_COLUMNS
        ).drop(business_key)

    num_salts = (
        None
        if fits_broadcast(athlete_key_map)
        else SkewProfile(silver).salts(business_key)
    )
    if num_salts is None:
        return join_and_deduplicate(silver, athlete_key_map)
    hot_df = join_and_deduplicate(
        silver.filter(num_salts > 1), F.broadcast(athlete_key_map.filter(num_salts > 1))
    )
    return join_and_deduplicate(
        silver.filter(num_salts == 1), athlete_key_map
    ).unionByName(hot_df)


def lookup_date_keys(silver: DataFrame, key_maps: KeyMaps) -> DataFrame:
    """Return the surrogate key of each distinct date in ``silver``, including null keys."""
    return with_surrogate_keys(
        silver.select(DATE.business_key).distinct(), {DATE: key_maps[DATE]}
    )


@dataclass(frozen=True)
class Star:
    """Lazy access to a fact table and its dimensions."""

    fact: Callable[[], DataFrame]
    dimension: Callable[[Dimension], DataFrame]

    def key_maps(self) -> KeyMaps:
        """Return the current key maps of all four dimensions."""
        return {dim: build_key_map(self.dimension(dim), dim) for dim in DIMENSIONS}

    def flatten(self, columns: Sequence[str], where: Column | None = None) -> DataFrame:
        """Return the facts, optionally filtered by ``where``, with the given dimension ``columns``.

        These columns are null for null or unmatched keys. Only the required dimensions are read.
        """
        df = fact_df = self.fact() if where is None else self.fact().filter(where)
        skew = SkewProfile(fact_df)
        for dimension in reversed(_DIMENSIONS_BY_SIZE):
            dimension_cols = [
                name for name in columns if name in dimension.schema.names
            ]
            if dimension_cols:
                dimension_df = self.dimension(dimension).select(
                    dimension.key, *dimension_cols
                )
                df = lookup(df, dimension_df, [dimension.key], skew=skew)
        return df.select(*fact_df.columns, *columns)
