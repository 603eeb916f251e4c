"""Fact lineage: supporting silver rows, and changes between two snapshots of the star schema."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.facts import compare_facts
from starwright.operators.lookup import lookup, with_size_estimate
from starwright.operators.star import Star, with_surrogate_keys
from starwright.schemas import COUNTRY, DATE, BUSINESS_KEYS, EVENT, Dimension
from starwright.sources.scratch import materialize


def fact_support(star: Star, silver: DataFrame) -> DataFrame:
    """Return each fact's business keys, medal and count of matching ``silver_rows``.

    String business keys are dictionary-encoded as integers for the shuffle. Surrogate keys cannot
    be used for this, because a dimension member may be stored under several of them.
    """
    key_maps = {
        dim: _encode_business_keys(star.dimension(dim), dim)
        for dim in (DATE, EVENT, COUNTRY)
    }

    def encode_dimension(dim: Dimension) -> DataFrame:
        members = star.dimension(dim)
        business_key = dim.business_key
        if dim not in key_maps:
            return members
        encoded = members.join(
            key_maps[dim].withColumnRenamed(dim.key, "code"), business_key
        )
        return with_size_estimate(
            encoded.select(dim.key, F.col("code").alias(business_key))
        )

    join_key = F.struct(
        "id", *(F.col(dim.business_key).alias(dim.key) for dim in key_maps)
    )
    facts = (
        replace(star, dimension=encode_dimension)
        .flatten(BUSINESS_KEYS)
        .select(join_key.alias("entry"), "medal")
    )

    encoded_silver = with_surrogate_keys(silver.select(*BUSINESS_KEYS), key_maps)
    for dim in key_maps:
        # Drop unmatched business keys: they belong to no fact and must not be treated as nulls.
        encoded_silver = encoded_silver.filter(
            F.col(dim.business_key).isNull() | F.col(dim.key).isNotNull()
        )
    counts = encoded_silver.groupBy(
        F.struct("id", *(dim.key for dim in key_maps)).alias("entry")
    ).count()

    joined = lookup(with_size_estimate(facts), counts, ["entry"]).select(
        "entry.*", "medal", "count"
    )
    string_keys = [dim.business_key for dim in key_maps]
    decoded = Star(
        fact=lambda: with_size_estimate(joined), dimension=key_maps.get
    ).flatten(string_keys)
    return decoded.select(
        *BUSINESS_KEYS, "medal", F.coalesce("count", F.lit(0)).alias("silver_rows")
    )


def _encode_business_keys(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Map each distinct non-null business key to a unique integer."""
    distinct_keys = members.select(dimension.business_key).dropna().distinct()
    return materialize(
        distinct_keys.withColumn(dimension.key, F.monotonically_increasing_id())
    )


def fact_changes_since(previous_fact: DataFrame, star: Star) -> DataFrame:
    """Return business keys, old and new medal, and ``action`` for each fact in either snapshot."""
    diff_star = replace(star, fact=lambda: compare_facts(previous_fact, star.fact()))
    return diff_star.flatten(BUSINESS_KEYS).select(
        *BUSINESS_KEYS, "old_medal", "new_medal", "action"
    )
