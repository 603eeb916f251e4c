"""Allocate exact quotas to shards as a full random shuffle would, without enumerating the items.

Each tree node holds a range of shards and a count per source. Its left child gets a multivariate
hypergeometric sample of these counts and its right child gets the rest, so every quota and shard
size is met exactly. Randomness is hash-based, so results are deterministic across task retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.columns import let

# By Hoeffding's bound, less than 1e-21 of the probability mass lies farther from the mean than
# this factor times sqrt(min(successes, draws)).
_WINDOW_RADIUS_FACTOR = 5
_LEVELS_PER_STAGE = 6


def allocate_quotas(
    quotas: DataFrame, num_shards: int, shard_size: int, seed: int
) -> DataFrame:
    """Split each (``source_no``, ``quota``) row into rows with ``shard``, ``first`` and ``count``.

    Every shard but the last gets ``shard_size`` draws. A source's ranges, each starting at
    ``first``, cover its quota without overlap. Each tree node is one row with an entry per source.
    """
    root_allocation = F.expr("struct(source_no, quota, 0L AS first, quota AS count)")
    nodes = quotas.filter("quota > 0").agg(
        F.lit(0).cast("long").alias("shard"),
        F.sort_array(F.collect_list(root_allocation)).alias("holdings"),
    )
    for depth, level in enumerate(
        reversed(range(max(num_shards - 1, 0).bit_length())), start=1
    ):
        nodes = nodes.select(F.inline(_split_node(level, shard_size, seed)))
        if depth % _LEVELS_PER_STAGE == 0 and level:
            nodes = nodes.repartition("shard")
    return nodes.select("shard", F.inline("holdings"))


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many ``successes`` are among ``draws`` from ``population``, without replacement.

    Uses the Gumbel-max trick: add Gumbel noise to each outcome's log probability and take the argmax.
    """
    mean = draws * (successes / F.greatest(population, F.lit(1)))
    radius = _WINDOW_RADIUS_FACTOR * F.sqrt(F.least(successes, draws))
    low = F.greatest(F.lit(0), draws + successes - population, F.floor(mean - radius))
    high = F.least(successes, draws, F.ceil(mean + radius))

    def make_state(log_weight: Column, best_score: Column, best_k: Column) -> Column:
        return F.struct(
            log_weight.alias("log_weight"),
            best_score.alias("best"),
            best_k.alias("winner"),
        )

    def sample_gumbel(k: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, k), 12) + 0.5) / 2.0**52
        return -F.log(-F.log(uniform))

    def update_argmax(acc: Column, k: Column) -> Column:
        pmf_ratio = (
            (successes - k + 1)
            / k
            * ((draws - k + 1) / (population - successes - draws + k))
        )
        log_weight = acc["log_weight"] + F.log(pmf_ratio)
        score = log_weight + sample_gumbel(k)
        previous_best = make_state(log_weight, acc["best"], acc["winner"])
        return F.when(score > acc["best"], make_state(log_weight, score, k)).otherwise(
            previous_best
        )

    initial_state = make_state(F.lit(0.0), sample_gumbel(low), low)
    sample = F.aggregate(F.sequence(low + 1, high), initial_state, update_argmax)[
        "winner"
    ]
    return F.when(low < high, sample).otherwise(low)


def _split_node(level: int, shard_size: int, seed: int) -> Column:
    """Return the non-empty children of a node that spans ``2 ** (level + 1)`` shards."""
    total = F.aggregate(
        "holdings",
        F.lit(0).cast("long"),
        lambda acc, allocation: acc + allocation["count"],
    )

    def make_state(population: Column, draws: Column, left_counts: Column) -> Column:
        return F.struct(
            population.alias("population"),
            draws.alias("draws"),
            left_counts.alias("taken"),
        )

    def sample_source(acc: Column, allocation: Column) -> Column:
        source_seed = F.xxhash64(
            F.lit(seed), F.lit(level), "shard", allocation["source_no"]
        )
        return let(
            sample_hypergeometric(
                acc["population"], allocation["count"], acc["draws"], source_seed
            ),
            lambda k: make_state(
                acc["population"] - allocation["count"],
                acc["draws"] - k,
                F.array_append(acc["taken"], k),
            ),
        )

    def slice_allocation(allocation: Column, offset: Column, count: Column) -> Column:
        return allocation.withField("first", allocation["first"] + offset).withField(
            "count", count
        )

    def make_node(shard_offset: int, allocations: Column) -> Column:
        non_empty = F.filter(allocations, lambda allocation: allocation["count"] > 0)
        return F.struct(
            (F.col("shard") + shard_offset).alias("shard"), non_empty.alias("holdings")
        )

    def make_children(left_counts: Column) -> Column:
        left = F.zip_with(
            "holdings",
            left_counts,
            lambda allocation, k: slice_allocation(allocation, F.lit(0), k),
        )
        right = F.zip_with(
            "holdings",
            left_counts,
            lambda allocation, k: slice_allocation(
                allocation, k, allocation["count"] - k
            ),
        )
        children = F.array(make_node(0, left), make_node(2**level, right))
        return F.filter(children, lambda child: F.size(child["holdings"]) > 0)

    left_size = F.least(total, F.lit(shard_size * 2**level))
    initial_state = make_state(total, left_size, F.array().cast("array<long>"))
    return let(
        F.aggregate("holdings", initial_state, sample_source)["taken"], make_children
    )
