"""Athlete PageRank based on medal results, computed without materializing the edge list.

Within a contest, each athlete has an edge to everyone who won a better medal. Athletes with the
same medal get the same inflow from that contest, so scores propagate through three sums per
contest. Cost is linear in the number of entries, even for mass-start events where the edge count
would be quadratic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.measures import MEDALS
from starwright.functions.nulls import all_not_null
from starwright.operators.lookup import lookup
from starwright.operators.standing import standing_join
from starwright.sources.inputs import read_as_silver
from starwright.sources.scratch import materialize

# Gold is level 3 and bronze level 1. An entry without a medal is level 0.
_MEDAL_LEVELS = {medal: level for level, medal in enumerate(reversed(MEDALS), start=1)}
_CONTEST_KEYS = ("games", "event")


def strength_scores(
    silver: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute each athlete's PageRank ``score``. Scores sum to 1 and reward beating strong rivals.

    Each athlete distributes a ``damping`` fraction of their score to those who beat them, or to
    everyone if unbeaten. A score is therefore a uniform base score plus the inflow from incoming
    edges. Only medallists have incoming edges, so the iterations skip all other athletes, and the
    state carried between iterations is one row per contest.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    entries = _build_contest_entries(silver)
    athletes = _compute_transition_rates(entries, damping)
    athlete_count = max(athletes.count(), 1)
    entries_with_rates = materialize(lookup(entries, athletes, ["id"], "inner"))
    unit_base_inflows = materialize(_compute_inflows(entries_with_rates, F.col("rate")))
    # Keep all of a medallist's entries, since they also contribute score in contests they lost.
    medallists = materialize(
        lookup(
            entries_with_rates.filter("is_medallist"), unit_base_inflows, ["contest"]
        ).select(*entries.columns, "rate", _athlete_inflow().alias("from_unit_base"))
    )
    winners = medallists.filter(F.col("level") > 0).drop("rate")

    with (
        standing_join(winners, "contest") as join_winners,
        standing_join(medallists.drop("from_unit_base"), "id") as join_medallists,
    ):

        def sum_contributions(
            base_score: float, inflows: DataFrame | None
        ) -> DataFrame:
            """Sum what each medallist receives from ``base_score`` and propagated ``inflows``."""
            df = winners
            contribution = base_score * F.col("from_unit_base")
            if inflows is not None:
                df = join_winners(inflows)
                contribution = contribution + _athlete_inflow()
            return df.groupBy("id").agg(F.sum(contribution).alias("received"))

        # Scores sum to 1, so the mass not propagated along edges determines the next base score.
        total_unit_inflow = _sum_inflows(unit_base_inflows)
        base_score, inflows = 1 / athlete_count, None
        next_base_score = (1 - base_score * total_unit_inflow) / athlete_count
        for _ in range(iterations - 1):
            sources = join_medallists(sum_contributions(base_score, inflows))
            base_score, inflows = next_base_score, materialize(
                _compute_inflows(sources, F.expr("received * rate"))
            )
            next_base_score = (
                1 - base_score * total_unit_inflow - _sum_inflows(inflows)
            ) / athlete_count
        contributions = materialize(sum_contributions(base_score, inflows))

    score = next_base_score + F.coalesce("received", F.lit(0.0))
    return athletes.join(contributions, "id", "left").select("id", score.alias("score"))


def _build_contest_entries(silver: DataFrame) -> DataFrame:
    """Assign a ``contest`` surrogate key and return each athlete's best ``level`` per contest."""
    level = F.coalesce(
        *(F.when(F.col("medal") == m, n) for m, n in _MEDAL_LEVELS.items()), F.lit(0)
    )
    entries = silver.filter(all_not_null("id", *_CONTEST_KEYS)).select(
        "id", *_CONTEST_KEYS, level.alias("level")
    )
    contests = entries.select(*_CONTEST_KEYS).distinct()
    contests = materialize(
        contests.withColumn("contest", F.monotonically_increasing_id())
    )
    keyed_entries = lookup(entries, contests, _CONTEST_KEYS, "inner")
    return materialize(
        keyed_entries.groupBy("id", "contest").agg(F.max("level").alias("level"))
    )


def _compute_transition_rates(entries: DataFrame, damping: float) -> DataFrame:
    """Compute each athlete's ``rate``, the fraction of their score sent per outgoing edge."""
    higher_medal_counts = [
        F.count_if(F.col("level") > level) for level in (0, *_MEDAL_LEVELS.values())
    ]
    winners = entries.filter(F.col("level") > 0)
    podium_counts = materialize(
        winners.groupBy("contest").agg(F.array(*higher_medal_counts).alias("above"))
    )
    out_degree = F.sum(F.get("above", F.col("level")))
    rate = F.coalesce(F.try_divide(F.lit(damping), out_degree), F.lit(0.0))
    return materialize(
        lookup(entries, podium_counts, ["contest"])
        .groupBy("id")
        .agg(rate.alias("rate"), (F.max("level") > 0).alias("is_medallist"))
    )


def _compute_inflows(sources: DataFrame, edge_contribution: Column) -> DataFrame:
    """For each contest and level, compute one athlete's inflow from all lower-level ``sources``.

    The ``travelling`` column holds the total inflow across all of the contest's medallists.
    """
    level = F.col("level")
    inflows = {
        n: F.sum(F.when(level < n, edge_contribution).otherwise(0.0))
        for n in _MEDAL_LEVELS.values()
    }
    total_inflow = sum(inflow * F.count_if(level == n) for n, inflow in inflows.items())
    return sources.groupBy("contest").agg(
        F.array(F.lit(0.0), *inflows.values()).alias("inflows"),
        total_inflow.alias("travelling"),
    )


def _athlete_inflow() -> Column:
    return F.get("inflows", F.col("level"))


def _sum_inflows(inflows: DataFrame) -> float:
    return inflows.agg(F.sum("travelling")).first()[0] or 0.0


def athlete_strength_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source data in ``data_dir`` and compute athlete strength scores."""
    return strength_scores(read_as_silver(spark, data_dir))
