"""Registry of the reports, audits and models available from the CLI, and their input tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from inspect import getdoc
from typing import Any

from pyspark.sql import DataFrame

from starwright.audits import extraction, members, previews
from starwright.audits import source as source_audits
from starwright.audits import star as star_audits
from starwright.graphs import identities, strength
from starwright.models import body_types, medal_chance, medal_forecast, weights
from starwright.operators.silver import to_silver
from starwright.plans.ingest import delivery_ledger
from starwright.reports import athletes, editions, medals, overview, physique
from starwright.schemas import ATHLETE
from starwright.sketches import cardinality, distribution
from starwright.sources.lakehouse import Lakehouse

# Maps each report input name to a function that resolves it from the lakehouse and its source.
_INPUTS: dict[str, Callable[[Lakehouse, DataFrame], Any]] = {
    "lakehouse": lambda lake, _: lake,
    "source": lambda _, source: source,
    "source as silver": lambda _, source: to_silver(source),
    "marks": lambda lake, _: lake.marks.read(),
    "silver": lambda lake, _: lake.silver.read(),
    "star": lambda lake, _: lake.star(),
    "athletes": lambda lake, _: lake.dimension(ATHLETE).read(),
}


@dataclass(frozen=True)
class Report:
    """A report function and the names of its inputs."""

    function: Callable[..., DataFrame]
    inputs: tuple[str, ...]

    @property
    def summary(self) -> str:
        return getdoc(self.function).splitlines()[0].replace("``", "")

    def run(self, lake: Lakehouse, source: DataFrame) -> DataFrame:
        return self.function(*(_INPUTS[name](lake, source) for name in self.inputs))


def _make_report(function: Callable[..., DataFrame], *inputs: str) -> Report:
    return Report(function, inputs)


REPORTS = {
    # Pre-run and post-run checks
    "deliveries": _make_report(delivery_ledger, "lakehouse"),
    "mark-status": _make_report(extraction.mark_status, "source", "marks"),
    "run-preview": _make_report(previews.run_preview, "source", "marks", "star"),
    "athlete-changes": _make_report(
        members.change_feed, "athletes", "source as silver"
    ),
    "reconciliation": _make_report(
        star_audits.reconciliation, "source as silver", "star"
    ),
    "dimension-keys": _make_report(star_audits.key_checks, "star"),
    "fact-keys": _make_report(star_audits.foreign_key_checks, "star"),
    # Source data, including late-arriving rows
    "extractions": _make_report(extraction.run_ledger, "source"),
    "missed-rows": _make_report(extraction.missed_rows, "source"),
    "date-ids": _make_report(extraction.date_id_checks, "source"),
    "columns": _make_report(source_audits.column_profile, "source"),
    "hot-keys": _make_report(distribution.hot_keys, "source"),
    "growth": _make_report(cardinality.track_growth, "lakehouse", "source"),
    "member-conflicts": _make_report(
        source_audits.member_conflicts, "source as silver"
    ),
    "grain-conflicts": _make_report(source_audits.grain_conflicts, "source as silver"),
    "replayed-keys": _make_report(members.replayed_keys, "source as silver"),
    # Silver layer
    "top-countries": _make_report(overview.top_countries, "silver"),
    "events-per-sport": _make_report(overview.events_per_sport, "silver"),
    "sport-sizes": _make_report(cardinality.distinct_per_sport, "silver"),
    "participation": _make_report(editions.participation, "silver"),
    "medal-trend": _make_report(editions.medal_trend, "silver"),
    "programme-changes": _make_report(editions.programme_changes, "silver"),
    "title-streaks": _make_report(editions.title_streaks, "silver"),
    "careers": _make_report(athletes.careers, "silver"),
    "athlete-history": _make_report(members.athlete_history, "silver"),
    "country-switches": _make_report(athletes.country_switches, "silver"),
    "return-cohorts": _make_report(athletes.return_cohorts, "silver"),
    "podiums-by-age": _make_report(athletes.podium_rates_by_age, "silver"),
    "bmi-outliers": _make_report(physique.outlying_measurements, "silver"),
    "bmi-percentiles": _make_report(distribution.bmi_percentiles, "silver"),
    "same-persons": _make_report(identities.same_persons, "silver"),
    "same-teams": _make_report(identities.same_teams, "silver"),
    "strength": _make_report(strength.strength_scores, "silver"),
    "medal-chances": _make_report(medal_chance.medal_chances, "silver"),
    "medal-forecast": _make_report(medal_forecast.forecast_awards, "silver"),
    "imputed-weights": _make_report(weights.impute_weights, "silver"),
    "body-types": _make_report(body_types.body_types, "silver"),
    # Star schema
    "medal-table": _make_report(medals.medal_table, "star"),
    "daily-standings": _make_report(medals.daily_standings, "star"),
    "medal-rollup": _make_report(medals.medal_rollup, "star"),
    "top-athletes": _make_report(medals.top_athletes, "star"),
    "sport-dominance": _make_report(medals.sport_dominance, "star"),
    "bmi-by-sport": _make_report(physique.bmi_by_sport, "star"),
}
