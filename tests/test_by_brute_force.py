"""Check reports and audits against Python reference implementations on sample and edge-case data."""

from collections import Counter, defaultdict
from datetime import date
from math import ceil
from re import fullmatch
from statistics import linear_regression

import pyarrow as pa
import pytest

from starwright.audits import extraction, members
from starwright.audits import source as source_audits
from starwright.audits import star as star_audits
from starwright.graphs import identities
from starwright.models import weights
from starwright.reports import athletes, editions, medals, overview, physique
from starwright.schemas import ATHLETE, DIMENSIONS, RESULT_COLUMNS
from starwright.session import run_concurrently
from tests.support.brute_force import (
    ATTRIBUTES,
    MEDAL_RANKS,
    complete,
    distinct,
    greatest,
    group_rows,
    latest_attributes,
    nulls_lowest,
    read_source_rows,
    read_denormalized_facts,
    table_rows,
)
from tests.support.sql import assert_same_table


def max_date_id(rows):
    return max(distinct(rows, "date_id"), default=[None])[0]


def above(rows, watermark):
    return [
        row
        for row in complete(rows, "date_id")
        if watermark is None or row["date_id"] > watermark
    ]


def mark_status(folder):
    watermarks = {
        row["source_name"]: row["last_load"]
        for row in table_rows(folder, "watermark_table")
    }
    rows = read_source_rows(folder)
    watermark = watermarks.get("source_data")
    pending = above(rows, watermark)
    dated_count = len(complete(rows, "date_id"))
    pending_counts = len(pending), len(distinct(pending, "date_id"))
    yield watermark, max_date_id(rows), *pending_counts, dated_count - len(
        pending
    ), len(rows) - dated_count


def run_ledger(folder):
    low_watermark = None
    for (load_no,), rows in sorted(
        group_rows(read_source_rows(folder), "load_no").items()
    ):
        extracted = above(rows, low_watermark)
        dated_count = len(complete(rows, "date_id"))
        high_watermark = max_date_id(extracted) if extracted else low_watermark
        yield load_no, low_watermark, high_watermark, len(rows), len(
            extracted
        ), dated_count - len(extracted), len(rows) - dated_count
        low_watermark = high_watermark


def date_ids(folder):
    def try_make_date(row):
        try:
            return date(row["year"], row["month"], row["day"])
        except (TypeError, ValueError):
            return None

    for (date_id,), rows in group_rows(read_source_rows(folder), "date_id").items():
        date_counts = Counter(map(try_make_date, rows))
        invalid_count = date_counts.pop(None, 0)
        most_common_date = min(
            date_counts, key=lambda day: (-date_counts[day], day), default=None
        )
        is_well_formed = bool(fullmatch("DT[0-9]{5}", date_id or ""))
        variant_count = len(group_rows(rows, "day", "month", "year"))
        yield date_id, len(
            rows
        ), is_well_formed, variant_count, invalid_count, most_common_date


def column_profile(folder):
    rows = read_source_rows(folder)
    for name in RESULT_COLUMNS:
        values = [row[name] for row in complete(rows, name)]
        value_stats = (
            str(min(values)),
            str(max(values)),
            max(len(str(value)) for value in values),
        )
        yield name, len(rows), len(rows) - len(values), len(set(values)), *value_stats


def reconciliation(folder):
    def get_medals_by_entry(rows, country_column, *order_by):
        key_columns = ("date_id", "id", "event", country_column)
        entries = group_rows(complete(rows, *key_columns), *key_columns)
        return {
            key: greatest(entry_rows, *order_by)["medal"]
            for key, entry_rows in entries.items()
        }

    source = get_medals_by_entry(read_source_rows(folder), "team", "load_no", "medal")
    gold = get_medals_by_entry(read_denormalized_facts(folder), "country", "medal")
    counts_by_date = defaultdict(lambda: [0, 0, 0, 0])
    for key in source | gold:
        in_both = key in source and key in gold
        counts_by_date[key[0]][
            source[key] != gold[key] if in_both else 2 + (key in gold)
        ] += 1
    return [(date_id, *counts) for date_id, counts in counts_by_date.items()]


def member_conflicts(folder):
    for dimension, (business_key, columns) in zip(DIMENSIONS, ATTRIBUTES.items()):
        for (member,), rows in group_rows(
            read_source_rows(folder), business_key
        ).items():
            rows_by_version = group_rows(rows, "date_id", "load_no")
            latest_rows = rows_by_version[
                max(rows_by_version, key=lambda version: nulls_lowest(*version))
            ]
            if (variant_count := len(group_rows(rows, *columns))) > 1:
                key_str = None if member is None else str(member)
                yield dimension.name, key_str, variant_count, len(rows), len(
                    group_rows(latest_rows, *columns)
                )


def change_feed(folder):
    incoming = latest_attributes(read_source_rows(folder), "id")
    rows_by_key_desc = sorted(
        table_rows(folder, "prior_dim_athlete"), key=lambda r: -r[ATHLETE.key]
    )
    existing = {row["id"]: row for row in rows_by_key_desc}
    yield from (
        (member, None, "new", None) for member in incoming.keys() - existing.keys()
    )
    for member, row in existing.items():
        incoming_attributes = zip(ATHLETE.attributes, incoming.get(member, ()))
        changed_columns = ",".join(
            name for name, value in incoming_attributes if value != row[name]
        )
        status = (
            "changed"
            if changed_columns
            else "unchanged" if member in incoming else "absent"
        )
        yield member, row[ATHLETE.key], status, changed_columns or None


def grain_conflicts(folder):
    for entry_key, rows in group_rows(read_source_rows(folder), *ATTRIBUTES).items():
        first, *later = sorted(
            rows, key=lambda row: nulls_lowest(row["load_no"], row["medal"])
        )
        if later:
            yield *entry_key, len(rows), len(group_rows(rows, "medal")), first[
                "medal"
            ], later[-1]["medal"]


def events_per_sport(folder):
    rows_by_sport = group_rows(read_source_rows(folder), "sport")
    counts = {
        sport: len(distinct(rows, "event")) for (sport,), rows in rows_by_sport.items()
    }
    ranked = sorted(counts, key=lambda sport: (-counts[sport], nulls_lowest(sport)))
    return [(sport, counts[sport], rank) for rank, sport in enumerate(ranked, 1)]


def top_athletes(folder):
    rows_by_key_desc = sorted(
        table_rows(folder, "prior_dim_athlete"), key=lambda r: -r[ATHLETE.key]
    )
    names_by_id = {row["id"]: row["name"] for row in rows_by_key_desc}
    medals_by_sport = defaultdict(lambda: defaultdict(list))
    for sport, athlete, medal, *_ in distinct(
        read_denormalized_facts(folder), "sport", "id", "medal", "year", "event"
    ):
        if medal in MEDAL_RANKS:
            medals_by_sport[sport][athlete].append(medal)
    for sport, medals_by_athlete in medals_by_sport.items():
        ranked = sorted(
            (-len(medals_won), -medals_won.count("Gold"), athlete)
            for athlete, medals_won in medals_by_athlete.items()
        )
        for rank, (neg_total, neg_golds, athlete) in enumerate(ranked[:5], 1):
            yield sport, rank, athlete, names_by_id[athlete], -neg_total, -neg_golds


def sport_dominance(folder):
    medal_counts = defaultdict(Counter)
    for sport, noc, medal, *_ in distinct(
        read_denormalized_facts(folder),
        "sport",
        "noc",
        "medal",
        "year",
        "event",
        "country",
    ):
        if medal in MEDAL_RANKS:
            medal_counts[sport][noc] += 1
    for sport, noc_counts in medal_counts.items():
        shares = {noc: count / noc_counts.total() for noc, count in noc_counts.items()}
        top_noc = min(noc_counts, key=lambda noc: (-noc_counts[noc], noc))
        yield sport, noc_counts.total(), len(noc_counts), top_noc, shares[top_noc], sum(
            s * s for s in shares.values()
        )


def participation(folder):
    for (games,), rows in group_rows(read_source_rows(folder), "games").items():
        athlete_count, *other_counts = (
            len(distinct(rows, name)) for name in ("id", "noc", "sport", "event")
        )
        female_count = len(
            distinct([row for row in rows if row["sex"] in ("F", "f")], "id")
        )
        yield games, athlete_count, female_count, *other_counts, (
            female_count / athlete_count if athlete_count else None
        )


def return_cohorts(folder):
    debut_years, athlete_counts = {}, Counter()
    for year, season, athlete in sorted(
        distinct(read_source_rows(folder), "year", "season", "id")
    ):
        athlete_counts[
            season, debut_years.setdefault((season, athlete), year), year
        ] += 1
    for (season, debut_year, year), count in athlete_counts.items():
        cohort_size = athlete_counts[season, debut_year, debut_year]
        yield season, debut_year, year, count, cohort_size, count / cohort_size


def podiums_by_age(folder):
    key_columns = ("sport", "age", "id", "games", "event")
    age_bands = defaultdict(list)
    for (sport, age, *_), rows in group_rows(
        complete(read_source_rows(folder), *key_columns), *key_columns
    ).items():
        if 10 <= age <= 79:
            age_bands[sport, age - age % 5].append(
                any(row["medal"] in MEDAL_RANKS for row in rows)
            )
    return [
        (*band, len(medal_flags), sum(medal_flags), sum(medal_flags) / len(medal_flags))
        for band, medal_flags in age_bands.items()
    ]


def outliers(folder):
    groups = defaultdict(list)
    for row in distinct(
        read_source_rows(folder), "sport", "sex", "id", "height", "weight"
    ):
        if height_m := row[3] / 100:
            groups[row[:2]].append((*row, row[4] / (height_m * height_m)))
    for rows in (rows for rows in groups.values() if len(rows) >= 20):
        sorted_bmis = sorted(row[-1] for row in rows)
        q1, q3 = (
            sorted_bmis[ceil(quartile * len(rows) / 4) - 1] for quartile in (1, 3)
        )
        lower_bound, upper_bound = q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1)
        yield from (
            (*row, q1, q3) for row in rows if not lower_bound <= row[-1] <= upper_bound
        )


def team_groups(folder):
    rows = read_source_rows(folder)
    groups = [({team}, set()) for (team,) in distinct(rows, "team")]
    for team, noc in distinct(rows, "team", "noc"):
        connected = [group for group in groups if team in group[0] or noc in group[1]]
        teams, codes = (set().union(*node_sets) for node_sets in zip(*connected))
        groups = [group for group in groups if group not in connected] + [
            (teams, codes | {noc})
        ]
    return [
        (team, min(teams), len(teams), len(codes))
        for teams, codes in groups
        for team in teams
    ]


def imputed_weights(folder):
    def fit_regression(training_rows):
        heights = [row[4] for row in training_rows]
        return len(set(heights)) > 1 and linear_regression(
            heights, [row[5] for row in training_rows]
        )

    valid_height_rows = [
        row for row in read_source_rows(folder) if 120 <= (row["height"] or 0) <= 230
    ]
    rows = group_rows(
        valid_height_rows, "id", "year", "sport", "sex", "height", "weight"
    )
    training_rows = [row for row in rows if 25 <= (row[5] or 0) <= 220]
    groups = defaultdict(list)
    for row in training_rows:
        groups[row[2:4]].append(row)
    group_models = {
        group: fit_regression(samples)
        for group, samples in groups.items()
        if len(samples) >= 20
    }
    global_model = fit_regression(training_rows)
    for row in (row for row in rows if row[5] is None):
        group_model = group_models.get(row[2:4])
        height = row[4]
        slope, intercept = group_model or global_model
        weight = slope * height + intercept
        yield *row[:5], "group" if group_model else "all", weight, weight / (
            height / 100
        ) ** 2


REFERENCE_IMPLEMENTATIONS = {
    extraction.watermark_status: mark_status,
    extraction.extract_run_ledger: run_ledger,
    extraction.date_id_audit: date_ids,
    source_audits.source_column_profile: column_profile,
    star_audits.source_gold_reconciliation: reconciliation,
    source_audits.dim_member_conflicts: member_conflicts,
    members.dim_athlete_change_feed: change_feed,
    source_audits.fact_grain_conflicts: grain_conflicts,
    overview.report_events_per_sport: events_per_sport,
    medals.star_top_athletes_per_sport: top_athletes,
    medals.star_sport_dominance: sport_dominance,
    editions.participation_by_games: participation,
    athletes.athlete_return_cohorts: return_cohorts,
    athletes.medal_rate_by_age: podiums_by_age,
    physique.bmi_outliers: outliers,
    identities.team_code_groups: team_groups,
    weights.weight_imputation_model: imputed_weights,
}


@pytest.fixture(scope="module", params=["sf0.01", "awkward"])
def folder(request, data_dirs):
    return data_dirs[request.param]


@pytest.fixture(scope="module")
def results(spark, folder):
    return run_concurrently(
        spark, lambda query: query(spark, folder).toArrow(), REFERENCE_IMPLEMENTATIONS
    )


@pytest.mark.parametrize("query", REFERENCE_IMPLEMENTATIONS)
def test_query_matches_reference_implementation(query, folder, results):
    expected = list(REFERENCE_IMPLEMENTATIONS[query](folder))
    assert expected
    column_names = results[query].column_names
    assert_same_table(
        results[query], pa.table([list(c) for c in zip(*expected)], names=column_names)
    )
