"""Tests for report edge cases, using datasets small enough to verify by hand."""

from starwright.operators.star import Star
from starwright.reports import athletes, editions, medals, overview, physique
from starwright.schemas import ATHLETE, COUNTRY, DATE, EVENT, FACT_SCHEMA
from tests.support.rows import assert_rows, make_df, result, make_silver_df

DIMENSION_ROWS = {
    # Surrogate keys 1 and 4 refer to the same athlete.
    ATHLETE: [
        (1, 10, "Ada", "F", 24, 200, 80, 20.0),
        (2, 20, "Bea", "F", 24, 200, 88, 22.0),
        (3, 30, "Cam", "F", 24, 200, 108, 27.0),
        (4, 10, "Ada again", "F", 24, 200, 240, 60.0),
    ],
    DATE: [(day, f"DT0000{day}", day, 8, 2001) for day in (1, 2, 3)],
    EVENT: [(1, "Sculls", "Rowing"), (2, "Eights", "Rowing"), (3, "Pairs", "Rowing")],
    COUNTRY: [(1, "Aland", "ALA"), (2, "Borea", "BOR"), (3, "Corva", "COR")],
}


def build_star_schema(*facts):
    """Build a star schema from (medal, athlete key, date key, event key, country key) tuples."""
    return Star(
        lambda: make_df(FACT_SCHEMA, facts),
        lambda dim: make_df(dim.schema, DIMENSION_ROWS[dim]),
    )


def test_top_countries_breaks_cutoff_ties_by_name_ascending():
    rows = [result(team=team, medal="NA") for team in ("b", "B", "a", "z", "z")]
    top_df = overview.top_countries(make_silver_df(*rows), places=3)
    assert_rows(top_df, "place country", enumerate(["z", "B", "a"], start=1))


def test_team_medal_counts_once_and_exact_ties_share_rank():
    team_facts = [("Gold", athlete_key, 1, 2, 1) for athlete_key in (1, 2, 3)]
    star = build_star_schema(
        *team_facts,
        ("Gold", 1, 1, 1, 2),
        ("Silver", 1, 1, 1, 3),
        ("Silver", 1, 1, 2, 3),
    )
    assert_rows(
        medals.medal_table(star),
        "noc total place",
        [("ALA", 1, 1), ("BOR", 1, 1), ("COR", 2, 3)],
    )


def test_standings_carry_nation_forward_on_days_without_medals():
    star = build_star_schema(
        ("Gold", 1, 1, 1, 1), ("Gold", 2, 2, 2, 2), ("Gold", 2, 3, 3, 2)
    )
    assert_rows(
        medals.daily_standings(star),
        "date_id noc medals_today medals_so_far place",
        [
            ("DT00001", "ALA", 1, 1, 1),
            ("DT00002", "ALA", 0, 1, 1),
            ("DT00002", "BOR", 1, 1, 1),
            ("DT00003", "ALA", 0, 1, 2),
            ("DT00003", "BOR", 1, 2, 1),
        ],
    )


def test_rollup_separates_subtotals_from_unmatched_keys_and_counts_distinct_athletes():
    star = build_star_schema(("Gold", 1, 1, 1, 1), (None, 4, 1, 1, 99))
    assert_rows(
        medals.medal_rollup(star).filter("depth >= 2"),
        "depth noc entries medal_rows athletes",
        [(3, "ALA", 1, 1, 1), (3, None, 1, 0, 1), (2, None, 2, 1, 1)],
    )


def test_median_bmi_deduplicates_athletes_keeping_lowest_surrogate_key():
    star = build_star_schema(
        (None, 4, 1, 1, 1), (None, 4, 1, 2, 1), (None, 3, 1, 1, 1), ("Gold", 2, 1, 1, 1)
    )
    assert_rows(
        physique.bmi_by_sport(star),
        "medallist athletes median_bmi",
        [(False, 2, 23.5), (True, 1, 22.0)],
    )


def test_title_streak_spans_years_without_event_but_ends_on_loss():
    winners = {2001: "ALA", 2009: "ALA", 2013: "BOR", 2017: "ALA"}
    rows = [result(year=year, noc=noc, medal="Gold") for year, noc in winners.items()]
    streaks_df = editions.title_streaks(make_silver_df(*rows))
    assert_rows(streaks_df, "noc first_year last_year titles", [("ALA", 2001, 2009, 2)])


def test_programme_changes_detects_added_dropped_and_returned_events():
    years_by_event = {"Sculls": (1, 2, 3, 4), "Eights": (2, 4)}
    rows = [
        result(event=event, year=year)
        for event, years in years_by_event.items()
        for year in years
    ]
    assert_rows(
        editions.programme_changes(make_silver_df(*rows)),
        "year status",
        [(2, "added"), (3, "dropped"), (4, "returned")],
    )


def test_previous_awards_is_zero_when_nation_missed_previous_edition():
    rows = [
        result(year=1, medal="Gold"),
        result(year=2, noc="BOR"),
        result(year=3, medal="Gold"),
    ]
    assert_rows(
        editions.medal_trend(make_silver_df(*rows)).filter("noc = 'NOL'"),
        "year previous_year previous_awards gain",
        [(1, None, None, None), (3, 2, 0, 1)],
    )


def test_main_sport_uses_distinct_starts_not_row_count():
    rows = [
        *5 * [result()],
        *(result(sport="Sailing", event=event) for event in ("Star", "Finn")),
    ]
    assert_rows(
        athletes.careers(make_silver_df(*rows)), "starts main_sport", [(3, "Sailing")]
    )


def test_noc_comparison_is_case_insensitive_for_ascii_only():
    codes = ["ala", "ALA", "åla", "ÅLA"]
    rows = [result(year=year, noc=noc) for year, noc in enumerate(codes)]
    switches_df = athletes.country_switches(make_silver_df(*rows))
    assert_rows(switches_df, "from_noc to_noc", [("ALA", "åLA"), ("åLA", "ÅLA")])
