"""Test the audits on small inputs and against actual warehouse runs."""

from starwright import run_warehouse
from starwright.audits import extraction, members, previews
from starwright.schemas import ATHLETE
from tests.support.rows import (
    assert_rows,
    bag,
    make_row_for_day,
    make_silver_df,
    make_source_df,
)


def test_missed_rows_reports_late_arrivals_except_duplicates():
    source_df = make_source_df(
        make_row_for_day(1),
        make_row_for_day(1, load_no=2),
        make_row_for_day(1, load_no=2, medal="Gold"),
        make_row_for_day(1, load_no=2, id=2),
        make_row_for_day(1, date_id=None, id=3),
    )
    assert_rows(
        extraction.missed_rows(source_df),
        "id mark_at_arrival kind",
        [
            (1, "DT00001", "correction"),
            (2, "DT00001", "new_entry"),
            (3, None, "unmarked"),
        ],
    )


def test_reverting_to_previous_attributes_creates_new_version():
    weights = [80, 80, None, 80]
    silver_df = make_silver_df(
        *(
            make_row_for_day(day, weight=weight)
            for day, weight in enumerate(weights, start=1)
        )
    )
    assert_rows(
        members.athlete_history(silver_df),
        "version_no weight valid_from valid_to",
        [
            (1, 80, "DT00001", "DT00003"),
            (2, None, "DT00003", "DT00004"),
            (3, 80, "DT00004", None),
        ],
    )


def test_preview_and_replayed_keys_match_actual_runs(lake):
    initial_rows = [make_row_for_day(1, id=10), make_row_for_day(1, id=9)]
    all_rows = [
        *initial_rows,
        make_row_for_day(2, id=10, age=25),
        make_row_for_day(2, id=2),
        make_row_for_day(1, id=1, load_no=2),
    ]
    run_warehouse(lake, make_source_df(*initial_rows))
    assert_rows(
        previews.run_preview(make_source_df(*all_rows), lake.marks.read(), lake.star()),
        "table_name inserted updated",
        [
            ("dim_athlete", 1, 1),
            ("dim_date", 1, 0),
            ("dim_event", 0, 0),
            ("dim_country", 0, 0),
            ("fact_results", 2, 0),
        ],
    )

    run_warehouse(lake, make_source_df(*all_rows))
    assert lake.fact.read().count() == len(initial_rows) + 2
    replayed_df = members.replayed_keys(make_silver_df(*all_rows)).filter(
        "dimension = 'athlete'"
    )
    stored_df = lake.dimension(ATHLETE).read().selectExpr(ATHLETE.key, "string(id)")
    assert bag(replayed_df, "surrogate_key", "business_key") == bag(stored_df)
