"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from starwright.plans.ingest import load_deliveries
from starwright.sketches import cardinality, distribution
from tests.support.brute_force import complete, group_rows, read_source_rows
from tests.support.rows import (
    HEADER,
    assert_rows,
    make_lines_df,
    make_row_for_day,
    make_csv_record,
    make_source_df,
)


@pytest.fixture(params=["sf0.01", "awkward", "empty"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


def assert_approx_distinct_count(estimate, values):
    exact = len(set(values) - {None})
    assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def test_distinct_counts_per_sport(spark, data_dir):
    estimates = cardinality.approx_distinct_per_sport(spark, data_dir).collect()
    rows_by_sport = group_rows(read_source_rows(data_dir), "sport")
    assert Counter((estimate.sport,) for estimate in estimates) == Counter(
        list(rows_by_sport)
    )
    for estimate in estimates:
        rows = rows_by_sport[estimate.sport,]
        assert estimate.row_count == len(rows)
        assert_approx_distinct_count(
            estimate.approx_events, (row["event"] for row in rows)
        )
        assert_approx_distinct_count(
            estimate.approx_athletes, (row["id"] for row in rows)
        )


def test_cumulative_dimension_growth_per_load(spark, data_dir):
    estimates = sorted(cardinality.approx_dimension_growth(spark, data_dir).collect())
    rows_by_load, cumulative_rows = (
        group_rows(read_source_rows(data_dir), "load_no"),
        [],
    )
    assert [(estimate.load_no,) for estimate in estimates] == sorted(rows_by_load)
    for estimate in estimates:
        cumulative_rows += rows_by_load[estimate.load_no,]
        assert estimate.rows_so_far == len(cumulative_rows)
        assert_approx_distinct_count(
            estimate.events_so_far, (row["event"] for row in cumulative_rows)
        )
        assert_approx_distinct_count(
            estimate.athletes_so_far, (row["id"] for row in cumulative_rows)
        )


def test_growth_tracking_does_not_require_rows_from_earlier_loads(lake):
    cardinality.track_growth(
        lake,
        make_source_df(make_row_for_day(1, id=1), make_row_for_day(1, id=2, event="")),
    )
    growth_df = cardinality.track_growth(
        lake, make_source_df(make_row_for_day(2, id=2), make_row_for_day(2, id=3))
    )
    columns = "load_no rows_so_far athletes_so_far events_so_far"
    assert_rows(growth_df, columns, [(1, 2, 2, 2), (2, 4, 3, 2)])


def test_growth_reflects_redelivery_that_shrinks_or_empties_earlier_loads(lake):
    def load_and_track_growth(deliveries):
        lines = {
            delivery_key: [HEADER, *(make_csv_record(id=n) for n in ids)]
            for delivery_key, ids in deliveries.items()
        }
        load_deliveries(lake, make_lines_df(lines))
        return cardinality.track_growth(lake, lake.source.read())

    load_and_track_growth({("a.csv", 1): [1, 2, 3], ("b.csv", 1): [4]})
    load_and_track_growth({("c.csv", 1): [5, 6]})
    growth_df = load_and_track_growth({("a.csv", 2): [1], ("c.csv", 2): [4]})
    assert_rows(
        growth_df, "load_no rows_so_far athletes_so_far", [(1, 1, 1), (3, 3, 2)]
    )


def test_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    estimates = distribution.approx_bmi_quantiles(spark, data_dir).toArrow().to_pylist()
    non_null_rows = complete(read_source_rows(data_dir), "height", "weight")
    groups = group_rows(
        (r for r in non_null_rows if r["height"] > 0 and r["weight"] > 0),
        "sport",
        "sex",
    )
    assert group_rows(estimates, "sport", "sex").keys() == groups.keys()

    for group_key, group_estimates in group_rows(estimates, "sport", "sex").items():
        measurements = [
            (row["weight"], row["height"] / 100) for row in groups[group_key]
        ]
        bmi_values = sorted(
            weight / (height_m * height_m) for weight, height_m in measurements
        )
        percentiles, approx_values = zip(
            *sorted((row["pct"], row["approx_bmi"]) for row in group_estimates)
        )
        assert percentiles == distribution.PERCENTILES and list(
            approx_values
        ) == sorted(approx_values)
        assert {row["row_count"] for row in group_estimates} == {len(bmi_values)}
        for percentile, value in zip(percentiles, approx_values):
            min_rank = bisect_left(bmi_values, value) + 1
            max_rank = bisect_right(bmi_values, value)
            tolerance = 0.01 * len(bmi_values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= len(bmi_values) * percentile / 100
                <= max_rank + tolerance
            )


def test_all_hot_keys_are_detected_and_counted(spark, data_dir):
    rows = read_source_rows(data_dir)
    expected = [
        (column, str(value), count)
        for column in distribution.KEY_COLUMNS
        for value, count in Counter(
            row[column] for row in complete(rows, column)
        ).items()
        if count * 500 >= len(rows)
    ]
    hot_keys_df = distribution.approx_hot_keys(spark, data_dir)
    assert_rows(hot_keys_df, "column_name key_value approx_rows", expected)
