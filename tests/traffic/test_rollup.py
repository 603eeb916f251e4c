"""The rollup counts distinct athletes without expanding to one row per athlete per grouping level."""

from starwright.reports.medals import medal_rollup
from starwright.schemas import ATHLETE, COUNTRY, DATE, EVENT, FACT_SCHEMA
from tests.support.crowds import SKEW_ROW_COUNT, generate_bulk_rows
from tests.support.lakes import store_members
from tests.support.rows import assert_rows
from tests.support.traffic import traffic_of


def test_rollup_shuffles_facts_once_for_all_grouping_levels(
    spark, lake, spark_settings
):
    spark_settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"})
    lake.dimension(ATHLETE).replace(
        generate_bulk_rows().selectExpr("*", "id AS dim_athlete_key", "20D AS bmi")
    )
    store_members(lake, DATE, (1, "DT00001", 1, 8, 2001))
    store_members(lake, EVENT, (0, "Sculls", "Rowing"))
    store_members(lake, COUNTRY, (1, "Norland", "NOL"))
    athlete_key_expr = "CASE WHEN id < 30000 THEN id DIV 2 WHEN id < 35000 THEN 0 END"
    facts_df = spark.range(SKEW_ROW_COUNT).selectExpr(
        "IF(id < 10, 'Gold', NULL)", athlete_key_expr, "1", "id % 2", "1"
    )
    lake.fact.replace(facts_df.toDF(*FACT_SCHEMA.names))

    expected = [
        (0, None, None, None, SKEW_ROW_COUNT, 10, 15_000),
        (1, 2001, None, None, SKEW_ROW_COUNT, 10, 15_000),
    ]
    for sport in ("Rowing", None):
        expected += [
            (depth, 2001, sport, noc, 20_000, 5, 15_000)
            for depth, noc in ((2, None), (3, "NOL"))
        ]
    with traffic_of(spark) as metrics:
        report_df = medal_rollup(lake.star())
        assert_rows(
            report_df, "depth year sport noc entries medal_rows athletes", expected
        )
    assert metrics.shuffled_rows < SKEW_ROW_COUNT
