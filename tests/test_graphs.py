"""Tests for connected components and strength scores against explicit edge-list references."""

from collections import Counter, defaultdict
from itertools import pairwise, permutations
from random import Random

import pytest

from starwright.graphs.identities import same_persons
from starwright.graphs.strength import athlete_strength_rank, strength_scores
from starwright.operators.components import connected_components
from tests.support.brute_force import (
    MEDAL_RANKS,
    complete,
    group_rows,
    read_source_rows,
)
from tests.support.rows import assert_rows, make_df, result, make_silver_df


def test_long_path_and_large_star_graph_each_form_one_component():
    path_nodes = Random(3).sample(range(300), 300)
    leaves = range(1000, 1200)
    edges_df = make_df(
        "a long, b long", [*pairwise(path_nodes), *((leaf, 5000) for leaf in leaves)]
    )
    assert_rows(
        connected_components(edges_df),
        "node component size",
        [
            *((node, 0, 300) for node in path_nodes),
            *((node, 1000, 201) for node in (*leaves, 5000)),
        ],
    )


def test_entity_resolution_links_ids_across_name_changes():
    silver_df = make_silver_df(
        result(id=3, name="Ada Vale"),
        result(id=2, name=" ADA VALE ", year=2005, age=28),
        result(id=2, name="Ada Moss", year=2009, age=32),
        result(id=1, name="ada moss"),
        result(id=4, name="Ada Vale", age=50),
        result(id=5, name=" "),
        result(id=6, name=""),
    )
    assert_rows(
        same_persons(silver_df),
        "id person_id id_count",
        [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1)],
    )


def brute_force_page_rank(rows, iterations=10):
    rows = complete(rows, "id", "games", "event")
    edges = defaultdict(Counter)
    for contest_rows in group_rows(rows, "games", "event").values():
        medal_ranks = {
            athlete: max(MEDAL_RANKS.get(row["medal"], 0) for row in athlete_rows)
            for (athlete,), athlete_rows in group_rows(contest_rows, "id").items()
        }
        for loser, winner in permutations(medal_ranks, 2):
            if medal_ranks[loser] < medal_ranks[winner]:
                edges[loser][winner] += 1

    athletes = {row["id"] for row in rows}
    scores = {athlete: 1 / len(athletes) for athlete in athletes}
    for _ in range(iterations):
        dangling_mass = sum(scores[athlete] for athlete in athletes - edges.keys())
        next_scores = {
            athlete: (0.15 + 0.85 * dangling_mass) / len(athletes)
            for athlete in athletes
        }
        for loser, winners in edges.items():
            for winner, weight in winners.items():
                next_scores[winner] += 0.85 * scores[loser] * weight / winners.total()
        scores = next_scores
    return scores


@pytest.mark.parametrize(
    "tables, broadcast_limit",
    [("sf0.001", "10MB"), ("awkward", "-1"), ("empty", "10MB")],
)
def test_strength_matches_brute_force_page_rank(
    spark, data_dirs, spark_settings, tables, broadcast_limit
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    scores = athlete_strength_rank(spark, data_dirs[tables]).collect()
    expected = brute_force_page_rank(read_source_rows(data_dirs[tables]))
    assert len(scores) == len(expected)
    assert dict(scores) == pytest.approx(expected, rel=1e-9)


def test_strength_propagates_through_medallist_who_lost_another_event():
    rows = [
        result(id=1, event="Sculls"),
        result(id=2, event="Sculls", medal="Gold"),
        result(id=2, event="Eights"),
        result(id=3, event="Eights", medal="Bronze"),
    ]
    scores = dict(strength_scores(make_silver_df(*rows), iterations=2).collect())
    assert scores == pytest.approx(brute_force_page_rank(rows, iterations=2))
    assert scores[1] < scores[2] < scores[3]


def test_strength_is_uniform_when_graph_has_no_edges():
    silver_df = make_silver_df(
        result(id=1), result(id=2), result(id=3, event="Solo", medal="Gold")
    )
    scores = dict(strength_scores(silver_df, iterations=2).collect())
    assert scores == pytest.approx(dict.fromkeys([1, 2, 3], 1 / 3))
