"""Tests for friend suggestions based on mutual friends."""

import random

import pytest

from highstreet.network.word_of_mouth import people_you_may_know
from highstreet.operators.votes import recommend_by_friend_votes
from highstreet.specs import spec_sql
from highstreet.workspace import materialize
from tests.support.comparing import assert_meets_spec, diff_tables, rows, run_sql
from tests.support.measuring import measured
from tests.support.tables import make_df, profile


def test_mutual_friend_counts_are_exact_without_expanding_hub_pairs(spark, tables):
    users = [f"u{i:02}" for i in range(30)]
    data_dir = tables(
        user_profiles=[
            *(profile(user) for user in users),
            profile("hub", *users, "hub", "unknown"),
            profile("Hub", *users[:20]),
            profile("u00", "u01", "u01"),
            profile("quiet", "u00", "u19", "u29"),
        ]
    )
    actual = people_you_may_know(spark, data_dir, prolific=10).toArrow()
    u00_rows = sorted(
        row[1:] for row in zip(*actual.to_pydict().values()) if row[0] == "u00"
    )
    assert u00_rows == [
        (1, "u19", 3),
        (2, "u02", 2),
        (3, "u03", 2),
        (4, "u04", 2),
        (5, "u05", 2),
    ]
    assert diff_tables(actual, run_sql(spec_sql(people_you_may_know), data_dir)) == []


def test_avoids_shuffling_one_row_per_two_hop_path(spark, tables):
    rng = random.Random(1)
    users = [f"u{i}" for i in range(2000)]
    data_dir = tables(
        user_profiles=[profile(user, *rng.sample(users, 30)) for user in users]
    )
    with measured(spark) as usage:
        assert_meets_spec(people_you_may_know, spark, data_dir)
    assert usage.shuffled_rows < len(users) * 60 * 60 / 5


@pytest.mark.parametrize("prolific", [6, 14])
def test_keeps_candidates_that_reach_top_k_only_through_hub_votes(
    spark, tables, prolific
):
    rng = random.Random(2)
    users = [f"u{i}" for i in range(80)]
    profiles = [profile(user, *rng.sample(users, rng.randrange(12))) for user in users]
    assert_meets_spec(
        people_you_may_know, spark, tables(user_profiles=profiles), prolific=prolific
    )


def test_join_with_few_hubs_does_not_shuffle_friendships(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "16k")
    rng, nodes = random.Random(3), range(1, 5000)
    pairs = {(src, dst) for src in nodes for dst in rng.sample(nodes, 8) if dst != src}
    pairs |= {(0, node) for node in nodes[:300]}
    edges = pairs | {pair[::-1] for pair in pairs}
    friends_df = materialize(
        make_df(spark, "node long, neighbour long", edges).coalesce(1)
    )
    known_items_df = friends_df.selectExpr("node", "neighbour AS item", "true AS liked")
    with measured(spark) as usage:
        assert recommend_by_friend_votes(
            friends_df, known_items_df, 1, 100, 2
        ).collect()
    assert usage.shuffled_rows < 6 * len(edges)


@pytest.mark.parametrize("prolific", [1, 100])
def test_null_duplicate_and_empty_profiles_add_no_mutual_friends(
    spark, tables, prolific
):
    four_cycle = [profile("a", "b", "c"), profile("d", "b", "c", "c")]
    edge_cases = [
        profile(None, "a", "d"),
        profile("b") | {"friends": None},
        profile("c") | {"friends": ""},
        profile("alone", "alone", "unknown"),
    ]
    data_dir = tables(user_profiles=[*four_cycle, *four_cycle, *edge_cases])
    assert rows(people_you_may_know(spark, data_dir, prolific=prolific)) == [
        (user, 1, candidate, 2) for user, candidate in zip("abcd", "dcba")
    ]


def test_empty_input_returns_no_suggestions(spark, tables):
    assert rows(people_you_may_know(spark, tables())) == []


@pytest.mark.parametrize("prolific", [2, 100])
def test_excludes_known_items_regardless_of_liked_flag(spark, prolific):
    friends_df = make_df(
        spark, "node long, neighbour long", [(1, 9), (None, 9), (2, 9), (2, None)]
    )
    ratings = [(10, True), (11, False), (12, None)]
    known_items = [(node, *rating) for node in (1, None) for rating in ratings]
    known_items += [(9, item, True) for item in range(10, 14)]
    known_items = make_df(spark, "node long, item long, liked boolean", known_items)
    result_df = recommend_by_friend_votes(friends_df, known_items, 4, prolific)
    assert rows(result_df, "node", "item") == [
        (None, 13),
        (1, 13),
        (2, 10),
        (2, 11),
        (2, 12),
        (2, 13),
    ]
