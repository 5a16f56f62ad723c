"""Tests comparing sketch-based approximate reports with exact results."""

from collections import defaultdict
from itertools import combinations

import pytest

from highstreet.estimates import audiences, phrases, quantiles
from tests.support.comparing import rows, fetch_sql_rows


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_within_rank_tolerance(estimate, sorted_values, quantile):
    ranks = (
        rank for rank, x in enumerate(sorted_values, 1) if x == pytest.approx(estimate)
    )
    return any(
        abs(rank - quantile * len(sorted_values)) <= len(sorted_values) / 100 + 1
        for rank in ranks
    )


def test_estimates_distinct_reviewers_per_city_and_year(spark, data_dir):
    exact = fetch_sql_rows(
        """SELECT city, year(day), count(DISTINCT user_id)
           FROM single_reviews JOIN business_cities USING (business_id)
           WHERE user_id IS NOT NULL AND day IS NOT NULL GROUP BY ROLLUP (city, year(day))""",
        data_dir,
    )
    actual = rows(audiences.approx_distinct_reviewers(spark, data_dir))
    expected = {(city, year): reviewer_count for city, year, reviewer_count in exact}
    assert {row[1:3]: row[3] for row in actual} == pytest.approx(
        expected, rel=0.05, abs=2
    )
    assert {(level, city is None, year is None) for level, city, year, _ in actual} == {
        ("city_year", False, False),
        ("city", False, True),
        ("all", True, True),
    }


def test_estimates_audience_overlap_for_every_category_pair(spark, data_dir):
    audience = defaultdict(set)
    query = "SELECT category, user_id FROM reviewed JOIN business_categories USING (business_id)"
    for category, user in fetch_sql_rows(query, data_dir):
        audience[category].add(user)

    actual = rows(audiences.approx_category_audience_overlap(spark, data_dir))
    assert [row[:2] for row in actual] == list(combinations(sorted(audience), 2))
    for left, right, union_size, intersection_size in actual:
        exact = len(audience[left] | audience[right]), len(
            audience[left] & audience[right]
        )
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=max(2, 0.05 * exact[0])
        )
        assert 0 <= intersection_size <= union_size


def test_popularity_percentiles_are_within_rank_tolerance(spark, data_dir):
    query = """SELECT city, list(popularity_score ORDER BY popularity_score)
                FROM established WHERE stars IS NOT NULL GROUP BY city"""
    scores_by_city = dict(fetch_sql_rows(query, data_dir))
    actual = rows(quantiles.approx_popularity_quantiles(spark, data_dir))
    assert len(actual) == 5 * len(scores_by_city)
    for city, percentile, count, score in actual:
        assert count == len(scores_by_city[city])
        assert is_within_rank_tolerance(score, scores_by_city[city], percentile / 100)


def test_balanced_tiers_split_at_tertiles(spark, data_dir):
    tiers_df = quantiles.approx_balanced_user_tiers(spark, data_dir)
    actual = rows(tiers_df, "activity_score", "user_tier")
    scores, tier_names = zip(*actual)
    assert [(len(actual),)] == fetch_sql_rows(
        "SELECT count(*) FROM active_profiles", data_dir
    )
    assert list(tier_names) == sorted(tier_names, key=["Low", "Medium", "High"].index)
    max_score_by_tier = dict(zip(tier_names, scores))
    assert is_within_rank_tolerance(max_score_by_tier["Low"], scores, 1 / 3)
    assert is_within_rank_tolerance(max_score_by_tier["Medium"], scores, 2 / 3)


def test_finds_all_frequent_phrases_with_counts_within_tolerance(spark, data_dir):
    query = """SELECT array_to_string(words[place:place + 2], ' '), count(*)
                FROM (SELECT words, unnest(range(1, len(words) - 1)) AS place
                      FROM (SELECT regexp_extract_all(lower(text), '[a-z]+') AS words
                            FROM single_reviews))
                GROUP BY ALL"""
    exact = dict(fetch_sql_rows(query, data_dir))
    total = sum(exact.values())
    actual = dict(rows(phrases.approx_frequent_phrases(spark, data_dir)))
    assert actual.keys() >= {
        phrase for phrase, count in exact.items() if count >= total / 1000
    }
    assert min(exact[phrase] for phrase in actual) >= total / 2000
    assert actual == pytest.approx(
        {phrase: exact[phrase] for phrase in actual}, abs=total / 5000
    )
