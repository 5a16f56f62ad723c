"""Tests for cleaning, scoring and summarising businesses, check-ins, tips and users."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from highstreet.functions.sentiment import word_list_scorer
from highstreet.operators import businesses, checkins, tips, users
from tests.support.comparing import rows
from tests.support.tables import make_df, listing, profile, table, tip, visits


def cleaned(spark, *listings, **options):
    return businesses.clean_businesses(table(spark, "businesses", listings), **options)


def build_histograms(spark, *records):
    return checkins.visit_histograms(
        checkins.explode_check_ins(table(spark, "checkins", records))
    )


def test_keeps_only_complete_open_listings_with_enough_reviews(spark):
    invalid = [
        *(listing() | {field: None} for field in businesses.REQUIRED_FIELDS),
        *(listing(is_open=is_open) for is_open in (0, 2, None)),
        listing(review_count=100),
        listing(latitude=math.nan),
        listing(longitude=math.nan),
    ]
    valid = [
        listing("a", review_count=101),
        listing("c", hours={}, name="", categories=""),
        listing("d", stars=None, city=None),
    ]
    assert rows(cleaned(spark, *invalid, *valid, valid[0]), "business_id") == list(
        zip("aacd")
    )


@pytest.mark.parametrize(
    ("separator", "expected"),
    [(", ", (["A,B", "C"], "A,B", 206.0)), (",", (["A", "B", " C"], "A", 207.0))],
)
def test_scores_listings_with_either_category_separator(spark, separator, expected):
    scored_df = cleaned(spark, listing(categories="A,B, C"), separator=separator)
    columns = [
        "categories",
        "main_category",
        "suggestion_probability",
        "popularity_score",
    ]
    assert rows(scored_df, *columns) == [(*expected, 800.0)]


def test_ties_share_a_rank_and_unrated_listings_rank_last(spark):
    stars = {"a": 5.0, "b": 5.0, "c": 3.0, "d": None, "e": None}
    listings = [
        listing(business_id, stars=rating) for business_id, rating in stars.items()
    ]
    ranked_df = businesses.rank_businesses(
        cleaned(spark, *listings, listing("f", city=None, stars=1))
    )
    assert rows(
        ranked_df, "business_id", "popularity_rank_city", "normalized_popularity"
    ) == [
        *(("a", 1, 1.0), ("b", 1, 1.0), ("c", 3, 0.5)),
        *(("d", 4, None), ("e", 4, None), ("f", 1, 0.0)),
    ]


def test_normalized_popularity_is_null_when_all_scores_are_equal(spark):
    ranked_df = businesses.rank_businesses(cleaned(spark, listing("a"), listing("b")))
    assert rows(ranked_df, "normalized_popularity") == [(None,), (None,)]


def test_summaries_count_unrated_listings_but_exclude_them_from_averages(spark):
    scored_df = cleaned(
        spark, listing(stars=2), listing(stars=None), listing(city=None)
    )
    assert rows(businesses.summarise_cities(scored_df)) == [
        (None, 1, 4.0, 200, 800.0, 800.0),
        ("Ashby", 2, 2.0, 400, 400.0, 400.0),
    ]
    assert rows(businesses.summarise_categories(scored_df)) == [("Food", 3, 3.0, 600)]


def test_explodes_every_list_element_into_a_check_in(spark):
    records = [
        visits("a", "2021-03-14 02:30:00", "junk"),
        visits("b", ""),
        {"business_id": "c"},
    ]
    assert rows(checkins.explode_check_ins(table(spark, "checkins", records))) == [
        ("a", None, None, None),
        ("a", datetime(2021, 3, 14, 2, 30), date(2021, 3, 14), 2),
        ("b", None, None, None),
    ]


def test_aggregates_months_across_years_and_records(spark):
    first_record = visits("a", "2020-05-01 10:00:00", "2020-06-01 10:00:00")
    histograms = build_histograms(
        spark, first_record, visits("a", "2021-05-01 10:00:00", "junk")
    )
    assert rows(checkins.totals(histograms)) == [("a", 4)]
    expected = [("a", None, 1, 25.0), ("a", 5, 2, 50.0), ("a", 6, 1, 25.0)]
    assert rows(checkins.monthly_shares(histograms)) == expected


def test_ties_return_all_peak_hours_but_one_peak_weekday(spark):
    histograms = build_histograms(
        spark, visits("a", "2024-01-01 09:00:00", "2024-01-05 18:00:00", "junk")
    )
    assert rows(checkins.peak_hours(histograms)) == [
        ("a", None, 1),
        ("a", 9, 1),
        ("a", 18, 1),
    ]
    assert rows(checkins.weekday_counts(histograms)) == [
        ("a", None, 1, None),
        ("a", "Friday", 1, "Friday"),
        ("a", "Monday", 1, None),
    ]


def test_keeps_tips_since_2017_with_date_or_timestamp(spark):
    dates = [
        "2016-12-31 23:59:59",
        "2017-01-01",
        "2017-05-06 11:22:33",
        "junk",
        "2019-02-30",
        None,
    ]
    raw_df = table(
        spark, "tips", [*(tip("", date=date_str) for date_str in dates), tip(None)]
    )
    assert rows(tips.clean_tips(raw_df), "date") == [
        (date(2017, 1, 1),),
        (date(2017, 5, 6),),
    ]
    assert rows(tips.count_tips(tips.clean_tips(raw_df))) == [("b", 2)]


def test_labels_tips_with_vibe_keywords_sentiment_and_code_point_length(spark):
    scorer = word_list_scorer({"cool": 0.5})
    labelled_df = tips.label_tips(table(spark, "tips", [tip("COOL 😀")]), scorer)
    assert rows(labelled_df, "vibe_keywords", "sentiment_score", "tip_length") == [
        (["chill"], 1, 6)
    ]


def test_active_users_have_over_twenty_reviews_and_at_least_ten_friends(spark):
    friend_ids = "abcdefghij"
    profiles = [
        profile("kept", *friend_ids, review_count=21, name=""),
        profile("few reviews", *friend_ids, review_count=20),
        profile("few friends", *friend_ids[:9]),
        profile("corrupt", *friend_ids, review_count=2**32 + 50),
        profile("nameless", *friend_ids, name=None),
        profile("listless", friends=None),
    ]
    scored_df = users.score_users(
        users.clean_users(table(spark, "user_profiles", profiles))
    )
    expected_score = pytest.approx(math.log(22 * 11))
    assert rows(scored_df) == [("kept", "", 21, 10, expected_score, "High")]
    assert rows(users.summarise_tiers(scored_df)) == [
        ("High", 1, 21.0, 10.0, expected_score)
    ]


def test_tier_upper_bound_is_inclusive(spark):
    scores_df = make_df(spark, "score double", zip([None, 2.0, 2.01, 4.0, 4.01]))
    tiers = rows(scores_df.withColumn("tier", users.tier(F.col("score"))))
    assert [name for _, name in tiers] == ["Low", "Low", "Medium", "Medium", "High"]
