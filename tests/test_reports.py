"""Boundary tests for reports, checked against hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from highstreet.feeds import merging
from highstreet.network import word_of_mouth
from highstreet.reports import audience, listings, opinions, quality
from highstreet.reports import visits as visit_reports
from tests.support.comparing import rows
from tests.support.tables import (
    DEFAULT_TIMESTAMP,
    feed_line,
    listing,
    profile,
    review,
    tip,
    visits,
)


def after(days, seconds=0):
    return str(datetime.fromisoformat(DEFAULT_TIMESTAMP) + timedelta(days, seconds))


def test_recent_rating_window_is_exactly_90_days(spark, tables):
    records = [
        ("a", 0, 0, 1),
        ("b", 0, 0, 3),
        ("c", 90, 0, 5),
        ("d", 90, 1, 2),
        ("e", 400, 0, 2),
    ]
    reviews = [
        review(key, date=after(*offset), stars=stars) for key, *offset, stars in records
    ]
    history_df = opinions.business_rating_history(spark, tables(reviews=reviews * 2))
    assert rows(
        history_df, "review_id", "prior_reviews", "prior_rating", "recent_rating"
    ) == [
        ("a", 0, None, None),
        ("b", 0, None, None),
        ("c", 2, 2.0, 2.0),
        ("d", 3, 3.0, 5.0),
        ("e", 4, 2.75, None),
    ]


def test_rating_shift_is_detected_in_correct_month(spark, tables):
    reviews = [
        review(str(i), date=after(10 * i), stars=5 if i < 13 else 2) for i in range(40)
    ]
    (shift,) = rows(opinions.business_rating_shifts(spark, tables(reviews=reviews)))
    assert shift[:6] == ("b", date(2020, 10, 1), 13, 5.0, 27, 2.0)
    assert shift[6] < -4 and shift[7]


def test_stable_ratings_have_no_significant_shift(spark, tables):
    reviews = [review(str(i), date=after(10 * i), stars=3 + i % 2) for i in range(40)]
    result_df = opinions.business_rating_shifts(spark, tables(reviews=reviews))
    assert rows(result_df, "is_significant") == [(False,)]


def test_rating_reconciliation_uses_latest_review_per_user(spark, tables):
    reviews = [review(user_id, user_id=user_id, stars=3) for user_id in "uvwxy"]
    superseded = [review("old", stars=1, date=after(-1)), review("a-tie", stars=1)]
    data_dir = tables(
        reviews=reviews + superseded, businesses=[listing("b"), listing("c")]
    )
    assert rows(quality.business_rating_reconciliation(spark, data_dir)) == [
        ("b", 4.0, 5, 3.0, "overrated"),
        ("c", 4.0, 0, None, "unknown"),
    ]


def test_business_is_dormant_when_inactive_for_over_a_year(spark, tables):
    data_dir = tables(
        businesses=[
            *map(listing, ["awake", "dormant", "silent"]),
            listing("shut", is_open=0),
        ],
        tips=[tip(business_id="unlisted", date=after(366))],
        checkins=[visits("awake", "junk", after(1)[:10]), visits(None, after(900))],
        reviews=[review("r", business_id="dormant")],
    )
    expected = [("dormant", date(2020, 6, 1), 366), ("silent", None, None)]
    assert rows(quality.dormant_open_businesses(spark, data_dir)) == expected


def test_spike_requires_four_weeks_of_history_and_four_times_baseline(spark, tables):
    checkins = [
        visits("spike", *[after(0)] * 35, *[after(28)] * 5),
        visits("too busy", *[after(0)] * 36, *[after(28)] * 5),
        visits("too new", after(1), *[after(28)] * 5),
    ]
    result_df = visit_reports.checkin_spike_days(spark, tables(checkins=checkins))
    assert rows(result_df) == [("spike", date(2020, 6, 29), 5, 1.25)]


def test_trending_businesses_compares_consecutive_90_day_windows(spark, tables):
    checkins = [visits("b", *map(after, [0, -89, -89, -90, -179, -180]))]
    df = visit_reports.trending_businesses(
        spark, tables(checkins=checkins, businesses=[listing()])
    )
    assert rows(df) == [("Ashby", 1, "b", 3, 2)]


def test_monthly_growth_fills_missing_months(spark, tables):
    checkins = [visits("b", *[after(0)] * 3, *[after(365)] * 6)]
    monthly_rows = rows(
        visit_reports.checkin_monthly_growth(spark, tables(checkins=checkins))
    )
    actual = [row[2:] for row in monthly_rows]
    first_three_months = [(3, 3.0, None), (0, 1.5, None), (0, 1.0, None)]
    assert actual == [*first_three_months, *[(0, 0.0, None)] * 9, (6, 2.0, 1.0)]


def test_inferred_hours_span_midnight_and_ignore_outliers(spark, tables):
    timestamps = [f"2020-01-01 {hour:02}:30:00" for hour in [22, 23, 1] * 7 + [12]]
    data_dir = tables(
        checkins=[visits(key, *timestamps) for key in ("bar", "stated", "unlisted")],
        businesses=[listing("bar", hours={"monday": "late"}), listing("stated")],
    )
    assert rows(visit_reports.inferred_opening_hours(spark, data_dir)) == [
        ("bar", 22, 2, 22)
    ]


def test_review_is_friend_led_1_to_90_days_after_friend_review(spark, tables):
    days = {
        "leader": 0,
        "same day": 0,
        "next day": 1,
        "in time": 90,
        "late": 91,
        "stranger": 5,
    }
    reviews = [
        review(user_id, user_id=user_id, date=after(day))
        for user_id, day in days.items()
    ]
    profiles = [profile(user_id, "leader") for user_id in days if user_id != "stranger"]
    df = word_of_mouth.friend_led_reviews(
        spark, tables(reviews=reviews, user_profiles=profiles)
    )
    assert rows(df) == [("b", 6, 2, pytest.approx(1 / 3))]


def test_home_city_ties_are_broken_alphabetically(spark, tables):
    data_dir = tables(
        reviews=[review("1", stars=5), *[review("2", business_id="c", stars=1)] * 2],
        businesses=[listing("b"), listing("c", city="Brook")],
    )
    expected = [("Ashby", 1, 0, 5.0, None), ("Brook", 0, 1, None, 1.0)]
    assert rows(audience.locals_versus_visitors(spark, data_dir)) == expected


def test_topic_sentiment_counts_each_sentence_once_per_topic(spark, tables):
    terms = [("soup", "food"), ("bread", "food"), ("soup", "lunch")]
    data_dir = tables(
        reviews=[
            review("r", text="Good soup, good BREAD! Bad bread. Bad bread. Soup? Good")
        ]
        * 2,
        topic_terms=[{"term": term, "topic": topic} for term, topic in terms],
        sentiment_words=[
            {"word": "good", "polarity": 0.5},
            {"word": "bad", "polarity": -0.5},
        ],
    )
    expected = [("b", "food", 4, 1, 2, 1), ("b", "lunch", 2, 1, 0, 1)]
    assert rows(opinions.review_topic_sentiment(spark, data_dir)) == expected


def test_frequent_itemsets_are_capped_at_four_categories(spark, tables):
    categories = ", ".join(f"label {i}" for i in range(30))
    data_dir = tables(businesses=[listing(key, categories=categories) for key in "abc"])
    counts_df = (
        listings.category_frequent_sets(spark, data_dir)
        .groupBy("set_size", "lift")
        .count()
    )
    assert rows(counts_df) == [(2, 1.0, 435), (3, 1.0, 4060), (4, 1.0, 27_405)]


def test_change_log_skips_late_and_unchanged_records(spark, tables):
    lines = [
        feed_line(5, "business", listing(is_open=0), day=8),
        feed_line(3, "business", listing(name="Outdated"), day=15),
        feed_line(6, "business", listing(is_open=0), day=22),
        feed_line(7, "business", listing("new"), day=22),
    ]
    df = merging.business_change_log(
        spark, tables(businesses=[listing()], feed_lines=lines)
    )
    assert rows(df) == [("b", datetime(2024, 1, 8), "is_open", "1", "0")]


def test_city_spelling_variants_are_matched_within_state(spark, tables):
    cities = ["St. Ives", "St. Ives", "ST IVES ", None]
    businesses = [
        *(listing(city=city) for city in cities),
        listing(city="st ives", state="BB"),
    ]
    result_df = quality.city_spelling_variants(spark, tables(businesses=businesses))
    assert rows(result_df) == [("AA", "ST IVES ", 1, "St. Ives")]
