"""Small, hand-computed test cases covering ties, nulls and thresholds in each report."""

from datetime import date

import pytest

from highstreet.feeds import merging, validation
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

WORDS = [{"word": "good", "polarity": 0.5}, {"word": "bad", "polarity": -0.5}]


def test_scorecard_deduplicates_reviews_but_not_tips(spark, tables):
    data_dir = tables(
        businesses=[
            listing("b"),
            listing("b", stars=5.0, review_count=101),
            listing("c", stars=None),
            listing("small", review_count=100),
        ],
        checkins=[visits("b", DEFAULT_TIMESTAMP, DEFAULT_TIMESTAMP, "junk")],
        reviews=[review("1"), review("1"), review("2")],
        tips=[
            tip("good"),
            tip("good"),
            tip("bad"),
            tip("good bad"),
            tip(date="2016-12-31"),
        ],
        sentiment_words=WORDS,
    )
    assert rows(listings.business_scorecard(spark, data_dir)) == [
        ("b", 800.0, 3, 2, 4, 0.25),
        ("c", None, 0, 0, 0, None),
    ]


def test_rollup_distinguishes_null_regions_from_totals(spark, tables):
    rated = [
        listing("a", stars=1.0),
        listing("a", stars=2.0),
        listing("b", state="BB", stars=4.5),
    ]
    data_dir = tables(
        businesses=[*rated, listing("c", state=None, city=None, stars=None)]
    )
    assert rows(listings.business_region_rollup(spark, data_dir)) == [
        ("all", None, None, 3, 800, 2.5, 400.0),
        ("city", None, None, 1, 200, None, None),
        ("city", "AA", "Ashby", 1, 400, 1.5, 300.0),
        ("city", "BB", "Ashby", 1, 200, 4.5, 900.0),
        ("state", None, None, 1, 200, None, None),
        ("state", "AA", None, 1, 400, 1.5, 300.0),
        ("state", "BB", None, 1, 200, 4.5, 900.0),
    ]


def test_scaled_features_are_null_for_missing_values_or_zero_range(spark, tables):
    ratings = {"a": 1.0, "b": 2.0, "c": 5.0, "d": None}
    data_dir = tables(
        businesses=[
            listing(business_id, stars=stars) for business_id, stars in ratings.items()
        ],
        checkins=[
            visits("a", DEFAULT_TIMESTAMP, "junk"),
            visits("b", DEFAULT_TIMESTAMP),
        ],
        tips=[tip(None, date=None)],
    )
    assert rows(listings.business_feature_table(spark, data_dir)) == [
        ("a", 0.0, 0.0, None, 1.0, 0.0),
        ("b", 0.25, 0.25, None, 0.5, 1.0),
        ("c", 1.0, 1.0, None, 0.0, 0.0),
        ("d", None, None, None, 0.0, 0.0),
    ]


def test_top_suggestions_count_empty_categories_and_break_ties_by_id(spark, tables):
    tied = [listing(key, categories="Food") for key in "aBCDEFGHIJ"]
    others = [
        listing("z", categories="Food, Food, "),
        listing("y", city=None, stars=5.0),
    ]
    result_df = listings.business_top_suggestions(
        spark, tables(businesses=tied * 2 + others)
    )
    assert rows(result_df) == [
        ("Ashby", "Food", 1, "z", 207.0),
        *(
            ("Ashby", "Food", rank, key, 205.0)
            for rank, key in enumerate("BCDEFGHIJ", 2)
        ),
    ]


def test_amenity_comparison_ignores_quotes_and_case(spark, tables):
    records = [
        ("'Free'", 5.0, 1),
        ("free", 2.0, 0),
        ("FREE", None, None),
        ("paid", None, None),
    ]
    records += [("None", 1.0, 1), ("''", 1.0, 1), (None, 1.0, 1)]
    businesses = [
        listing(attributes={"wifi": wifi}, stars=stars, is_open=is_open)
        for wifi, stars, is_open in records
    ]
    assert rows(
        listings.amenity_rating_comparison(spark, tables(businesses=businesses))
    ) == [
        ("wifi", "free", 3, 3.5, 0.5),
        ("wifi", "paid", 1, None, None),
    ]


def test_dropped_row_is_attributed_to_first_failed_rule(spark, tables):
    data_dir = tables(
        businesses=[
            listing(latitude=float("nan"), is_open=0),
            listing(is_open=None, review_count=1),
            listing(review_count=100),
            listing(review_count=101, name=""),
        ],
        tips=[
            tip(date=day) for day in (None, "2017-02-29", "2016-12-31", "2017-01-01")
        ],
        user_profiles=[
            profile("u", review_count=2**31),
            profile("u", review_count=20),
            profile("u", *"abcdefghi", review_count=21),
            profile("u", *"abcdefghij", review_count=21),
        ],
    )
    outcomes = {
        "business": "closed few_reviews kept missing",
        "tip": "bad_date kept missing old",
        "user": "few_friends few_reviews kept missing",
    }
    assert rows(quality.cleaning_drop_audit(spark, data_dir)) == [
        (entity, outcome, 1, 0.25)
        for entity in outcomes
        for outcome in outcomes[entity].split()
    ]


def test_integrity_audit_counts_null_orphaned_and_ambiguous_foreign_keys(spark, tables):
    data_dir = tables(
        businesses=map(listing, ["b", "b", "c", None]),
        user_profiles=[
            profile("u", "v", "x", "x", ""),
            profile("v"),
            profile(None, friends=None),
        ],
        tips=[
            tip(business_id=business_id) for business_id in ("b", "c", "B", "B", None)
        ],
    )
    assert rows(quality.key_integrity_audit(spark, data_dir)) == [
        ("checkins.business_id", 0, 0, 0, 0, 0),
        ("reviews.business_id", 0, 0, 0, 0, 0),
        ("reviews.user_id", 0, 0, 0, 0, 0),
        ("tips.business_id", 5, 1, 2, 1, 1),
        ("tips.user_id", 5, 0, 0, 0, 0),
        ("user_profiles.friends", 3, 0, 2, 1, 0),
    ]


def test_schema_discovery_uses_last_value_of_duplicate_json_key(spark, tables):
    # Synthetic records; the last two are intentionally not valid JSON objects.
    payloads = [
        '{"a": 4}',
        ' {"a": 4.0, "A": null} ',
        '{"a": "4", "a": 5}',
        "{}",
        "[1]",
        '{"a": 1',
    ]
    lines = [feed_line(i, "tip", payload) for i, payload in enumerate(payloads, 1)]
    assert rows(validation.feed_schema_discovery(spark, tables(feed_lines=lines))) == [
        ("tip", "A", "null", 1, 0.25, 2),
        ("tip", "a", "float", 1, 0.25, 2),
        ("tip", "a", "integer", 2, 0.5, 1),
    ]


def test_user_upsert_uses_highest_line_number_regardless_of_arrival_time(spark, tables):
    data_dir = tables(
        user_profiles=[
            profile("kept", fans=2),
            profile("kept", fans=None),
            profile("u"),
        ],
        feed_lines=[
            feed_line(
                9, "user", {"user_id": "u", "review_count": 1, "fans": "n/a"}, day=1
            ),
            feed_line(3, "user", profile("u"), day=8),
            feed_line(4, "user", profile("kept", review_count=1.5), day=8),
        ],
    )
    assert rows(merging.user_feed_upsert(spark, data_dir)) == [
        ("kept", 30, 2, 3.5, None),
        ("u", 1, None, None, 9),
    ]


def test_visit_profile_lists_tied_hours_and_breaks_day_and_month_ties(spark, tables):
    friday_in_november = "2019-11-01 09:00:00"
    monday_in_june = DEFAULT_TIMESTAMP
    checkins = [
        visits("b", monday_in_june, friday_in_november, "2020-06-01"),
        visits("c", "junk"),
    ]
    result_df = visit_reports.business_visit_profile(spark, tables(checkins=checkins))
    assert rows(result_df) == [("b", 2, "9,12", "Friday", 6, 50.0)]


def test_heatmap_assigns_each_checkin_to_one_city(spark, tables):
    data_dir = tables(
        businesses=[listing("b"), listing("b", city="Brook"), listing("c")],
        checkins=[
            visits("b", DEFAULT_TIMESTAMP, DEFAULT_TIMESTAMP, "2020-05-31 23:59:59"),
            *(
                visits(business_id, DEFAULT_TIMESTAMP)
                for business_id in ("c", "unlisted", None)
            ),
        ],
    )
    assert rows(visit_reports.city_checkin_heatmap(spark, data_dir)) == [
        (None, "Monday", 12, 1, 1, 100.0),
        ("Ashby", "Monday", 12, 3, 2, 75.0),
        ("Ashby", "Sunday", 23, 1, 1, 25.0),
    ]


def test_category_shares_compare_only_consecutive_years(spark, tables):
    def checkins(business_id, *years):
        return visits(business_id, *(f"{year}-01-01 00:00:00" for year in years))

    data_dir = tables(
        businesses=[listing("b", categories="A,B, A, "), listing("c", categories="C")],
        checkins=[
            checkins("b", 2019, 2020, 2020),
            checkins("c", 2018, 2020),
            checkins("x", 2020),
        ],
    )
    assert rows(visit_reports.emerging_categories(spark, data_dir)) == [
        ("A", 2019, 1, 1.0, None, 1),
        ("A", 2020, 2, 0.5, 0.5, 1),
        ("B", 2019, 1, 1.0, None, 1),
        ("B", 2020, 2, 0.5, 0.5, 1),
        ("C", 2018, 1, 1.0, None, 1),
        ("C", 2020, 1, 0.25, None, 3),
    ]


def test_top_vibes_include_ties_and_exclude_undefined(spark, tables):
    texts = ["a quiet FUNERAL", "plain", "plain", "", None]
    assert rows(
        opinions.business_vibe_profile(spark, tables(tips=map(tip, texts)))
    ) == [
        ("b", "peaceful", 1, 0.25, True),
        ("b", "playful", 1, 0.25, True),
        ("b", "undefined", 3, 0.75, False),
    ]


def test_vibe_leaders_are_ranked_by_distinct_positive_reviewers(spark, tables):
    records = [
        *((key, "u", 4.0) for key in "aabcdef"),
        ("f", "v", 5.0),
        ("e", "v", 3.0),
    ]
    reviews = [
        review(str(i), business_id=key, user_id=user_id, stars=stars, text="Serene")
        for i, (key, user_id, stars) in enumerate(
            [*records, ("e", None, 5.0), ("A", "u", 5.0)]
        )
    ]
    businesses = [*map(listing, "abcdef"), listing("A", city=None)]
    data_dir = tables(reviews=reviews, businesses=businesses)
    assert rows(opinions.city_vibe_leaders(spark, data_dir)) == [
        ("Ashby", "peaceful", 1, "f", 2),
        *(("Ashby", "peaceful", rank, key, 1) for rank, key in enumerate("abcd", 2)),
    ]


def test_sentiment_trend_resets_after_quarter_without_tips(spark, tables):
    records = [
        ("good", "03-31"),
        ("good bad", "01-01"),
        ("bad", "04-01"),
        ("good", "10-01"),
    ]
    tips = [tip(text, date=f"2020-{month_day}") for text, month_day in records]
    result_df = opinions.business_sentiment_trend(
        spark, tables(tips=tips, sentiment_words=WORDS)
    )
    assert rows(result_df) == [
        ("b", date(2020, 1, 1), 1, 1, 0, 0.5, None),
        ("b", date(2020, 4, 1), 0, 0, 1, -1.0, 0.5),
        ("b", date(2020, 10, 1), 1, 0, 0, 1.0, None),
    ]


def test_sentiment_versus_stars_measures_length_in_code_points(spark, tables):
    texts = ["good", "good 😀", "", "bad", None]
    reviews = [review(str(i), text=text, date="junk") for i, text in enumerate(texts)]
    data_dir = tables(
        reviews=[*reviews * 2, review("x", stars=None)], sentiment_words=WORDS
    )
    assert rows(opinions.sentiment_versus_stars(spark, data_dir)) == [
        (4.0, -1, 1, 0.25, 3.0),
        (4.0, 0, 1, 0.25, 0.0),
        (4.0, 1, 2, 0.5, 5.0),
    ]


def test_distinctive_word_requires_ten_reviews_in_category(spark, tables):
    reviews = [
        review(str(i), text="Oven oven crust the" + " nine" * (i < 9))
        for i in range(10)
    ]
    unmatched = [review(f"x{i}", business_id=None, text="the") for i in range(10)]
    data_dir = tables(
        reviews=reviews * 2 + unmatched, businesses=[listing(categories="Pizza")] * 2
    )
    assert rows(opinions.category_distinctive_words(spark, data_dir)) == [
        ("Pizza", 1, "crust", 10, 10, 1.0),
        ("Pizza", 2, "oven", 10, 10, 1.0),
        ("Pizza", 3, "the", 10, 20, 0.5),
    ]


def test_review_highlights_break_usefulness_ties_by_latest_date(spark, tables):
    reviews = [
        review("earlier", useful=5, date="2019-01-01"),
        review("later", useful=5),
        review("wordless", useful=9, text="10/10"),
        review("middling", useful=9, stars=3.0),
        review("harsh", useful=None, stars=2.0),
    ]
    result_df = opinions.business_review_highlights(spark, tables(reviews=reviews * 2))
    assert rows(result_df, "side", "review_id") == [
        ("criticism", "harsh"),
        ("praise", "later"),
    ]


def test_tiers_change_just_above_scores_of_two_and_four(spark, tables):
    # With one friend the score is ln(2 * (reviews + 1)); e**2 is 7.4 and e**4 is 54.6.
    review_counts = [("u", 27), ("u", 0), ("m", 26), ("n", 3), ("l", 2), ("k", -1)]
    data_dir = tables(
        user_profiles=[
            profile(user_id, review_count=count) for user_id, count in review_counts
        ],
        reviews=[review("1"), review("1"), review("2", stars=None)],
        tips=[tip(text, user_id="m") for text in ("good", "good", "bad")],
        sentiment_words=WORDS,
    )
    assert rows(audience.tier_engagement(spark, data_dir)) == [
        ("High", 1, 2, 4.0, 0, None),
        ("Low", 2, 0, None, 0, None),
        ("Medium", 2, 0, None, 3, pytest.approx(1 / 3)),
    ]


def test_cohort_includes_inactive_users_and_excludes_activity_before_signup_year(
    spark, tables
):
    signups = [
        ("u", "2018-12-31"),
        ("u", "2019-01-01"),
        ("silent", "2018-01-01"),
        ("v", "junk"),
    ]
    data_dir = tables(
        user_profiles=[profile(user_id, member_since=day) for user_id, day in signups],
        reviews=[review("1"), review("2", date="2017-12-31"), review("3", user_id="v")],
        tips=[tip(), tip(None, date="2018-01-01")],
    )
    assert rows(audience.user_cohort_retention(spark, data_dir)) == [
        (2018, 0, 1, 2, 0.5),
        (2018, 2, 1, 2, 0.5),
    ]
