"""Tests for the ML reports: accuracy on held-out data and output shape on edge-case tables."""

from collections import Counter, defaultdict
from string import ascii_lowercase

import numpy as np
import pandas as pd
import pytest

from highstreet.models import closure, ratings, sentiment, visits
from highstreet.operators.sentiment import WordList, with_sentiment
from tests.support import tables as made
from tests.support.comparing import rows, fetch_sql_rows

RATED_REVIEWS_SQL = "FROM single_reviews WHERE user_id NOT NULL AND business_id NOT NULL AND stars NOT NULL"


def area_under_roc(labels, scores):
    is_positive = np.array(labels) == 1
    ranks = pd.Series(scores).rank()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def get_businesses_by_user(data_dir, year_condition):
    query = f"""SELECT user_id, list(DISTINCT business_id) FROM single_reviews
                 WHERE user_id NOT NULL AND business_id NOT NULL AND year(day) {year_condition} GROUP BY 1"""
    return {
        user: set(businesses) for user, businesses in fetch_sql_rows(query, data_dir)
    }


def test_adjusted_ratings_match_ridge_regression_solution(spark, awkward_dir):
    rated_reviews = fetch_sql_rows(
        f"SELECT user_id, business_id, stars {RATED_REVIEWS_SQL}", awkward_dir
    )
    users, businesses, stars = zip(*rated_reviews)
    business_dummies = pd.get_dummies(list(businesses))
    design = np.hstack([business_dummies, pd.get_dummies(list(users))]).astype(float)
    mean = np.mean(stars)
    normal_matrix = design.T @ design + 5 * np.eye(design.shape[1])
    biases = np.linalg.solve(normal_matrix, design.T @ (stars - mean))
    raw_stats = pd.Series(stars).groupby(np.array(businesses)).agg(["size", "mean"])

    actual = rows(ratings.rating_bias_adjusted(spark, awkward_dir))
    assert [row[0] for row in actual] == list(business_dummies.columns)
    expected = np.column_stack([raw_stats, mean + biases[: len(raw_stats)]])
    assert np.array([row[1:] for row in actual]) == pytest.approx(expected, abs=1e-6)


def test_predicted_stars_beat_mean_baseline_on_holdout(spark, sample_dir):
    ((mean,),) = fetch_sql_rows(
        f"SELECT avg(stars) {RATED_REVIEWS_SQL} AND year(day) < 2023", sample_dir
    )
    predictions = rows(
        ratings.star_rating_prediction(spark, sample_dir), "stars", "predicted_stars"
    )
    stars, predicted = np.array(predictions).T
    assert np.linalg.norm(stars - predicted) <= 0.9 * np.linalg.norm(stars - mean)


def test_predictions_ignore_holdout_labels_and_handle_cold_start(spark, tables):
    holdout_fields = {"date": "2023-01-01", "stars": 1.0}
    reviews = [
        *(made.review("old", stars=5.0) for _ in range(2)),
        made.review("known", **holdout_fields),
        made.review("strangers", user_id="new", business_id="new", **holdout_fields),
        made.review("anonymous", user_id=None, **holdout_fields),
        made.review("undated", date="2023", stars=1.0),
    ]
    result_df = ratings.star_rating_prediction(spark, tables(reviews=reviews))
    assert rows(result_df, "review_id", "predicted_stars") == [
        ("known", 5.0),
        ("strangers", 5.0),
    ]


def test_sentiment_model_has_high_auc_on_holdout(spark, sample_dir):
    result_df = sentiment.review_sentiment_model(spark, sample_dir)
    assert (
        area_under_roc(*zip(*rows(result_df, "label", "positive_probability"))) >= 0.9
    )


def test_saved_sentiment_model_scores_all_non_null_texts(spark, tables, tmp_path):
    texts = {"empty": "", "lower": "so tasty", "unseen": "xyzzy", "upper": "SO TASTY"}
    reviews = [
        made.review("good", text="tasty", stars=5.0),
        made.review("bad", text="stale", stars=1.0),
        *(
            made.review(review_id, text=text, date="2023-02-02")
            for review_id, text in [*texts.items()] * 2
        ),
        made.review("middling", stars=3.0, date="2023-02-02"),
    ]
    data_dir = tables(reviews=reviews, tips=map(made.tip, ["stale", "", None]))
    result_df = sentiment.review_sentiment_model(spark, data_dir, str(tmp_path))
    review_ids, (empty, lower, unseen, upper) = zip(
        *rows(result_df, "review_id", "positive_probability")
    )

    assert list(review_ids) == list(texts)
    assert lower == upper > unseen == empty
    tips = rows(
        spark.read.parquet(str(tmp_path / "tips")), "positive_probability", "text"
    )
    assert [text for _, text in tips] == ["stale", ""]


def test_learned_lexicon_can_replace_provided_lexicon(spark, sample_dir, tmp_path):
    sentiment.learned_word_polarity(spark, sample_dir, str(tmp_path / "words"))
    lexicon = WordList(spark.read.parquet(str(tmp_path / "words")))
    tips_df = made.table(spark, "tips", map(made.tip, ["delicious", "terrible"]))
    scored_df = with_sentiment(tips_df, lexicon)
    assert rows(scored_df, "text", "sentiment_score") == [
        ("delicious", 1),
        ("terrible", -1),
    ]


def test_segments_cluster_businesses_by_hourly_visit_profile(spark, sample_dir):
    counts = defaultdict(lambda: np.zeros(24))
    for business, hour in fetch_sql_rows(
        "SELECT business_id, hour(moment) FROM visits", sample_dir
    ):
        counts[business][hour] += 1
    actual = rows(visits.business_visit_segments(spark, sample_dir))
    businesses, totals, segments, distances = zip(*actual)
    assert dict(zip(businesses, totals)) == {
        b: c.sum() for b, c in counts.items() if c.sum() >= 30
    }
    assert set(segments) == set(range(6))

    profiles = np.array(
        [counts[business] / counts[business].sum() for business in businesses]
    )
    centroids = np.array(
        [profiles[np.equal(segments, i)].mean(axis=0) for i in range(6)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[range(len(businesses)), segments]
    )
    assert np.mean(centroid_distances.argmin(axis=1) == segments) >= 0.95
    assert (
        np.square(distances).sum()
        <= np.square(profiles - profiles.mean(axis=0)).sum() / 2
    )


@pytest.mark.parametrize("places", ["a", "abc"])
def test_identical_profiles_form_single_segment(spark, tables, places):
    checkins = [
        made.visits(business, *[made.DEFAULT_TIMESTAMP] * 30, "junk")
        for business in (*places, None)
    ]
    data_dir = tables(
        checkins=[*checkins, made.visits("quiet", *[made.DEFAULT_TIMESTAMP] * 29)]
    )
    actual = rows(visits.business_visit_segments(spark, data_dir))
    assert actual == [(business, 30, 0, 0.0) for business in places]


def test_closure_risk_ranks_closed_businesses_higher(spark, sample_dir):
    _, closed, risk = zip(*rows(closure.business_closure_risk(spark, sample_dir)))
    assert area_under_roc(closed, risk) >= 0.72
    assert np.mean(risk) == pytest.approx(np.mean(closed), abs=0.05)


def test_closure_risk_has_no_label_leakage(spark, awkward_dir, tables):
    input_tables = {
        name: made.read_rows(awkward_dir, name) for name in ("checkins", "reviews")
    }
    input_tables["businesses"] = [
        row | {"is_open": 0} if row["business_id"] == "b" else row
        for row in made.read_rows(awkward_dir, "businesses")
    ]
    before, after = (
        {
            business: rest
            for business, *rest in rows(closure.business_closure_risk(spark, data_dir))
        }
        for data_dir in (awkward_dir, tables(**input_tables))
    )
    query = """SELECT business_id, 1 - max((is_open = 1)::INT) FROM businesses
                WHERE business_id NOT NULL AND is_open NOT NULL GROUP BY 1"""
    assert {business: before[business][0] for business in before} == dict(
        fetch_sql_rows(query, awkward_dir)
    )
    assert all(0 <= risk <= 1 for _, risk in before.values())
    assert after["b"] == [1, pytest.approx(before["b"][1])]


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    query = "SELECT business_id, year(day), month(day) FROM visits"
    counts = Counter(fetch_sql_rows(query, sample_dir))
    forecasts = rows(visits.checkin_forecast(spark, sample_dir))
    assert len(forecasts) == 12 * len(
        {business for business, year, _ in counts if year == 2022}
    )

    errors = np.zeros(2)
    for business, month_start, actual, forecast in forecasts:
        assert actual == counts[business, 2023, month_start.month]
        scale = 1 + sum(counts[business, 2022, month] for month in range(1, 13)) / 12
        errors += (
            np.array([forecast, counts[business, 2022, month_start.month]]) - actual
        ) ** 2 / scale
    assert errors[0] <= 0.9 * errors[1]


def test_forecast_has_no_leakage_from_target_year(spark, awkward_dir, tables):
    spike = made.visits("b", *["2023-03-03 12:00:00"] * 500)
    spike_dir = tables(checkins=[*made.read_rows(awkward_dir, "checkins"), spike])
    before, after = (
        [row[3] for row in rows(visits.checkin_forecast(spark, data_dir))]
        for data_dir in (awkward_dir, spike_dir)
    )
    assert after == pytest.approx(before)
    assert np.isfinite(before).all() and min(before) >= 0
