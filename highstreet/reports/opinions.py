"""Sentiment, topic and rating reports on tips and reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from highstreet.functions.english import english_polarity
from highstreet.functions.sentiment import Scorer
from highstreet.functions.text import sentences, words
from highstreet.functions.times import (
    SECONDS_PER_DAY,
    wall_clock_seconds,
    exact_time,
    leading_day,
)
from highstreet.functions.vibes import (
    NO_VIBE,
    VIBES,
    Taxonomy,
    mentioned_vibes,
    vibe_keywords,
)
from highstreet.operators.businesses import business_category_lists
from highstreet.operators.ranking import with_running_totals, top_n_per_group
from highstreet.operators.reviews import (
    MIN_POSITIVE_STARS,
    deduplicate_reviews,
    build_binary_labels,
)
from highstreet.operators.rules import all_not_null
from highstreet.operators.sentiment import with_sentiment
from highstreet.operators.skew import skew_join
from highstreet.operators.tips import clean_tips, count_tips
from highstreet.reports import inputs
from highstreet.sources.readers import read_table

_SCORED_TIP_COLUMNS = (
    "user_id",
    "business_id",
    "date",
    "text",
    "polarity",
    "sentiment_score",
)
_HISTORY_BAND_SECONDS = 30 * SECONDS_PER_DAY


def tip_counts_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the complete, recent tips for each business."""
    return count_tips(clean_tips(read_table(spark, data_dir, "tips")))


def tip_sentiment_custom_scorer(
    spark: SparkSession, data_dir: str, scorer: Scorer | None = None
) -> DataFrame:
    """Score tip polarity and sentiment with the given scorer.

    Defaults to the lexicon scorer with negation, which scores "not good" as mildly negative.
    """
    resolved_scorer = scorer or inputs.read_word_list(spark, data_dir, negation=True)
    return with_sentiment(
        inputs.read_tip_texts(spark, data_dir), resolved_scorer
    ).select(*_SCORED_TIP_COLUMNS)


def tip_sentiment_full_english(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score tips with the general English scorer, handling modifiers, negation and emoticons."""
    return tip_sentiment_custom_scorer(spark, data_dir, english_polarity)


def business_vibe_profile(
    spark: SparkSession, data_dir: str, taxonomy: Taxonomy = VIBES
) -> DataFrame:
    """Count tips per business and vibe, and flag each business's most frequent vibes."""
    business_window = Window.partitionBy("business_id")
    has_vibe = F.col("vibe") != NO_VIBE
    max_tip_count = F.max(F.when(has_vibe, F.col("tip_count"))).over(business_window)
    # Every tip has exactly one vibe at position 0, so counting those gives the number of tips.
    return (
        inputs.read_tip_texts(spark, data_dir)
        .select(
            "business_id",
            F.posexplode(vibe_keywords("text", taxonomy)).alias("at", "vibe"),
        )
        .groupBy("business_id", "vibe")
        .agg(
            F.count("*").alias("tip_count"),
            F.count_if(F.col("at") == 0).alias("firsts"),
        )
        .select(
            "business_id",
            "vibe",
            "tip_count",
            (F.col("tip_count") / F.sum("firsts").over(business_window)).alias("share"),
            (has_vibe & (F.col("tip_count") == max_tip_count)).alias("is_leading"),
        )
    )


def city_vibe_leaders(
    spark: SparkSession, data_dir: str, top: int = 5, taxonomy: Taxonomy = VIBES
) -> DataFrame:
    """Return the top businesses per city and vibe, by distinct positive reviewers mentioning it."""
    reviewer_counts = (
        inputs.read_review_texts(spark, data_dir)
        .filter((F.col("stars") >= MIN_POSITIVE_STARS) & F.col("user_id").isNotNull())
        .withColumn("vibe", F.explode(mentioned_vibes("text", taxonomy)))
        .groupBy("business_id", "vibe")
        .agg(F.count_distinct("user_id").alias("reviewers"))
        .join(inputs.cities(spark, data_dir), "business_id")
    )
    top_businesses = top_n_per_group(
        reviewer_counts, ["city", "vibe"], [F.desc("reviewers"), "business_id"], top
    )
    return top_businesses.select("city", "vibe", "place", "business_id", "reviewers")


def business_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tip sentiment by business and quarter, with the previous quarter's average."""
    sentiment = F.col("sentiment_score")
    quarter_index = F.year("quarter_start") * 4 + F.quarter("quarter_start")
    previous_quarter_window = (
        Window.partitionBy("business_id").orderBy(quarter_index).rangeBetween(-1, -1)
    )
    return (
        inputs.read_tip_sentiments(spark, data_dir)
        .groupBy("business_id", F.trunc("date", "quarter").alias("quarter_start"))
        .agg(
            F.count_if(sentiment == 1).alias("positive_tips"),
            F.count_if(sentiment == 0).alias("neutral_tips"),
            F.count_if(sentiment == -1).alias("negative_tips"),
            F.avg(sentiment).alias("avg_sentiment"),
        )
        .withColumn(
            "previous_avg_sentiment",
            F.max("avg_sentiment").over(previous_quarter_window),
        )
    )


def sentiment_versus_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of lexicon-based review sentiment for each star rating."""
    rated_reviews = inputs.read_review_texts(spark, data_dir).filter(
        F.col("stars").isNotNull()
    )
    scored_reviews = with_sentiment(
        rated_reviews, inputs.read_word_list(spark, data_dir)
    )
    reviews_per_rating = F.sum("num_reviews").over(Window.partitionBy("stars"))
    return (
        deduplicate_reviews(
            scored_reviews, "stars", "sentiment_score", F.length("text").alias("length")
        )
        .groupBy("stars", "sentiment_score")
        .agg(
            F.count("*").alias("num_reviews"), F.avg("length").alias("avg_text_length")
        )
        .withColumn("share", F.col("num_reviews") / reviews_per_rating)
        .select("stars", "sentiment_score", "num_reviews", "share", "avg_text_length")
    )


def review_topic_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, positive and negative review sentences per business and topic.

    Topics and their terms come from the `topic_terms` table. Duplicate reviews yield identical
    mentions, which are deduplicated during aggregation, so the review text is never shuffled.
    """
    reviews = inputs.read_review_texts(spark, data_dir).filter(
        F.col("business_id").isNotNull()
    )
    review_sentences = reviews.select(
        "review_id",
        "business_id",
        F.posexplode(sentences("text")).alias("sentence", "text"),
    )
    terms = with_sentiment(
        review_sentences, inputs.read_word_list(spark, data_dir)
    ).select(
        "review_id",
        "business_id",
        F.struct("sentence", "sentiment_score").alias("mention"),
        F.explode(words("text")).alias("term"),
    )

    def count_mentions(sentiment: int) -> Column:
        return F.size(
            F.filter("mentions.sentiment_score", lambda score: score == sentiment)
        )

    return (
        skew_join(terms, read_table(spark, data_dir, "topic_terms"), "term")
        .groupBy("business_id", "topic", "review_id")
        .agg(F.collect_set("mention").alias("mentions"))
        .groupBy("business_id", "topic")
        .agg(
            F.sum(F.size("mentions")).alias("mentions"),
            F.sum(count_mentions(1)).alias("positive_mentions"),
            F.sum(count_mentions(-1)).alias("negative_mentions"),
            F.count("*").alias("num_reviews"),
        )
    )


def category_distinctive_words(
    spark: SparkSession, data_dir: str, top: int = 20, min_reviews: int = 10
) -> DataFrame:
    """Return the words most concentrated in each category's reviews.

    Each review is also counted under a null category that represents the overall total, so the
    text is tokenised only once.
    """
    reviews = read_table(spark, data_dir, "reviews").filter(F.col("text").isNotNull())
    categories = business_category_lists(read_table(spark, data_dir, "businesses"))
    categories_with_total = F.array_append(
        F.coalesce("categories", F.array()), F.lit(None).cast("string")
    )
    total_reviews = F.max(F.when(F.col("category").isNull(), F.col("category_reviews")))
    word_stats = (
        skew_join(
            deduplicate_reviews(reviews, "business_id", "text"),
            categories,
            "business_id",
            "left",
        )
        .withColumn("groups", categories_with_total)
        .select("groups", F.explode(F.array_distinct(words("text"))).alias("word"))
        .select(F.explode("groups").alias("category"), "word")
        .groupBy("category", "word")
        .agg(F.count("*").alias("category_reviews"))
        .withColumn("all_reviews", total_reviews.over(Window.partitionBy("word")))
        .filter(
            F.col("category").isNotNull() & (F.col("category_reviews") >= min_reviews)
        )
        .withColumn("concentration", F.col("category_reviews") / F.col("all_reviews"))
    )
    sort_keys = [F.desc("concentration"), F.desc("category_reviews"), "word"]
    return top_n_per_group(word_stats, ["category"], sort_keys, top).select(
        "category", "place", "word", "category_reviews", "all_reviews", "concentration"
    )


def business_review_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most useful positive and negative review for each business.

    Ties are broken by the latest date. Reviews whose text contains no letters are excluded.
    """
    candidates = (
        build_binary_labels(read_table(spark, data_dir, "reviews"))
        .filter(F.col("business_id").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .withColumn(
            "side", F.when(F.col("label") == 1, "praise").otherwise("criticism")
        )
    )
    sort_keys = [F.desc("useful"), leading_day("date").desc(), "review_id"]
    return top_n_per_group(candidates, ["business_id", "side"], sort_keys, 1).select(
        "business_id", "side", "review_id", "stars", "useful", "text"
    )


def business_rating_shifts(
    spark: SparkSession, data_dir: str, min_reviews: int = 10, min_strength: float = 4
) -> DataFrame:
    """Find the month of the strongest change point in each business's rating.

    An all-time mean hides changes such as a new owner or a decline. `strength` is the change in
    mean stars, scaled by the sample sizes before and since, each at least `min_reviews`. Ratings
    have a standard deviation of just over one, so an absolute strength above about 4 is unlikely
    to be chance. Even a stable rating has a strongest month, so rely only on shifts that reach
    `min_strength` and are flagged `is_significant`.
    """
    month_start = F.trunc(leading_day("date"), "month")
    reviews = read_table(spark, data_dir, "reviews").withColumn(
        "month_start", month_start
    )
    required_columns = ["business_id", "month_start", "stars"]
    business_window = Window.partitionBy("business_id")
    period_windows = {
        "before": business_window.orderBy("month_start").rowsBetween(
            Window.unboundedPreceding, -1
        ),
        "since": business_window.orderBy(F.desc("month_start")),
    }
    metrics = {}
    for period, window in period_windows.items():
        review_count = metrics[f"reviews_{period}"] = F.sum("reviews").over(window)
        metrics[f"rating_{period}"] = F.sum("stars").over(window) / review_count
    standard_error = F.sqrt(1 / F.col("reviews_before") + 1 / F.col("reviews_since"))
    candidate_splits = (
        deduplicate_reviews(
            reviews.filter(all_not_null(required_columns)), *required_columns
        )
        .groupBy("business_id", "month_start")
        .agg(F.count("*").alias("reviews"), F.sum("stars").alias("stars"))
        .withColumns(metrics)
        .filter(
            (F.col("reviews_before") >= min_reviews)
            & (F.col("reviews_since") >= min_reviews)
        )
        .withColumn(
            "strength",
            (F.col("rating_since") - F.col("rating_before")) / standard_error,
        )
    )
    change_points = top_n_per_group(
        candidate_splits, ["business_id"], [F.abs("strength").desc(), "month_start"], 1
    )
    is_significant = (F.abs("strength") >= min_strength).alias("is_significant")
    return change_points.select(
        "business_id", "month_start", *metrics, "strength", is_significant
    )


def business_rating_history(
    spark: SparkSession, data_dir: str, recent_days: int = 90
) -> DataFrame:
    """Return each review with its business's cumulative and rolling ratings just before it.

    A review is added to both totals at its timestamp and expires from the rolling total just over
    `recent_days` later. Both ratings then derive from running totals, which are computed in
    parallel by month regardless of how many reviews one business has.
    """
    timestamped_reviews = read_table(spark, data_dir, "reviews").withColumn(
        "reviewed_at", exact_time("date")
    )
    required_columns = ["business_id", "stars", "reviewed_at"]
    reviews = deduplicate_reviews(
        timestamped_reviews.filter(all_not_null(required_columns)), *required_columns
    ).withColumn("second", wall_clock_seconds(F.col("reviewed_at")))

    def build_event(
        offset_seconds: int, overall_delta: int, recent_delta: int
    ) -> Column:
        return F.struct(
            (F.col("second") + offset_seconds).alias("second"),
            F.lit(overall_delta).alias("overall"),
            F.lit(recent_delta).alias("recent"),
        )

    events = F.array(
        build_event(0, 1, 1), build_event(recent_days * SECONDS_PER_DAY, 0, -1)
    )
    deltas = {
        "prior_reviews": F.col("overall"),
        "prior_stars": F.col("overall") * F.col("stars"),
        "recent_reviews": F.col("recent"),
        "recent_stars": F.col("recent") * F.col("stars"),
    }
    deltas_by_second = (
        reviews.select("business_id", "stars", F.inline(events))
        .groupBy("business_id", "second")
        .agg(*(F.sum(delta).alias(f"{name}_change") for name, delta in deltas.items()))
    )
    history = with_running_totals(
        deltas_by_second,
        ["business_id"],
        order=F.col("second"),
        band=F.floor(F.col("second") / _HISTORY_BAND_SECONDS),
        totals={name: f"{name}_change" for name in deltas},
    ).filter(F.col("prior_reviews_change") > 0)
    return skew_join(reviews, history, ["business_id", "second"]).select(
        "review_id",
        "business_id",
        "reviewed_at",
        "prior_reviews",
        F.try_divide("prior_stars", "prior_reviews").alias("prior_rating"),
        F.try_divide("recent_stars", "recent_reviews").alias("recent_rating"),
    )
