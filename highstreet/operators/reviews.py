"""Review transformations. Rows with the same `review_id` are duplicates caused by redelivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from highstreet.functions.text import words
from highstreet.functions.vibes import VIBES, Taxonomy
from highstreet.operators.rules import all_not_null
from highstreet.operators.sentiment import Sentiment, label_texts
from highstreet.operators.skew import (
    broadcast_if_small,
    estimate_partition_count,
    skew_join,
)
from highstreet.sources import sinks
from highstreet.workspace import ScratchTable

# Minimum star rating for a review to count as positive.
MIN_POSITIVE_STARS = 4
# Word counts can use tens of times as much memory as the source text.
_TEXT_BYTES_PER_TASK = 8 << 20


def deduplicate_reviews(reviews: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per review, with `review_id` and the given columns.

    Only these columns are shuffled, so derive any text features before calling this.
    """
    return reviews.select("review_id", *columns).distinct()


def get_user_business_pairs(reviews: DataFrame) -> DataFrame:
    """Return the distinct non-null (`user_id`, `business_id`) pairs in `reviews`."""
    keys = ["user_id", "business_id"]
    return reviews.filter(all_not_null(keys)).select(*keys).distinct()


def business_words(
    reviews: DataFrame, tips: DataFrame, task_bytes: int = _TEXT_BYTES_PER_TASK
) -> DataFrame:
    """Count `occurrences` of each `word` per `business_id` across deduplicated reviews and all tips.

    Each task processes whole businesses totalling about `task_bytes` of text, so their words are
    never shuffled. A business with more text than that is distributed across all tasks.
    """
    required_cols = ["business_id", "text"]
    texts = sinks.union_by_name(
        [
            reviews.select("review_id", *required_cols),
            tips.select(*required_cols, F.lit(True).alias("is_tip")),
        ]
    ).filter(all_not_null(required_cols))
    text_sizes = ScratchTable(
        texts.groupBy("business_id").agg(F.sum(F.octet_length("text")).alias("bytes")),
        "text-sizes",
        total=F.zeroifnull(F.sum("bytes")),
    )
    total_bytes = text_sizes.metrics["total"]
    skewed_businesses = broadcast_if_small(
        text_sizes.rows.filter(F.col("bytes") > task_bytes), total_bytes // task_bytes
    )

    def count_words(how: str, *partition_cols: str) -> DataFrame:
        return (
            skew_join(texts, skewed_businesses, "business_id", how)
            .repartition(
                estimate_partition_count(texts, total_bytes, task_bytes),
                *partition_cols,
            )
            .groupBy("review_id", *required_cols)
            .agg(F.greatest(F.count("is_tip"), F.lit(1)).alias("times"))
            .select("business_id", "times", F.explode(words("text")).alias("word"))
            .groupBy("business_id", "word")
            .agg(F.sum("times").alias("occurrences"))
        )

    return count_words("left_anti", "business_id").union(
        count_words("left_semi", "review_id", *required_cols)
    )


def build_binary_labels(reviews: DataFrame) -> DataFrame:
    """Keep non-neutral reviews with text and add `label`: 1 for 4-5 stars, 0 for 1-2 stars."""
    non_neutral = reviews.filter(
        F.col("stars").isin(1, 2, 4, 5) & F.col("text").isNotNull()
    )
    return non_neutral.withColumn(
        "label", (F.col("stars") >= MIN_POSITIVE_STARS).cast("int")
    )


def label_reviews(
    reviews: DataFrame, sentiment: Sentiment, taxonomy: Taxonomy = VIBES
) -> DataFrame:
    """Return one row per review with text: its business, stars, vibes, sentiment and length."""
    labelled = label_texts(
        reviews.filter(F.col("text").isNotNull()), sentiment, taxonomy
    )
    text_length = F.length("text").alias("text_length")
    return deduplicate_reviews(
        labelled,
        "business_id",
        "stars",
        "vibe_keywords",
        "sentiment_score",
        text_length,
    )
