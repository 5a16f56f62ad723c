"""Select active users, score their activity and assign tiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from highstreet.functions.lists import list_length
from highstreet.operators.rules import Rules, all_not_null, passes

# An active user has more than REVIEW_THRESHOLD reviews and at least MIN_FRIENDS friends.
REVIEW_THRESHOLD = 20
MIN_FRIENDS = 10

# Maximum activity scores for the "Low" and "Medium" tiers; anything higher is "High".
LOW_TIER_LIMIT = 2.0
MEDIUM_TIER_LIMIT = 4.0


def extract_user_counts(profiles: DataFrame) -> DataFrame:
    """Extract `user_id`, `name`, `review_count` and `friend_count` from each profile.

    Review counts that overflow 32 bits are treated as corrupt and set to null. `friend_count` is
    the length of the split friends list, so the placeholder "None" counts as one.
    """
    return profiles.select(
        "user_id",
        "name",
        F.col("review_count").try_cast("int").alias("review_count"),
        list_length("friends").alias("friend_count"),
    )


def user_rules(
    review_threshold: int = REVIEW_THRESHOLD, min_friends: int = MIN_FRIENDS
) -> Rules:
    """Return the rules that identify active users in the output of `extract_user_counts`."""
    return {
        "missing": all_not_null(["user_id", "name", "review_count", "friend_count"]),
        "few_reviews": F.col("review_count") > review_threshold,
        "few_friends": F.col("friend_count") >= min_friends,
    }


def clean_users(
    profiles: DataFrame,
    review_threshold: int = REVIEW_THRESHOLD,
    min_friends: int = MIN_FRIENDS,
) -> DataFrame:
    """Return the output of `extract_user_counts` for active users only."""
    # Filtering before the cast allows predicate pushdown and avoids splitting most friend lists.
    candidates = profiles.filter(F.col("review_count") > review_threshold)
    return extract_user_counts(candidates).filter(
        passes(user_rules(review_threshold, min_friends))
    )


def activity_score() -> Column:
    """Sum the log-scaled review and friend counts; null if either is missing or negative."""
    return F.ln(F.col("review_count") + 1.0) + F.ln(F.col("friend_count") + 1.0)


def tier(
    score: Column,
    low_limit: Column | float = LOW_TIER_LIMIT,
    medium_limit: Column | float = MEDIUM_TIER_LIMIT,
) -> Column:
    """Map a score to its tier. Upper bounds are inclusive, and null scores map to "Low"."""
    return (
        F.when(score > medium_limit, "High")
        .when(score > low_limit, "Medium")
        .otherwise("Low")
    )


def score_users(user_counts: DataFrame) -> DataFrame:
    """Add `activity_score` and `user_tier`. With the default rules, all active users are "High"."""
    scored = user_counts.withColumn("activity_score", activity_score())
    return scored.withColumn("user_tier", tier(F.col("activity_score")))


def summarise_tiers(scored: DataFrame) -> DataFrame:
    """Return each tier's user count and mean review count, friend count and activity score."""
    measures = ("review_count", "friend_count", "activity_score")
    return scored.groupBy("user_tier").agg(
        F.count("*").alias("user_count"),
        *(F.avg(name).alias(f"avg_{name}") for name in measures),
    )
