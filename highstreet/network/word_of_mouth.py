"""Social influence and recommendation reports based on the friend network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.functions.times import leading_day
from highstreet.network.friendships import build_friend_network
from highstreet.operators.adjacency import symmetrize_edges
from highstreet.operators.ranking import numbered
from highstreet.operators.reviews import MIN_POSITIVE_STARS
from highstreet.operators.rules import all_not_null
from highstreet.operators.skew import skew_join, tiled_join
from highstreet.operators.votes import recommend_by_friend_votes
from highstreet.reports import inputs
from highstreet.sources.readers import read_table
from highstreet.workspace import materialize


def friend_led_reviews(
    spark: SparkSession, data_dir: str, within_days: int = 90
) -> DataFrame:
    """Count users per business who first reviewed it 1 to `within_days` days after a friend did.

    Each friendship is joined to the reviews of the user with fewer reviewed businesses, and the
    other user's review is looked up by user and business. This avoids join fan-out on popular
    businesses and on prolific users with many friends.
    """
    network = build_friend_network(read_table(spark, data_dir, "user_profiles"))
    first_review_dates = (
        read_table(spark, data_dir, "reviews")
        .filter(all_not_null(["user_id", "business_id"]))
        .groupBy("user_id", "business_id")
        .agg(F.min(leading_day("date")).alias("day"))
        .filter(F.col("day").isNotNull())
    )
    first_reviews = materialize(
        skew_join(first_review_dates, network.users.rows, "user_id", "left").drop(
            "user_id"
        ),
        "arrivals",
    )
    node_reviews = first_reviews.filter(F.col("node").isNotNull()).select(
        "node", "business_id", "day"
    )
    business_counts = node_reviews.groupBy("node").agg(F.count("*").alias("load"))

    edges_with_counts = skew_join(
        symmetrize_edges(network.edges.rows), business_counts, "node"
    )
    edges_with_counts = skew_join(
        edges_with_counts,
        business_counts.toDF("neighbour", "neighbour_load"),
        "neighbour",
    )
    is_less_active = F.array("load", "node") < F.array("neighbour_load", "neighbour")
    friendships = materialize(
        edges_with_counts.filter(is_less_active).select("node", "neighbour"), "friends"
    )

    lag_days = F.date_diff("day", "neighbour_day")
    friend_led_counts = (
        skew_join(
            tiled_join(friendships, node_reviews, "node"),
            node_reviews.toDF("neighbour", "business_id", "neighbour_day"),
            ["neighbour", "business_id"],
        )
        .filter(F.abs(lag_days).between(1, within_days))
        .withColumn(
            "follower",
            F.when(lag_days > 0, F.col("node")).otherwise(F.col("neighbour")),
        )
        .groupBy("business_id")
        .agg(F.count_distinct("follower").alias("friend_led"))
    )
    return (
        first_reviews.groupBy("business_id")
        .agg(F.count("*").alias("reviewers"))
        .join(friend_led_counts, "business_id", "left")
        .fillna({"friend_led": 0})
        .withColumn("friend_led_share", F.col("friend_led") / F.col("reviewers"))
    )


def friend_based_suggestions(
    spark: SparkSession, data_dir: str, top: int = 5, prolific: int = 100
) -> DataFrame:
    """Recommend established businesses each user has not reviewed, ranked by friends' likes.

    Likes from users with more than `prolific` likes are not replicated to each of their friends.
    The threshold affects only the query plan, not the result.
    """
    network = build_friend_network(read_table(spark, data_dir, "user_profiles"))
    by_popularity = (
        inputs.established(spark, data_dir)
        .groupBy("business_id")
        .agg(F.max("popularity_score").alias("popularity"))
        .orderBy(F.desc("popularity"), "business_id")
    )
    businesses = numbered(by_popularity.drop("popularity"), "item").rows
    user_feedback = (
        skew_join(read_table(spark, data_dir, "reviews"), businesses, "business_id")
        .groupBy("user_id", "item")
        .agg((F.count_if(F.col("stars") >= MIN_POSITIVE_STARS) > 0).alias("liked"))
    )
    interactions = materialize(network.by_node(user_feedback), "reviewed")
    suggestions = recommend_by_friend_votes(
        symmetrize_edges(network.edges.rows), interactions, top, prolific
    )
    return skew_join(
        network.with_ids(suggestions, "node", "user_id"), businesses, "item"
    ).select("user_id", "place", "business_id", F.col("votes").alias("liking_friends"))


def people_you_may_know(
    spark: SparkSession,
    data_dir: str,
    top: int = 5,
    min_mutual: int = 2,
    prolific: int = 100,
) -> DataFrame:
    """Recommend new friends for each user, ranked by number of mutual friends.

    All mutual friends are counted, but friend lists longer than `prolific` are never self-joined.
    The threshold affects only the query plan, not the result.
    """
    network = build_friend_network(read_table(spark, data_dir, "user_profiles"))
    friends = symmetrize_edges(network.edges.rows)
    self_pairs = network.users.rows.select("node", "node", F.lit(False))
    interactions = (
        friends.withColumn("liked", F.lit(True))
        .union(self_pairs)
        .toDF("node", "item", "liked")
    )
    suggestions = recommend_by_friend_votes(
        friends, interactions, top, prolific, min_mutual
    )
    suggestions_with_ids = network.with_ids(
        network.with_ids(suggestions, "item", "suggested_user_id"), "node", "user_id"
    )
    return suggestions_with_ids.select(
        "user_id", "place", "suggested_user_id", F.col("votes").alias("mutual_friends")
    )
