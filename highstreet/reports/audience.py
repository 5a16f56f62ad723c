"""Reports on the users who write reviews and tips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from highstreet.functions.times import leading_day
from highstreet.operators import users
from highstreet.operators.ranking import top_n_per_group
from highstreet.operators.reviews import deduplicate_reviews
from highstreet.operators.rules import all_not_null
from highstreet.operators.skew import skew_join
from highstreet.reports import inputs
from highstreet.sources import sinks
from highstreet.sources.readers import read_table


def user_tier_summary_unfiltered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise activity tiers across all profiles, since active users are always "High"."""
    counts = users.extract_user_counts(read_table(spark, data_dir, "user_profiles"))
    return users.summarise_tiers(users.score_users(counts))


def tier_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed review and tip counts, average stars and tip sentiment per activity tier."""
    profiles = users.extract_user_counts(
        read_table(spark, data_dir, "user_profiles")
    ).select(
        "user_id",
        users.activity_score().alias("score"),
        F.lit(True).alias("has_profile"),
    )
    reviews = deduplicate_reviews(
        read_table(spark, data_dir, "reviews"), "user_id", "stars"
    )
    tips = inputs.read_tip_sentiments(spark, data_dir).select(
        "user_id", "sentiment_score"
    )
    per_user = (
        sinks.union_by_name([profiles, reviews, tips])
        .filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.bool_or("has_profile").alias("has_profile"),
            users.tier(F.max("score")).alias("user_tier"),
            F.count("review_id").alias("reviews"),
            F.count("stars").alias("ratings"),
            F.sum("stars").alias("stars"),
            F.count("sentiment_score").alias("tips"),
            F.sum("sentiment_score").alias("sentiment"),
        )
    )
    return (
        per_user.filter("has_profile")
        .groupBy("user_tier")
        .agg(
            F.count("*").alias("user_count"),
            F.sum("reviews").alias("num_reviews"),
            F.try_divide(F.sum("stars"), F.sum("ratings")).alias("avg_stars"),
            F.sum("tips").alias("tip_count"),
            F.try_divide(F.sum("sentiment"), F.sum("tips")).alias("avg_sentiment"),
        )
    )


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each yearly cohort that wrote a review or tip, by years since sign-up."""
    sign_ups = read_table(spark, data_dir, "user_profiles").select(
        "user_id", F.year(leading_day("member_since")).alias("joined")
    )
    year = F.year(leading_day("date")).alias("year")
    activity = [
        read_table(spark, data_dir, table).select("user_id", year)
        for table in ("reviews", "tips")
    ]
    # Append a null year for every user to compute the cohort size in the same aggregation.
    years_and_null = F.array_append(F.collect_set("year"), F.lit(None).cast("int"))
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_year"))
    return (
        sinks.union_by_name([sign_ups, *activity])
        .filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min("joined").alias("cohort_year"), years_and_null.alias("years"))
        .filter(F.col("cohort_year").isNotNull())
        .withColumn("year", F.explode("years"))
        .groupBy(
            "cohort_year", (F.col("year") - F.col("cohort_year")).alias("years_since")
        )
        .agg(F.count("*").alias("active_users"))
        .withColumn("cohort_size", cohort_size)
        .filter(F.col("years_since") >= 0)
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )


def locals_versus_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare local and visitor ratings per city. Users are local to their most reviewed city."""
    required_columns = ["user_id", "business_id", "stars"]
    reviews = deduplicate_reviews(
        read_table(spark, data_dir, "reviews").filter(all_not_null(required_columns)),
        *required_columns,
    )
    user_city_totals = (
        skew_join(reviews, inputs.cities(spark, data_dir), "business_id")
        .groupBy("user_id", "city")
        .agg(F.count("*").alias("reviews"), F.sum("stars").alias("stars"))
    )
    home_cities = top_n_per_group(
        user_city_totals, ["user_id"], [F.desc("reviews"), "city"], 1
    )

    def sum_by_city(df: DataFrame, prefix: str) -> DataFrame:
        sums = (F.sum(name).alias(f"{prefix}_{name}") for name in ("reviews", "stars"))
        return df.groupBy("city").agg(*sums)

    visitor_reviews = F.col("all_reviews") - F.col("local_reviews")
    visitor_stars = F.col("all_stars") - F.col("local_stars")
    return (
        sum_by_city(user_city_totals, "all")
        .join(sum_by_city(home_cities, "local"), "city", "left")
        .fillna(0)
        .select(
            "city",
            "local_reviews",
            visitor_reviews.alias("visitor_reviews"),
            F.try_divide("local_stars", "local_reviews").alias("local_rating"),
            F.try_divide(visitor_stars, visitor_reviews).alias("visitor_rating"),
        )
    )
