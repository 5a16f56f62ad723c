"""Reports that compare businesses, cities and categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.functions.lists import list_length
from highstreet.operators import businesses
from highstreet.operators.checkins import count_listed_visits
from highstreet.operators.itemsets import frequent_sets
from highstreet.operators.ranking import exact_median, top_n_per_group
from highstreet.operators.reviews import deduplicate_reviews
from highstreet.operators.rules import all_not_null
from highstreet.operators.scaling import min_max_scale
from highstreet.operators.skew import skew_join
from highstreet.reports import inputs
from highstreet.sources import sinks
from highstreet.sources.readers import read_table


def business_city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank established businesses by popularity within each city, with a normalised 0-1 score."""
    ranked = businesses.rank_businesses(inputs.established(spark, data_dir))
    return ranked.select(
        "business_id",
        "name",
        "city",
        "popularity_score",
        "popularity_rank_city",
        "normalized_popularity",
    )


def business_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise established businesses by city: count, rating, reviews and popularity."""
    return businesses.summarise_cities(inputs.established(spark, data_dir))


def business_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise established businesses by main category: count, rating and reviews."""
    return businesses.summarise_categories(inputs.established(spark, data_dir))


def business_top_suggestions(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the `top` businesses by suggestion score for each city and category."""
    score_col = "suggestion_probability"
    candidates = (
        inputs.established(spark, data_dir)
        .filter(all_not_null(["city", "stars"]))
        .withColumn("category", F.explode(F.array_remove("categories", "")))
        .groupBy("city", "category", "business_id")
        .agg(F.max(score_col).alias(score_col))
    )
    top_businesses = top_n_per_group(
        candidates, ["city", "category"], [F.desc(score_col), "business_id"], top
    )
    return top_businesses.select("city", "category", "place", "business_id", score_col)


def business_region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up established businesses by city, by state and overall, with exact median popularity.

    Cities with the same name in different states are grouped separately. `level` distinguishes
    rollup totals from groups with a null state or city.
    """
    listings = inputs.established(spark, data_dir)
    region_keys = ["level", "state", "city"]
    level = F.get(F.lit(["city", "state", "all"]), F.bit_count(F.grouping_id()))
    totals = listings.rollup("state", "city").agg(
        level.alias("level"),
        F.count_distinct("business_id").alias("num_businesses"),
        F.sum("review_count").alias("total_reviews"),
        F.avg("stars").alias("average_rating"),
    )
    scores = listings.selectExpr(
        "stack(3, 'city', state, city, 'state', state, NULL, 'all', NULL, NULL)",
        "popularity_score",
    ).toDF(*region_keys, "score")
    medians = exact_median(scores, region_keys, "score", "median_popularity")
    return skew_join(totals, medians, region_keys, "left").select(
        *region_keys,
        "num_businesses",
        "total_reviews",
        "average_rating",
        "median_popularity",
    )


def business_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each established business's popularity, visits, reviews, tips and tip sentiment.

    The four sources are unioned and aggregated together, which needs one shuffle of partial
    aggregates instead of three joins.
    """
    listings = inputs.established(spark, data_dir).select(
        "business_id", "popularity_score", F.lit(True).alias("established")
    )
    visits = count_listed_visits(read_table(spark, data_dir, "checkins"))
    reviews = deduplicate_reviews(read_table(spark, data_dir, "reviews"), "business_id")
    tips = inputs.read_tip_sentiments(spark, data_dir).select(
        "business_id", "sentiment_score"
    )
    return (
        sinks.union_by_name([listings, visits, reviews, tips])
        .groupBy("business_id")
        .agg(
            F.bool_or("established").alias("established"),
            F.max("popularity_score").alias("popularity_score"),
            F.zeroifnull(F.sum("total_check_ins")).alias("total_check_ins"),
            F.count("review_id").alias("reviews_on_file"),
            F.count("sentiment_score").alias("tip_count"),
            F.avg("sentiment_score").alias("avg_sentiment"),
        )
        .filter("established")
        .drop("established")
    )


def business_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build rating, popularity, breadth, visit and tip features for established businesses.

    Features are min-max scaled to 0-1 because models need inputs on a common scale. Breadth is the
    number of listed categories.
    """
    listings = inputs.established(spark, data_dir).select(
        "business_id",
        "stars",
        "popularity_score",
        F.size("categories").alias("breadth"),
    )
    visits = read_table(spark, data_dir, "checkins").select(
        "business_id", list_length("date").alias("visits")
    )
    tips = read_table(spark, data_dir, "tips").select(
        "business_id", F.lit(1).alias("tip")
    )
    features = (
        sinks.union_by_name([listings, visits, tips])
        .groupBy("business_id")
        .agg(
            F.max("stars").alias("rating"),
            F.max("popularity_score").alias("popularity"),
            F.max("breadth").alias("breadth"),
            F.zeroifnull(F.sum("visits")).alias("visits"),
            F.count("tip").alias("tips"),
        )
        .filter(F.col("breadth").isNotNull())
    )
    scaled = min_max_scale(
        features, {f"scaled_{name}": name for name in features.columns[1:]}
    )
    return features.withColumns(scaled).select("business_id", *scaled)


def amenity_rating_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing count, average rating and share still open for each amenity setting."""
    return (
        read_table(spark, data_dir, "businesses")
        .select("stars", "is_open", "attributes.*")
        .unpivot(["stars", "is_open"], None, "amenity", "value")
        .withColumn("setting", F.lower(F.replace("value", F.lit("'"))))
        .filter(~F.col("setting").isin("", "none"))
        .groupBy("amenity", "setting")
        .agg(
            F.count("*").alias("listings"),
            F.avg("stars").alias("average_rating"),
            F.avg((F.col("is_open") == 1).cast("int")).alias("open_share"),
        )
    )


def category_frequent_sets(
    spark: SparkSession,
    data_dir: str,
    min_businesses: int = 3,
    one_in: int = 500,
    max_size: int = 4,
) -> DataFrame:
    """Return frequent itemsets of business categories, with their lift.

    An itemset must occur in at least `min_businesses` and have a support of at least 1 / `one_in`.
    """
    categories = businesses.business_categories(
        read_table(spark, data_dir, "businesses")
    )
    itemsets = frequent_sets(
        categories.toDF("basket", "item"), min_businesses, one_in, max_size
    )
    return itemsets.select(
        F.array_join("items", ", ").alias("category_set"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("num_businesses"),
        "lift",
    )
