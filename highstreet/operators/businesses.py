"""Cleaning, scoring, ranking and summarising business listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from highstreet.functions import geo
from highstreet.functions.lists import SEPARATOR, category_labels, split_list
from highstreet.functions.opening_hours import daily_hours, opening_span
from highstreet.operators.ranking import with_rank
from highstreet.operators.rules import Rules, all_not_null, passes
from highstreet.operators.scaling import min_max_scale

# A listing is established if it has all required fields, is open and exceeds the review threshold.
REQUIRED_FIELDS = (
    "business_id",
    "name",
    "categories",
    "review_count",
    "latitude",
    "longitude",
    "hours",
)
REVIEW_THRESHOLD = 100

# Columns excluded from the published ranking.
UNPUBLISHED_COLUMNS = (
    "address",
    "attributes",
    "business_id",
    "hours",
    "is_open",
    "review_count",
)


def listing_rules(review_threshold: int = REVIEW_THRESHOLD) -> Rules:
    """Return the validation rules a listing must pass to count as established."""
    return {
        "missing": all_not_null(REQUIRED_FIELDS)
        & ~F.isnan("latitude")
        & ~F.isnan("longitude"),
        "closed": F.col("is_open") == 1,
        "few_reviews": F.col("review_count") > review_threshold,
    }


def popularity() -> Column:
    """Return the review count multiplied by the star rating, or null if the rating is missing."""
    return F.col("review_count") * F.col("stars")


def clean_businesses(
    businesses: DataFrame,
    separator: str = SEPARATOR,
    review_threshold: int = REVIEW_THRESHOLD,
) -> DataFrame:
    """Filter to established listings, split their categories and add score columns.

    `suggestion_probability` is the sum of the rating, review count and category count. Despite
    its name, it is an unbounded score.
    """
    categories = split_list("categories", separator)
    return businesses.filter(passes(listing_rules(review_threshold))).withColumns(
        {
            "categories": categories,
            "main_category": F.get(categories, 0),
            "popularity_score": popularity(),
            "suggestion_probability": F.col("stars")
            + F.col("review_count")
            + F.size(categories),
        }
    )


def rank_businesses(cleaned: DataFrame) -> DataFrame:
    """Add each listing's popularity rank within its city and its popularity scaled to [0, 1]."""
    ranked = with_rank(cleaned, ["city"], "popularity_score", "popularity_rank_city")
    scaled_columns = min_max_scale(
        cleaned, {"normalized_popularity": "popularity_score"}
    )
    return ranked.withColumns(scaled_columns)


def drop_unpublished_columns(ranked: DataFrame) -> DataFrame:
    """Drop the ids and listing details that are excluded from the published ranking."""
    return ranked.drop(*UNPUBLISHED_COLUMNS)


def summarise_cities(cleaned: DataFrame) -> DataFrame:
    """Aggregate listing count, rating, reviews and popularity by raw city value, including null."""
    return cleaned.groupBy("city").agg(
        *_summary_aggregates(),
        F.max("popularity_score").alias("max_popularity_score"),
        F.avg("popularity_score").alias("avg_popularity_score"),
    )


def summarise_categories(cleaned: DataFrame) -> DataFrame:
    """Aggregate listing count, rating and reviews by main category."""
    return cleaned.groupBy("main_category").agg(*_summary_aggregates())


def business_cities(businesses: DataFrame) -> DataFrame:
    """Return one non-null `city` per business, using the minimum if duplicate listings conflict."""
    with_city = businesses.filter(all_not_null(["business_id", "city"]))
    return with_city.groupBy("business_id").agg(F.min("city").alias("city"))


def business_categories(businesses: DataFrame) -> DataFrame:
    """Return the distinct (`business_id`, `category`) pairs across all listings."""
    return (
        businesses.filter(F.col("business_id").isNotNull())
        .select(
            "business_id", F.explode(category_labels("categories")).alias("category")
        )
        .distinct()
    )


def business_category_lists(businesses: DataFrame) -> DataFrame:
    """Return a sorted array of distinct `categories` for each business that has any."""
    sorted_categories = F.array_sort(F.collect_list("category")).alias("categories")
    return business_categories(businesses).groupBy("business_id").agg(sorted_categories)


def business_positions(businesses: DataFrame) -> DataFrame:
    """Return one `point` per business from its minimum valid (latitude, longitude), if any."""
    return (
        businesses.filter(
            F.col("business_id").isNotNull() & geo.has_valid_coordinates()
        )
        .groupBy("business_id")
        .agg(F.min(F.struct("latitude", "longitude")).alias("position"))
        .select("business_id", "position.*")
        .select("business_id", geo.point().alias("point"))
    )


def business_schedules(businesses: DataFrame) -> DataFrame:
    """Collect the opening `spans` across all listings of each business with parseable hours.

    Only the longest span per opening minute is kept, which bounds the array size.
    """
    days = F.posexplode(daily_hours(F.col("hours"))).alias("weekday", "text")
    return (
        businesses.filter(F.col("business_id").isNotNull())
        .select("business_id", days)
        .withColumn("span", opening_span(F.col("text"), F.col("weekday")))
        .groupBy("business_id", "span.opens")
        .agg(F.max("span.minutes").alias("minutes"))
        .filter(F.col("minutes").isNotNull())
        .groupBy("business_id")
        .agg(F.collect_list(F.struct("opens", "minutes")).alias("spans"))
    )


def _summary_aggregates() -> list[Column]:
    return [
        F.count("*").alias("num_businesses"),
        F.avg("stars").alias("average_rating"),
        F.sum("review_count").alias("total_reviews"),
    ]
