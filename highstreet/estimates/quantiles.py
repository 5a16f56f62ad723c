"""Approximate percentiles using mergeable summaries that avoid a full sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.operators import users
from highstreet.reports import inputs
from highstreet.sources.readers import read_table

# The relative rank error of an estimate is at most 1 / ACCURACY.
ACCURACY = 2000


def approx_popularity_quantiles(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate popularity percentiles per city. Unlike a range, they are robust to outliers."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        inputs.established(spark, data_dir)
        .filter(F.col("stars").isNotNull())
        .groupBy("city")
        .agg(
            F.count("*").alias("num_businesses"),
            F.percentile_approx("popularity_score", fractions, ACCURACY).alias(
                "popularity_score"
            ),
        )
        .withColumn("percentile", F.lit(list(percentiles)))
        .select(
            "city",
            "num_businesses",
            F.inline(F.arrays_zip("percentile", "popularity_score")),
        )
        .select("city", "percentile", "num_businesses", "popularity_score")
    )


def approx_balanced_user_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier active users by approximate tertile; the fixed thresholds label them all "High"."""
    scored_users = (
        users.clean_users(read_table(spark, data_dir, "user_profiles"))
        .drop("name")
        .withColumn("activity_score", users.activity_score())
    )
    thresholds = scored_users.agg(
        F.percentile_approx("activity_score", [1 / 3, 2 / 3], ACCURACY)
    ).scalar()
    return scored_users.withColumn(
        "user_tier", users.tier(F.col("activity_score"), thresholds[0], thresholds[1])
    )
