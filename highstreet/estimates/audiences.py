"""Approximate distinct user counts using HyperLogLog sketches.

Sketches are fixed-size and mergeable, so user IDs are never shuffled by city or category,
and coarser aggregates are rolled up from finer-grained sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.functions.times import leading_day
from highstreet.operators.businesses import business_categories
from highstreet.operators.rules import all_not_null
from highstreet.operators.skew import skew_join, tiled_join
from highstreet.reports import inputs
from highstreet.sources.readers import read_table
from highstreet.workspace import materialize

# 2 ** 14 registers: 16 KB at most, and a standard error of 0.8%.
SKETCH_BITS = 14
_SKETCHES_PER_TILE = 32


def approx_distinct_reviewers(
    spark: SparkSession, data_dir: str, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Estimate distinct reviewers per city and year, per city, and overall."""
    reviews = (
        read_table(spark, data_dir, "reviews")
        .withColumn("review_year", F.year(leading_day("date")))
        .filter(all_not_null(["user_id", "business_id", "review_year"]))
    )
    rollup_level = F.get(
        F.lit(["city_year", "city", "all"]), F.bit_count(F.grouping_id())
    )
    reviewer_count = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        skew_join(reviews, inputs.cities(spark, data_dir), "business_id")
        .groupBy("city", "review_year")
        .agg(F.hll_sketch_agg(F.xxhash64("user_id"), sketch_bits).alias("sketch"))
        .rollup("city", "review_year")
        .agg(rollup_level.alias("level"), reviewer_count.alias("reviewers"))
        .select("level", "city", "review_year", "reviewers")
    )


def approx_category_audience_overlap(
    spark: SparkSession, data_dir: str, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Estimate the reviewer union and intersection sizes for each pair of categories.

    The output covers all pairs, so it grows quadratically with the number of categories. It is
    computed by a tiled self-join of one sketch per category; users and reviews are never paired.
    """
    reviews = read_table(spark, data_dir, "reviews").filter(
        all_not_null(["user_id", "business_id"])
    )
    categories = business_categories(read_table(spark, data_dir, "businesses"))
    category_sketches = materialize(
        skew_join(reviews, categories, "business_id")
        .groupBy("category")
        .agg(F.hll_sketch_agg(F.xxhash64("user_id"), sketch_bits).alias("sketch"))
        .withColumn("users", F.hll_sketch_estimate("sketch")),
        "audiences",
    )

    def build_join_side(alias: str) -> DataFrame:
        return category_sketches.select(
            F.lit(0).alias("matrix"), F.struct("*").alias(alias)
        )

    union_size = F.col("either_users")
    intersection_size = F.least(
        F.col("a.users") + F.col("b.users") - union_size,
        union_size,
        "a.users",
        "b.users",
    )
    return (
        tiled_join(
            build_join_side("a"), build_join_side("b"), "matrix", _SKETCHES_PER_TILE
        )
        .filter(F.col("a.category") < F.col("b.category"))
        .withColumn(
            "either_users", F.hll_sketch_estimate(F.hll_union("a.sketch", "b.sketch"))
        )
        .select(
            F.col("a.category").alias("category_a"),
            F.col("b.category").alias("category_b"),
            union_size,
            F.greatest(intersection_size, F.lit(0)).alias("shared_users"),
        )
    )
