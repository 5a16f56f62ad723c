"""Predict business categories from review and tip text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.operators.businesses import business_category_lists
from highstreet.operators.ranking import top_n_per_group
from highstreet.operators.reviews import business_words
from highstreet.operators.skew import skew_join, repartition_small_scan
from highstreet.sources.readers import read_table
from highstreet.workspace import materialize


def business_category_inference(
    spark: SparkSession, data_dir: str, folds: int = 5, min_z: float = 3.0
) -> DataFrame:
    """Predict a category for each business with a review or tip, using only that text.

    The model is naive Bayes over the full vocabulary. A word gets a weight for a category only if
    its count there is at least `min_z` standard deviations above the count expected by chance. This
    keeps the weight table sparse and stops common words fanning out to every category in the join.

    Labelled businesses are split into `folds` and predicted out of fold. Unlabelled businesses use
    a model trained on all folds. A business with no significant words gets its model's most
    frequent category, or null if that model has no training examples.
    """
    if folds < 2:
        raise ValueError("folds must be at least 2")
    listings = read_table(spark, data_dir, "businesses")
    reviews, tips = (
        read_table(spark, data_dir, name).filter(F.col("text").rlike("[A-Za-z]"))
        for name in ("reviews", "tips")
    )
    is_labelled = F.zeroifnull(F.array_size("categories")) > 0
    fold = F.when(
        is_labelled, F.pmod(F.xxhash64("business_id"), F.lit(folds))
    ).otherwise(folds)
    labels = (
        listings.select("business_id")
        .distinct()
        .join(business_category_lists(listings), "business_id", "left")
        .withColumn("fold", fold.cast("int"))
    )
    word_counts = skew_join(business_words(reviews, tips), labels, "business_id")
    word_counts = repartition_small_scan(materialize(word_counts, "business-words"))
    ids_with_text = word_counts.select("business_id").distinct()
    businesses = materialize(labels.join(ids_with_text, "business_id"), "described")

    priors = _count_out_of_fold(
        _explode_categories(businesses), ["category"], "examples", folds
    )
    priors = materialize(priors, "priors")
    weights = materialize(
        _compute_word_weights(_explode_categories(word_counts), folds, min_z),
        "word-weights",
    )
    text_scores = (
        skew_join(word_counts, weights, ["fold", "word"])
        .groupBy("business_id", "fold", "category")
        .agg(F.sum(F.log1p("occurrences") * F.col("weight")).alias("evidence"))
    )
    fallback_categories = top_n_per_group(
        priors, ["fold"], [F.desc("examples"), "category"], 1
    )
    candidates = skew_join(text_scores, priors, ["fold", "category"]).unionByName(
        skew_join(
            businesses.drop("categories"),
            fallback_categories.drop("place"),
            "fold",
            "left",
        ),
        allowMissingColumns=True,
    )
    score = F.round(F.log("examples") + F.zeroifnull("evidence"), 9)
    return top_n_per_group(
        candidates, ["business_id"], [score.desc(), "category"], 1
    ).select(
        "business_id",
        (F.col("fold") < folds).alias("has_categories"),
        F.col("category").alias("predicted_category"),
    )


def _explode_categories(df: DataFrame) -> DataFrame:
    return df.withColumn("category", F.explode("categories"))


def _count_out_of_fold(
    df: DataFrame, keys: Sequence[str], count_column: str, folds: int
) -> DataFrame:
    """For each `fold`, count the rows per key across all other folds."""
    return (
        df.groupBy(F.col("fold").alias("source"), *keys)
        .count()
        .withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(folds))))
        .filter(F.col("fold") != F.col("source"))
        .groupBy("fold", *keys)
        .agg(F.sum("count").alias(count_column))
    )


def _compute_word_weights(
    category_words: DataFrame, folds: int, min_z: float
) -> DataFrame:
    """Compute per-fold weights for significant word-category pairs as smoothed log(observed/expected)."""
    counts = materialize(
        _count_out_of_fold(category_words, ["word", "category"], "seen", folds),
        "word-counts",
    )
    joined = counts
    for name, keys in (
        ("of_word", ["word"]),
        ("of_category", ["category"]),
        ("of_all", []),
    ):
        marginal_counts = counts.groupBy("fold", *keys).agg(F.sum("seen").alias(name))
        joined = skew_join(joined, marginal_counts, ["fold", *keys])
    expected = F.col("of_word") * (F.col("of_category") / F.col("of_all"))
    weight = F.log((F.col("seen") + 1) / (expected + 1))
    is_significant = F.col("seen") - expected >= min_z * F.sqrt(expected)
    return joined.filter(is_significant).select(
        "fold", "word", "category", weight.alias("weight")
    )
