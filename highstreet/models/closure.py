"""Estimate the probability that a business has closed from its listing and activity history."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.functions.lists import array_sum, list_length
from highstreet.functions.times import leading_day
from highstreet.operators.reviews import deduplicate_reviews
from highstreet.reports import inputs
from highstreet.session import run_concurrently
from highstreet.sources import sinks
from highstreet.sources.readers import read_table
from highstreet.workspace import ScratchTable, materialize

_ACTIVITIES = ("visit", "review")
_TIMING_AGGREGATES = {"count": F.count, "first": F.min, "mean": F.avg, "last": F.max}
_NEUTRAL_STARS = 3.0
_DAYS_PER_YEAR = 365.25


def business_closure_risk(
    spark: SparkSession, data_dir: str, folds: int = 3
) -> DataFrame:
    """Return each business's listed closure status and its predicted closure probability.

    Businesses are split into folds by ID, and each fold is scored by a logistic regression trained
    on the other folds to prevent label leakage. A high score for a business listed as open suggests
    that the listing should be checked.
    """
    feature_inputs = ScratchTable(
        _load_feature_inputs(spark, data_dir),
        "evidence",
        end=F.max(F.greatest(*(f"last_{activity}" for activity in _ACTIVITIES))),
    )
    features = _feature_columns(feature_inputs.metrics["end"] or 0)
    examples = materialize(
        feature_inputs.rows.filter(F.col("is_closed").isNotNull()).select(
            "business_id",
            "is_closed",
            F.array(*features).alias("features"),
            F.pmod(F.xxhash64("business_id"), F.lit(folds)).alias("fold"),
        ),
        "examples",
    )
    # Add one all-zero example per class so the fit is defined even for single-class training data.
    prior = spark.range(2, numPartitions=1).select(
        "id", F.array_repeat(F.lit(0.0), len(features))
    )
    estimator = LogisticRegression(
        labelCol="is_closed", regParam=0.01, maxIter=25, tol=1e-4
    )

    def compute_log_odds(fold: int) -> Column:
        train_df = (
            examples.filter(F.col("fold") != fold)
            .select("is_closed", "features")
            .union(prior)
        )
        model = estimator.fit(
            train_df.withColumn("features", array_to_vector(F.col("features")))
        )
        weights = F.lit(model.coefficients.toArray().tolist())
        terms = F.zip_with(
            "features", weights, lambda feature, weight: feature * weight
        )
        return F.when(F.col("fold") == fold, array_sum(terms) + model.intercept)

    probability = 1 / (
        1 + F.exp(-F.coalesce(*run_concurrently(spark, compute_log_odds, range(folds))))
    )
    return examples.select(
        "business_id", "is_closed", probability.alias("closure_probability")
    )


def _load_feature_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the label, listing attributes, and visit and review date statistics per business."""
    listings = read_table(spark, data_dir, "businesses")
    visits = inputs.check_ins(spark, data_dir).select(
        "business_id", F.unix_date("check_in_date").alias("visit")
    )
    reviews = deduplicate_reviews(
        read_table(spark, data_dir, "reviews"),
        "business_id",
        F.col("stars").alias("given_stars"),
        F.unix_date(leading_day("date")).alias("review"),
    )
    timing_aggregates = [
        agg_func(activity).alias(f"{name}_{activity}")
        for activity in _ACTIVITIES
        for name, agg_func in _TIMING_AGGREGATES.items()
    ]
    return (
        sinks.union_by_name([listings, visits, reviews])
        .filter(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(
            F.min((F.col("is_open") != 1).cast("int")).alias("is_closed"),
            F.max("stars").alias("stars"),
            F.avg("given_stars").alias("given_stars"),
            F.max("review_count").alias("review_count"),
            F.max(list_length("categories")).alias("breadth"),
            F.bool_or(F.col("hours").isNotNull()).alias("has_hours"),
            *timing_aggregates,
        )
    )


def _feature_columns(end_day: int) -> list[Column]:
    """Build the feature columns, filling missing values with 0. Recency is relative to `end_day`."""
    features = [
        F.col("stars") - _NEUTRAL_STARS,
        F.col("given_stars") - _NEUTRAL_STARS,
        F.log1p("review_count"),
        F.log1p("breadth"),
        F.col("has_hours"),
        F.log1p(
            end_day - F.greatest(*(f"last_{activity}" for activity in _ACTIVITIES))
        ),
    ]
    for activity in _ACTIVITIES:
        count, first_day, mean_day, last_day = (
            F.col(f"{name}_{activity}") for name in _TIMING_AGGREGATES
        )
        days_inactive = end_day - last_day
        expected_missed_events = (
            days_inactive * count / (last_day - first_day + _DAYS_PER_YEAR)
        )
        features += [
            count == 0,
            F.log1p(count),
            F.log1p(days_inactive),
            F.log1p(expected_missed_events),
            (end_day - mean_day) / _DAYS_PER_YEAR,
        ]
    return [
        F.zeroifnull(F.nanvl(feature.cast("double"), F.lit(0.0)))
        for feature in features
    ]
