"""Batch jobs that label tips and reviews with vibes and sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from highstreet.functions.english import english_polarity
from highstreet.operators import tips
from highstreet.operators.reviews import label_reviews
from highstreet.operators.sentiment import Sentiment
from highstreet.sources import sinks
from highstreet.sources.readers import read_export
from highstreet.workspace import cached


def run_tip_job(
    spark: SparkSession,
    source: str,
    output_root: str,
    sentiment: Sentiment = english_polarity,
) -> dict[str, DataFrame]:
    """Write labelled recent tips to "tips" and their per-business counts to "tip_counts".

    `source` is the JSON Lines export. Nothing is written if either directory exists. Returns the
    saved outputs as DataFrames.
    """
    with cached(tips.clean_tips(read_export(spark, source, "tip"))) as cleaned:
        results = {
            "tips": tips.label_tips(cleaned, sentiment),
            "tip_counts": tips.count_tips(cleaned),
        }
        return sinks.write_results(results, output_root)


def run_review_job(
    spark: SparkSession,
    source: str,
    output_root: str,
    sentiment: Sentiment = english_polarity,
) -> DataFrame:
    """Write each review's vibes, sentiment and length to "reviews", which must not already exist.

    `source` is the JSON Lines export. Returns the saved output as a DataFrame.
    """
    labelled = label_reviews(read_export(spark, source, "review"), sentiment)
    return sinks.write_results({"reviews": labelled}, output_root)["reviews"]
