"""Frequent phrase detection using frequent-items sketches (Misra and Gries, 1982).

Exact counting would shuffle every distinct phrase, and nearly all of them occur only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.functions.text import word_ngrams, words
from highstreet.operators.reviews import deduplicate_reviews
from highstreet.sources.readers import read_table

# With this many counters per reportable phrase, counts are overestimated by at most one sixth
# of the reporting threshold.
_COUNTERS_PER_PHRASE = 20
_MERGE_GROUPS = 64


def approx_frequent_phrases(
    spark: SparkSession, data_dir: str, length: int = 3, one_in: int = 1000
) -> DataFrame:
    """Find review phrases with an estimated relative frequency of at least 1 / `one_in`.

    Counts are never underestimated, so there are no false negatives. Each task sketches its own
    partition, and the sketches are merged in two stages so that no single task merges them all.
    """
    reviews = read_table(spark, data_dir, "reviews").filter(F.col("text").isNotNull())
    num_counters = _COUNTERS_PER_PHRASE * one_in
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {2 * one_in})"
    return (
        deduplicate_reviews(reviews, "text")
        .select(F.explode(word_ngrams(words("text"), length)).alias("phrase"))
        .groupBy(F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)))
        .agg(
            F.expr(f"approx_top_k_accumulate(phrase, {num_counters})").alias("sketch"),
            F.count("*").alias("total"),
        )
        # Group by a constant: merging zero sketches fails, and an empty task produces no group.
        .groupBy(F.lit("everything"))
        .agg(F.expr(top_k_expr).alias("leaders"), F.sum("total").alias("total"))
        .select("total", F.inline("leaders").alias("phrase", "occurrences"))
        .filter(F.col("occurrences") * one_in >= F.col("total"))
        .drop("total")
    )
