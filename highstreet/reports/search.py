"""Keyword search over each business's reviews and tips.

Businesses are ranked by BM25 (Robertson and Zaragoza, "The probabilistic relevance framework",
2009), treating all reviews and tips of a business as a single document.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.operators.ranking import top_n_per_group
from highstreet.operators.reviews import business_words
from highstreet.operators.skew import skew_join
from highstreet.reports import inputs
from highstreet.sources import files, sinks
from highstreet.sources.readers import read_table
from highstreet.workspace import ScratchTable, new_scratch_path

_SATURATION, _LENGTH_WEIGHT = 1.2, 0.75
# Part of the storage layout: an index must be searched with the bucket count it was built with.
_WORD_BUCKETS = 32
# Each file's postings are sorted by a single task.
_POSTINGS_PER_FILE = 500_000
_INDEX_SCHEMAS = {
    "postings": "business_id string, word string, occurrences long, bucket int",
    "lengths": "business_id string, length long",
}


class TextIndex:
    """An inverted index stored in a directory, with postings partitioned by word hash bucket."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folders = {name: files.join_path(path, name) for name in _INDEX_SCHEMAS}

    def build(self, reviews: DataFrame, tips: DataFrame) -> None:
        """Index all words in reviews and tips with a business id. The index must not exist yet."""
        sinks.require_absent(self._spark, self._folders.values())
        word_counts = ScratchTable(business_words(reviews, tips), "business-words")
        files_per_bucket = (
            math.ceil(word_counts.size / (_WORD_BUCKETS * _POSTINGS_PER_FILE)) or 1
        )
        partition_id = F.col("bucket") * files_per_bucket + F.pmod(
            F.xxhash64("business_id"), F.lit(files_per_bucket)
        )
        postings = (
            word_counts.rows.withColumn("bucket", _word_bucket())
            .repartitionById(_WORD_BUCKETS * files_per_bucket, partition_id.cast("int"))
            .sortWithinPartitions("bucket", "word")
        )
        sinks.write(
            postings, self._folders["postings"], "parquet", partition_by=["bucket"]
        )
        doc_lengths = word_counts.rows.groupBy("business_id").agg(
            F.sum("occurrences").alias("length")
        )
        sinks.write(doc_lengths, self._folders["lengths"], "parquet")

    def search(self, queries: DataFrame) -> DataFrame:
        """Compute the BM25 `score` per `topic` and matching `business_id`, using only the index.

        Only the query terms' buckets are read. Each `term` must be lowercase; duplicates within a
        topic are ignored.
        """
        terms = queries.select("topic", F.col("term").alias("word")).distinct()
        buckets = [
            bucket for (bucket,) in terms.select(_word_bucket()).distinct().collect()
        ]
        postings = self._read("postings").filter(F.col("bucket").isin(buckets))
        matches = skew_join(postings, terms, "word", "left_semi")
        doc_lengths = self._read("lengths")
        doc_count = doc_lengths.agg(F.count("*")).scalar()
        avg_doc_length = doc_lengths.agg(F.avg("length")).scalar()

        term_stats = (
            matches.groupBy("word")
            .agg(F.count("*").alias("holders"))
            .join(terms, "word")
        )
        doc_freq = F.col("holders")
        term_freq = F.col("occurrences")
        idf = F.log1p((doc_count - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = (
            1 - _LENGTH_WEIGHT + _LENGTH_WEIGHT * F.col("length") / avg_doc_length
        )
        tf_weight = (
            (_SATURATION + 1) * term_freq / (term_freq + _SATURATION * length_norm)
        )
        return (
            skew_join(matches, term_stats, "word")
            .join(doc_lengths, "business_id")
            .groupBy("topic", "business_id")
            .agg(F.sum(idf * tf_weight).alias("score"))
        )

    def _read(self, name: str) -> DataFrame:
        return self._spark.read.schema(_INDEX_SCHEMAS[name]).parquet(
            self._folders[name]
        )


def business_text_search(
    spark: SparkSession, data_dir: str, index_path: str | None = None, top: int = 10
) -> DataFrame:
    """Index all reviews and tips, and find each city's most relevant businesses for each topic."""
    index = TextIndex(spark, index_path or new_scratch_path(spark, "text-index"))
    index.build(
        read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "tips")
    )
    scores = index.search(read_table(spark, data_dir, "topic_terms"))
    scores_with_city = scores.join(inputs.cities(spark, data_dir), "business_id")
    # Round so that floating-point summation order cannot break ties.
    sort_keys = [F.round("score", 9).desc(), "business_id"]
    return top_n_per_group(scores_with_city, ["topic", "city"], sort_keys, top).select(
        "topic", "city", "place", "business_id", "score"
    )


def _word_bucket() -> Column:
    return F.pmod(F.xxhash64("word"), F.lit(_WORD_BUCKETS)).cast("int")
