"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the table directory.
All stages but the last filter the documents and preserve every input column, even one whose name
collides with a helper column. Every stage supports null IDs and empty tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.llm.columns import filter_by_row_keys
from highstreet.llm.decontamination import find_contamination
from highstreet.llm.exact_dedup import find_exact_duplicates
from highstreet.llm.language_id import identify_languages, is_identified
from highstreet.llm.queries import (
    train_language_model_with_holdout,
    read_corpus_table,
    sequence_layout,
)
from highstreet.llm.simhash import find_near_duplicates
from highstreet.operators.skew import repartition_small_scan
from highstreet.workspace import materialize


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match no labelled language or are too short to classify.

    Null, empty and letter-free texts are dropped. A null `lang` only excludes a row from training.
    """
    model = train_language_model_with_holdout(docs)
    return _apply_filter(
        docs, lambda texts: identify_languages(texts, model), is_identified()
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest ID."""
    return filter_by_row_keys(docs, find_exact_duplicates(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents by SimHash (Hamming distance <= 3) and keep the lowest ID per cluster."""
    clusters = find_near_duplicates(
        repartition_small_scan(docs), shingle_words=3, max_distance=3
    )
    return filter_by_row_keys(docs, clusters.filter("represents"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the `benchmark` table."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return _apply_filter(
        docs, lambda texts: find_contamination(texts, benchmark), F.col("n_hit") == 0
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return one row per document segment."""
    return sequence_layout(repartition_small_scan(docs))


STAGES = [
    ("language_id", keep_identified),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _apply_filter(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], predicate: Column
) -> DataFrame:
    """Filter on the columns added by `annotate`, preserving the original rows in a struct."""
    wrapped = repartition_small_scan(docs).select(F.struct("*").alias("row"), "text")
    return annotate(wrapped).filter(predicate).select("row.*")
