"""Preprocessed input tables shared by reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from highstreet.operators.businesses import business_cities, clean_businesses
from highstreet.operators.checkins import valid_check_ins
from highstreet.operators.sentiment import WordList, with_sentiment
from highstreet.operators.skew import repartition_small_scan
from highstreet.operators.tips import clean_tips
from highstreet.sources.readers import read_table


def established(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scored listings that are complete, open and have more than 100 reviews."""
    return clean_businesses(read_table(spark, data_dir, "businesses"))


def cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one `city` per business."""
    return business_cities(read_table(spark, data_dir, "businesses"))


def read_checkin_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw check-in lists, repartitioned so that exploding them uses all cores."""
    return repartition_small_scan(read_table(spark, data_dir, "checkins"))


def check_ins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per check-in that has a business id and a valid timestamp."""
    return valid_check_ins(read_checkin_lists(spark, data_dir))


def read_word_list(
    spark: SparkSession, data_dir: str, negation: bool = False
) -> WordList:
    """Read the sentiment lexicon from `data_dir`."""
    return WordList(read_table(spark, data_dir, "sentiment_words"), negation)


def read_tip_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read complete, recent tips, repartitioned so that text processing uses all cores."""
    return repartition_small_scan(clean_tips(read_table(spark, data_dir, "tips")))


def read_tip_sentiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read complete, recent tips and add a lexicon-based `sentiment_score`."""
    return with_sentiment(
        read_tip_texts(spark, data_dir), read_word_list(spark, data_dir)
    )


def read_review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read reviews with non-null text, including duplicates, repartitioned to use all cores."""
    return repartition_small_scan(
        read_table(spark, data_dir, "reviews").filter("text IS NOT NULL")
    )
