"""Clean, label and count tips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highstreet.functions.times import leading_day
from highstreet.functions.vibes import VIBES, Taxonomy
from highstreet.operators.rules import Rules, all_not_null, passes
from highstreet.operators.sentiment import Sentiment, label_texts

# Tips from this year and earlier are too old to describe a business.
LAST_STALE_YEAR = 2016


def tip_rules(last_stale_year: int = LAST_STALE_YEAR) -> Rules:
    """Return the data quality rules for tips."""
    parsed_date = leading_day("date")
    return {
        "missing": all_not_null(["user_id", "business_id", "text", "date"]),
        "bad_date": parsed_date.isNotNull(),
        # ISO dates sort lexicographically, and a string predicate lets the scan skip old files.
        "old": F.col("date") >= f"{last_stale_year + 1:04d}",
    }


def clean_tips(tips: DataFrame, last_stale_year: int = LAST_STALE_YEAR) -> DataFrame:
    """Keep complete, recent tips and drop any time component from `date`."""
    return tips.filter(passes(tip_rules(last_stale_year))).withColumn(
        "date", leading_day("date")
    )


def label_tips(
    cleaned: DataFrame, sentiment: Sentiment, taxonomy: Taxonomy = VIBES
) -> DataFrame:
    """Add `vibe_keywords`, `sentiment_score` and `tip_length`."""
    return label_texts(cleaned, sentiment, taxonomy).withColumn(
        "tip_length", F.length("text")
    )


def count_tips(cleaned: DataFrame) -> DataFrame:
    """Return the `count` of tips per business."""
    return cleaned.groupBy("business_id").count()
