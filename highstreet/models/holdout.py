"""Time-based train/test split, so models are evaluated on reviews newer than their training data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highstreet.functions.times import leading_day

HOLDOUT_YEAR = 2023


def split_by_year(reviews: DataFrame, holdout_year: int) -> tuple[DataFrame, DataFrame]:
    """Split reviews into training (before `holdout_year`) and holdout sets, dropping undated rows."""
    year = F.year(leading_day("date"))
    return reviews.filter(year < holdout_year), reviews.filter(year >= holdout_year)
