"""Exploding check-in lists and computing check-in trends per business.

All trends derive from `visit_histograms`, which has one fixed-width row per business. Each list is
partially aggregated in the task that explodes it, so individual check-ins are never shuffled,
however many a business has, and the trends need no further shuffle or window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from highstreet.functions.lists import list_length, evaluate_once, split_list
from highstreet.functions.times import (
    WEEKDAY_NAMES,
    exact_time,
    extract_timestamps,
    weekday_name,
)
from highstreet.operators.rules import all_not_null


def explode_check_ins(checkins: DataFrame) -> DataFrame:
    """Return one row per list entry. Unparseable entries get a null timestamp, date and hour."""
    exploded = checkins.withColumn("date", F.explode(split_list("date")))
    return _with_time_columns(exploded, exact_time("date"))


def valid_check_ins(checkins: DataFrame) -> DataFrame:
    """Return the rows of `explode_check_ins` with a non-null business id and timestamp."""
    parsed = _with_time_columns(checkins, F.explode(extract_timestamps("date")))
    return parsed.filter(all_not_null(["business_id", "timestamp"]))


def count_by_period(check_ins: DataFrame, *periods: Column | str) -> DataFrame:
    """Count `check_ins` per business and period."""
    return check_ins.groupBy("business_id", *periods).agg(
        F.count("*").alias("check_ins")
    )


def count_listed_visits(checkins: DataFrame) -> DataFrame:
    """Count `total_check_ins` per business, including unparseable ones, without exploding lists."""
    with_dates = checkins.filter(F.col("date").isNotNull())
    return with_dates.groupBy("business_id").agg(
        F.sum(list_length("date")).alias("total_check_ins")
    )


def visit_histograms(check_ins: DataFrame) -> DataFrame:
    """Compute `total_check_ins` and `by_month`, `by_hour` and `by_weekday` histograms per business.

    Each histogram is an array of non-empty (`period`, `check_ins`) bins in ascending period order,
    with the null bin for unparseable timestamps last. Months are aggregated across all years.
    """
    periods = check_ins.select(
        "business_id",
        "check_in_hour",
        F.month("check_in_date").alias("month"),
        weekday_name(F.weekday("check_in_date")).alias("weekday"),
    )
    return periods.groupBy("business_id").agg(
        F.count("*").alias("total_check_ins"),
        histogram("month", range(1, 13)).alias("by_month"),
        histogram("check_in_hour", range(24)).alias("by_hour"),
        histogram("weekday", sorted(WEEKDAY_NAMES)).alias("by_weekday"),
    )


def histogram(column: str, periods: Sequence[int | str]) -> Column:
    """Build an aggregate that counts rows for each of a few known `column` values, plus null."""
    bins = ", ".join(
        f"struct({period} AS period, count(if({column} <=> {period}, 1, NULL)) AS check_ins)"
        for period in [*map(repr, periods), "NULL"]
    )
    return F.expr(f"filter(array({bins}), entry -> entry.check_ins > 0)")


def peak_bins(bins: Column | str) -> Column:
    """Return the histogram bins tied for the highest check-in count, preserving their order."""
    bins = F.col(bins) if isinstance(bins, str) else bins
    return evaluate_once(
        F.array_max(bins["check_ins"]),
        lambda max_count: F.filter(bins, lambda entry: entry["check_ins"] == max_count),
    )


def percentage_of_total(check_ins: Column) -> Column:
    """Return a count as a percentage (0 to 100) of the business's `total_check_ins`."""
    return (check_ins / F.col("total_check_ins") * 100).cast("float")


def totals(histograms: DataFrame) -> DataFrame:
    """Return the total check-in count per business."""
    return histograms.select("business_id", "total_check_ins")


def monthly_shares(histograms: DataFrame) -> DataFrame:
    """Return each business's check-in count and percentage of its total by month of the year."""
    months = F.inline("by_month").alias("check_in_month", "monthly_check_ins")
    return (
        histograms.select("business_id", "total_check_ins", months)
        .withColumn(
            "monthly_percentage", percentage_of_total(F.col("monthly_check_ins"))
        )
        .drop("total_check_ins")
    )


def monthly_counts(histograms: DataFrame) -> DataFrame:
    """Return check-in counts per business and month of the year."""
    return monthly_shares(histograms).drop("monthly_percentage")


def hourly_counts(histograms: DataFrame) -> DataFrame:
    """Return check-in counts per business and hour of the day."""
    hours = F.inline("by_hour").alias("check_in_hour", "hourly_check_ins")
    return histograms.select("business_id", hours)


def peak_hours(histograms: DataFrame) -> DataFrame:
    """Return the hours with the most check-ins for each business, including ties."""
    return hourly_counts(histograms.withColumn("by_hour", peak_bins("by_hour")))


def weekday_counts(histograms: DataFrame) -> DataFrame:
    """Return check-in counts per business and weekday, with `peak_day` set on the busiest row only.

    Ties are broken alphabetically by day name to keep the result deterministic.
    """
    days = F.inline("by_weekday").alias("day_of_week", "daily_check_ins")
    peak_day = F.col("peak_day")
    return (
        histograms.withColumn("peak_day", F.get(peak_bins("by_weekday"), 0)["period"])
        .select("business_id", days, "peak_day")
        .withColumn("peak_day", F.when(F.col("day_of_week") == peak_day, peak_day))
    )


def _with_time_columns(df: DataFrame, timestamp: Column) -> DataFrame:
    time_columns = {
        "check_in_date": F.to_date("timestamp"),
        "check_in_hour": F.hour("timestamp"),
    }
    return df.withColumn("timestamp", timestamp).withColumns(time_columns).drop("date")
