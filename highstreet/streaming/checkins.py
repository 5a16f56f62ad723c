"""Streaming jobs for incoming check-in lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highstreet.operators.businesses import business_cities
from highstreet.operators.checkins import (
    peak_bins,
    count_by_period,
    histogram,
    valid_check_ins,
)
from highstreet.sources.stored_tables import KeyedTable
from highstreet.streaming.runner import (
    StreamJob,
    build_merge_job,
    get_result_folder,
    build_upsert_job,
)


def peak_hours_job(lists: DataFrame, folder: str) -> StreamJob:
    """Build a job that maintains each business's peak hours and total check-in count.

    The state is 24 counters per business. A batch replaces all rows for the affected businesses,
    which removes hours that are no longer peaks.
    """
    peaks = F.inline(peak_bins("by_hour")).alias("check_in_hour", "hourly_check_ins")
    changes = (
        valid_check_ins(lists)
        .groupBy("business_id")
        .agg(
            F.count("*").alias("total_check_ins"),
            histogram("check_in_hour", range(24)).alias("by_hour"),
        )
        .select("business_id", peaks, "total_check_ins")
    )
    table = KeyedTable(
        lists.sparkSession, get_result_folder(folder), changes.schema, ["business_id"]
    )
    return build_upsert_job(changes, folder, table)


def city_windows_job(
    lists: DataFrame, businesses: DataFrame, folder: str, window_days: int = 7
) -> StreamJob:
    """Build a job that counts check-ins per city in sliding windows with a one-day slide.

    Each batch is pre-aggregated by business and day before the join with the static `businesses`,
    then by city and day before each day is exploded into its `window_days` windows.
    """
    keys = ["city", "window_start"]
    cities = business_cities(businesses)

    def sum_check_ins(df: DataFrame, *group_columns: str) -> DataFrame:
        return df.groupBy(*group_columns).agg(F.sum("check_ins").alias("check_ins"))

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        daily_counts = count_by_period(valid_check_ins(batch_df), "check_in_date").join(
            cities, "business_id"
        )
        days_back = F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        windows = (
            sum_check_ins(daily_counts, "city", "check_in_date")
            .withColumn("days_back", days_back)
            .withColumn("window_start", F.date_sub("check_in_date", "days_back"))
        )
        return sum_check_ins(windows, *keys)

    schema = aggregate_batch(lists).schema
    year = F.year("window_start")
    table = KeyedTable(
        lists.sparkSession, get_result_folder(folder), schema, keys, period=year
    )
    return build_merge_job(
        lists, folder, table, aggregate_batch, lambda df: sum_check_ins(df, *keys)
    )
