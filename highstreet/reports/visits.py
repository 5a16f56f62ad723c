"""Reports on check-in patterns over time.

Check-ins are pre-aggregated by business and period in the task that explodes them. Window input is
therefore bounded by the number of periods, even for a business with a third of all check-ins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from highstreet.functions.opening_hours import is_open_at, minute_of_week
from highstreet.functions.times import extract_timestamps, weekday_name
from highstreet.operators.businesses import business_categories, business_schedules
from highstreet.operators.checkins import (
    peak_bins,
    count_by_period,
    percentage_of_total,
    valid_check_ins,
    visit_histograms,
)
from highstreet.operators.ranking import top_n_per_group
from highstreet.operators.skew import skew_join, repartition_small_scan
from highstreet.reports import inputs
from highstreet.sources.readers import read_table
from highstreet.workspace import ScratchTable


def business_visit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per business with total check-ins, peak hours, peak weekday and peak month."""
    peak_month = F.get(peak_bins("by_month"), 0)
    return visit_histograms(inputs.check_ins(spark, data_dir)).select(
        "business_id",
        "total_check_ins",
        F.array_join(peak_bins("by_hour")["period"].cast("array<string>"), ",").alias(
            "peak_hours"
        ),
        F.get(peak_bins("by_weekday"), 0)["period"].alias("peak_day"),
        peak_month["period"].alias("peak_month"),
        percentage_of_total(peak_month["check_ins"]).alias("peak_month_percentage"),
    )


def city_checkin_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count check-ins by city, weekday and hour. Unlisted businesses fall under a null city."""
    weekday = F.weekday("check_in_date").alias("weekday")
    city_total = F.sum("check_ins").over(Window.partitionBy("city"))
    return (
        count_by_period(inputs.check_ins(spark, data_dir), weekday, "check_in_hour")
        .join(inputs.cities(spark, data_dir), "business_id", "left")
        .groupBy("city", weekday_name("weekday").alias("day_of_week"), "check_in_hour")
        .agg(
            F.sum("check_ins").alias("check_ins"),
            F.count("*").alias("active_businesses"),
        )
        .withColumn("percentage", F.col("check_ins") / city_total * 100)
    )


def checkin_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly check-ins per business, with a 3-month moving average and year-on-year growth.

    Missing months between a business's first and last check-in are filled with zero.
    """
    month_start = F.trunc("check_in_date", "month").alias("month_start")
    business_window = Window.partitionBy("business_id").orderBy("month_start")
    months_to_next = F.months_between(
        F.lead("month_start").over(business_window), "month_start"
    )
    monthly_counts = (
        count_by_period(inputs.check_ins(spark, data_dir), month_start)
        .withColumn("span", F.coalesce(months_to_next.cast("int"), F.lit(1)))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))
        .select(
            "business_id",
            F.add_months("month_start", "offset").alias("month_start"),
            F.when(F.col("offset") == 0, F.col("check_ins"))
            .otherwise(0)
            .alias("check_ins"),
        )
    )
    previous_year_count = F.lag("check_ins", 12).over(business_window)
    return monthly_counts.withColumns(
        {
            "moving_average": F.avg("check_ins").over(
                business_window.rowsBetween(-2, 0)
            ),
            "yearly_growth": F.try_divide("check_ins", previous_year_count) - 1,
        }
    )


def trending_businesses(
    spark: SparkSession, data_dir: str, period_days: int = 90, top: int = 10
) -> DataFrame:
    """Return each city's top businesses by check-in increase from the prior period to the latest.

    Check-in lists are scanned once. Each is pruned to the two periods ending at its own last
    check-in, which is safe because the global latest date cannot be earlier than that.
    """
    timestamps = F.explode(F.array(extract_timestamps("date"))).alias("times")
    daily_counts = ScratchTable(
        count_by_period(
            inputs.read_checkin_lists(spark, data_dir)
            .filter(F.col("business_id").isNotNull())
            .select("business_id", timestamps)
            .withColumn("own_last", F.array_max("times"))
            .select("business_id", "own_last", F.explode("times").alias("time"))
            .filter(F.date_diff("own_last", "time") < 2 * period_days),
            F.col("time").cast("date").alias("day"),
        ),
        "latest-days",
        latest=F.max("day"),
    )
    is_recent = F.col("age") < period_days
    increase = F.col("recent_check_ins") - F.col("earlier_check_ins")
    growing_businesses = (
        daily_counts.rows.withColumn(
            "age", F.date_diff(F.lit(daily_counts.metrics["latest"]), "day")
        )
        .filter(F.col("age") < 2 * period_days)
        .groupBy("business_id")
        .agg(
            F.sum(F.when(is_recent, F.col("check_ins")).otherwise(0)).alias(
                "recent_check_ins"
            ),
            F.sum(F.when(is_recent, 0).otherwise(F.col("check_ins"))).alias(
                "earlier_check_ins"
            ),
        )
        .filter(increase > 0)
        .join(inputs.cities(spark, data_dir), "business_id")
    )
    return top_n_per_group(
        growing_businesses, ["city"], [increase.desc(), "business_id"], top
    ).select("city", "place", "business_id", "recent_check_ins", "earlier_check_ins")


def emerging_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share of yearly check-ins, year-on-year share ratio and rank."""
    year = F.year("check_in_date").alias("check_in_year")
    yearly_counts = count_by_period(inputs.check_ins(spark, data_dir), year)
    year_totals = yearly_counts.groupBy("check_in_year").agg(
        F.sum("check_ins").alias("year_total")
    )
    previous_year_window = (
        Window.partitionBy("category").orderBy("check_in_year").rangeBetween(-1, -1)
    )
    rank_window = Window.partitionBy("check_in_year").orderBy(F.desc("check_ins"))
    return (
        yearly_counts.join(
            business_categories(read_table(spark, data_dir, "businesses")),
            "business_id",
        )
        .groupBy("category", "check_in_year")
        .agg(F.sum("check_ins").alias("check_ins"))
        .join(year_totals, "check_in_year")
        .withColumn("share", F.col("check_ins") / F.col("year_total"))
        .select(
            "category",
            "check_in_year",
            "check_ins",
            "share",
            (F.col("share") / F.max("share").over(previous_year_window)).alias(
                "share_ratio"
            ),
            F.rank().over(rank_window).alias("year_rank"),
        )
    )


def checkin_spike_days(
    spark: SparkSession,
    data_dir: str,
    baseline_days: int = 28,
    factor: int = 4,
    min_check_ins: int = 5,
) -> DataFrame:
    """Find days when a business's check-ins are at least `factor` times its trailing daily mean."""
    epoch_day = F.unix_date("check_in_date")
    business_window = Window.partitionBy("business_id").orderBy(epoch_day)
    baseline_total = F.zeroifnull(
        F.sum("check_ins").over(business_window.rangeBetween(-baseline_days, -1))
    )
    return (
        count_by_period(inputs.check_ins(spark, data_dir), "check_in_date")
        .withColumns(
            {
                "before": baseline_total,
                "days_known": epoch_day - F.min(epoch_day).over(business_window),
            }
        )
        .filter(
            (F.col("days_known") >= baseline_days)
            & (F.col("check_ins") >= min_check_ins)
            & (F.col("check_ins") * baseline_days >= F.col("before") * factor)
        )
        .withColumn("baseline", F.col("before") / baseline_days)
        .drop("before", "days_known")
    )


def checkins_outside_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's share of check-ins outside listed hours, to detect stale listings."""
    schedules = business_schedules(
        repartition_small_scan(read_table(spark, data_dir, "businesses"))
    )
    # Join schedules before exploding the lists to avoid shuffling individual check-ins.
    checkins_with_schedule = skew_join(
        inputs.read_checkin_lists(spark, data_dir), schedules, "business_id"
    )
    outside_hours_count = F.count_if(
        ~is_open_at("spans", minute_of_week(F.col("timestamp")))
    )
    return (
        valid_check_ins(checkins_with_schedule)
        .groupBy("business_id")
        .agg(
            F.count("*").alias("total_check_ins"),
            outside_hours_count.alias("outside_check_ins"),
        )
        .withColumn(
            "outside_share", F.col("outside_check_ins") / F.col("total_check_ins")
        )
    )


def inferred_opening_hours(
    spark: SparkSession, data_dir: str, percent: int = 90, min_check_ins: int = 20
) -> DataFrame:
    """Infer opening hours for listings that have no parseable hours and so are often dropped.

    Selects the shortest whole-hour interval covering `percent` of the check-ins, wrapping past
    midnight if needed. Ties are broken by most check-ins, then by earliest opening hour.
    """
    listings = repartition_small_scan(read_table(spark, data_dir, "businesses"))
    ids_without_hours = listings.select("business_id").distinct()
    ids_without_hours = ids_without_hours.join(
        business_schedules(listings), "business_id", "left_anti"
    )
    interval_window = Window.partitionBy("business_id", "opens")
    candidate_intervals = (
        count_by_period(inputs.check_ins(spark, data_dir), "check_in_hour")
        .join(ids_without_hours, "business_id")
        .withColumn("opens", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .withColumn("hours", (F.col("check_in_hour") - F.col("opens") + 24) % 24 + 1)
        .withColumn("total_check_ins", F.sum("check_ins").over(interval_window))
        .withColumn("held", F.sum("check_ins").over(interval_window.orderBy("hours")))
        .filter(F.col("total_check_ins") >= min_check_ins)
        .filter(F.col("held") * 100 >= F.col("total_check_ins") * percent)
    )
    closing_hour = (F.col("opens") + F.col("hours")) % 24
    return top_n_per_group(
        candidate_intervals, ["business_id"], ["hours", F.desc("held"), "opens"], 1
    ).select("business_id", "opens", closing_hour.alias("closes"), "total_check_ins")
