"""Check-in models: business segmentation by hour of day, and monthly forecasting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.functions.lists import array_of, array_sum
from highstreet.models.clustering import with_clusters
from highstreet.models.holdout import HOLDOUT_YEAR
from highstreet.reports import inputs
from highstreet.workspace import ScratchTable

_HOURS = range(24)
_MONTHS = range(1, 13)
# Check-in count at which a business's own seasonality and global seasonality have equal weight.
_SEASON_PRIOR = 90
# Pseudocount added to both years' check-in totals to smooth the growth ratio.
_GROWTH_PRIOR = 100


def business_visit_segments(
    spark: SparkSession,
    data_dir: str,
    segments: int = 6,
    min_check_ins: int = 30,
    restarts: int = 3,
) -> DataFrame:
    """Cluster businesses by check-in hour and return each one's segment and centroid distance.

    Runs k-means on the 24 hourly shares of check-ins and keeps the best of `restarts` runs.
    """
    hour_shares = array_of("count_if(check_in_hour = {}) / count(*)", _HOURS)
    profiles = (
        inputs.check_ins(spark, data_dir)
        .groupBy("business_id")
        .agg(F.count("*").alias("total_check_ins"), hour_shares.alias("profile"))
        .filter(F.col("total_check_ins") >= min_check_ins)
    )
    clustered = with_clusters(
        profiles, "profile", "segment", segments, restarts=restarts
    )

    centroids = clustered.groupBy("segment").agg(
        array_of("avg(profile[{}])", _HOURS).alias("centre")
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda share, mean: (share - mean) * (share - mean)
    )
    distance = F.sqrt(array_sum(squared_diffs))
    # Safe to broadcast: there are at most `segments` centroids.
    return clustered.join(F.broadcast(centroids), "segment").select(
        "business_id", "total_check_ins", "segment", distance.alias("distance")
    )


def checkin_forecast(
    spark: SparkSession, data_dir: str, year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Forecast monthly check-ins for `year` from earlier data and return them with the actuals.

    For each business with a check-in in the previous year, that year's total is multiplied by the
    overall growth of established businesses, then allocated to months using a blend of its own and
    global seasonality. The total is annualised for businesses that opened during that year.
    """
    check_ins = inputs.check_ins(spark, data_dir).select(
        "business_id",
        "check_in_date",
        (year - F.year("check_in_date")).alias("years_ago"),
        F.month("check_in_date").alias("month"),
    )
    is_established = F.year("first_day") < year - 2
    histories = ScratchTable(
        check_ins.groupBy("business_id").agg(
            F.min("check_in_date").alias("first_day"),
            F.count_if(F.col("years_ago") > 0).alias("known"),
            F.count_if(F.col("years_ago") == 1).alias("last_year"),
            F.count_if(F.col("years_ago") == 2).alias("year_before"),
            array_of("count_if(years_ago > 0 AND month = {})", _MONTHS).alias(
                "seasons"
            ),
            array_of("count_if(years_ago = 0 AND month = {})", _MONTHS).alias(
                "actuals"
            ),
        ),
        "histories",
        seasons=array_of("zeroifnull(sum(seasons[{} - 1])) + 1", _MONTHS),
        last_year=F.zeroifnull(F.sum(F.when(is_established, F.col("last_year"))))
        + _GROWTH_PRIOR,
        year_before=F.zeroifnull(F.sum(F.when(is_established, F.col("year_before"))))
        + _GROWTH_PRIOR,
    )
    totals = histories.metrics
    global_seasonality = F.lit(
        [count / sum(totals["seasons"]) for count in totals["seasons"]]
    )
    growth = totals["last_year"] / totals["year_before"]

    # With few check-ins, a late first check-in is weak evidence that the business opened late.
    inactive_fraction = F.when(
        F.year("first_day") == year - 1, F.dayofyear("first_day") / 367
    ).otherwise(0)
    annualised_total = 1 + (F.col("last_year") - 1) / F.greatest(
        1 - inactive_fraction, F.lit(0.25)
    )
    month = F.col("month_index")
    seasonal_share = (
        F.col("seasons")[month] + _SEASON_PRIOR * global_seasonality[month]
    ) / (F.col("known") + _SEASON_PRIOR)
    return (
        histories.rows.filter(F.col("last_year") > 0)
        .select("*", F.posexplode("actuals").alias("month_index", "actual_check_ins"))
        .select(
            "business_id",
            F.make_date(F.lit(year), month + 1, F.lit(1)).alias("month_start"),
            "actual_check_ins",
            (annualised_total * growth * seasonal_share).alias("forecast"),
        )
    )
