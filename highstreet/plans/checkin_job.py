"""Batch jobs for check-in lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.operators import checkins
from highstreet.operators.skew import repartition_small_scan
from highstreet.plans.publishing import Publisher, validate_output_path
from highstreet.sources import sinks
from highstreet.sources.readers import read_export, read_table
from highstreet.workspace import cached, new_scratch_path


def run_checkin_job(
    spark: SparkSession, source: str, output: str, publisher: Publisher = Publisher()
) -> DataFrame:
    """Publish check-ins and per-business totals, monthly shares, peak hours and weekday counts.

    `source` is the JSON Lines export. Returns the published output as a DataFrame. The lists are
    exploded twice, which is cheaper than caching a row for every check-in.
    """
    validate_output_path(spark, source, output)
    check_ins = checkins.explode_check_ins(read_export(spark, source, "checkin"))
    with cached(checkins.visit_histograms(check_ins)) as histograms:
        results = {
            "check_ins": check_ins,
            "totals": checkins.totals(histograms),
            "months": checkins.monthly_shares(histograms),
            "peak_hours": checkins.peak_hours(histograms),
            "weekdays": checkins.weekday_counts(histograms),
        }
        return publisher.publish(results, output)


def save_checkin_trends(
    checkin_lists: DataFrame, output_root: str
) -> dict[str, DataFrame]:
    """Write per-business check-in counts to the "total", "monthly" and "hourly" directories.

    Nothing is written if any of them exists. Returns the saved outputs as DataFrames.
    """
    with cached(
        checkins.visit_histograms(checkins.explode_check_ins(checkin_lists))
    ) as histograms:
        trends = {
            "total": checkins.totals(histograms),
            "monthly": checkins.monthly_counts(histograms),
            "hourly": checkins.hourly_counts(histograms),
        }
        return sinks.write_results(trends, output_root)


def checkin_trends_export(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write total, monthly and hourly check-in counts per business, and return their union.

    `period` is the month or the hour; it is null for totals and for unparseable timestamps.
    """
    output_root = output_root or new_scratch_path(spark, "checkin-trends")
    saved = save_checkin_trends(
        repartition_small_scan(read_table(spark, data_dir, "checkins")), output_root
    )
    null_period = F.lit(None).cast("int")
    saved["total"] = saved["total"].select(
        "business_id", null_period, "total_check_ins"
    )
    return sinks.union_by_name(
        df.select(F.lit(trend), "*").toDF("trend", "business_id", "period", "check_ins")
        for trend, df in saved.items()
    )
