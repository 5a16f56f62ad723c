"""Standalone reports for each batch job stage, computed without writing any output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.operators import businesses, checkins, tips, users
from highstreet.plans.business_job import PUBLISHED_SEPARATOR, build_business_results
from highstreet.reports import inputs
from highstreet.sources import sinks
from highstreet.sources.readers import read_table


def cleaned_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the established listings with all their columns, a category list and their scores."""
    return inputs.established(spark, data_dir)


def popularity_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum popularity scores, which normalise to 0 and 1."""
    return inputs.established(spark, data_dir).agg(
        F.min("popularity_score").alias("min_popularity"),
        F.max("popularity_score").alias("max_popularity"),
    )


def published_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city ranking published by the business job, without ids or listing details."""
    return _load_business_results(spark, data_dir)["ranked"]


def business_folder_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the business job's outputs into one table, filling missing columns with null."""
    return sinks.union_by_name(_load_business_results(spark, data_dir).values())


def single_check_ins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per check-in with its timestamp, date and hour, or nulls if unparseable."""
    return checkins.explode_check_ins(inputs.read_checkin_lists(spark, data_dir))


def checkin_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count check-ins per business."""
    return checkins.count_listed_visits(read_table(spark, data_dir, "checkins"))


def checkin_monthly_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count check-ins per business and month of year, with the percentage of the business total."""
    return checkins.monthly_shares(_load_visit_histograms(spark, data_dir))


def checkin_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count check-ins per business and hour of day."""
    return checkins.hourly_counts(_load_visit_histograms(spark, data_dir))


def checkin_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's peak check-in hours, including ties."""
    return checkins.peak_hours(_load_visit_histograms(spark, data_dir))


def checkin_weekday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count check-ins per business and weekday, marking the busiest day in `peak_day`."""
    return checkins.weekday_counts(_load_visit_histograms(spark, data_dir))


def cleaned_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete tips from 2017 onwards, with timestamps truncated to dates."""
    return tips.clean_tips(read_table(spark, data_dir, "tips"))


def labelled_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned tips with their vibes, lexicon-based sentiment and length."""
    return tips.label_tips(
        inputs.read_tip_texts(spark, data_dir), inputs.read_word_list(spark, data_dir)
    )


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users with more than 20 reviews and at least 10 friends."""
    return users.clean_users(read_table(spark, data_dir, "user_profiles"))


def scored_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active users with their activity score and tier."""
    return users.score_users(active_users(spark, data_dir))


def active_user_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active user count and mean reviews, friends and activity score for each tier."""
    return users.summarise_tiers(scored_users(spark, data_dir))


def _load_business_results(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    listings = read_table(spark, data_dir, "businesses")
    return build_business_results(
        businesses.clean_businesses(listings, PUBLISHED_SEPARATOR)
    )


def _load_visit_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkins.visit_histograms(single_check_ins(spark, data_dir))
