"""Streaming jobs for incoming reviews. Duplicates are dropped no matter how late they arrive."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from highstreet.functions.times import wall_clock_seconds, exact_time, leading_day
from highstreet.operators.rules import all_not_null
from highstreet.sources.stored_tables import KeyedTable
from highstreet.streaming.runner import (
    StreamJob,
    first_arrivals,
    build_merge_job,
    get_result_folder,
)

# Thirty days at the default gap. Also the maximum number of sessions per user in one period.
_GAPS_PER_PERIOD = 1440
_PERIODS_PER_PARTITION = 12


def ratings_job(reviews: DataFrame, folder: str) -> StreamJob:
    """Build a job that maintains review count, rating, popularity and last review day per business."""
    rated_reviews = reviews.filter(all_not_null(["business_id", "stars"])).select(
        "review_id",
        "business_id",
        F.col("stars").alias("popularity_score"),
        leading_day("date").alias("last_review_day"),
    )
    deduplicated_reviews = first_arrivals(rated_reviews).withColumn(
        "num_reviews", F.lit(1)
    )

    def aggregate_ratings(df: DataFrame) -> DataFrame:
        return df.groupBy("business_id").agg(
            F.sum("num_reviews").alias("num_reviews"),
            (F.sum("popularity_score") / F.sum("num_reviews")).alias("average_rating"),
            F.sum("popularity_score").alias("popularity_score"),
            F.max("last_review_day").alias("last_review_day"),
        )

    schema = aggregate_ratings(deduplicated_reviews).schema
    table = KeyedTable(
        reviews.sparkSession, get_result_folder(folder), schema, ["business_id"]
    )
    return build_merge_job(
        deduplicated_reviews, folder, table, aggregate_ratings, aggregate_ratings
    )


def sessions_job(reviews: DataFrame, folder: str, gap_minutes: int = 30) -> StreamJob:
    """Build a job that sessionises each user's reviews, splitting on gaps over `gap_minutes`.

    Spark's session windows emit a session only when the watermark closes it, and drop late data.
    This job stores sessions while they are still open, so a late review can extend or merge them.
    Sessions are keyed by user and period, so a batch rewrites only the affected periods and no task
    processes a user's full history. Sessions at period boundaries are merged on read.
    """
    gap_seconds = gap_minutes * 60
    start = wall_clock_seconds(F.col("session_start"))
    end = wall_clock_seconds(F.col("session_end"))
    keys = ["user_id", "period"]

    def get_period(seconds: Column) -> Column:
        return F.floor(seconds / (gap_seconds * _GAPS_PER_PERIOD))

    single_review_sessions = (
        reviews.withColumn("session_start", exact_time("date"))
        .filter(all_not_null(["user_id", "session_start"]))
        .select("review_id", "user_id", "session_start", "stars")
        .transform(first_arrivals)
        .withColumns(
            {
                "period": get_period(start),
                "session_end": F.col("session_start"),
                "num_reviews": F.lit(1),
                "ratings": F.col("stars").isNotNull().cast("int"),
            }
        )
    )

    def pre_aggregate(batch_df: DataFrame) -> DataFrame:
        """Aggregate by gap-sized time bucket. A user's reviews in one bucket share a session."""
        return _aggregate_session_parts(batch_df, keys, F.floor(start / gap_seconds))

    schema = pre_aggregate(single_review_sessions).schema
    time_partition = F.floor(F.col("period") / _PERIODS_PER_PARTITION)
    table = KeyedTable(
        reviews.sparkSession,
        get_result_folder(folder),
        schema,
        keys,
        period=time_partition,
    )

    def read_sessions() -> DataFrame:
        sessions = table.read().drop("period")
        is_near_boundary = get_period(start - gap_seconds) != get_period(
            end + gap_seconds
        )
        return (
            sessions.filter(~is_near_boundary)
            .unionByName(
                _merge_sessions(
                    sessions.filter(is_near_boundary), ["user_id"], gap_seconds
                )
            )
            .withColumn("avg_stars", F.try_divide("stars", "ratings"))
            .drop("ratings", "stars")
        )

    job = build_merge_job(
        single_review_sessions,
        folder,
        table,
        pre_aggregate,
        lambda df: _merge_sessions(df, keys, gap_seconds),
    )
    return replace(job, read=read_sessions)


def _merge_sessions(
    partial_sessions: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Merge partial sessions that overlap or are at most `gap_seconds` apart."""
    window = Window.partitionBy(*keys).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_seconds = wall_clock_seconds(F.col("session_start")) - wall_clock_seconds(
        max_previous_end
    )
    flagged = partial_sessions.withColumn("after_pause", idle_seconds > gap_seconds)
    return _aggregate_session_parts(
        flagged, keys, F.count_if("after_pause").over(window)
    )


def _aggregate_session_parts(
    partial_sessions: DataFrame, keys: Sequence[str], group_id: Column
) -> DataFrame:
    return (
        partial_sessions.withColumn("group", group_id)
        .groupBy(*keys, "group")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(F.sum(name).alias(name) for name in ("num_reviews", "ratings", "stars")),
        )
        .drop("group")
    )
