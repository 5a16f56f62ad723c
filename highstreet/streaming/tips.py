"""Streaming jobs for incoming tips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from highstreet.functions.english import english_polarity
from highstreet.functions.times import wall_clock_seconds, exact_time
from highstreet.operators.rules import all_not_null
from highstreet.operators.sentiment import Sentiment, label_texts
from highstreet.operators.skew import inline_if_few, tiled_join
from highstreet.operators.tips import clean_tips
from highstreet.sources import files, sinks
from highstreet.sources.stored_tables import KeyedTable
from highstreet.streaming.runner import (
    StreamJob,
    build_append_job,
    build_append_job_with_history,
)

# About a year of two-day time buckets.
_BLOCKS_PER_PERIOD = 180


def enrichment_job(
    tips: DataFrame, folder: str, sentiment: Sentiment = english_polarity
) -> StreamJob:
    """Build a stateless job that cleans tips and appends them with vibe keywords and sentiment.

    Each batch is labelled as a static DataFrame, so the sentiment lexicon can be any size.
    """

    def enrich_batch(batch_df: DataFrame) -> DataFrame:
        return label_texts(batch_df, sentiment).select(
            "user_id", "business_id", "text", "date", "vibe_keywords", "sentiment_score"
        )

    return build_append_job(clean_tips(tips), folder, enrich_batch)


def review_match_job(
    tips: DataFrame, reviews: DataFrame, folder: str, within_hours: int = 24
) -> StreamJob:
    """Build a job that joins tips to reviews on user and business, at most `within_hours` apart.

    Either side may arrive first, with any delay. Both are stored under a `slot` join key of user,
    business and a time bucket twice as long as the limit, so a row is compared only with rows close
    in time rather than the pair's full history. Skewed keys are handled by a tiled join.
    """
    max_gap_seconds = within_hours * 3600
    key_columns = ["user_id", "business_id"]

    def build_join_key(offset_seconds: int) -> Column:
        time_bucket = F.floor(
            (wall_clock_seconds(F.col("time")) + offset_seconds) / (2 * max_gap_seconds)
        )
        return F.struct(*key_columns, time_bucket.alias("block"))

    def explode_join_keys(
        df: DataFrame, offsets: list[int], *extra_columns: str
    ) -> DataFrame:
        valid_df = df.withColumn("time", exact_time("date")).filter(
            all_not_null([*key_columns, "time"])
        )
        return valid_df.select(
            F.explode(F.array(*map(build_join_key, offsets))).alias("slot"),
            "time",
            *extra_columns,
        )

    def find_new_matches(combined_df: DataFrame) -> DataFrame:
        tip_events = combined_df.filter("is_tip").selectExpr(
            "slot", "time AS tipped_at", "is_new AS new_tip"
        )
        gap_seconds = wall_clock_seconds(F.col("tipped_at")) - wall_clock_seconds(
            F.col("time")
        )
        return (
            tiled_join(
                tip_events, combined_df.filter("NOT is_tip"), "slot", keep=inline_if_few
            )
            .filter(
                (F.col("new_tip") | F.col("is_new"))
                & (F.abs(gap_seconds) <= max_gap_seconds)
            )
            .select(
                "review_id",
                "tipped_at",
                "slot.*",
                "stars",
                gap_seconds.alias("gap_seconds"),
            )
            .drop("block")
        )

    events = sinks.union_by_name(
        [
            explode_join_keys(tips, [-max_gap_seconds, max_gap_seconds]).withColumn(
                "is_tip", F.lit(True)
            ),
            explode_join_keys(reviews, [0], "review_id", "stars").withColumn(
                "is_tip", F.lit(False)
            ),
        ]
    )
    history_table = KeyedTable(
        tips.sparkSession,
        files.join_path(folder, "seen"),
        events.schema,
        events.columns,
        lookup=["slot"],
        period=F.floor(F.col("slot.block") / _BLOCKS_PER_PERIOD),
    )
    return build_append_job_with_history(
        events, folder, history_table, find_new_matches
    )
