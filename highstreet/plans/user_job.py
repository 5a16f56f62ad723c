"""Batch jobs for user profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from highstreet.operators import users
from highstreet.plans.publishing import Publisher, validate_output_path
from highstreet.sources import sinks
from highstreet.sources.readers import read_export, read_table
from highstreet.workspace import cached, new_scratch_path


def run_user_job(
    spark: SparkSession, source: str, output: str, publisher: Publisher = Publisher()
) -> DataFrame:
    """Publish the active users, the same users with score and tier, and a summary of the tiers.

    `source` is the JSON Lines export, parsed once. Returns the published output as a DataFrame.
    """
    validate_output_path(spark, source, output)
    with cached(users.clean_users(read_export(spark, source, "user"))) as active_users:
        scored = users.score_users(active_users)
        results = {
            "cleaned": active_users,
            "scored": scored,
            "tiers": users.summarise_tiers(scored),
        }
        return publisher.publish(results, output)


def save_user_tiers(profiles: DataFrame, output_root: str) -> dict[str, DataFrame]:
    """Write scored active users and their tier summary to the "users" and "tiers" directories.

    Nothing is written if either directory exists. Returns the saved outputs as DataFrames.
    """
    with cached(users.score_users(users.clean_users(profiles))) as scored:
        results = {"users": scored, "tiers": users.summarise_tiers(scored)}
        return sinks.write_results(results, output_root)


def user_tiers_export(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write the active users with their activity score and tier, and return the saved users."""
    output_root = output_root or new_scratch_path(spark, "user-tiers")
    return save_user_tiers(read_table(spark, data_dir, "user_profiles"), output_root)[
        "users"
    ]
