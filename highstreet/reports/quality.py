"""Data quality reports on the source exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from highstreet.functions.lists import split_list
from highstreet.functions.times import exact_time, leading_day
from highstreet.operators.businesses import listing_rules
from highstreet.operators.rules import all_not_null, outcome
from highstreet.operators.tips import tip_rules
from highstreet.operators.users import extract_user_counts, user_rules
from highstreet.reports import inputs
from highstreet.sources import sinks
from highstreet.sources.readers import read_table

# Maps each key column to its parent table and the child tables that reference it by that name.
_FOREIGN_KEYS = {
    "business_id": ("businesses", ("checkins", "tips", "reviews")),
    "user_id": ("user_profiles", ("tips", "reviews")),
}
_FRIEND_PLACEHOLDERS = ("None", "")


def cleaning_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the business, tip and user rows dropped by each cleaning rule, and the rows kept."""
    audit_inputs = {
        "business": (read_table(spark, data_dir, "businesses"), listing_rules()),
        "tip": (read_table(spark, data_dir, "tips"), tip_rules()),
        "user": (
            extract_user_counts(read_table(spark, data_dir, "user_profiles")),
            user_rules(),
        ),
    }
    outcomes = sinks.union_by_name(
        df.select(F.lit(entity).alias("entity"), outcome(rules).alias("outcome"))
        for entity, (df, rules) in audit_inputs.items()
    )
    counts = outcomes.groupBy("entity", "outcome").agg(F.count("*").alias("row_count"))
    entity_total = F.sum("row_count").over(Window.partitionBy("entity"))
    return counts.withColumn("share", F.col("row_count") / entity_total)


def key_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count references per foreign key that are null, orphaned or match multiple parent rows.

    References are aggregated before the join, so a hot key is looked up only once.
    """
    references: dict[str, DataFrame] = {}
    parent_keys = []
    for key_column, (parent_table, child_tables) in _FOREIGN_KEYS.items():
        key_projection = [
            F.lit(key_column).alias("kind"),
            F.col(key_column).alias("id"),
        ]
        parent_keys.append(
            read_table(spark, data_dir, parent_table).select(key_projection)
        )
        for table in child_tables:
            references[f"{table}.{key_column}"] = read_table(
                spark, data_dir, table
            ).select(key_projection)
    references["user_profiles.friends"] = (
        read_table(spark, data_dir, "user_profiles")
        .select(
            F.lit("user_id").alias("kind"), F.explode(split_list("friends")).alias("id")
        )
        .filter(~F.col("id").isin(*_FRIEND_PLACEHOLDERS))
    )

    reference_counts = (
        sinks.union_by_name(
            df.withColumn("link", F.lit(foreign_key))
            for foreign_key, df in references.items()
        )
        .groupBy("link", "kind", "id")
        .agg(F.count("*").alias("refs"))
    )
    parent_counts = (
        sinks.union_by_name(parent_keys)
        .groupBy("kind", "id")
        .agg(F.count("*").alias("targets"))
    )
    all_foreign_keys = spark.range(1).select(
        F.explode(F.lit(list(references))).alias("link")
    )
    is_orphan = F.col("id").isNotNull() & F.col("targets").isNull()
    metrics = {
        "total_refs": F.col("refs"),
        "null_refs": F.when(F.col("id").isNull(), F.col("refs")),
        "orphan_refs": F.when(is_orphan, F.col("refs")),
        "orphan_ids": F.when(is_orphan, 1),
        "ambiguous_refs": F.when(F.col("targets") > 1, F.col("refs")),
    }
    return (
        sinks.union_by_name(
            [
                reference_counts.join(parent_counts, ["kind", "id"], "left"),
                all_foreign_keys,
            ]
        )
        .groupBy("link")
        .agg(
            *(F.zeroifnull(F.sum(value)).alias(name) for name, value in metrics.items())
        )
    )


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map city name variants, which rankings treat as separate cities, to a canonical spelling.

    Variants are grouped by state and by their alphanumeric characters, ignoring case. The canonical
    spelling is the one with the most listings.
    """
    normalised_city = F.lower(F.regexp_replace("city", r"[^\p{L}\p{N}]", ""))
    frequency_window = Window.partitionBy("state", normalised_city).orderBy(
        F.desc("listings"), "city"
    )
    return (
        read_table(spark, data_dir, "businesses")
        .filter(F.col("city").isNotNull())
        .groupBy("state", "city")
        .agg(F.count("*").alias("listings"))
        .withColumn("usual_spelling", F.first("city").over(frequency_window))
        .filter(F.col("city") != F.col("usual_spelling"))
    )


def business_rating_reconciliation(
    spark: SparkSession, data_dir: str, min_reviewers: int = 5, tolerance: float = 1.0
) -> DataFrame:
    """Reconcile each business's listed rating with the mean of its reviewers' latest ratings.

    A listing is "overrated" or "underrated" if the two differ by `tolerance` stars or more.
    """
    latest_stars = F.max(F.struct("time", "review_id", "stars"))["stars"]
    computed_ratings = (
        read_table(spark, data_dir, "reviews")
        .withColumn("time", exact_time("date"))
        .filter(all_not_null(["user_id", "business_id", "stars", "time"]))
        .groupBy("business_id", "user_id")
        .agg(latest_stars.alias("stars"))
        .groupBy("business_id")
        .agg(F.count("*").alias("reviewers"), F.avg("stars").alias("computed_stars"))
    )
    listed_ratings = (
        read_table(spark, data_dir, "businesses")
        .filter(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(F.max("stars").alias("listed_stars"))
    )
    rating_diff = F.col("listed_stars") - F.col("computed_stars")
    status = (
        F.when(rating_diff.isNull() | (F.col("reviewers") < min_reviewers), "unknown")
        .when(rating_diff >= tolerance, "overrated")
        .when(rating_diff <= -tolerance, "underrated")
        .otherwise("consistent")
    )
    joined_ratings = listed_ratings.join(
        computed_ratings, "business_id", "left"
    ).fillna({"reviewers": 0})
    return joined_ratings.withColumn("verdict", status)


def dormant_open_businesses(
    spark: SparkSession, data_dir: str, idle_days: int = 365
) -> DataFrame:
    """Find businesses listed as open with no check-in, tip or review for more than `idle_days`.

    Inactivity is measured against the latest activity in the dataset rather than the current date,
    so results for an old export are reproducible.
    """
    checkin_lists = inputs.read_checkin_lists(spark, data_dir)
    activity_tables = [
        checkin_lists.withColumn("date", F.explode(split_list("date"))),
        read_table(spark, data_dir, "tips"),
        read_table(spark, data_dir, "reviews"),
    ]
    latest_activity = (
        sinks.union_by_name(
            table.select("business_id", "date") for table in activity_tables
        )
        .filter(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(F.max(leading_day("date")).alias("last_active"))
    )
    as_of_date = latest_activity.agg(F.max("last_active")).scalar()
    return (
        read_table(spark, data_dir, "businesses")
        .filter(F.col("business_id").isNotNull() & (F.col("is_open") == 1))
        .select("business_id")
        .distinct()
        .join(latest_activity, "business_id", "left")
        .withColumn("idle_days", F.date_diff(as_of_date, "last_active"))
        .filter(F.col("idle_days").isNull() | (F.col("idle_days") > idle_days))
    )
