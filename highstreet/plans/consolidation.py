"""Merge duplicate listings under a canonical id so downstream jobs count each place once."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.feeds.merging import deduplicate_dump
from highstreet.functions.lists import list_length
from highstreet.operators.same_place import place_ids
from highstreet.operators.skew import skew_join
from highstreet.session import run_concurrently
from highstreet.sources import files, sinks
from highstreet.sources.readers import read_table
from highstreet.workspace import new_scratch_path


def consolidate_places(
    businesses: DataFrame,
    activity_tables: Mapping[str, DataFrame],
    output_root: str,
    radius_m: float = 100,
) -> dict[str, DataFrame]:
    """Write Parquet tables with one canonical id per place, in the layout that reports read.

    "place_ids" maps every `business_id` to its `place_id`, and "businesses" has the most reviewed
    listing of each place. Activity tables keep all their rows, remapped to the canonical id; null
    and unmatched ids are unchanged. None of the output tables may already exist. Returns them
    keyed by name.
    """
    spark = businesses.sparkSession
    names = ["place_ids", "businesses", *activity_tables]
    output_paths = {
        name: files.join_path(output_root, f"{name}.parquet") for name in names
    }
    sinks.require_absent(spark, output_paths.values())

    def save_table(name: str, df: DataFrame) -> DataFrame:
        sinks.write(df, output_paths[name], "parquet")
        return spark.read.schema(df.schema).parquet(output_paths[name])

    id_mapping = save_table("place_ids", place_ids(businesses, radius_m))
    canonical_ids = id_mapping.filter(F.col("business_id") == F.col("place_id"))
    listings = deduplicate_dump(businesses, "business").join(
        canonical_ids, "business_id", "left_semi"
    )
    results = {"businesses": listings.select(*businesses.columns)}
    results |= {
        name: _remap_business_ids(df, id_mapping)
        for name, df in activity_tables.items()
    }
    saved = run_concurrently(
        spark, lambda name: save_table(name, results[name]), results
    )
    return dict(zip(names, [id_mapping, *saved]))


def place_consolidation_job(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    radius_m: float = 100,
) -> DataFrame:
    """Consolidate listings and activity, and return each place's business ids and totals."""
    tables = consolidate_places(
        read_table(spark, data_dir, "businesses"),
        {
            name: read_table(spark, data_dir, name)
            for name in ("reviews", "tips", "checkins")
        },
        output_root or new_scratch_path(spark, "places"),
        radius_m,
    )
    aggregations = {
        "num_reviews": (tables["reviews"], F.count_distinct("review_id")),
        "tip_count": (tables["tips"], F.count("*")),
        "total_check_ins": (tables["checkins"], F.sum(list_length("date"))),
    }
    business_ids = F.sort_array(F.collect_list("business_id")).alias("business_ids")
    places = tables["place_ids"].groupBy("place_id").agg(business_ids)
    for name, (df, agg_expr) in aggregations.items():
        counts = df.groupBy(F.col("business_id").alias("place_id")).agg(
            agg_expr.alias(name)
        )
        places = places.join(counts, "place_id", "left")
    return places.fillna(0, list(aggregations))


def _remap_business_ids(df: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Replace business ids with place ids. Joining only changed ids usually avoids a shuffle."""
    changed_ids = id_mapping.filter(F.col("business_id") != F.col("place_id"))
    return (
        skew_join(df, changed_ids, "business_id", "left")
        .withColumn("business_id", F.coalesce("place_id", "business_id"))
        .select(*df.columns)
    )
