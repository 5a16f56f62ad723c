"""Batch jobs for business listings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from highstreet.operators import businesses
from highstreet.plans.publishing import Publisher, validate_output_path
from highstreet.sources import files, sinks
from highstreet.sources.readers import read_export, read_json
from highstreet.workspace import cached

# Published categories are split on commas only, so labels after the first keep their leading space.
PUBLISHED_SEPARATOR = ","
FILTERED_FOLDER = "filtered_business"


def build_business_results(cleaned: DataFrame) -> dict[str, DataFrame]:
    """Return the business job's output DataFrames, keyed by name."""
    return {
        "cleaned": cleaned,
        "ranked": businesses.drop_unpublished_columns(
            businesses.rank_businesses(cleaned)
        ),
        "cities": businesses.summarise_cities(cleaned),
        "categories": businesses.summarise_categories(cleaned),
    }


def run_business_job(
    spark: SparkSession,
    source: str,
    output: str,
    publisher: Publisher = Publisher(),
    all_fields: bool = False,
) -> DataFrame:
    """Publish the established listings, their ranking, and summaries by city and category.

    `source` is the JSON Lines export, which is parsed once for all four results. `all_fields` is
    passed to `read_export`. Returns the published output as a DataFrame.
    """
    validate_output_path(spark, source, output)
    listings = read_export(spark, source, "business", all_fields)
    with cached(businesses.clean_businesses(listings, PUBLISHED_SEPARATOR)) as cleaned:
        return publisher.publish(build_business_results(cleaned), output)


def export_filtered_businesses(
    spark: SparkSession,
    inputs: Mapping[str, str],
    output_root: str,
    on_error: sinks.OnError = "raise",
    all_fields: bool = False,
) -> DataFrame | None:
    """Overwrite ``filtered_business`` under `output_root` with the scored, established listings.

    `inputs` maps entities to export paths; only "business" is read. Returns the output as a
    DataFrame, or None if the write failed and `on_error` is "log".
    """
    output_path = files.join_path(output_root, FILTERED_FOLDER)
    validate_output_path(spark, inputs["business"], output_path)
    listings = read_export(spark, inputs["business"], "business", all_fields)
    cleaned = businesses.clean_businesses(listings)
    written = sinks.write(cleaned, output_path, mode="overwrite", on_error=on_error)
    return read_json(spark, output_path, cleaned.schema) if written else None
