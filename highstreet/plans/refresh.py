"""Run the business, check-in and user jobs as one restartable full refresh."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.functions.lists import list_length
from highstreet.operators.businesses import listing_rules
from highstreet.operators.rules import passes
from highstreet.operators.users import extract_user_counts, user_rules
from highstreet.plans.business_job import run_business_job
from highstreet.plans.checkin_job import run_checkin_job
from highstreet.plans.publishing import Publisher, validate_output_path
from highstreet.plans.user_job import run_user_job
from highstreet.sources import files, sinks
from highstreet.sources.readers import read_export

logger = logging.getLogger(__name__)

JOBS = {"business": run_business_job, "checkin": run_checkin_job, "user": run_user_job}


def run_full_refresh(
    spark: SparkSession,
    inputs: Mapping[str, str],
    output_root: str,
    run_id: str | None = None,
    publisher: Publisher = Publisher(),
    all_fields: bool = False,
) -> None:
    """Overwrite the "business", "checkin" and "user" directories under `output_root`.

    `inputs` maps those three entities to their JSON Lines exports. Rerun to recover from an
    interruption. Given a `run_id`, such as the export date, a rerun skips outputs already completed
    under that id. With `all_fields`, listings keep fields outside the declared schema.
    """
    missing = sorted(JOBS.keys() - inputs.keys())
    if missing:
        raise ValueError(f"No input is configured for: {', '.join(missing)}")
    output_paths = {entity: files.join_path(output_root, entity) for entity in JOBS}
    for output_path in output_paths.values():
        for source in inputs.values():
            validate_output_path(spark, source, output_path)

    jobs = JOBS | {"business": partial(run_business_job, all_fields=all_fields)}
    for entity, job in jobs.items():
        # Keep the completion marker in the output directory so any later overwrite deletes it.
        marker_path = files.join_path(
            output_paths[entity], f"_FINISHED_{quote(run_id or '', safe='')}"
        )
        if run_id and files.exists(spark, marker_path):
            logger.info(
                "%s was finished by run %s; skipping it", output_paths[entity], run_id
            )
            continue
        job(spark, inputs[entity], output_paths[entity], publisher)
        if run_id:
            files.touch(spark, marker_path)


def refresh_report(
    spark: SparkSession, inputs: Mapping[str, str], output_root: str
) -> DataFrame:
    """Return the input, cleaned and output row counts for each entity.

    Output rows are counted from storage, so the report reveals an incomplete run.
    """
    exports = {entity: read_export(spark, inputs[entity], entity) for entity in JOBS}
    cleaned_per_row = {
        "business": exports["business"].select(passes(listing_rules()).cast("int")),
        "checkin": exports["checkin"].select(list_length("date")),
        "user": extract_user_counts(exports["user"]).select(
            passes(user_rules()).cast("int")
        ),
    }
    count_dfs = []
    for entity, cleaned in cleaned_per_row.items():
        entity_col = F.lit(entity).alias("entity")
        lines = spark.read.text(
            files.join_path(output_root, entity), recursiveFileLookup=True
        )
        count_dfs.append(
            cleaned.toDF("cleaned_rows").select(
                entity_col, F.lit(1).alias("input_rows"), "*"
            )
        )
        count_dfs.append(lines.select(entity_col, F.lit(1).alias("folder_rows")))
        count_dfs.append(spark.range(1).select(entity_col))
    totals = (
        F.coalesce(F.sum(column), F.lit(0)).alias(column)
        for column in ("input_rows", "cleaned_rows", "folder_rows")
    )
    return sinks.union_by_name(count_dfs).groupBy("entity").agg(*totals)
