"""Archive raw exports unchanged, or convert them to typed Parquet tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from highstreet.sources import files, sinks
from highstreet.sources.readers import CORRUPT_RECORD_COLUMN, read_export, read_lines

logger = logging.getLogger(__name__)


def archive_lines(
    spark: SparkSession,
    source: str,
    archive_path: str,
    partition_columns: Sequence[str] = (),
) -> DataFrame:
    """Copy text files line by line, preserving ``column=...`` partitions, and return the copy.

    Nothing is parsed, so malformed lines are kept for auditing. The archive must not already exist.
    """
    lines = read_lines(spark, source, partition_columns)
    sinks.write_lines(lines, archive_path, partition_by=lines.drop("value").columns)
    return read_lines(spark, archive_path, partition_columns)


def convert_to_parquet(
    spark: SparkSession, source: str, entity: str, output: str, all_fields: bool = False
) -> DataFrame:
    """Convert an entity's JSON Lines export to a new Parquet table, and return it as a DataFrame.

    Reports read these tables because Parquet, unlike JSON, supports column pruning. With
    `all_fields`, fields outside the declared schema are kept. Unparseable values become null; the
    corrupt records are counted in a warning and saved as JSON in the hidden subdirectory
    ``_unreadable``.
    """
    export = read_export(spark, source, entity, all_fields, faults=True)
    observation = Observation()
    observed = export.observe(
        observation, F.count(CORRUPT_RECORD_COLUMN).alias("faults")
    )
    output_df = observed.drop(CORRUPT_RECORD_COLUMN)
    sinks.write(output_df, output, "parquet")
    if corrupt_count := observation.get["faults"]:
        corrupt_path = files.join_path(output, "_unreadable")
        sinks.write(export.filter(F.isnotnull(CORRUPT_RECORD_COLUMN)), corrupt_path)
        logger.warning(
            "%d lines of %s could not be read in full; see %s",
            corrupt_count,
            source,
            corrupt_path,
        )
    return spark.read.schema(output_df.schema).parquet(str(output))
