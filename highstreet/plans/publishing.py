"""Publish a job's results under a single output directory."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.sources import files, sinks
from highstreet.sources.readers import read_json


@dataclass(frozen=True)
class Publisher:
    """Overwrites a directory with a job's results in JSON Lines format.

    By default the results share the directory and are distinguished by which fields are present.
    With `separate`, each is written to a ``result=<name>`` partition and can be read independently.
    Every run starts with an overwrite, so reruns are idempotent, even after an interruption.
    `on_write` is called with the output path after each completed write.
    """

    separate: bool = False
    on_write: Callable[[str], None] | None = None

    def publish(self, results: Mapping[str, DataFrame], folder: str) -> DataFrame:
        """Write `results` and read them back as one DataFrame, with nulls for missing fields."""
        # The JSON writer omits null fields, so one write can hold results with different schemas.
        if self.separate:
            dfs = [df.withColumn("result", F.lit(name)) for name, df in results.items()]
            self._write(sinks.union_by_name(dfs), folder, "overwrite", "result")
        else:
            dfs = list(results.values())
            self._write(dfs[0], folder, "overwrite")
            if dfs[1:]:
                self._write(sinks.union_by_name(dfs[1:]), folder, "append")
        return read_json(dfs[0].sparkSession, folder, sinks.union_by_name(dfs).schema)

    def _write(
        self, df: DataFrame, folder: str, mode: sinks.SaveMode, *partition_by: str
    ) -> None:
        sinks.write(df, folder, mode=mode, partition_by=partition_by)
        if self.on_write:
            self.on_write(str(folder))


def validate_output_path(spark: SparkSession, source: str, output: str) -> None:
    """Raise ValueError if the paths overlap, since writing would delete or corrupt the input."""
    if files.paths_overlap(spark, source, output):
        raise ValueError(f"The output {output} overlaps the input {source}.")
