"""Writers for JSON Lines, Parquet and plain text output."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Literal

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.sources import files
from highstreet.sources.readers import read_json

logger = logging.getLogger(__name__)

SaveMode = Literal["errorifexists", "overwrite", "append"]
OnError = Literal["raise", "log"]


class WriteError(RuntimeError):
    """A result could not be written to `location`."""

    def __init__(self, location: str, reason: object) -> None:
        super().__init__(f"Could not write {location}: {reason}")
        self.location = location


class OutputExistsError(WriteError):
    """The output path already exists. Its contents are left unchanged."""

    def __init__(self, location: str) -> None:
        super().__init__(location, "it exists already")


def require_absent(spark: SparkSession, locations: Iterable[str]) -> None:
    """Raise `OutputExistsError` if any of `locations` already exists."""
    for location in locations:
        if files.exists(spark, location):
            raise OutputExistsError(str(location))


def write(
    frame: DataFrame,
    path: str,
    file_format: Literal["json", "parquet", "text"] = "json",
    mode: SaveMode = "errorifexists",
    partition_by: Sequence[str] = (),
    on_error: OnError = "raise",
) -> bool:
    """Write `frame` to a folder and return whether the write succeeded.

    A failure raises a `WriteError` that includes the path. With ``on_error="log"``, the error is
    logged instead so the run can continue.
    """
    if on_error not in ("raise", "log"):
        raise ValueError(f"on_error must be 'raise' or 'log', not {on_error!r}")
    try:
        _save(frame, str(path), file_format, mode, partition_by)
    except WriteError as error:
        if on_error == "raise":
            raise
        logger.error("%s", error)
        return False
    return True


def write_lines(
    frame: DataFrame,
    path: str,
    mode: SaveMode = "errorifexists",
    partition_by: Sequence[str] = (),
) -> None:
    """Write one line per row: verbatim if the only data column is a string, otherwise as JSON."""
    data_columns = [
        (name, dtype) for name, dtype in frame.dtypes if name not in partition_by
    ]
    if [dtype for _, dtype in data_columns] != ["string"]:
        frame = frame.select(
            F.to_json(F.struct(*dict(data_columns))).alias("value"), *partition_by
        )
    write(frame, path, "text", mode, partition_by)


def write_results(
    results: Mapping[str, DataFrame], output_root: str, mode: SaveMode = "errorifexists"
) -> dict[str, DataFrame]:
    """Write each result as JSON to ``<output_root>/<name>`` and return DataFrames over the output.

    In the default mode all paths are checked first, so nothing is written if any already exists.
    """
    spark = next(iter(results.values())).sparkSession
    output_paths = {name: files.join_path(output_root, name) for name in results}
    if mode == "errorifexists":
        require_absent(spark, output_paths.values())
    for name, frame in results.items():
        write(frame, output_paths[name], mode=mode)
    return {
        name: read_json(spark, output_paths[name], frame.schema)
        for name, frame in results.items()
    }


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda acc, frame: acc.unionByName(frame, allowMissingColumns=True), frames
    )


def _save(
    frame: DataFrame,
    path: str,
    file_format: str,
    mode: SaveMode,
    partition_by: Sequence[str],
) -> None:
    try:
        if mode == "errorifexists":
            require_absent(frame.sparkSession, [path])
        writer = frame.write.option("partitionOverwriteMode", "static")
        writer.save(path, file_format, mode, list(partition_by) or None)
    except (PySparkException, Py4JJavaError) as error:
        raise WriteError(path, error) from error
