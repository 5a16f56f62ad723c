"""Scratch tables on the cluster's shared storage.

Reused intermediate results and the state of iterative algorithms are written as Parquet under
``spark.checkpoint.dir``. This truncates their lineage, tolerates executor loss and gives the
optimiser accurate size statistics. Each application creates its own subfolder, which is removed
when the application exits.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from highstreet.session import default_settings
from highstreet.sources import files

# Without this, a cached DataFrame keeps every shuffle partition and writes one file for each.
_CACHE_COALESCE_CONFIG = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
_application_folders: dict[str, str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master == "local" or context.master.startswith("local["):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused scratch path that is cleaned up when the application exits."""
    root = get_shared_folder(spark)
    if root not in _application_folders:
        folder = files.join_path(root, f"highstreet-{uuid.uuid4().hex}")
        file_system, path = files.resolve_path(spark, folder)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        _application_folders[root] = folder
    return files.join_path(
        _application_folders[root], f"{label}-{uuid.uuid4().hex[:12]}"
    )


def materialize(frame: DataFrame, label: str = "table") -> DataFrame:
    """Write `frame` to a scratch path and read it back, so it is computed only once."""
    return _materialise_to_parquet(frame, new_scratch_path(frame.sparkSession, label))


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` for the duration of the block. Lost partitions are recomputed."""
    with default_settings(frame.sparkSession, _CACHE_COALESCE_CONFIG):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


class ScratchTable:
    """A scratch table with a known row count (`size`) that iterative algorithms can replace.

    Aggregates passed as keyword arguments are observed during the write and exposed in `metrics`,
    so a convergence check needs no extra pass. Replacing the table deletes the files this instance
    wrote for the previous iteration, which invalidates DataFrames derived from the old `rows`.
    """

    rows: DataFrame
    size: int
    metrics: dict[str, Any]

    def __init__(self, frame: DataFrame, label: str, **metrics: Column) -> None:
        self._label = label
        self._measures = [metric.alias(name) for name, metric in metrics.items()]
        self._own_folder: str | None = None
        self.replace(frame)

    def replace(self, frame: DataFrame) -> None:
        """Replace the table's contents with `frame`, which may be derived from the current rows."""
        spark = frame.sparkSession
        folder = new_scratch_path(spark, self._label)
        observation = Observation()
        observed = frame.observe(
            observation, F.count("*").alias("size"), *self._measures
        )
        self.rows = _materialise_to_parquet(observed, folder)
        self.metrics = observation.get
        self.size = self.metrics.pop("size")
        previous_folder, self._own_folder = self._own_folder, folder
        if previous_folder:
            file_system, path = files.resolve_path(spark, previous_folder)
            file_system.delete(path, True)


def _materialise_to_parquet(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
