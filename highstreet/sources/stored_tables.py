"""Incrementally written tables stored as plain Parquet folders.

Each batch is written to its own subfolder and is visible to readers only once committed, so a job
can safely stop at any point. A table supports one writer at a time.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from highstreet.operators.skew import skew_join
from highstreet.sources import files, sinks

_COMMITTED = "_COMMITTED"
_BUCKET_MARKER_PREFIX = "_BUCKETS-"
_BATCH_COLUMN = "written_in_batch"
_PARTITION_COLUMN = "table_part"
_CHANGES, _SNAPSHOTS = "changes", "snapshots"


def append_batch_if_absent(df: DataFrame, path: str, batch: int) -> None:
    """Append `df` to a Parquet table as partition ``batch=<number>``, unless it already exists."""
    spark = df.sparkSession
    target_path = files.join_path(path, f"batch={batch}")
    if not files.exists(spark, target_path):
        staging_path = files.join_path(path, f"_{uuid.uuid4().hex}")
        sinks.write(df, staging_path, "parquet")
        files.rename(spark, staging_path, target_path)


class _Layer(NamedTuple):
    """The files one batch wrote to one partition. A snapshot sorts after its batch's changes."""

    batch: int
    is_snapshot: bool
    part: str
    folder: str


class KeyedTable:
    """A merge-on-read table in which each batch replaces all rows for the keys it contains.

    Rows are partitioned by a hash bucket of the `lookup` columns (all keys by default) and, for
    time-based keys, by `period`, an integer derived from those columns. A batch reads, writes and
    compacts only the affected partitions. The number of `buckets` is fixed by the first batch and
    defaults to the cluster's default parallelism.

    A partition is compacted into a snapshot after `snapshot_every` changes, which bounds the number
    of versions per key. Compaction deletes superseded folders written by this instance, so consume
    the result of `read` before the next batch; `superseded` lists those left by earlier runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        snapshot_every: int = 16,
        lookup: Sequence[str] | None = None,
        period: Column | None = None,
        buckets: int | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = list(keys)
        self._lookup = list(lookup or keys)
        self._snapshot_every = snapshot_every
        self._own_batches: set[str] = set()
        bucket_markers = files.glob_paths(
            spark, files.join_path(path, f"{_BUCKET_MARKER_PREFIX}*")
        )
        requested_buckets = buckets or spark.sparkContext.defaultParallelism
        self._buckets = (
            int(bucket_markers[0].rpartition("-")[2])
            if bucket_markers
            else requested_buckets
        )
        hash_columns = (
            F.col(name).cast(schema[name].dataType.simpleString())
            for name in self._lookup
        )
        bucket = F.pmod(F.xxhash64(*hash_columns), F.lit(self._buckets))
        self._part = F.concat_ws("_", F.lit(0) if period is None else period, bucket)

    def last_batch(self) -> int:
        """Return the latest committed batch number, or -1 for a new table."""
        return max(map(_parse_batch_number, self._committed()), default=-1)

    def upsert(self, df: DataFrame, batch: int) -> bool:
        """Upsert a batch unless it is already committed, and return whether it was applied."""
        if batch <= self.last_batch():
            return False
        files.touch(
            self._spark,
            files.join_path(self._path, f"{_BUCKET_MARKER_PREFIX}{self._buckets}"),
        )
        self._commit(_CHANGES, df, batch)
        if batch + 1 >= self._snapshot_every:
            self._compact(batch)
        return True

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the `lookup` keys present in `only`.

        `only` is evaluated twice unless the table is new, so it should be cheap to compute.
        """
        if only is None or self.last_batch() < 0:
            return self._merged(_get_active_layers(self._layers()), only)
        partitions = {
            partition for (partition,) in only.select(self._part).distinct().collect()
        }
        return self._merged(_get_active_layers(self._layers(partitions)), only)

    def superseded(self) -> list[str]:
        """Return the folders superseded by a snapshot, which are safe to delete."""
        layers = self._layers()
        return sorted(layer.folder for layer in layers - _get_active_layers(layers))

    def _merged(self, layers: set[_Layer], only: DataFrame | None = None) -> DataFrame:
        versioned_schema = StructType(
            [*self._schema.fields, StructField(_BATCH_COLUMN, LongType())]
        )
        versions = self._spark.read.schema(versioned_schema).parquet(
            *(layer.folder for layer in layers)
        )
        if not layers:
            # The optimiser eliminates joins with an empty table only if the plan shows it is empty.
            return versions.drop(_BATCH_COLUMN).filter(F.lit(False))
        if only is not None:
            lookup_keys = only.select(*self._lookup).distinct()
            versions = skew_join(versions, lookup_keys, self._lookup, "left_semi")
        if len({layer.batch for layer in layers}) == 1:
            # Rows from the same batch never replace each other.
            return versions.drop(_BATCH_COLUMN)
        version_window = Window.partitionBy(*self._keys).orderBy(F.desc(_BATCH_COLUMN))
        latest = versions.withColumn(
            _BATCH_COLUMN, F.rank().over(version_window)
        ).filter(F.col(_BATCH_COLUMN) == 1)
        return latest.drop(_BATCH_COLUMN)

    def _commit(self, layer_type: str, df: DataFrame, batch: int) -> None:
        name = f"{batch:010d}-{uuid.uuid4().hex[:12]}"
        folder = files.join_path(self._path, layer_type, name)
        metadata_columns = {
            _BATCH_COLUMN: F.lit(batch).cast("long"),
            _PARTITION_COLUMN: self._part,
        }
        rebalanced = (
            df.select(*self._schema.names)
            .withColumns(metadata_columns)
            .hint("rebalance", _PARTITION_COLUMN)
        )
        sinks.write(rebalanced, folder, "parquet", partition_by=[_PARTITION_COLUMN])
        files.touch(self._spark, files.join_path(folder, _COMMITTED))
        self._own_batches.add(name)

    def _compact(self, batch: int) -> None:
        active_layers = _get_active_layers(self._layers())
        change_counts = Counter(
            layer.part for layer in active_layers if not layer.is_snapshot
        )
        layers_to_compact = {
            layer
            for layer in active_layers
            if change_counts[layer.part] >= self._snapshot_every
        }
        if layers_to_compact:
            self._commit(_SNAPSHOTS, self._merged(layers_to_compact), batch)
        for layer in layers_to_compact:
            if layer.folder.split("/")[-2] in self._own_batches:
                file_system, path = files.resolve_path(self._spark, layer.folder)
                file_system.delete(path, True)

    def _committed(self) -> set[str]:
        markers = files.glob_paths(
            self._spark, files.join_path(self._path, "*", "*", _COMMITTED)
        )
        return {marker.split("/")[-2] for marker in markers}

    def _layers(self, partitions: Collection[str] = ("*",)) -> set[_Layer]:
        committed, layers = self._committed(), set()
        pattern = files.join_path(
            self._path, "*", "*", f"{_PARTITION_COLUMN}={{{','.join(partitions)}}}"
        )
        for folder in files.glob_paths(self._spark, pattern):
            *_, layer_type, name, partition = folder.split("/")
            if name in committed:
                layers.add(
                    _Layer(
                        _parse_batch_number(name),
                        layer_type == _SNAPSHOTS,
                        partition,
                        folder,
                    )
                )
        return layers


def _parse_batch_number(name: str) -> int:
    return int(name.partition("-")[0])


def _get_active_layers(layers: set[_Layer]) -> set[_Layer]:
    """Return each partition's latest snapshot, if any, and all changes not yet compacted."""
    latest_snapshots = {
        layer.part: layer for layer in sorted(layers) if layer.is_snapshot
    }
    return {
        layer for layer in layers if layer >= latest_snapshots.get(layer.part, layer)
    }
