"""Shard directories that Spark tasks read and write directly, with manifest-based commits."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from highstreet.sources import files

_MANIFEST = "manifest"


@dataclass(frozen=True)
class ShardFolder:
    """A directory on a file system accessible to both Hadoop and PyArrow.

    Tasks write each file under a unique temporary name and rename it on completion. Final names
    and contents depend only on the task's rows, so writes are idempotent under retries and
    speculative execution. The manifest is renamed into place last, and readers open only the
    files it lists.
    """

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Self:
        """Return the folder at `location`, using a fully qualified URI valid on every node."""
        return cls(files.resolve_path(spark, location)[1].toUri().toASCIIString())

    @classmethod
    def create(cls, spark: SparkSession, location: str) -> Self:
        """Create the folder. Raise `FileExistsError` if it is non-empty, to prevent overwrites."""
        file_system, path = files.resolve_path(spark, location)
        if file_system.exists(path) and len(file_system.listStatus(path)):
            raise FileExistsError(f"{location} is not empty")
        file_system.mkdirs(path)
        return cls.at(spark, location)

    def locate(self, *parts: str) -> tuple[fs.FileSystem, str]:
        """Return the folder's file system and its path joined with `parts`."""
        file_system, root = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", self.uri))
        return file_system, files.join_path(root, *parts)

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        file_system, path = self.locate(name)
        return file_system.open_input_file(path)

    @contextmanager
    def writing(self, name: str) -> Iterator[pa.NativeFile]:
        """Open a temporary file for writing and rename it to `name` only if the block succeeds."""
        file_system, root = self.locate()
        temp_path = files.join_path(root, f"_{name}.{uuid.uuid4().hex}.tmp")
        try:
            with file_system.open_output_stream(
                temp_path, None, buffer_size=1 << 20
            ) as stream:
                yield stream
            file_system.move(temp_path, files.join_path(root, name))
        except BaseException:
            with suppress(OSError):
                file_system.delete_file(temp_path)
            raise


def commit_manifest(manifest: DataFrame, location: str) -> DataFrame:
    """Run the tasks that produce `manifest` (one row per file) and commit it to the folder."""
    spark = manifest.sparkSession
    temp_path = files.join_path(location, f"_{_MANIFEST}.{uuid.uuid4().hex}.tmp")
    manifest.hint("rebalance").write.parquet(temp_path)
    files.rename(spark, temp_path, files.join_path(location, _MANIFEST))
    return read_manifest(spark, location)


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Read one row per committed file. Raise `FileNotFoundError` if the write never committed."""
    manifest_path = files.join_path(location, _MANIFEST)
    if not files.exists(spark, manifest_path):
        raise FileNotFoundError(
            f"{location} has no manifest; it was not written to its end"
        )
    return spark.read.parquet(manifest_path)


def repartition_manifest(manifest: DataFrame) -> DataFrame:
    """Repartition a manifest to roughly one row per task."""
    return manifest.repartition(max(manifest.count(), 1))
