"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession


def join_path(folder: str, *segments: str) -> str:
    """Append path `segments` to `folder`. Works with any URI scheme."""
    return "/".join([str(folder).rstrip("/"), *segments])


def resolve_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and fully qualified Path for `location`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    file_system = path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return file_system, file_system.makeQualified(path)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    file_system, path = resolve_path(spark, location)
    return file_system.exists(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    file_system, path = resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file."""
    file_system, path = resolve_path(spark, location)
    file_system.createNewFile(path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. `target` must not already exist."""
    file_system, path = resolve_path(spark, source)
    if not file_system.rename(path, resolve_path(spark, target)[1]):
        raise OSError(f"Could not rename {source} to {target}")


def paths_overlap(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths are equal or one is nested under the other."""
    first_uri, second_uri = (
        join_path(resolve_path(spark, location)[1].toString(), "")
        for location in (first, second)
    )
    return first_uri.startswith(second_uri) or second_uri.startswith(first_uri)
