"""Helpers for running this package's Python code on Spark executors."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.llm.buffers import split_texts_by_bytes
from highstreet.sources import files
from highstreet.workspace import new_scratch_path

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays are tens of times larger than the input, so process text in sub-batches.
SUB_BATCH_BYTES = 4 << 20

_shipped_application_ids: set[str] = set()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to the executors and apply `func` with `mapInArrow`."""
    _ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF from `func`, which takes and returns Arrow arrays.

    The UDF is marked non-deterministic only to stop the optimiser from copying it into a filter and
    evaluating it twice.
    """
    _ship_library(SparkSession.active())
    return F.arrow_udf(func, return_type).asNondeterministic()


def make_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    sub_batch_bytes: int = SUB_BATCH_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to sub-batches of texts and any extra columns."""

    def apply_in_sub_batches(texts: pa.Array, *extra_columns: pa.Array) -> pa.Array:
        slices = split_texts_by_bytes(texts, sub_batch_bytes)
        results = [
            func(texts[span], *(column[span] for column in extra_columns))
            for span in slices
        ]
        return pa.concat_arrays(results)

    return make_arrow_udf(apply_in_sub_batches, return_type)


def _ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, if running from a source directory."""
    package_dir = Path(__file__).parents[1]
    context = spark.sparkContext
    if context.applicationId in _shipped_application_ids or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in [*package_dir.rglob("*.py"), *package_dir.rglob("*.txt")]:
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    file_system, path = files.resolve_path(
        spark, f"{new_scratch_path(spark, 'library')}.zip"
    )
    stream = file_system.create(path)
    stream.write(zip_buffer.getvalue())
    stream.close()
    context.addPyFile(path.toUri().toString())
    _shipped_application_ids.add(context.applicationId)
