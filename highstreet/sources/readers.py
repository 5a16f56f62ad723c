"""Readers for raw exports and Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from highstreet.operators.skew import broadcast_if_small
from highstreet.sources import files, schemas
from highstreet.workspace import ScratchTable

CORRUPT_RECORD_COLUMN = "_corrupt_record"
_BYTE_ORDER_MARK = "\ufeff"
_COMPRESSED_FILE_PATTERN = r"\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or folder ``<data_dir>/<name>.parquet`` with its declared schema."""
    path = files.join_path(data_dir, f"{name}.parquet")
    return spark.read.schema(schemas.SCHEMA_BY_TABLE[name]).parquet(path)


def read_export(
    spark: SparkSession,
    path: str,
    entity: str,
    all_fields: bool = False,
    faults: bool = False,
) -> DataFrame:
    """Read the JSON Lines export of an entity: business, checkin, tip, user or review.

    If `all_fields` is set, a schema inference pass adds fields missing from the declared schema,
    such as extra attributes. If `faults` is set, `CORRUPT_RECORD_COLUMN` holds the raw text of
    each line that is not a JSON object or has a field of the wrong type.
    """
    schema = schemas.SCHEMA_BY_ENTITY[entity]
    if all_fields:
        inferred_schema = (
            read_json(spark, path, schema=None).drop(CORRUPT_RECORD_COLUMN).schema
        )
        schema = schemas.merge_schemas(schema, inferred_schema)
    if faults:
        schema = StructType([*schema, StructField(CORRUPT_RECORD_COLUMN, StringType())])
    return read_json(spark, path, schema)


def read_json(spark: SparkSession, path: str, schema: StructType | None) -> DataFrame:
    """Read JSON Lines files. Missing and malformed fields are null.

    Pass ``schema=None`` to infer the schema, which makes Spark read the files twice.
    """
    return spark.read.json(str(path), schema=schema)


def read_lines(
    spark: SparkSession, path: str, partition_columns: Sequence[str] = ()
) -> DataFrame:
    """Read text files verbatim into a `value` column, along with the given partition columns.

    Lines are split on line feeds only, so carriage returns are preserved. Partition columns are
    null if there are no matching ``column=...`` folders. The leading byte order mark (BOM) of an
    uncompressed file is also preserved, which costs an extra pass.
    """
    partition_paths = files.glob_paths(
        spark, files.join_path(path, *(f"{name}=*" for name in partition_columns))
    )
    present_columns, missing_columns = (
        (partition_columns, ()) if partition_paths else ((), partition_columns)
    )
    schema = StructType(
        [StructField(name, StringType()) for name in ["value", *present_columns]]
    )
    lines = spark.read.schema(schema).text(str(path), lineSep="\n")
    return _restore_byte_order_marks(lines).withColumns(
        {name: F.lit(None).cast("string") for name in missing_columns}
    )


def _restore_byte_order_marks(lines: DataFrame) -> DataFrame:
    """Restore BOMs stripped by Spark. Affected files are larger than their lines plus line feeds."""
    numbered_lines = lines.select(
        "*", "_metadata", F.monotonically_increasing_id().alias("line_number")
    )
    position = F.struct("_metadata.file_block_start", "line_number")
    bom_lines = ScratchTable(
        numbered_lines.groupBy("_metadata.file_path", "_metadata.file_size")
        .agg(
            F.sum(F.octet_length("value") + 1).alias("bytes_read"),
            F.min_by("line_number", position).alias("opener"),
        )
        .filter(F.col("file_size") > F.col("bytes_read"))
        .filter(~F.col("file_path").rlike(_COMPRESSED_FILE_PATTERN))
        .select("opener"),
        "marked-files",
    )
    if not bom_lines.size:
        return lines
    needs_bom = F.col("line_number") == F.col("opener")
    bom_prefix = F.when(needs_bom, _BYTE_ORDER_MARK).otherwise("")
    joined = numbered_lines.join(
        broadcast_if_small(bom_lines.rows, bom_lines.size), needs_bom, "left"
    )
    return joined.withColumn("value", F.concat(bom_prefix, "value")).select(
        *lines.columns
    )
