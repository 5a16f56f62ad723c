"""Column helpers that let the operators handle nulls, duplicate rows and arbitrary column names."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROW_KEY_BYTES = 16


def text_or_empty(text_column: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(text_column, F.lit(""))


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"helper_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a column, replacing any existing column of the same name."""
    temp_column = temp_column_name()
    struct_df = df.withColumn(temp_column, struct)
    field_names = struct_df.schema[temp_column].dataType.names
    return (
        struct_df.drop(*field_names).select("*", f"{temp_column}.*").drop(temp_column)
    )


def row_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Hash id and text into a key that is stable across scans, even with null or duplicate ids."""
    hash_input = F.concat(F.to_json(F.array(id_column)), text_or_empty(text_column))
    return F.unhex(F.substring(F.sha2(hash_input, 256), 1, 2 * _ROW_KEY_BYTES))


def select_with_row_key(
    documents: DataFrame, id_column: str, text_column: str, *extra_columns: Column
) -> DataFrame:
    """Select `row_key`, `doc_id` and `text` (never null), followed by `extra_columns`."""
    return documents.select(
        row_key(id_column, text_column).alias("row_key"),
        F.col(id_column).alias("doc_id"),
        text_or_empty(text_column).alias("text"),
        *extra_columns,
    )


def filter_by_row_keys(
    documents: DataFrame,
    keys_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one full row of `documents` for each `row_key` in `keys_df`.

    Rows are deduplicated map-side before the only shuffle of the texts, which avoids hot keys. If
    rows share an id and text but differ in other columns, an arbitrary one is kept.
    """
    join_key = temp_column_name()
    deduped_df = documents.withColumn(
        join_key, row_key(id_column, text_column)
    ).dropDuplicates([join_key])
    return deduped_df.join(
        keys_df.select(F.col("row_key").alias(join_key)), join_key, "left_semi"
    ).drop(join_key)
