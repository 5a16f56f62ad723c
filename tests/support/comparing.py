"""Helpers for running SQL in DuckDB and comparing tables regardless of row order."""

from __future__ import annotations

import io
import math
from collections.abc import Callable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from highstreet.specs import spec_sql, with_shared_definitions


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as tuples, sorted with nulls first."""
    records = (tuple(row) for row in df.select(*columns or "*").collect())
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, which is the final plan if `df` has been collected."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def fetch_sql_rows(query: str, data_dir: str) -> list[tuple]:
    """Return the sorted rows of a DuckDB query, which may use the library's shared definitions."""
    return _sorted_rows(run_sql(with_shared_definitions(query), data_dir))


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            parquet_path = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(parquet_path)).to_view(path.stem)
        return pa.table(connection.sql(statement))


def diff_tables(actual: pa.Table, expected: pa.Table) -> list[str]:
    """Return schema or row differences between two tables, comparing floats with a tolerance."""
    schemas = [
        [
            (column.name, "nested" if column.type.num_fields else column.type)
            for column in t.schema
        ]
        for t in (actual, expected)
    ]
    if schemas[0] != schemas[1]:
        return [f"columns {schemas[0]} != {schemas[1]}"]
    pairs = zip(_sorted_rows(actual), _sorted_rows(expected))
    diffs = [
        f"{left} != {right}"
        for left, right in pairs
        if not all(map(_values_match, left, right))
    ][:3]
    if actual.num_rows != expected.num_rows:
        diffs.insert(0, f"{actual.num_rows} rows != {expected.num_rows} rows")
    return diffs


def assert_meets_spec(
    report: Callable[..., DataFrame],
    spark: SparkSession,
    data_dir: str,
    **tuning_options: object,
) -> None:
    """Assert that a report matches its SQL spec. `tuning_options` must not change the result."""
    actual = report(spark, data_dir, **tuning_options).toArrow()
    diffs = diff_tables(actual, run_sql(spec_sql(report), data_dir))
    assert not diffs, "\n".join(diffs)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    float_mask = [pa.types.is_floating(column.type) for column in table.schema]

    def sort_key(row: tuple) -> tuple[str, str]:
        non_floats = [value for value, is_float in zip(row, float_mask) if not is_float]
        floats = [
            value and round(value, 6)
            for value, is_float in zip(row, float_mask)
            if is_float
        ]
        return repr(non_floats), repr(
            [None if value is None else value + 0.0 for value in floats]
        )

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-7, abs_tol=1e-8)
    return one == other
