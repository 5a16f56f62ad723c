"""Builders for small test tables. Row factories return a default row with keyword overrides."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from highstreet.sources import schemas

DEFAULT_TIMESTAMP = "2020-06-01 12:00:00"


def listing(business_id: str | None = "b", **fields: object) -> dict:
    return {
        "business_id": business_id,
        "name": f"The {business_id} Kitchen",
        "address": "1 Main St",
        "city": "Ashby",
        "state": "AA",
        "postal_code": "10000",
        "latitude": 40.0,
        "longitude": -100.0,
        "stars": 4.0,
        "review_count": 200,
        "is_open": 1,
        "attributes": {"wifi": "'free'"},
        "categories": "Food, Pizza",
        "hours": {"monday": "9:0-17:0"},
    } | fields


def visits(business_id: str | None, *timestamps: str) -> dict:
    return {"business_id": business_id, "date": ", ".join(timestamps)}


def tip(text: str | None = "good fun", **fields: object) -> dict:
    defaults = {
        "user_id": "u",
        "business_id": "b",
        "date": DEFAULT_TIMESTAMP,
        "compliment_count": 0,
    }
    return defaults | {"text": text} | fields


def review(review_id: str, **fields: object) -> dict:
    ids = {"review_id": review_id, "user_id": "u", "business_id": "b"}
    return (
        ids
        | {"stars": 4.0, "useful": 0, "text": "good food", "date": DEFAULT_TIMESTAMP}
        | fields
    )


def profile(user_id: str | None, *friends: str, **fields: object) -> dict:
    return {
        "user_id": user_id,
        "name": "Sam",
        "review_count": 30,
        "member_since": "2015-01-01 00:00:00",
        "friends": ", ".join(friends) or "None",
        "fans": 0,
        "elite": "",
        "average_stars": 3.5,
    } | fields


def feed_line(line_id: int, entity: str, payload: str | dict, day: int = 1) -> dict:
    return {
        "line_id": line_id,
        "entity": entity,
        "received_at": datetime(2024, 1, day),
        "raw_line": payload if isinstance(payload, str) else json.dumps(payload),
    }


def table(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from rows using the schema of `table_name`."""
    schema = schemas.SCHEMA_BY_TABLE[table_name]
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_tables(folder: Path, **table_rows: Iterable[dict]) -> str:
    """Write every table to `folder` as Parquet, empty unless given rows, and return the path."""
    for name, schema in schemas.SCHEMA_BY_TABLE.items():
        arrow_table = pa.Table.from_pylist(
            list(table_rows.pop(name, [])), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    assert not table_rows, f"unknown tables {list(table_rows)}"
    return str(folder)


def read_rows(folder: str | Path, table_name: str) -> list[dict]:
    """Read a Parquet table from `folder` as a list of dicts."""
    return pq.read_table(Path(folder, f"{table_name}.parquet")).to_pylist()


def write_export(path: Path, rows: Iterable[dict]) -> str:
    """Write rows to a JSON Lines file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(json.dumps(row) + "\n" for row in rows))
    return str(path)


def snapshot_files(folder: Path) -> dict[Path, bytes]:
    """Map each file under `folder` to its contents, for checking that nothing was modified."""
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}
