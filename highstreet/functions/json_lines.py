"""Strict validation of raw JSON lines.

Spark's JSON reader is permissive: it coerces the number 4 to the string "4", accepts single quotes
and ignores anything after the first value. Validating source data requires detecting these cases.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StringType, StructType

from highstreet.functions.lists import evaluate_once

_STRING_LITERAL = r'(?s)"((?:[^"\\]++|\\.)*+)"'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def json_fields(line: Column | str) -> Column:
    """Return a line's top-level fields, or null unless the line is exactly one JSON object.

    The result is an array of (`field`, `json_type`, `fits_long`). Duplicate keys are listed once,
    using their last value.

    Every string in the line is first prefixed with "s", which distinguishes strings from other
    types once all values are parsed as text. The line is parsed inside an array that ends with an
    unprefixed sentinel object, which is the second element only if the line is exactly one value.
    """
    prefixed_line = F.regexp_replace(line, _STRING_LITERAL, '"s$1"')
    parsed = F.from_json(
        F.concat(F.lit('{"items":['), prefixed_line, F.lit(',{"end":null}]}')),
        "items array<map<string,string>>, error string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_fields(result: Column) -> Column:
        record = F.get(result["items"], 0)
        sentinel = F.get(result["items"], 1)
        is_valid = result["error"].isNull() & F.map_contains_key(sentinel, "end")
        return F.when(
            is_valid, F.transform(_deduplicate_entries(record), _describe_field)
        )

    return evaluate_once(parsed, extract_fields)


def has_value(fields: Column, name: str, json_type: str | None = None) -> Column:
    """Check that the field is present, not null and, if given, of type `json_type`."""

    def matches(entry: Column) -> Column:
        actual_type = entry["json_type"]
        return (entry["field"] == name) & (
            actual_type == json_type if json_type else actual_type != "null"
        )

    return F.exists(fields, matches)


def has_mistyped_field(fields: Column, schema: StructType) -> Column:
    """Check whether any top-level schema field has a non-null value of the wrong type."""
    names_by_type: dict[DataType, list[str]] = {}
    for column in schema:
        names_by_type.setdefault(column.dataType, []).append(column.name)

    def is_mistyped(entry: Column) -> Column:
        type_mismatches = (
            entry["field"].isin(names) & ~_matches_type(entry, data_type)
            for data_type, names in names_by_type.items()
        )
        return (entry["json_type"] != "null") & reduce(or_, type_mismatches)

    return F.exists(fields, is_mistyped)


def well_typed_columns(
    record: Column, fields: Column, schema: StructType
) -> list[Column]:
    """Return a parsed record's columns, with null where the JSON type does not match `schema`."""

    def null_if_mistyped(name: str, data_type: DataType) -> Column:
        type_matches = F.exists(
            fields,
            lambda entry: (entry["field"] == name) & _matches_type(entry, data_type),
        )
        return F.when(type_matches, record[name]).alias(name)

    return [null_if_mistyped(column.name, column.dataType) for column in schema]


def _deduplicate_entries(record: Column) -> Column:
    entries = F.reverse(F.map_entries(record))
    return evaluate_once(
        F.reverse(F.map_keys(record)),
        lambda keys: F.filter(
            entries, lambda entry, i: F.array_position(keys, entry["key"]) == i + 1
        ),
    )


def _describe_field(entry: Column) -> Column:
    value = entry["value"]
    json_type = (
        F.when(value.isNull(), "null")
        .when(value.startswith("s"), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"^-?\d+\z"), "integer")
        .otherwise("float")
    )
    fits_long = value.rlike(r"^-?\d{1,19}\z") & value.try_cast("long").isNotNull()
    return F.struct(
        F.substr(entry["key"], F.lit(2)).alias("field"),
        json_type.alias("json_type"),
        F.coalesce(fits_long, F.lit(False)).alias("fits_long"),
    )


def _matches_type(entry: Column, data_type: DataType) -> Column:
    if isinstance(data_type, LongType):
        return entry["fits_long"]
    accepted_types = {
        StringType: ["string"],
        DoubleType: ["integer", "float"],
        StructType: ["object"],
    }
    return entry["json_type"].isin(accepted_types[type(data_type)])
