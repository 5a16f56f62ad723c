"""Validate JSON feed lines before loading them into tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from highstreet.functions.json_lines import has_mistyped_field, has_value, json_fields
from highstreet.functions.lists import evaluate_once
from highstreet.operators.skew import repartition_small_scan
from highstreet.session import run_concurrently
from highstreet.sources import files, schemas, sinks
from highstreet.sources.readers import read_table
from highstreet.workspace import new_scratch_path

VALID = "valid"
QUARANTINE = "quarantine"


def line_status() -> Column:
    """Return a feed line's first validation error against its entity's schema, or "valid".

    A line is "blank", "malformed" if it is not exactly one JSON object, "mistyped" if a known field
    has the wrong type, or "incomplete" if the schema's first column is missing. Unknown fields
    are ignored. An entity with no schema yields "unknown_entity".
    """

    def validate_fields(fields: Column) -> Column:
        status = F.when(fields.isNull(), "malformed")
        for entity, schema in schemas.SCHEMA_BY_ENTITY.items():
            entity_status = (
                F.when(has_mistyped_field(fields, schema), "mistyped")
                .when(~has_value(fields, schema.names[0]), "incomplete")
                .otherwise(VALID)
            )
            status = status.when(F.col("entity") == entity, entity_status)
        return status.otherwise("unknown_entity")

    return F.when(F.trim("raw_line") == "", "blank").otherwise(
        evaluate_once(json_fields("raw_line"), validate_fields)
    )


def load_feed(lines: DataFrame, output_root: str) -> dict[str, DataFrame]:
    """Write valid lines to a typed Parquet table per entity, and invalid lines to "quarantine".

    Every row keeps its `line_id`; quarantined rows also keep their raw text and get a `status`.
    Invalid lines never fail the job. Output paths must not exist. Returns the tables by name.
    """
    spark = lines.sparkSession
    output_paths = {
        name: files.join_path(output_root, name)
        for name in [*schemas.SCHEMA_BY_ENTITY, QUARANTINE]
    }
    sinks.require_absent(spark, output_paths.values())

    # Stage the lines partitioned by destination so each table reads only its own partition.
    destination = F.when(F.col("status") == VALID, F.col("entity")).otherwise(
        QUARANTINE
    )
    classified = lines.withColumn("status", line_status()).withColumn(
        "destination", destination
    )
    staging_path = new_scratch_path(spark, "judged-lines")
    sinks.write(classified, staging_path, "parquet", partition_by=["destination"])
    classified = spark.read.schema(classified.schema).parquet(staging_path)

    def load_table(name: str) -> DataFrame:
        df = classified.filter(F.col("destination") == name).drop("destination")
        if name != QUARANTINE:
            record = F.from_json("raw_line", schemas.SCHEMA_BY_ENTITY[name]).alias(
                "record"
            )
            df = df.select(record, "line_id").select("record.*", "line_id")
        sinks.write(df, output_paths[name], "parquet")
        return spark.read.schema(df.schema).parquet(output_paths[name])

    return dict(zip(output_paths, run_concurrently(spark, load_table, output_paths)))


def feed_validate_and_quarantine(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Load valid feed lines, quarantine invalid ones, and return the status of every line."""
    lines = repartition_small_scan(read_table(spark, data_dir, "feed_lines"))
    tables = load_feed(lines, output_root or new_scratch_path(spark, "feed"))
    quarantined = tables.pop(QUARANTINE).select("line_id", "entity", "status")
    loaded = [
        table.select(
            "line_id", F.lit(entity).alias("entity"), F.lit(VALID).alias("status")
        )
        for entity, table in tables.items()
    ]
    return sinks.union_by_name([*loaded, quarantined])


def feed_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in each entity's lines to detect schema drift early."""
    # Each object yields exactly one row at position 0, or one with a null position if it is empty.
    json_objects = F.explode(F.array_compact(F.array(json_fields("raw_line")))).alias(
        "fields"
    )
    field_stats = (
        repartition_small_scan(read_table(spark, data_dir, "feed_lines"))
        .select("entity", "line_id", json_objects)
        .select("entity", "line_id", F.posexplode_outer("fields").alias("at", "entry"))
        .groupBy("entity", "entry.field", "entry.json_type")
        .agg(
            F.count("*").alias("line_count"),
            F.min("line_id").alias("first_line_id"),
            F.count_if(F.zeroifnull("at") == 0).alias("objects"),
        )
    )
    objects_per_entity = F.sum("objects").over(Window.partitionBy("entity"))
    return (
        field_stats.withColumn("share", F.col("line_count") / objects_per_entity)
        .filter(F.col("field").isNotNull())
        .select("entity", "field", "json_type", "line_count", "share", "first_line_id")
    )
