"""File stream sources and builders for append, upsert and merge streaming jobs.

These jobs do not use watermarks: duplicates and late rows can arrive months after their event time
and must still be processed. State therefore grows with the data, in RocksDB or in stored tables.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from highstreet.session import default_settings
from highstreet.sources import files, schemas
from highstreet.sources.stored_tables import KeyedTable, append_batch_if_absent
from highstreet.workspace import cached

_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count costs a lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchTransform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that is ready to run. `read` returns its current result.

    The result and checkpoint are stored under one folder. A job rebuilt on that folder after a
    clean shutdown or a crash resumes without data loss or duplicates.
    """

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as "5 minutes", or `availableNow` if unset."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        with default_settings(self.spark, _STATE_STORE_CONFIG):
            return self.writer.trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process all available files, then return the result."""
        self.start().awaitTermination()
        return self.read()


def read_file_stream(
    spark: SparkSession,
    path: str,
    entity: str,
    file_format: str = "json",
    max_files_per_trigger: int = 10_000,
) -> DataFrame:
    """Read the files arriving at `path` as a stream, using the entity's schema."""
    reader = spark.readStream.schema(schemas.SCHEMA_BY_ENTITY[entity]).format(
        file_format
    )
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).load(str(path))


def first_arrivals(rows: DataFrame) -> DataFrame:
    """Deduplicate a stream for `build_merge_job`, emitting each row only in its first batch.

    `dropDuplicates` would send all duplicates of a row to one task; an aggregation combines them
    before the shuffle. In a stream, `current_timestamp` is the batch timestamp, even on replay.
    """
    is_new = F.min("batch_time") == F.max("batch_time")
    return (
        rows.withColumn("batch_time", F.current_timestamp())
        .groupBy(*rows.columns)
        .agg(is_new.alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def get_result_folder(folder: str) -> str:
    """Return the result path under a job's `folder`."""
    return files.join_path(folder, "result")


def build_append_job(
    rows: DataFrame, folder: str, transform: BatchTransform
) -> StreamJob:
    """Build a job that transforms each batch and appends it to a Parquet folder exactly once."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch_if_absent(transform(batch_df), get_result_folder(folder), batch_id)

    return _build_foreach_batch_job(
        rows,
        folder,
        process_batch,
        lambda: _read_appended_batches(transform(_create_empty_df(rows)), folder),
    )


def build_append_job_with_history(
    rows: DataFrame, folder: str, history_table: KeyedTable, transform: BatchTransform
) -> StreamJob:
    """Like `build_append_job`, but `transform` receives the output of `with_history`.

    Every distinct input row is stored in `history_table`.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), cached(
            with_history(batch_df, history_table)
        ) as combined_df:
            append_batch_if_absent(
                transform(combined_df), get_result_folder(folder), batch_id
            )
            history_table.upsert(combined_df.filter("is_new"), batch_id)

    def read_result() -> DataFrame:
        return _read_appended_batches(
            transform(_create_empty_df(rows).withColumn("is_new", F.lit(True))), folder
        )

    return _build_foreach_batch_job(rows, folder, process_batch, read_result)


def with_history(batch_df: DataFrame, history_table: KeyedTable) -> DataFrame:
    """Union a batch with the stored rows for its lookup keys, flagging unseen rows as `is_new`.

    Rows are deduplicated with an aggregation, so duplicates are combined before the shuffle.
    """
    history_df = history_table.read(only=batch_df).withColumn("is_new", F.lit(False))
    combined_df = batch_df.withColumn("is_new", F.lit(True)).unionByName(history_df)
    return combined_df.groupBy(*batch_df.columns).agg(
        F.bool_and("is_new").alias("is_new")
    )


def build_upsert_job(changes: DataFrame, folder: str, table: KeyedTable) -> StreamJob:
    """Build a job that upserts the changed rows of a streaming aggregation into `table`."""

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        if not table.upsert(rows, batch_id):
            _materialise_batch(rows)

    return _build_foreach_batch_job(changes, folder, process_batch, table.read)


def build_merge_job(
    rows: DataFrame,
    folder: str,
    table: KeyedTable,
    aggregate: BatchTransform,
    merge: BatchTransform,
) -> StreamJob:
    """Build a job that merges each batch into `table`, which holds all the state the result needs.

    `aggregate` reduces a batch to rows with the table's schema. `merge` receives those rows unioned
    with the stored rows for the same keys, and returns the rows to upsert.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(aggregate(batch_df)) as aggregated_df:
            if not table.upsert(
                merge(aggregated_df.unionByName(table.read(only=aggregated_df))),
                batch_id,
            ):
                _materialise_batch(batch_df)

    return _build_foreach_batch_job(rows, folder, process_batch, table.read)


def _build_foreach_batch_job(
    rows: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    read_result: Callable[[], DataFrame],
) -> StreamJob:
    writer = rows.writeStream.option(
        "checkpointLocation", files.join_path(folder, "checkpoint")
    )
    return StreamJob(
        rows.sparkSession,
        writer.outputMode("update").foreachBatch(process_batch),
        read_result,
    )


def _create_empty_df(stream_df: DataFrame) -> DataFrame:
    # limit(0) tells the optimiser the DataFrame is empty, so actions on it launch no tasks.
    return stream_df.sparkSession.createDataFrame([], stream_df.schema).limit(0)


def _read_appended_batches(template_df: DataFrame, folder: str) -> DataFrame:
    spark = template_df.sparkSession
    result_path = get_result_folder(folder)
    existing_paths = [result_path] if files.exists(spark, result_path) else []
    return (
        spark.read.schema(template_df.schema)
        .parquet(*existing_paths)
        .select(*template_df.columns)
    )


def _materialise_batch(batch_df: DataFrame) -> None:
    """Evaluate a replayed batch committed before a crash; otherwise Spark's state won't advance."""
    batch_df.write.format("noop").mode("append").save()
