"""Review and tip history, partitioned by month so jobs can read only the period they need."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from highstreet.feeds.merging import apply_deliveries, parse_typed_records
from highstreet.functions.times import leading_day
from highstreet.operators.ranking import top_n_per_group
from highstreet.operators.rules import all_not_null
from highstreet.session import run_concurrently
from highstreet.sources import files, schemas, sinks
from highstreet.sources.readers import read_table
from highstreet.sources.stored_tables import KeyedTable
from highstreet.workspace import ScratchTable, new_scratch_path

# Rows with the same key are versions of the same post.
_KEY_COLUMNS = {
    "review": ("review_id",),
    "tip": ("user_id", "business_id", "text", "date"),
}
_REQUIRED_COLUMNS = ("user_id", "business_id", "text", "month_start")
_PARTITION_INDEX_SCHEMA = "post binary, month_start date, line_id long"


class PostHistory:
    """The latest version of each review or tip, partitioned by the month of its date.

    A batch writes only to the partitions it changes. A narrow index maps each post to its month
    and `line_id`, so merges never read stored text, and a review whose date is corrected is
    tombstoned in its old partition. Each batch writes the posts first, then updates the index.
    """

    def __init__(self, spark: SparkSession, path: str, entity: str) -> None:
        self._spark, self._entity = spark, entity
        metadata_schema = StructType.fromDDL(
            f"{_PARTITION_INDEX_SCHEMA}, struck boolean, batch long"
        )
        self._posts = KeyedTable(
            spark,
            files.join_path(path, "months"),
            StructType([*schemas.SCHEMA_BY_ENTITY[entity], *metadata_schema]),
            keys=["month_start", "post"],
            lookup=["month_start"],
            period=F.year("month_start") * 100 + F.month("month_start"),
            buckets=1,
        )
        index_schema = StructType.fromDDL(_PARTITION_INDEX_SCHEMA)
        self._directory = KeyedTable(
            spark, files.join_path(path, "directory"), index_schema, ["post"]
        )

    def start(self, dump: DataFrame) -> None:
        """Load the posts from the dump, unless the history is already initialized."""
        if self._directory.last_batch() < 0:
            self.merge(dump.withColumn("line_id", F.lit(None).cast("long")))

    def merge(self, records: DataFrame) -> None:
        """Upsert records that are new or have a higher `line_id` than the stored version.

        Records missing an ID, text or a valid date are dropped. If no records remain, nothing is
        written.
        """
        last_batch = self._posts.last_batch()
        if self._directory.last_batch() < last_batch:
            # Recover from a run that wrote the posts but stopped before updating the index.
            unindexed = self._posts.read().filter(
                (F.col("batch") == last_batch) & ~F.col("struck")
            )
            self._directory.upsert(unindexed, last_batch)
        updates = self._newer(records)
        if not updates.size:
            return
        moved_posts = updates.rows.filter(F.col("filed_month") != F.col("month_start"))
        tombstones = moved_posts.select(
            "post", F.col("filed_month").alias("month_start")
        )
        changes = sinks.union_by_name(
            [
                updates.rows.withColumn("struck", F.lit(False)),
                tombstones.withColumn("struck", F.lit(True)),
            ]
        )
        self._posts.upsert(
            changes.withColumn("batch", F.lit(last_batch + 1).cast("long")),
            last_batch + 1,
        )
        self._directory.upsert(updates.rows, last_batch + 1)

    def read(self, *months: date) -> DataFrame:
        """Read posts with `month_start` and `line_id`, limited to the months of any given dates."""
        partition_filter = None
        if months:
            month_starts = F.array(*(F.trunc(F.lit(day), "month") for day in months))
            partition_filter = self._spark.range(1).select(
                F.explode(month_starts).alias("month_start")
            )
        return (
            self._posts.read(partition_filter)
            .filter(~F.col("struck"))
            .drop("post", "struck", "batch")
        )

    def _newer(self, records: DataFrame) -> ScratchTable:
        """Return the records to upsert, with the `filed_month` of the versions they replace."""
        key_columns = _KEY_COLUMNS[self._entity]
        post_key = F.unhex(F.sha2(F.to_json(F.struct(*key_columns)), 256))
        valid_records = records.withColumns(
            {"post": post_key, "month_start": F.trunc(leading_day("date"), "month")}
        ).filter(all_not_null([*key_columns, *_REQUIRED_COLUMNS]))
        tiebreak_columns = [
            name
            for name in schemas.SCHEMA_BY_ENTITY[self._entity].names
            if name not in key_columns
        ]
        sort_order = [F.desc(name) for name in ["line_id", *tiebreak_columns]]
        index = self._directory.read().toDF("post", "filed_month", "filed_line")
        is_newer = F.coalesce(
            F.col("line_id") > F.col("filed_line"), F.isnotnull("line_id")
        )
        versions = top_n_per_group(valid_records, ["post"], sort_order, 1).join(
            index, "post", "left"
        )
        return ScratchTable(
            versions.filter(F.isnull("filed_month") | is_newer), "newer-posts"
        )


def post_history_by_month(
    spark: SparkSession, data_dir: str, history_path: str | None = None
) -> DataFrame:
    """Merge reviews and tips from the dumps and deliveries by month, and return all posts."""
    root = history_path or new_scratch_path(spark, "post-history")

    def update_history(entity: str) -> DataFrame:
        path = files.join_path(root, entity)
        history = PostHistory(spark, path, entity)
        history.start(read_table(spark, data_dir, schemas.TABLE_BY_ENTITY[entity]))
        lines = read_table(spark, data_dir, "feed_lines").filter(
            F.col("entity") == entity
        )
        apply_deliveries(
            lines,
            path,
            lambda delivery: history.merge(parse_typed_records(delivery, entity, {})),
        )
        return history.read().withColumn("entity", F.lit(entity))

    return sinks.union_by_name(
        run_concurrently(spark, update_history, _KEY_COLUMNS)
    ).select(
        "entity",
        "month_start",
        "review_id",
        "user_id",
        "business_id",
        "text",
        "date",
        "line_id",
    )
