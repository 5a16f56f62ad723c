"""Incrementally merge feed deliveries into stored tables.

A delivery's effect depends only on its lines and the stored state. Merges are idempotent:
deliveries can be applied individually, together, out of order or twice, and an interrupted job is
recovered by rerunning it. Each delivery reads only the affected partitions of a stored table, and
lines applied by an earlier run are skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from highstreet.functions.json_lines import has_value, json_fields, well_typed_columns
from highstreet.operators.checkins import valid_check_ins
from highstreet.operators.ranking import top_n_per_group
from highstreet.operators.skew import skew_join, repartition_small_scan
from highstreet.sources import files, schemas, sinks
from highstreet.sources.readers import read_table
from highstreet.sources.stored_tables import KeyedTable
from highstreet.workspace import cached, materialize, new_scratch_path

# When a dump contains duplicate IDs, keep the row that ranks highest on these columns.
_TIEBREAK_COLUMNS = {
    "business": ("review_count", "stars", "is_open"),
    "user": ("review_count", "fans", "average_stars"),
}


class CurrentRecords:
    """The current record for each business or user, with the `line_id` of its last change."""

    def __init__(self, spark: SparkSession, path: str, entity: str) -> None:
        schema = StructType(
            [*schemas.SCHEMA_BY_ENTITY[entity], StructField("line_id", LongType())]
        )
        self._entity = entity
        self._id = schema.names[0]
        self._table = KeyedTable(spark, path, schema, [self._id])

    def start(self, dump: DataFrame) -> None:
        """Load the deduplicated dump, unless the table is already initialized."""
        self._table.upsert(deduplicate_dump(dump, self._entity), batch=0)

    def merge(self, changes: DataFrame) -> None:
        """Upsert rows from `parse_change_records`, keeping the highest `line_id` for each ID."""
        with cached(changes.drop("received_at")) as incoming:
            versions = self._table.read(only=incoming).unionByName(incoming)
            latest_records = top_n_per_group(
                versions, [self._id], [F.desc("line_id")], 1
            )
            self._table.upsert(latest_records, self._table.last_batch() + 1)

    def read(self) -> DataFrame:
        """Return the current record for each ID."""
        return self._table.read()


class MonthlyCheckIns:
    """Distinct check-in counts per business and month.

    Each check-in is stored as its own row to detect redelivered duplicates, which spreads even the
    busiest business across all tasks. Each batch writes the check-ins first, then the counts.
    """

    _CHECK_IN, _MONTH = ["business_id", "timestamp"], ["business_id", "month_start"]
    _SEEN = "business_id string, timestamp timestamp_ntz, batch long"
    _COUNTS = "business_id string, month_start date, check_ins long, last_check_in timestamp_ntz"

    def __init__(self, spark: SparkSession, path: str) -> None:
        def open_yearly_table(name: str, ddl: str, keys: list[str]) -> KeyedTable:
            schema = StructType.fromDDL(ddl)
            return KeyedTable(
                spark, files.join_path(path, name), schema, keys, period=F.year(keys[1])
            )

        self._seen = open_yearly_table("seen", self._SEEN, self._CHECK_IN)
        self._counts = open_yearly_table("counts", self._COUNTS, self._MONTH)

    def start(self, dump: DataFrame) -> None:
        """Count the check-ins in the dump, unless the table is already initialized."""
        if self._counts.last_batch() < 0:
            self.merge(dump)

    def merge(self, checkin_lists: DataFrame) -> None:
        """Add the check-ins in `checkin_lists` that have not been seen before."""
        if self._seen.last_batch() < 0:
            # The first batch needs no lookup, so aggregate it directly from the stored rows.
            self._remember(
                valid_check_ins(checkin_lists).select(*self._CHECK_IN).distinct(), 0
            )
            self._count(self._seen.read(), 0)
        else:
            self.apply(
                self.changes(
                    checkin_lists.withColumn("received_at", F.localtimestamp())
                )
            )

    def changes(self, checkin_lists: DataFrame) -> DataFrame:
        """Compute the changes for each delivery in `checkin_lists`, in `received_at` order.

        Each delivery yields one row with the `timestamp` of each previously unseen check-in, and
        one row with the updated totals for each affected `month_start`. The stored tables are read
        once, regardless of the number of deliveries.
        """
        last_batch = self._seen.last_batch()
        if self._counts.last_batch() < last_batch:
            # Recover from a run that wrote the check-ins but stopped before updating the counts.
            self._count(
                self._seen.read().filter(F.col("batch") == last_batch), last_batch
            )

        first_received_at = F.min("received_at").alias("received_at")
        deduplicated = (
            valid_check_ins(checkin_lists)
            .groupBy(*self._CHECK_IN)
            .agg(first_received_at)
        )
        incoming = materialize(
            deduplicated.filter(F.isnotnull("received_at")), "arrived"
        )
        incoming = incoming.withColumn("month_start", F.trunc("timestamp", "month"))
        affected_months = materialize(
            incoming.select(*self._MONTH).distinct(), "months"
        )
        stored_counts = materialize(self._counts.read(only=affected_months), "counted")
        new_checkins = materialize(self._unseen(incoming, stored_counts), "unseen")
        changes = sinks.union_by_name(
            [
                new_checkins.drop("month_start"),
                self._totals(new_checkins, stored_counts),
            ]
        )
        return materialize(changes.sortWithinPartitions("received_at"), "changes")

    def apply(self, changes: DataFrame) -> None:
        """Write one delivery's `changes`. All earlier deliveries must already be applied."""
        batch = self._seen.last_batch() + 1
        self._remember(changes.filter(F.isnotnull("timestamp")), batch)
        self._counts.upsert(changes.filter(F.isnotnull("month_start")), batch)

    def read(self) -> DataFrame:
        """Return one row per business and month with at least one check-in."""
        return self._counts.read()

    def _unseen(self, incoming: DataFrame, stored_counts: DataFrame) -> DataFrame:
        """Return new check-ins. Those after their month's `last_check_in` need no lookup."""
        late_checkins = skew_join(incoming, stored_counts, self._MONTH).filter(
            "timestamp <= last_check_in"
        )
        possible_duplicates = materialize(
            late_checkins.select(*self._CHECK_IN), "doubtful"
        )
        return incoming.join(
            self._seen.read(only=possible_duplicates), self._CHECK_IN, "left_anti"
        )

    def _totals(self, new_checkins: DataFrame, stored_counts: DataFrame) -> DataFrame:
        """Compute running monthly totals after each delivery, starting from the stored counts."""
        increments = new_checkins.groupBy(*self._MONTH, "received_at").agg(
            F.count("*").alias("check_ins"), F.max("timestamp").alias("last_check_in")
        )
        window = Window.partitionBy(*self._MONTH).orderBy(
            F.asc_nulls_first("received_at")
        )
        aggregates = {
            "check_ins": F.sum("check_ins"),
            "last_check_in": F.max("last_check_in"),
        }
        return (
            sinks.union_by_name([stored_counts, increments])
            .withColumns({name: agg.over(window) for name, agg in aggregates.items()})
            .filter(F.isnotnull("received_at"))
        )

    def _remember(self, new_checkins: DataFrame, batch: int) -> None:
        self._seen.upsert(
            new_checkins.withColumn("batch", F.lit(batch).cast("long")), batch
        )

    def _count(self, new_checkins: DataFrame, batch: int) -> None:
        increments = new_checkins.select(
            "business_id", F.trunc("timestamp", "month"), F.lit(1), "timestamp"
        )
        increments = increments.toDF(*self._MONTH, "check_ins", "last_check_in")
        monthly_totals = (
            increments.unionByName(self._counts.read(only=increments))
            .groupBy(*self._MONTH)
            .agg(F.sum("check_ins"), F.max("last_check_in"))
        )
        self._counts.upsert(monthly_totals.toDF(*increments.columns), batch)


def deduplicate_dump(dump: DataFrame, entity: str) -> DataFrame:
    """Deduplicate a business or user dump by ID and add a null `line_id`."""
    id_field = schemas.SCHEMA_BY_ENTITY[entity].names[0]
    tiebreak_columns = _TIEBREAK_COLUMNS[entity]
    sort_order = [
        F.desc(name)
        for name in [*tiebreak_columns, *dump.drop(*tiebreak_columns).columns]
    ]
    records = top_n_per_group(
        dump.filter(F.col(id_field).isNotNull()), [id_field], sort_order, 1
    )
    return records.drop("place").withColumn("line_id", F.lit(None).cast("long"))


def parse_typed_records(
    lines: DataFrame, entity: str, required_types: dict[str, str]
) -> DataFrame:
    """Parse an entity's lines that satisfy `required_types`; other mistyped fields become null."""
    schema = schemas.SCHEMA_BY_ENTITY[entity]
    # The generator blocks predicate pushdown, which would re-parse each line for the filters below.
    parsed = F.struct(
        json_fields("raw_line").alias("fields"),
        F.from_json("raw_line", schema).alias("record"),
    )
    records = lines.filter(F.col("entity") == entity).select(
        "*", F.inline(F.array(parsed))
    )
    for name, json_type in required_types.items():
        records = records.filter(has_value(F.col("fields"), name, json_type))
    columns = well_typed_columns(F.col("record"), F.col("fields"), schema)
    return records.select(*columns, "line_id", "received_at")


def parse_change_records(lines: DataFrame, entity: str) -> DataFrame:
    """Parse business or user lines that have a string ID and an integer review count."""
    id_field = schemas.SCHEMA_BY_ENTITY[entity].names[0]
    return parse_typed_records(
        lines, entity, {id_field: "string", "review_count": "integer"}
    )


def parse_checkin_lists(lines: DataFrame) -> DataFrame:
    """Parse check-in lines whose business ID and timestamp list are both strings."""
    return parse_typed_records(
        lines, "checkin", {"business_id": "string", "date": "string"}
    )


def apply_deliveries(
    lines: DataFrame,
    path: str,
    merge: Callable[[DataFrame], None],
    prepare: Callable[[DataFrame], DataFrame] = lambda pending: pending,
) -> None:
    """Call `merge` with each delivery's lines that are not yet applied to the table at `path`.

    Pending deliveries are always processed one at a time in `received_at` order. Lines are marked
    as applied after the merge, so an interruption between the two steps replays one delivery.

    `prepare` runs once over all pending lines to avoid repeating work per delivery. It must keep
    `received_at`; `merge` then receives each delivery's prepared rows instead of the raw lines.
    """
    line_ids = lines.select("line_id")
    applied = KeyedTable(
        lines.sparkSession,
        files.join_path(path, "applied"),
        line_ids.schema,
        line_ids.columns,
    )
    pending = lines.join(applied.read(), "line_id", "left_anti")
    pending = materialize(pending.sortWithinPartitions("received_at"), "deliveries")
    delivery_times = (
        pending.select(F.col("received_at").cast("string"))
        .distinct()
        .orderBy("received_at")
    )
    prepared = None
    for (received_at,) in delivery_times.toLocalIterator():
        if prepared is None:
            prepared = prepare(pending)
        in_delivery = F.col("received_at") == F.lit(received_at).cast("timestamp_ntz")
        merge(prepared.filter(in_delivery))
        applied.upsert(pending.filter(in_delivery), applied.last_batch() + 1)


def business_feed_upsert(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Upsert each delivery of business listings on top of the dump, and return the result."""
    current = _merge_records(spark, data_dir, "business", table_path)
    return current.select("business_id", "stars", "review_count", "is_open", "line_id")


def user_feed_upsert(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Upsert each delivery of user profiles on top of the dump, and return the result."""
    current = _merge_records(spark, data_dir, "user", table_path)
    return current.select("user_id", "review_count", "fans", "average_stars", "line_id")


def checkin_counts_incremental(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Update the dump's monthly check-in counts with each delivery, and return them."""
    path = table_path or new_scratch_path(spark, "monthly-check-ins")
    table = MonthlyCheckIns(spark, path)
    table.start(repartition_small_scan(read_table(spark, data_dir, "checkins")))
    lines = _read_feed(spark, data_dir, "checkin")
    apply_deliveries(
        lines,
        path,
        table.apply,
        lambda pending: table.changes(parse_checkin_lists(pending)),
    )
    return table.read()


def business_change_log(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[str] = (
        "name",
        "address",
        "city",
        "categories",
        "stars",
        "is_open",
    ),
) -> DataFrame:
    """List each delivery's field-level changes to existing businesses, with old and new values.

    The merged table holds only the current state; this log tracks closures, moves and renames.
    Keeping only the latest line per business and delivery first bounds the window partition size.
    """
    changes = parse_change_records(
        repartition_small_scan(read_table(spark, data_dir, "feed_lines")), "business"
    )
    versions = [
        deduplicate_dump(read_table(spark, data_dir, "businesses"), "business"),
        top_n_per_group(
            changes, ["business_id", "received_at"], [F.desc("line_id")], 1
        ),
    ]
    window = Window.partitionBy("business_id").orderBy("received_at")
    return (
        sinks.union_by_name(versions)
        .withColumn(
            "new_value", F.array(*(F.col(name).cast("string") for name in fields))
        )
        .withColumn("newest_line", F.max("line_id").over(window))
        .filter(F.col("line_id").eqNullSafe(F.col("newest_line")))
        .withColumns(
            {"field": F.lit(list(fields)), "old_value": F.lag("new_value").over(window)}
        )
        .select(
            "business_id",
            "received_at",
            F.inline(F.arrays_zip("field", "old_value", "new_value")),
        )
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def _merge_records(
    spark: SparkSession, data_dir: str, entity: str, table_path: str | None
) -> DataFrame:
    path = table_path or new_scratch_path(spark, f"current-{entity}")
    table = CurrentRecords(spark, path, entity)
    table.start(read_table(spark, data_dir, schemas.TABLE_BY_ENTITY[entity]))
    lines = _read_feed(spark, data_dir, entity)
    apply_deliveries(
        lines,
        path,
        lambda delivery: table.merge(parse_change_records(delivery, entity)),
    )
    return table.read()


def _read_feed(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines").filter(F.col("entity") == entity)
