"""Join and partitioning helpers for skewed data."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Assumes narrow rows of a few numbers or IDs; this many use tens of megabytes as a hash table.
BROADCAST_ROW_LIMIT = 500_000
# This many rows add about a megabyte to the query plan.
_INLINE_ROW_LIMIT = 10_000


def skew_join(
    left: DataFrame, right: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join whose skewed partitions adaptive execution (AQE) can split.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. With a plain join, grouping one side by the key
    beforehand breaks the first condition, and grouping by the key afterwards breaks the second. A
    null-safe join is partitioned by its own derived expressions, so it meets both. Spark still
    broadcasts small inputs automatically.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    right_keys = {key: f"{key}_on_right" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    tile_rows: int = 1000,
    num_partitions: int | None = None,
    keep: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys to spread their output across tasks.

    AQE detects skew from input size, so it misses keys where a few thousand rows per side produce
    millions of matches. Each side of such a key is salted into buckets of about `tile_rows` rows,
    and every pair of left and right buckets (a tile) is joined separately. Both inputs are read
    twice, so they should be cheap to compute.

    Pass a function such as `materialize` as `keep` to compute the hot key table before the join.
    Spark then knows that it is small, which avoids an extra shuffle of both inputs.
    """
    tagged_keys = left.select(key, F.lit(True).alias("is_left")).unionByName(
        right.select(key, F.lit(False).alias("is_left"))
    )
    hot_keys = (
        tagged_keys.groupBy(key)
        .agg(
            F.ceil(F.count_if("is_left") / tile_rows).alias("left_strips"),
            F.ceil(F.count_if(~F.col("is_left")) / tile_rows).alias("right_strips"),
        )
        .filter(F.col("left_strips") * F.col("right_strips") > 1)
    )
    if keep:
        hot_keys = keep(hot_keys)
    join_keys = [key, "left_strip", "right_strip"]

    def get_bucket_count(side: str) -> Column:
        return F.coalesce(f"{side}_strips", F.lit(1))

    def add_salt(frame: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            skew_join(frame, hot_keys, key, "left")
            .select(
                *frame.columns,
                F.pmod(F.xxhash64(*frame.columns), get_bucket_count(side)).alias(
                    f"{side}_strip"
                ),
                F.explode(F.sequence(F.lit(0), get_bucket_count(other_side) - 1)).alias(
                    f"{other_side}_strip"
                ),
            )
            .repartition(num_partitions or get_shuffle_partitions(frame), *join_keys)
        )

    return (
        add_salt(left, "left", "right")
        .join(add_salt(right, "right", "left"), join_keys)
        .drop(*join_keys[1:])
    )


def shard(shard_key: Column | str, group_size: Column | str, shard_rows: int) -> Column:
    """Return a hash-based ID that splits a group into shards of about `shard_rows` rows."""
    size = F.col(group_size) if isinstance(group_size, str) else group_size
    return F.pmod(F.xxhash64(shard_key), F.ceil(size / shard_rows))


def broadcast_if_small(frame: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its row count bound `max_rows` is low enough.

    No hint is added if automatic broadcast joins are disabled for the session.
    """
    threshold = frame.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    can_broadcast = max_rows <= BROADCAST_ROW_LIMIT and not threshold.startswith("-")
    return F.broadcast(frame) if can_broadcast else frame


def inline_if_few(frame: DataFrame) -> DataFrame:
    """Collect a small, narrow DataFrame and inline it in the plan; return larger ones unchanged.

    Unlike `materialize`, this writes no files, so it is safe to call in every micro-batch.
    """
    head = frame.limit(_INLINE_ROW_LIMIT + 1).toArrow()
    if head.num_rows > _INLINE_ROW_LIMIT:
        return frame
    return frame.sparkSession.createDataFrame(head, frame.schema)


def repartition_small_scan(frame: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores if it might otherwise leave some idle.

    Use before expensive per-row work. Checks the file count as well as the split count, because a
    Parquet file with one row group is always read by one task. Large inputs are not shuffled.
    """
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    num_splits = frame.rdd.getNumPartitions()
    is_small = num_splits < num_cores or (
        num_splits < 2 * num_cores and len(frame.inputFiles()) < num_cores
    )
    return frame.repartition(num_cores) if is_small else frame


def estimate_partition_count(
    frame: DataFrame, total_size: int, target_size: int
) -> int:
    """Return the partitions needed at `target_size` each, but at least the session's setting."""
    return max(get_shuffle_partitions(frame), math.ceil(total_size / target_size))


def get_shuffle_partitions(frame: DataFrame) -> int:
    """Return the session's shuffle partition count. Passing it explicitly prevents coalescing."""
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
