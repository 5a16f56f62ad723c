"""Ranks, medians and running totals that never sort a whole group in one task.

A window function processes each group in a single task. Here, groups are range-partitioned into
bands. Each band is sorted independently, and only the band totals are combined in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from highstreet.operators.skew import shard, get_shuffle_partitions, skew_join
from highstreet.workspace import ScratchTable

# Bands are log-scale buckets, offset so that even the smallest double has a positive index.
_BANDS_PER_DOUBLING = 64
_BAND_OFFSET = 1100 * _BANDS_PER_DOUBLING
_SORTED_SHARD_ROWS = 10_000


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in `place`.

    Spark applies a row number limit both before and after the shuffle, so each task shuffles at
    most `limit` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Column,
    band: Column,
    totals: Mapping[str, str],
) -> DataFrame:
    """Add running totals over the preceding rows of each group, starting at 0.

    `totals` maps each output column to the column it sums. Rows must be unique by `order` within
    their group, and `band` must be non-decreasing in `order`. Nulls sort last in both.
    """

    def build_prefix_sums(
        partition_by: Sequence[str], order_by: Column
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_by).orderBy(order_by.asc_nulls_last())
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: F.coalesce(F.sum(source).over(preceding), F.lit(0))
            for name, source in totals.items()
        }

    banded = df.withColumn("band", band)
    band_sums = banded.groupBy(*keys, "band").agg(
        *(F.sum(source).alias(source) for source in totals.values())
    )
    band_offsets = band_sums.select(
        *keys,
        "band",
        F.struct(
            *(
                total.alias(name)
                for name, total in build_prefix_sums(keys, F.col("band")).items()
            )
        ).alias("carried"),
    )
    within_band = banded.withColumns(build_prefix_sums([*keys, "band"], order))
    return (
        skew_join(within_band, band_offsets, [*keys, "band"])
        .withColumns({name: F.col(name) + F.col("carried")[name] for name in totals})
        .drop("band", "carried")
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Rank a numeric column within groups like SQL RANK, in descending order with nulls last."""
    ranks = _compute_rank_counts(df, keys, value_col).select(
        *keys, value_col, (F.col("above") + 1).cast("int").alias(output_col)
    )
    return skew_join(df, ranks, [*keys, value_col])


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the median of each group's non-null values. All-null groups are omitted."""
    non_null = df.filter(F.col(value_col).isNotNull())
    group_sizes = non_null.groupBy(*keys).agg(F.count("*").alias("size"))
    midpoint = F.col("size") / 2
    return (
        skew_join(_compute_rank_counts(non_null, keys, value_col), group_sizes, keys)
        .filter(midpoint.between(F.col("above"), F.col("above") + F.col("tied")))
        .groupBy(*keys)
        .agg(F.avg(value_col).alias(output_col))
    )


def row_number_lower_bound(
    group_col: str,
    shard_key: str,
    group_size_col: str,
    order: Sequence[Column | str],
    shard_rows: int = _SORTED_SHARD_ROWS,
) -> Column:
    """Return the row number within a group, or a lower bound on it for very large groups.

    Large groups are numbered per shard. Rows numbered up to k are therefore a superset of the true
    top k, which is sufficient for filtering candidates.
    """
    window = Window.partitionBy(
        group_col, shard(shard_key, group_size_col, shard_rows)
    ).orderBy(*order)
    return F.row_number().over(window)


def with_position(
    df: DataFrame, group_col: str, order: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based `position` in its group, scaling to large groups and many ties.

    A global sort splits groups across partitions, which are numbered independently. Only the
    per-partition row counts are then accumulated within each group.
    """
    sorted_df = df.orderBy(group_col, *order).withColumn("run", F.spark_partition_id())
    numbered_df = numbered(sorted_df, "number").rows
    last_position = F.sum("size").over(Window.partitionBy(group_col).orderBy("run"))
    offsets = (
        numbered_df.groupBy(group_col, "run")
        .agg(F.count("*").alias("size"), F.max("number").alias("last_number"))
        .select(
            group_col, "run", (last_position - F.col("last_number")).alias("offset")
        )
    )
    return skew_join(numbered_df, offsets, [group_col, "run"]).select(
        *df.columns, (F.col("number") + F.col("offset")).alias("position")
    )


def join_top_n(
    requests: DataFrame, ranked: DataFrame, group_col: str, limit: Column
) -> DataFrame:
    """Join each request to the first `limit` rows (at least one) of its group in `ranked`.

    Positions from `with_position` are part of the join key, so cost scales with `limit` rather than
    group size. Large requests are split into chunks and distributed across tasks.
    """
    first = F.col("first_position")
    last = F.col("last_position")
    chunk_starts = F.sequence(F.lit(1), last, F.lit(_SORTED_SHARD_ROWS))
    chunk_positions = F.sequence(first, F.least(first + (_SORTED_SHARD_ROWS - 1), last))
    positions = (
        requests.withColumn("last_position", limit.cast("long"))
        .withColumn("first_position", F.explode(chunk_starts))
        .repartition(
            get_shuffle_partitions(requests), *requests.columns, "first_position"
        )
        .select(*requests.columns, F.explode(chunk_positions).alias("position"))
    )
    return skew_join(positions, ranked, [group_col, "position"]).drop("position")


def numbered(df: DataFrame, output_col: str) -> ScratchTable:
    """Assign 64-bit surrogate keys that preserve any existing row order.

    Numeric keys shuffle and aggregate several times faster than the IDs they replace. They are not
    consecutive, so each task can generate its own, and they are materialized immediately so that
    a recomputed task cannot assign different ones.
    """
    return ScratchTable(
        df.withColumn(output_col, F.monotonically_increasing_id()), "numbered"
    )


def _compute_rank_counts(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Count the rows `tied` at and ranked `above` each distinct value in each group."""
    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("tied"))
    sort_key = -F.col(value_col)
    band = F.signum(sort_key) * F.rint(
        F.log2(F.abs(sort_key)) * _BANDS_PER_DOUBLING + _BAND_OFFSET
    )
    band = F.when(sort_key == 0, 0.0).otherwise(band)
    return with_running_totals(counts, keys, sort_key, band, {"above": "tied"})
