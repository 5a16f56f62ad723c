"""Message passing between neighbouring nodes without shuffling one row per node and item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highstreet.operators.skew import (
    broadcast_if_small,
    estimate_partition_count,
    shard,
    skew_join,
    tiled_join,
)
from highstreet.sources import sinks
from highstreet.workspace import ScratchTable, materialize

_ITEMS_PER_LIST = 128
_LISTS_PER_TILE = 128
_ITEMS_PER_SHARD = 200_000
_ITEMS_PER_TASK = 1_000_000


def propagate_to_neighbours(
    edges: DataFrame,
    messages: DataFrame,
    node_items: DataFrame | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join `edges` to `messages` on `neighbour`, union with `node_items` and co-locate by `node`.

    `edges` has `node` and `neighbour`; `messages` has `neighbour`, `item` and any value columns;
    `node_items` has `node`, `item` and the same value columns. Extra columns are null in rows from
    the other inputs. All three are read several times, so they should be cheap to compute. Pass
    `counts` to reuse a materialized message `count` per `neighbour`.

    Messages are shuffled as arrays and exploded afterwards, with the partition count scaled to
    their volume. The result is partitioned by `node` and `shard`, so aggregations and windows that
    include both need no shuffle. Skewed nodes are split into several shards, with all rows for a
    given item in the same shard.
    """
    payload_cols = [name for name in messages.columns if name != "neighbour"]
    if node_items is None:
        node_items = (
            edges.select("node").limit(0).crossJoin(messages.select(*payload_cols))
        )
    if counts is None:
        counts = materialize(messages.groupBy("neighbour").count(), "offer-counts")
    chunks = materialize(
        _collect_chunked_arrays(messages, counts, payload_cols), "offers"
    )
    neighbour_loads = counts.select("neighbour", F.col("count").alias("load"))
    node_loads = ScratchTable(
        skew_join(edges, neighbour_loads, "neighbour")
        .select("node", "load")
        .union(node_items.select("node", F.lit(1)))
        .groupBy("node")
        .agg(F.sum("load").alias("load")),
        "loads",
        total=F.zeroifnull(F.sum("load")),
    )
    total_items = node_loads.metrics["total"]
    num_partitions = estimate_partition_count(edges, total_items, _ITEMS_PER_TASK)
    skewed_nodes = node_loads.rows.filter(F.col("load") > _ITEMS_PER_SHARD)
    skewed_nodes = broadcast_if_small(skewed_nodes, total_items // _ITEMS_PER_SHARD)
    edges, node_items = (
        skew_join(df, skewed_nodes, "node", "left") for df in (edges, node_items)
    )

    # A skewed node's items go to different shards, so they must be shuffled individually.
    slice_length = F.when(F.isnull("load"), F.size("item")).otherwise(1)
    neighbour_arrays = (
        tiled_join(
            edges,
            chunks,
            "neighbour",
            _LISTS_PER_TILE,
            num_partitions,
            keep=materialize,
        )
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), F.size("item"), slice_length))
        )
        .withColumns(
            {name: F.slice(name, "start", slice_length) for name in payload_cols}
        )
        .drop("neighbour", "start")
    )
    node_arrays = node_items.withColumns({name: F.array(name) for name in payload_cols})
    combined = (
        sinks.union_by_name([neighbour_arrays, node_arrays])
        .withColumn(
            "shard", F.zeroifnull(shard(F.col("item")[0], "load", _ITEMS_PER_SHARD))
        )
        .drop("load")
        .repartition(num_partitions, "node", "shard")
    )
    return combined.select(
        *combined.drop(*payload_cols).columns, F.inline(F.arrays_zip(*payload_cols))
    )


def _collect_chunked_arrays(
    messages: DataFrame, counts: DataFrame, payload_cols: list[str]
) -> DataFrame:
    """Collect `payload_cols` as parallel arrays per `neighbour`, chunking long ones across rows."""
    oversized = materialize(
        counts.filter(F.col("count") > _ITEMS_PER_LIST), "long-lists"
    )
    return (
        skew_join(messages, oversized, "neighbour", "left")
        .select(
            "neighbour",
            shard("item", "count", _ITEMS_PER_LIST).alias("shard"),
            *payload_cols,
        )
        # Map-side aggregation would sort a whole input split without reducing the items shuffled.
        .repartition("neighbour", "shard")
        .groupBy("neighbour", "shard")
        .agg(F.collect_list(F.struct(*payload_cols)).alias("list"))
        .select(
            "neighbour", *(F.col("list")[name].alias(name) for name in payload_cols)
        )
    )
