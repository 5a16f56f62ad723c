"""Graphs stored as tables in the shared directory, with 64-bit integer node ids.

No node's data has to fit in a single task: a hub's adjacency list is sharded across rows, and
messages sent to it can be partially aggregated before the shuffle.
"""

from __future__ import annotations

from copy import copy

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highstreet.operators.skew import broadcast_if_small, shard, skew_join
from highstreet.workspace import ScratchTable

NEIGHBOURS_PER_ROW = 4096


def build_simple_edges(
    raw_edges: DataFrame, replacing: ScratchTable | None = None
) -> ScratchTable:
    """Store deduplicated edges with `node` < `neighbour`, dropping self-loops.

    Overwrites `replacing` if given; otherwise creates a new table.
    """
    endpoints = ["node", "neighbour"]
    canonical_edges = raw_edges.select(
        F.least(*endpoints), F.greatest(*endpoints)
    ).toDF(*endpoints)
    edges = canonical_edges.filter(F.col("node") < F.col("neighbour")).distinct()
    if replacing is None:
        return ScratchTable(edges, "edges")
    replacing.replace(edges)
    return replacing


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each edge into two directed edges (`node`, `neighbour`), one in each direction."""
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )


class Adjacency:
    """Directed edges stored as adjacency `lists` (`node`, `neighbours`) for message passing.

    A node with more than `per_row` edges is flagged `is_hub` and sharded into rows of about
    `per_row` neighbours. Parallel edges must differ in an additional column, or they all hash to
    the same shard. `size` is the row count, an upper bound on the nodes with outgoing edges.
    """

    def __init__(
        self, edges: DataFrame, edge_count: int, per_row: int = NEIGHBOURS_PER_ROW
    ) -> None:
        hubs = edges.groupBy("node").count().filter(F.col("count") > per_row)
        table = ScratchTable(
            skew_join(
                edges, broadcast_if_small(hubs, edge_count // per_row), "node", "left"
            )
            .groupBy(
                "node", shard(F.struct(*edges.columns), "count", per_row).alias("shard")
            )
            .agg(F.collect_list("neighbour").alias("neighbours"))
            .select("node", "neighbours", F.col("shard").isNotNull().alias("is_hub")),
            "adjacency",
        )
        self.lists, self.size = table.rows, table.size

    @classmethod
    def undirected(
        cls, edges: ScratchTable, per_row: int = NEIGHBOURS_PER_ROW
    ) -> Adjacency:
        """Build undirected adjacency lists from the output of `build_simple_edges`."""
        return cls(symmetrize_edges(edges.rows), 2 * edges.size, per_row)

    def of_nodes(self, nodes: DataFrame, node_count: int) -> Adjacency:
        """Materialize a copy with only the lists of `nodes`. Their neighbours are not filtered."""
        node_ids = broadcast_if_small(nodes.select("node"), node_count)
        table = ScratchTable(
            skew_join(self.lists, node_ids, "node", "left_semi"), "adjacency"
        )
        subset = copy(self)
        subset.lists, subset.size = table.rows, table.size
        return subset

    def degrees(self) -> DataFrame:
        """Return the `degree` of each `node` with at least one outgoing edge."""
        return self.lists.groupBy("node").agg(
            F.sum(F.size("neighbours")).alias("degree")
        )

    def send(self, senders: DataFrame, sender_count: int | None = None) -> DataFrame:
        """Emit each sender's row once per neighbour, with `node` set to that neighbour.

        If `sender_count` is omitted, the senders must be distinct nodes of this graph.
        """
        payload_columns = [name for name in senders.columns if name != "node"]
        senders = broadcast_if_small(
            senders, self.size if sender_count is None else sender_count
        )
        messages = skew_join(self.lists.select("node", "neighbours"), senders, "node")
        return messages.select(F.explode("neighbours").alias("node"), *payload_columns)
