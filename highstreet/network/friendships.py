"""Build an undirected friendship graph from the friend lists in user profiles.

Two distinct users with profiles are friends if either lists the other. Unknown IDs, duplicate edges
and self-loops are dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highstreet.functions.lists import split_list
from highstreet.operators.adjacency import build_simple_edges
from highstreet.operators.ranking import numbered
from highstreet.operators.skew import skew_join, repartition_small_scan
from highstreet.workspace import ScratchTable


@dataclass(frozen=True)
class FriendNetwork:
    """A friendship graph. `users` maps each `user_id` to a `node` ID with the same sort order.

    `edges` has one (`node`, `neighbour`) row per friendship.
    """

    users: ScratchTable
    edges: ScratchTable

    def by_node(self, df: DataFrame) -> DataFrame:
        """Replace `user_id` with `node`, dropping rows for users without a profile."""
        return skew_join(df, self.users.rows, "user_id").drop("user_id")

    def with_ids(self, df: DataFrame, node_column: str, id_column: str) -> DataFrame:
        """Replace `node_column` with the corresponding user IDs in `id_column`."""
        id_lookup = self.users.rows.withColumnsRenamed(
            {"node": node_column, "user_id": id_column}
        )
        return skew_join(df, id_lookup, node_column).drop(node_column)


def build_friend_network(profiles: DataFrame) -> FriendNetwork:
    """Assign node IDs to the users in `profiles` and build edges from their friend lists."""
    valid_profiles = profiles.filter(F.col("user_id").isNotNull())
    users = numbered(
        valid_profiles.select("user_id").distinct().orderBy("user_id"), "node"
    )
    listed_friends = skew_join(
        repartition_small_scan(valid_profiles), users.rows, "user_id"
    ).select("node", F.explode(split_list("friends")).alias("user_id"))
    edges = skew_join(
        listed_friends, users.rows.withColumnRenamed("node", "neighbour"), "user_id"
    )
    return FriendNetwork(users, build_simple_edges(edges))
