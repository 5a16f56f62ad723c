"""Reports on the structure of the friend network. Each returns one row per user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.network.friendships import build_friend_network
from highstreet.operators import graph
from highstreet.operators.adjacency import Adjacency
from highstreet.operators.users import MIN_FRIENDS
from highstreet.sources.readers import read_table


def friend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to a connected component, identified by its minimum user id."""
    network = build_friend_network(read_table(spark, data_dir, "user_profiles"))
    labels = graph.connected_components(network.edges)
    return graph.name_groups(network.users.rows, labels, "user_id", "component")


def friend_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to a densely connected community, identified by its minimum user id."""
    network = build_friend_network(read_table(spark, data_dir, "user_profiles"))
    labels = graph.communities(Adjacency.undirected(network.edges))
    return graph.name_groups(network.users.rows, labels, "user_id", "community")


def friend_influence_rank(
    spark: SparkSession, data_dir: str, damping: float = 0.85, steps: int = 20
) -> DataFrame:
    """Compute each user's PageRank. Scores increase with well-connected friends and sum to 1."""
    network = build_friend_network(read_table(spark, data_dir, "user_profiles"))
    ranks = graph.page_rank(
        network.users, Adjacency.undirected(network.edges), damping, steps
    )
    return ranks.select("user_id", "degree", "rank").toDF(
        "user_id", "num_friends", "influence"
    )


def friend_core_members(
    spark: SparkSession, data_dir: str, min_friends: int = MIN_FRIENDS
) -> DataFrame:
    """Flag k-core members: users with at least `min_friends` friends who are also in the core."""
    network = build_friend_network(read_table(spark, data_dir, "user_profiles"))
    adjacency = Adjacency.undirected(network.edges)
    core_friend_counts = (
        adjacency.send(graph.k_core(adjacency, min_friends))
        .groupBy("node")
        .agg(F.count("*").alias("core_friends"))
    )
    friend_counts = (
        network.users.rows.join(adjacency.degrees(), "node", "left")
        .join(core_friend_counts, "node", "left")
        .fillna(0)
    )
    # The k-core is maximal, so any user with enough friends in it is also a member.
    in_core = F.col("core_friends") >= min_friends
    return friend_counts.select(
        "user_id",
        F.col("degree").alias("num_friends"),
        in_core.alias("in_core"),
        "core_friends",
    )


def friend_hops_from_elite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's hop distance to the nearest user with at least one elite year."""
    profiles = read_table(spark, data_dir, "user_profiles")
    network = build_friend_network(profiles)
    elite_users = (
        profiles.filter(F.col("elite").rlike("[0-9]")).select("user_id").distinct()
    )
    distances = graph.nearest_seeds(
        Adjacency.undirected(network.edges), network.by_node(elite_users)
    )
    distances_with_ids = network.with_ids(distances, "seed", "nearest_elite_id")
    return network.users.rows.join(distances_with_ids, "node", "left").drop("node")
