"""Recommend items liked by a node's friends, avoiding join fan-out on high-degree nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from highstreet.operators.ranking import join_top_n, top_n_per_group, with_position
from highstreet.operators.relay import propagate_to_neighbours
from highstreet.operators.skew import skew_join, tiled_join
from highstreet.sources import sinks
from highstreet.workspace import ScratchTable, materialize

# Maximum number of members in a panel, and maximum ratio between their like counts.
_PANEL_SIZE, _PANEL_SPREAD = 16, 16


def recommend_by_friend_votes(
    friends: DataFrame,
    known_items: DataFrame,
    top_n: int,
    like_threshold: int,
    min_votes: int = 1,
) -> DataFrame:
    """Return the `top_n` unknown items for each `node`, with their rank (`place`) and `votes`.

    `friends` holds distinct directed edges (`node`, `neighbour`). `known_items` has one row per
    `node` and known `item`, with a `liked` flag. Ties are broken by ascending item.

    Propagating the likes of a prolific node (more than `like_threshold` likes) would replicate them
    for each of its friends. Instead, a node's most prolific friends form a panel, whose votes are
    aggregated once for all nodes that share it. Each node receives only the panel's top-ranked
    items, enough to fill `top_n` after excluding known items, and panel votes for other candidates
    are joined in afterwards. Every omitted item ranks below those top items, so the result is exact.
    """
    candidates = _count_candidate_votes(
        friends, known_items, top_n, like_threshold, min_votes
    )
    eligible = candidates.filter(F.col("votes") >= min_votes)
    top_items = top_n_per_group(eligible, ["node"], [F.desc("votes"), "item"], top_n)
    return top_items.select("node", "place", "item", "votes")


def _count_candidate_votes(
    friends: DataFrame,
    known_items: DataFrame,
    top_n: int,
    like_threshold: int,
    min_votes: int,
) -> DataFrame:
    """Count friend `votes` for each `node` and unknown `item` that could rank in its top N."""
    likes = known_items.filter("liked").select(F.col("node").alias("neighbour"), "item")
    counts = materialize(
        known_items.groupBy("node").agg(
            F.count("*").alias("count"), F.count_if("liked").alias("likes")
        ),
        "known-counts",
    )
    like_counts = (
        counts.filter("likes > 0").select("node", "likes").toDF("neighbour", "count")
    )
    # Materialize separately so Spark knows this side is small before shuffling the other join side.
    prolific_nodes = materialize(
        like_counts.filter(F.col("count") > like_threshold), "keen"
    )

    # A node receives its own likes as arrays via a self-loop. Only the rest is shuffled row by row.
    is_known = F.lit(True).alias("is_known")
    self_loops = like_counts.select(
        F.col("neighbour").alias("node"), "neighbour", is_known
    )
    via_self_loop = F.col("liked").eqNullSafe(True) & F.isnotnull("node")
    direct_items = known_items.filter(~via_self_loop).select("node", "item", is_known)

    panels = ScratchTable(_select_prolific_friends(friends, prolific_nodes), "panels")
    if not panels.size:
        propagated = propagate_to_neighbours(
            sinks.union_by_name([friends, self_loops]), likes, direct_items, like_counts
        )
        return _prune_candidates(
            propagated.withColumn("panel_size", F.lit(0)), top_n, min_votes
        )

    members = (
        panels.rows.select("panel")
        .distinct()
        .withColumn("neighbour", F.explode("panel"))
    )
    prolific_likes = materialize(
        skew_join(likes, prolific_nodes, "neighbour", "left_semi"), "keen-likes"
    )
    panel_votes = materialize(
        tiled_join(members, prolific_likes, "neighbour", keep=materialize)
        .groupBy("panel", "item")
        .agg(F.count("*").alias("panel_votes")),
        "panel-votes",
    )
    # An item that no other friend likes must reach `min_votes` on panel votes alone.
    eligible = panel_votes.filter(F.col("panel_votes") >= min_votes)
    ranked = with_position(eligible, "panel", [F.desc("panel_votes"), "item"])
    eligible_panels = panels.rows.filter(F.size("panel") >= min_votes)
    requests = eligible_panels.join(counts.drop("likes"), "node", "left")
    panel_size = F.zeroifnull(F.array_size("panel")).alias("panel_size")
    top_panel_items = join_top_n(
        requests, ranked, "panel", F.zeroifnull("count") + top_n
    ).select("node", "item", F.lit(False).alias("is_known"), panel_size)

    on_panel = F.array_contains("panel", F.col("neighbour")).eqNullSafe(True)
    other_friends = skew_join(friends, panels.rows, "node", "left").filter(~on_panel)
    other_friends = materialize(
        other_friends.select("node", "neighbour", panel_size), "other-friends"
    )
    direct_items = sinks.union_by_name(
        [direct_items, materialize(top_panel_items, "heads")]
    )
    propagated = propagate_to_neighbours(
        sinks.union_by_name([other_friends, self_loops]),
        likes,
        direct_items,
        like_counts,
    )
    candidates = skew_join(
        _prune_candidates(propagated, top_n, min_votes), panels.rows, "node", "left"
    )
    candidates = skew_join(candidates, panel_votes, ["panel", "item"], "left")
    return candidates.withColumn("votes", F.col("votes") + F.zeroifnull("panel_votes"))


def _prune_candidates(propagated: DataFrame, top_n: int, min_votes: int) -> DataFrame:
    """Count non-panel `votes`, keeping items that could reach the top N with panel votes added.

    Items that would rank below `top_n` others even with every panel vote are dropped in the task
    that counted them, so they are not shuffled again.
    """
    max_votes = F.col("votes") + F.col("panel_size")
    rank_window = Window.partitionBy("node", "shard").orderBy(F.desc("votes"), "item")
    running_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cutoff_votes, cutoff_item = (
        F.nth_value(name, top_n).over(running_window) for name in ("votes", "item")
    )
    loses_tie = (F.col("item") > cutoff_item).cast("int")
    return (
        propagated.groupBy("node", "shard", "item")
        .agg(
            F.count_if(F.isnull("is_known")).alias("votes"),
            F.bool_or("is_known").eqNullSafe(True).alias("is_own"),
            F.max("panel_size").alias("panel_size"),
        )
        .filter(~F.col("is_own") & (max_votes >= min_votes))
        .withColumn("needed", F.zeroifnull(cutoff_votes + loses_tie))
        .filter(max_votes >= F.col("needed"))
        .select("node", "item", "votes")
    )


def _select_prolific_friends(
    friends: DataFrame, prolific_nodes: DataFrame
) -> DataFrame:
    """Return the `panel` of each `node` that has friends in `prolific_nodes`.

    Only friends whose like `count` is within a factor of `_PANEL_SPREAD` of the highest are
    included, so aggregating an unshared panel never costs much more than propagating its likes.
    """
    prolific_friends = skew_join(friends, prolific_nodes, "neighbour")
    return (
        top_n_per_group(
            prolific_friends, ["node"], [F.desc("count"), "neighbour"], _PANEL_SIZE
        )
        .withColumn("most", F.max("count").over(Window.partitionBy("node")))
        .filter(F.col("count") * _PANEL_SPREAD >= F.col("most"))
        .groupBy("node")
        .agg(F.array_sort(F.collect_list("neighbour")).alias("panel"))
    )
