"""Algorithms on undirected graphs.

Each iteration is a join and an aggregation checkpointed to the shared directory. This keeps query
plans short and limits recomputation after an executor failure to the work since the last write.
"""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import count, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highstreet.operators.adjacency import (
    Adjacency,
    symmetrize_edges,
    build_simple_edges,
)
from highstreet.operators.skew import broadcast_if_small, skew_join
from highstreet.workspace import ScratchTable, materialize

_MERGE_STEPS_PER_DRAW = 3
_RANK_STEPS_PER_WRITE = 5
# Block-local k-core peeling cascades only through nodes with degree below this multiple of k.
_FRAGILE_FACTOR = 4
_ARCS_PER_BLOCK = 500_000


def connected_components(edges: ScratchTable) -> DataFrame:
    """Assign a connected component `label` to each `node` in the output of `build_simple_edges`.

    Uses randomised contraction: each node picks the node with the lowest hash among itself and its
    neighbours as its parent, then merges into its grandparent. Each new hash seed shrinks any graph
    by a constant factor, so even a long chain takes a logarithmic number of steps (Bögeholz, Brand
    and Todor, "In-database connected component analysis", 2020). Reusing a seed for a few steps
    lets a large group with a low hash absorb all its small neighbours at once.
    """
    merges: list[ScratchTable] = []
    scratch_edges = None
    while edges.size:
        hash_seed = F.lit(len(merges) // _MERGE_STEPS_PER_DRAW)
        node_hash = F.xxhash64("node", hash_seed)
        neighbour_hash = F.xxhash64("neighbour", hash_seed)
        parent = F.when(
            F.min(neighbour_hash) < node_hash, F.min_by("neighbour", neighbour_hash)
        ).otherwise(F.col("node"))
        parents = (
            symmetrize_edges(edges.rows).groupBy("node").agg(parent.alias("label"))
        )
        merge = ScratchTable(
            _relabel_nodes(parents, "label", parents, 2 * edges.size), "merges"
        )
        merges.append(merge)
        contracted = _relabel_nodes(edges.rows, "node", merge.rows, merge.size)
        contracted = _relabel_nodes(contracted, "neighbour", merge.rows, merge.size)
        edges = scratch_edges = build_simple_edges(contracted, replacing=scratch_edges)
    if not merges:
        return edges.rows.toDF("node", "label")

    labels = merges[-1].rows
    for later_merge, earlier_merge in pairwise(reversed(merges)):
        labels = _relabel_nodes(earlier_merge.rows, "label", labels, later_merge.size)
    return materialize(labels, "components")


def name_groups(
    nodes: DataFrame, labels: DataFrame, id_column: str, prefix: str
) -> DataFrame:
    """Return each id with its group's minimum id as ``<prefix>_id`` and size as ``<prefix>_size``.

    `nodes` maps every `node` to its id. A node missing from `labels` forms a singleton group.
    """
    members = skew_join(nodes, labels, "node", "left").select(
        id_column, F.coalesce("label", "node").alias("label")
    )
    groups = members.groupBy("label").agg(
        F.min(id_column).alias(f"{prefix}_id"), F.count("*").alias(f"{prefix}_size")
    )
    return skew_join(members, groups, "label").drop("label")


def page_rank(
    nodes: ScratchTable, adjacency: Adjacency, damping: float, steps: int
) -> DataFrame:
    """Run PageRank for `steps` iterations and add `degree` and `rank` to all `nodes`.

    Isolated nodes distribute their rank evenly across all nodes. They all have the same rank in
    any given iteration, so it is tracked as a scalar and needs no aggregation.
    """
    state = ScratchTable(adjacency.degrees(), "ranks")
    node_count = max(nodes.size, 1)
    isolated_count = node_count - state.size
    base_rank = 1 / node_count
    ranks = state.rows.withColumn("rank", F.lit(base_rank))
    for step in range(1, steps + 1):
        base_rank = (1 - damping + damping * isolated_count * base_rank) / node_count
        contributions = ranks.select(
            "node", (F.col("rank") / F.col("degree")).alias("portion")
        )
        ranks = (
            adjacency.send(contributions)
            .groupBy("node")
            .agg(
                F.count("*").alias("degree"),
                (base_rank + damping * F.sum("portion")).alias("rank"),
            )
        )
        if step % _RANK_STEPS_PER_WRITE == 0 and step < steps:
            state.replace(ranks)
            ranks = state.rows
    return nodes.rows.join(ranks, "node", "left").fillna(
        {"degree": 0, "rank": base_rank}
    )


def k_core(
    adjacency: Adjacency, k: int, edges_per_block: int = _ARCS_PER_BLOCK
) -> DataFrame:
    """Return the k-core: the largest node set in which each node has at least `k` neighbours.

    Low-degree nodes are partitioned into blocks that are peeled locally between shuffles, so a
    removal cascade needs another iteration only when it crosses a block boundary. The adjacency
    lists of removed nodes are dropped each time the node count halves.
    """
    is_below_k = F.col("degree") < k
    is_low_degree = F.col("degree") < _FRAGILE_FACTOR * k
    state = ScratchTable(
        adjacency.degrees().withColumn("arcs", F.col("degree")),
        "core",
        weak=F.count_if(is_below_k),
        fragile_arcs=F.sum(F.when(is_low_degree, F.col("arcs"))),
    )
    adjacency_node_count = state.size
    while state.metrics["weak"]:
        if 2 * state.size <= adjacency_node_count:
            adjacency = adjacency.of_nodes(state.rows, state.size)
            adjacency_node_count = state.size
        block_count = math.ceil(state.metrics["fragile_arcs"] / edges_per_block)
        low_degree_lists = adjacency.lists.filter("NOT is_hub").join(
            state.rows.filter(is_low_degree), "node"
        )
        nodes_to_remove = _peel_blocks(low_degree_lists, k, block_count).union(
            state.rows.filter(is_below_k).select("node")
        )
        removed = ScratchTable(nodes_to_remove.distinct(), "leaving")
        degree_deltas = adjacency.send(
            removed.rows.withColumn("degree", F.lit(-1)), removed.size
        )
        state.replace(
            state.rows.join(removed.rows, "node", "left_anti")
            .unionByName(degree_deltas, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.sum("degree").alias("degree"), F.max("arcs").alias("arcs"))
            .filter("arcs IS NOT NULL")
        )
    return state.rows.select("node")


def nearest_seeds(
    adjacency: Adjacency, seeds: DataFrame, plain_steps: int = 12
) -> DataFrame:
    """Return the nearest `seed` and its distance in `hops` for each `node` reachable from `seeds`.

    Runs a multi-source breadth-first search, breaking ties by lowest seed. In a social network,
    nodes still unreached after `plain_steps` lie on long chains, so later iterations also use
    shortcuts that traverse a whole chain at once.
    """
    initial_state = seeds.select(
        "node",
        F.lit(0).alias("hops"),
        F.col("node").alias("seed"),
        F.lit(True).alias("improved"),
    )
    state = ScratchTable(initial_state, "hops", improved=F.count_if("improved"))
    shortcuts = None
    for step in count():
        if not state.metrics["improved"]:
            break
        if step == plain_steps:
            shortcuts = _build_chain_shortcuts(adjacency, reached=state.rows)
        frontier = state.rows.filter("improved")
        candidates = adjacency.send(frontier, state.metrics["improved"]).withColumn(
            "length", F.lit(1)
        )
        if shortcuts is not None:
            shortcut_paths = skew_join(
                shortcuts, frontier.withColumnRenamed("node", "end"), "end"
            )
            candidates = candidates.unionByName(shortcut_paths.drop("end"))
        candidates = candidates.withColumn(
            "hops", F.col("hops") + F.col("length")
        ).drop("length")
        # False sorts first, so a candidate replaces the current row only if it is strictly better.
        current = state.rows.withColumn("improved", F.lit(False))
        best = F.min(F.struct("hops", "seed", "improved")).alias("best")
        state.replace(
            current.unionByName(candidates)
            .groupBy("node")
            .agg(best)
            .select("node", "best.*")
        )
    return state.rows.drop("improved")


def communities(
    adjacency: Adjacency, tolerance: float = 0.02, max_steps: int = 200
) -> DataFrame:
    """Assign a community `label` to each non-isolated `node`.

    Uses modularity-based label propagation (Barber and Clark, 2009): a node joins the neighbouring
    community where its edge count most exceeds the expected count, which prevents a hub from
    absorbing the whole graph. Gains are rounded up to integers and ties are broken consistently to
    speed up convergence. Each iteration skips a different pseudorandom fifth of the nodes so that
    neighbours do not swap labels indefinitely.

    Converges when the fraction of nodes that prefer another label is at most `tolerance`. Raises
    `RuntimeError` if it has not converged after `max_steps`.
    """
    state = ScratchTable(
        adjacency.degrees().withColumns(
            {"label": F.col("node"), "restless": F.lit(True)}
        ),
        "communities",
        link_ends=F.sum("degree"),
        restless=F.count_if("restless"),
    )
    for step in count():
        if state.metrics["restless"] <= tolerance * state.size:
            break
        if step == max_steps:
            raise RuntimeError(
                f"The communities have not settled after {max_steps} steps."
            )
        best_labels = _find_best_communities(
            adjacency, state.rows.drop("restless"), state.metrics["link_ends"]
        )
        skip_update = F.pmod(F.xxhash64("node", F.lit(step)), F.lit(5)) == 0
        state.replace(
            best_labels.select(
                "node",
                "degree",
                F.when(skip_update, F.col("current"))
                .otherwise(F.col("best"))
                .alias("label"),
                (F.col("best") != F.col("current")).alias("restless"),
            )
        )
    return state.rows.select("node", "label")


def _peel_blocks(adjacency_lists: DataFrame, k: int, block_count: int) -> DataFrame:
    """Return the nodes removed by peeling each block, assuming all nodes outside it remain.

    A node's block is derived from the minimum hash of itself and its neighbours, which tends to
    colocate adjacent nodes.
    """

    def peel_block(block: pa.Table) -> pa.Table:
        nodes = block["node"].to_pylist()
        neighbours = dict(zip(nodes, block["neighbours"].to_pylist()))
        degrees = defaultdict(lambda: math.inf, zip(nodes, block["degree"].to_pylist()))
        removal_queue = [node for node in nodes if degrees[node] < k]
        for node in removal_queue:
            for neighbour in neighbours[node]:
                degrees[neighbour] -= 1
                if degrees[neighbour] == k - 1:
                    removal_queue.append(neighbour)
        return pa.table({"node": pa.array(removal_queue, pa.int64())})

    neighbourhood_hashes = F.transform(
        F.array_append("neighbours", F.col("node")), lambda node: F.xxhash64(node)
    )
    with_block_id = adjacency_lists.withColumn(
        "block", F.pmod(F.array_min(neighbourhood_hashes), F.lit(block_count))
    )
    return with_block_id.groupBy("block").applyInArrow(peel_block, "node long")


def _relabel_nodes(
    df: DataFrame, column: str, labels: DataFrame, max_label_rows: int
) -> DataFrame:
    """Replace each node in `column` with its `label`, if it has one."""
    lookup = broadcast_if_small(
        labels.select("node", "label").toDF(column, "new"), max_label_rows
    )
    joined = skew_join(df, lookup, column, "left")
    return joined.withColumn(column, F.coalesce("new", column)).drop("new")


def _find_best_communities(
    adjacency: Adjacency, members: DataFrame, total_degree: int
) -> DataFrame:
    """Return each node's `current` label and the `best` of its own and its neighbours' labels."""
    volumes = members.groupBy("label").agg(F.sum("degree").alias("volume"))
    node_communities = skew_join(
        members.drop("degree"), broadcast_if_small(volumes, adjacency.size), "label"
    )
    candidates = (
        adjacency.send(node_communities)
        .withColumn("links", F.lit(1))
        .unionByName(node_communities.withColumn("links", F.lit(0)))
        .groupBy("node", "label", "volume")
        .agg(F.sum("links").alias("links"))
    )
    own_volume = F.when(F.col("label") == F.col("current"), F.col("degree")).otherwise(
        0
    )
    expected_edges = F.col("degree") / total_degree * (F.col("volume") - own_volume)
    tie_break = F.xxhash64("label") / 2.0**65
    return (
        skew_join(candidates, members.withColumnRenamed("label", "current"), "node")
        .groupBy("node", "degree", "current")
        .agg(
            F.max_by(
                "label", F.ceil(F.col("links") - expected_edges) + tie_break
            ).alias("best")
        )
    )


def _build_chain_shortcuts(adjacency: Adjacency, reached: DataFrame) -> DataFrame:
    """Return the path `length` from each unreached degree-2 `node` to each `end` of its chain.

    Uses pointer jumping: a path ending at another such node is extended by that node's onward
    path, doubling its length each iteration. Paths in a cycle have no end and are left incomplete.
    """
    paths = ScratchTable(
        adjacency.lists.filter((F.size("neighbours") == 2) & ~F.col("is_hub"))
        .join(reached, "node", "left_anti")
        .select("node", F.explode("neighbours").alias("first"))
        .selectExpr(
            "*", "node AS previous", "first AS end", "1 AS length", "true AS moving"
        ),
        "chains",
        moving=F.count_if("moving"),
    )
    previous_active_count = None
    while paths.metrics["moving"] not in (0, previous_active_count):
        previous_active_count = paths.metrics["moving"]
        join_condition = F.expr(
            "walk.end = onward.node AND walk.previous <> onward.first"
        )
        paths.replace(
            paths.rows.alias("walk")
            .join(paths.rows.alias("onward"), join_condition, "left")
            .select(
                "walk.node",
                "walk.first",
                F.coalesce("onward.previous", "walk.previous").alias("previous"),
                F.coalesce("onward.end", "walk.end").alias("end"),
                (F.col("walk.length") + F.zeroifnull("onward.length")).alias("length"),
                F.col("onward.node").isNotNull().alias("moving"),
            )
        )
    return paths.rows.select("node", "end", "length")
