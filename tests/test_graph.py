"""Test graph algorithms against pure-Python references on chains, cycles, cliques and a hub."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from highstreet.network import shared_reviewers, structure, word_of_mouth
from highstreet.operators import graph
from highstreet.operators.adjacency import Adjacency, build_simple_edges
from highstreet.workspace import ScratchTable
from tests.support.comparing import assert_meets_spec, rows, fetch_sql_rows
from tests.support.tables import make_df, listing, profile, review

HUB, LONER = 0, 999
EDGES = [
    *((HUB, node) for node in range(1, 40)),
    *combinations(range(1, 7), 2),
    *((7, 1), (7, 2), (7, 8), (8, 3), (8, 9), (3, 3), (2, 1)),
    *pairwise([39, *range(100, 300)]),
    *pairwise([400, 401, 402, 403, 400]),
]
NEIGHBOURS = defaultdict(set)
for one, other in EDGES:
    if one != other:
        NEIGHBOURS[one].add(other)
        NEIGHBOURS[other].add(one)


def compute_hop_distances(source):
    hops, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in NEIGHBOURS.get(node, set()) - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


@pytest.fixture(scope="module")
def edges(spark):
    return build_simple_edges(make_df(spark, "node long, neighbour long", EDGES))


@pytest.fixture(scope="module")
def adjacency(edges):
    return Adjacency.undirected(edges, per_row=8)


def test_hub_adjacency_list_is_split_across_rows(adjacency):
    assert adjacency.lists.filter(F.col("node") == HUB).count() == 5
    assert dict(rows(adjacency.degrees())) == {
        node: len(neighbours) for node, neighbours in NEIGHBOURS.items()
    }


def test_parallel_arcs_are_split_across_rows(spark):
    arcs_df = spark.range(1000).withColumns({"node": F.lit(1), "neighbour": F.lit(2)})
    sizes = [
        len(chunk)
        for (chunk,) in rows(Adjacency(arcs_df, 1000, 100).lists, "neighbours")
    ]
    assert sum(sizes) == 1000 and max(sizes) < 150


def test_connected_components_handles_long_chain(edges, without_broadcasts):
    components = defaultdict(set)
    for node, label in rows(graph.connected_components(edges)):
        components[label].add(node)
    assert sorted(components.values(), key=min) == [
        set(compute_hop_distances(HUB)),
        set(compute_hop_distances(400)),
    ]


def test_page_rank_redistributes_dangling_node_rank(
    spark, adjacency, without_broadcasts
):
    nodes = [*NEIGHBOURS, LONER]
    expected = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(6):
        base = (0.15 + 0.85 * expected[LONER]) / len(nodes)
        contributions = {
            node: expected[node] / len(neighbours)
            for node, neighbours in NEIGHBOURS.items()
        }
        expected = {
            n: base + 0.85 * sum(map(contributions.get, NEIGHBOURS.get(n, [])))
            for n in nodes
        }

    node_table = ScratchTable(make_df(spark, "node long", zip(nodes)), "nodes")
    ranks_df = graph.page_rank(node_table, adjacency, damping=0.85, steps=6)
    assert dict(rows(ranks_df, "node", "rank")) == pytest.approx(expected)


def test_k_core_cascades_removal_of_low_degree_nodes(adjacency):
    assert rows(graph.k_core(adjacency, 4)) == list(zip(range(7)))


@pytest.mark.parametrize(
    ("length", "arcs_per_block", "most_writes"), [(200, 10**5, 1), (24, 120, 3)]
)
def test_k_core_peels_multiple_layers_per_write(
    spark, monkeypatch, length, arcs_per_block, most_writes
):
    band_edges = [
        (src, dst) for src, dst in combinations(range(length), 2) if dst - src <= 5
    ]
    clique = range(1000, 1011)
    edges_df = make_df(
        spark,
        "node long, neighbour long",
        [*band_edges, *combinations(clique, 2), (0, 1000)],
    )
    adjacency = Adjacency.undirected(build_simple_edges(edges_df))
    degree_writes = []
    original_replace = ScratchTable.replace

    def spy_replace(table, new_rows):
        degree_writes.append("degree" in new_rows.columns)
        original_replace(table, new_rows)

    monkeypatch.setattr(ScratchTable, "replace", spy_replace)
    assert rows(graph.k_core(adjacency, 10, arcs_per_block)) == list(zip(clique))
    assert sum(degree_writes) <= 1 + most_writes


def test_communities_raises_if_not_converged(adjacency):
    with pytest.raises(RuntimeError, match="not settled"):
        graph.communities(adjacency, max_steps=1)


def test_nearest_seeds_shortcuts_chains_and_breaks_ties_by_lowest_id(spark, adjacency):
    seeds = [5, 6, 211, LONER]
    candidates = defaultdict(list)
    for seed in seeds:
        for node, hops in compute_hop_distances(seed).items():
            candidates[node].append((hops, seed))

    result_df = graph.nearest_seeds(
        adjacency, make_df(spark, "node long", zip(seeds)), plain_steps=2
    )
    assert rows(result_df) == sorted(
        (node, *min(pairs)) for node, pairs in candidates.items()
    )


def test_communities_separate_cliques_joined_by_one_edge(spark, tables):
    left, right = ([f"{prefix}{i}" for i in range(6)] for prefix in "ab")
    profiles = [
        profile(member, *clique) for clique in (left, right) for member in clique
    ]
    edge_cases = [
        profile("a0", "b0", "nobody"),
        profile("z", friends=None),
        profile(None, "z"),
    ]
    result_df = structure.friend_communities(
        spark, tables(user_profiles=profiles + edge_cases)
    )
    assert rows(result_df) == [
        *((user, f"{user[0]}0", 6) for user in left + right),
        ("z", "z", 1),
    ]


def test_sample_communities_have_high_modularity(spark, sample_dir):
    result_df = structure.friend_communities(spark, sample_dir)
    community_by_user = dict(rows(result_df, "user_id", "community_id"))
    arcs = fetch_sql_rows("SELECT * FROM friendships", sample_dir)
    internal_fraction = sum(
        community_by_user[src] == community_by_user[dst] for src, dst in arcs
    ) / len(arcs)
    degree_sums = Counter(community_by_user[user] for user, _ in arcs)
    assert (
        internal_fraction
        - sum((count / len(arcs)) ** 2 for count in degree_sums.values())
        >= 0.5
    )


def test_handling_prolific_users_separately_preserves_pairs(spark, awkward_dir):
    assert_meets_spec(
        shared_reviewers.co_reviewed_businesses, spark, awkward_dir, prolific=3
    )


@pytest.mark.parametrize(
    "report",
    [shared_reviewers.co_reviewed_businesses, word_of_mouth.friend_based_suggestions],
)
@pytest.mark.parametrize("bots", [5, 20])
def test_all_prolific_reviewers_are_counted(spark, tables, report, bots):
    rng = random.Random(bots)
    businesses = [f"b{i}" for i in range(300)]
    users = [f"u{i}" for i in range(200)]
    reviews = [
        review(
            user + business,
            user_id=user,
            business_id=business,
            stars=rng.choice([2, 4, 5, None]),
        )
        for i, user in enumerate(users)
        for business in rng.sample(businesses, rng.randint(270, 300) if i < bots else 4)
    ]
    profiles = [
        profile(user, *rng.sample(users, 2), *rng.sample(users[:bots], i % bots))
        for i, user in enumerate(users)
    ]
    listings = [
        listing(business, stars=rng.choice([3, 4, None])) for business in businesses
    ]
    data_dir = tables(reviews=reviews, user_profiles=profiles, businesses=listings)
    assert_meets_spec(report, spark, data_dir)


def test_similar_users_are_not_missed_when_all_users_share_a_business(spark, tables):
    rng = random.Random(2)
    reviews = [
        review(f"{user}-{business}", user_id=f"u{user}", business_id=f"b{business}")
        for user in range(200)
        for business in [99, *rng.sample(range(14), rng.randint(1, 9))]
    ]
    assert_meets_spec(
        shared_reviewers.approx_similar_users, spark, tables(reviews=reviews)
    )


@pytest.mark.parametrize(
    "report", [word_of_mouth.friend_led_reviews, word_of_mouth.friend_based_suggestions]
)
def test_word_of_mouth_is_exact_with_shuffle_joins(
    spark, sample_dir, without_broadcasts, report
):
    assert_meets_spec(report, spark, sample_dir)
