"""Tests for propagating items between neighbouring nodes, which is used to score suggestions."""

import random
from highstreet.operators.relay import propagate_to_neighbours
from tests.support.comparing import rows
from tests.support.tables import make_df


def test_skewed_node_is_sharded_by_item_without_losing_rows(spark, without_broadcasts):
    arcs = [*((0, neighbour) for neighbour in range(700)), (1, 5), (2, -1)]
    arcs_df = make_df(spark, "node long, neighbour long", arcs)
    neighbour_items_df = spark.range(700 * 600).selectExpr(
        "id % 700 AS neighbour", "id div 700 AS item"
    )
    own_items_df = make_df(spark, "node long, item long", [(0, 7), (2, 7)])
    counts_df = (
        propagate_to_neighbours(arcs_df, neighbour_items_df, own_items_df)
        .groupBy("node", "shard", "item")
        .count()
    )
    actual = rows(counts_df, "node", "item", "count", "shard")

    assert [row[:3] for row in actual] == [
        *((0, item, 700 + (item == 7)) for item in range(600)),
        *((1, item, 1) for item in range(600)),
        (2, 7, 1),
    ]
    assert {(node, shard) for node, *_, shard in actual} == {
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 0),
        (2, 0),
    }
