"""Sum the weights of overlapping sets without an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from highstreet.operators.skew import skew_join, tiled_join

MAX_SMALL_SET_SIZE = 7


def sum_overlapping_weights(
    queries: DataFrame, candidates: DataFrame, small_items: int = MAX_SMALL_SET_SIZE
) -> DataFrame:
    """For each distinct (`group`, `items`), sum the `weight` of the group's overlapping candidates.

    Sets are non-empty arrays without duplicates; queries with no overlap are omitted. Small sets
    use inclusion-exclusion, which is linear in the number of sets: add the total weight for each
    item, subtract it for each pair of items, and so on. Larger sets have too many subsets, so they
    are joined on shared items instead. Both inputs are read several times.
    """
    is_small = F.size("items") <= small_items
    weights = _overlap_weights_by_subsets(
        queries.filter(is_small), candidates.filter(is_small)
    ).unionByName(_overlap_weights_by_pairs(queries, candidates, is_small))
    return weights.groupBy("group", "items").agg(F.sum("weight").alias("weight"))


def _overlap_weights_by_subsets(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    subset = F.expr("""explode(transform(
            sequence(1, shiftleft(1, size(items)) - 1),
            mask -> sort_array(filter(items, (item, at) -> bit_get(mask, at) = 1))
        ))""")
    totals = candidates.withColumn("subset", subset).groupBy("group", "subset")
    totals = totals.agg(F.sum("weight").alias("weight"))
    sign = F.when(F.size("subset") % 2 == 1, 1).otherwise(-1)
    return skew_join(
        queries.withColumn("subset", subset), totals, ["group", "subset"]
    ).select("group", "items", (sign * F.col("weight")).alias("weight"))


def _overlap_weights_by_pairs(
    queries: DataFrame, candidates: DataFrame, is_small: Column
) -> DataFrame:
    """Return the weights of overlapping pairs in which at least one set is large."""

    def explode_items(sets: DataFrame, *columns: Column | str) -> DataFrame:
        join_key = F.struct("group", "item", "small_asker").alias("meeting")
        return sets.withColumn("item", F.explode("items")).select(join_key, *columns)

    query_items = explode_items(queries.withColumn("small_asker", is_small), "items")
    replicated = candidates.withColumn("small_asker", F.explode(F.lit([False, True])))
    replicated = replicated.filter(~(is_small & F.col("small_asker")))
    candidate_items = explode_items(replicated, F.col("items").alias("offer"), "weight")
    # A pair matches once per shared item; keep only the smallest to avoid double counting.
    min_shared_item = F.array_min(F.array_intersect("items", "offer"))
    return (
        tiled_join(query_items, candidate_items, "meeting")
        .filter(F.col("meeting.item") == min_shared_item)
        .select("meeting.group", "items", "weight")
    )
