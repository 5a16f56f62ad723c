"""Size-limited frequent itemset mining with Apriori (Agrawal and Srikant, 1994).

Spark's FP-growth has no limit on itemset size: three baskets with the same thirty items would
produce a billion itemsets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highstreet.operators.skew import skew_join
from highstreet.workspace import ScratchTable, materialize


def frequent_sets(
    basket_items: DataFrame, min_baskets: int, support_denominator: int, max_size: int
) -> DataFrame:
    """Return frequent itemsets of 2 to `max_size` sorted `items`, with `baskets` count and `lift`.

    `basket_items` must have distinct (`basket`, `item`) rows. An itemset is frequent if it occurs
    in at least `min_baskets` baskets and its support is at least 1 / `support_denominator`.
    Identical baskets are processed once. Only frequent itemsets are extended, and only with
    frequent items.
    """
    by_basket = basket_items.groupBy("basket").agg(
        F.array_sort(F.collect_list("item")).alias("rest")
    )
    distinct_baskets = ScratchTable(
        by_basket.groupBy("rest").agg(F.count("*").alias("baskets")),
        "baskets",
        total=F.sum("baskets"),
    )
    total_baskets = distinct_baskets.metrics["total"] or 1

    def count_frequent(occurrences: DataFrame, key: str) -> DataFrame:
        counts = occurrences.groupBy(key).agg(F.sum("baskets").alias("baskets"))
        basket_count = F.col("baskets")
        return counts.filter(
            (basket_count >= min_baskets)
            & (basket_count * support_denominator >= total_baskets)
        )

    exploded_items = distinct_baskets.rows.withColumn("item", F.explode("rest"))
    item_support = count_frequent(exploded_items, "item").select(
        "item", (F.col("baskets") / total_baskets).alias("share")
    )
    pruned = (
        skew_join(exploded_items, item_support, "item")
        .groupBy(F.sha2(F.to_json("rest"), 256), "baskets")
        .agg(F.array_sort(F.collect_list(F.struct("item", "share"))).alias("rest"))
    )
    pruned = materialize(pruned.select("rest", "baskets"), "pruned-baskets")
    candidates = _extend_itemsets(pruned.withColumn("members", F.array()))
    itemsets_by_size = []
    for _ in range(2, max_size + 1):
        candidates = _extend_itemsets(candidates)
        itemsets_by_size.append(
            materialize(count_frequent(candidates, "members"), "frequent-sets")
        )
        candidates = skew_join(
            candidates, itemsets_by_size[-1].select("members"), "members", "left_semi"
        )

    expected_support = F.aggregate(
        "members.share", F.lit(1.0), lambda acc, support: acc * support
    )
    return reduce(DataFrame.unionByName, itemsets_by_size).select(
        F.col("members.item").alias("items"),
        "baskets",
        (F.col("baskets") / total_baskets / expected_support).alias("lift"),
    )


def _extend_itemsets(candidates: DataFrame) -> DataFrame:
    """Emit one candidate per remaining basket item, with that item appended to `members`."""
    return candidates.select("*", F.posexplode("rest").alias("at", "next")).select(
        F.concat("members", F.array("next")).alias("members"),
        F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"),
        "baskets",
    )
