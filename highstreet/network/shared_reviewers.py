"""Business similarity by shared reviewers, and user similarity by shared businesses.

Both are set similarity joins using prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): with
elements sorted by ascending frequency, two sets with enough overlap must share a prefix element.
The most frequent elements, which would dominate the join, then never generate candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.operators.ranking import (
    row_number_lower_bound,
    numbered,
    top_n_per_group,
)
from highstreet.operators.reviews import get_user_business_pairs
from highstreet.operators.skew import skew_join, tiled_join
from highstreet.sources.readers import read_table
from highstreet.workspace import materialize

# Prevents floating-point error from rounding up an integer bound.
_EPSILON = 1e-9
_PANEL_SIZE = 16


def co_reviewed_businesses(
    spark: SparkSession,
    data_dir: str,
    top: int = 5,
    min_shared: int = 3,
    prolific: int = 100,
) -> DataFrame:
    """Return the `top` matches for each business by Jaccard similarity of their reviewers.

    Users who reviewed more than `prolific` businesses would dominate pair generation. They are
    pruned wherever that cannot drop a top pair, then looked up for the resulting candidate pairs,
    so every user is counted and the result is exact.
    """
    user_businesses = materialize(
        get_user_business_pairs(read_table(spark, data_dir, "reviews")), "reviewed"
    )
    reviewer_counts = user_businesses.groupBy("business_id").agg(
        F.count("*").alias("audience")
    )
    eligible = reviewer_counts.filter(F.col("audience") >= min_shared)
    businesses = numbered(eligible.orderBy("business_id"), "business").rows
    user_activity = user_businesses.groupBy("user_id").agg(
        F.count("*").alias("activity")
    )
    edges = skew_join(
        user_businesses, user_activity.filter(F.col("activity") > 1), "user_id"
    )
    edges = materialize(
        skew_join(edges, businesses, "business_id").drop("business_id"), "links"
    )

    pairs = _count_shared_users(edges, top, min_shared, prolific)
    directed_pairs = pairs.selectExpr(
        "stack(2, a, b, b, a) AS (business, other)", "shared_users"
    )
    other_businesses = businesses.select("business", "business_id", "audience").toDF(
        "other", "other_business_id", "other_audience"
    )
    union_size = F.col("audience") + F.col("other_audience") - F.col("shared_users")
    scored = skew_join(
        skew_join(directed_pairs, businesses, "business"), other_businesses, "other"
    ).withColumn("similarity", F.col("shared_users") / union_size)
    return top_n_per_group(
        scored, ["business"], [F.desc("similarity"), "other"], top
    ).select("business_id", "place", "other_business_id", "shared_users", "similarity")


def approx_similar_users(
    spark: SparkSession,
    data_dir: str,
    min_similarity: float = 0.5,
    min_businesses: int = 3,
) -> DataFrame:
    """Find user pairs who review mostly the same businesses (similar tastes or linked accounts).

    Similarity is the Jaccard index of the two users' business sets. Locality-sensitive hashing is
    the usual approach, but a business that everyone reviews puts all users in one bucket. Prefix
    filtering avoids that skew and has no false negatives.
    """
    user_businesses = materialize(
        get_user_business_pairs(read_table(spark, data_dir, "reviews")), "reviewed"
    )
    candidates = _find_similar_user_candidates(
        user_businesses, min_similarity, min_businesses
    )
    smaller_sets = skew_join(
        candidates, user_businesses.toDF("smaller", "business_id"), "smaller"
    )
    shared_count = F.col("shared_businesses")
    return (
        skew_join(
            smaller_sets,
            user_businesses.toDF("larger", "business_id"),
            ["larger", "business_id"],
        )
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared_businesses"))
        .select(
            F.least("smaller", "larger").alias("user_id_a"),
            F.greatest("smaller", "larger").alias("user_id_b"),
            shared_count,
            (shared_count / (F.col("both_sizes") - shared_count)).alias("similarity"),
        )
        .filter(F.col("similarity") >= min_similarity)
    )


def _find_prunable_users(
    prolific_edges: DataFrame, top: int, min_shared: int
) -> DataFrame:
    """Return, per `business`, the prolific users that can be pruned from candidate generation.

    A business's `panel` lists its most active users. The first `min_shared` - 1 are `skipped`,
    since a qualifying pair must share at least one other user. The rest are `spare`, except for
    the `top` + 1 businesses with the fewest reviewers among those with the same panel. A user who
    is `spare` for both businesses need not generate that pair: if they share only panel users,
    each is more similar to `top` of those smallest businesses than to the other.
    """
    top_reviewers = (
        top_n_per_group(
            prolific_edges, ["business"], [F.desc("activity"), "user_id"], _PANEL_SIZE
        )
        .groupBy("business", "audience")
        .agg(
            F.array_sort(F.collect_list(F.struct("place", "user_id")))["user_id"].alias(
                "panel"
            )
        )
    )
    smallest_businesses = top_n_per_group(
        top_reviewers, ["panel"], ["audience", "business"], top + 1
    )
    remaining_users = F.slice("panel", min_shared, _PANEL_SIZE)
    return top_reviewers.join(
        smallest_businesses.select("business", "place"), "business", "left"
    ).select(
        "business",
        F.slice("panel", 1, min_shared - 1).alias("skipped"),
        F.when(F.col("place").isNull(), remaining_users).alias("spare"),
    )


def _count_shared_users(
    edges: DataFrame, top: int, min_shared: int, prolific: int
) -> DataFrame:
    """Count `shared_users` for top-N candidate pairs `a` < `b` sharing at least `min_shared`."""
    prolific_edges = edges.filter(F.col("activity") > prolific)
    prunable_users = materialize(
        _find_prunable_users(prolific_edges, top, min_shared), "set-aside"
    )

    def contains_user(array_column: str) -> Column:
        return F.array_contains(array_column, F.col("user_id")).eqNullSafe(True)

    left_edges = (
        skew_join(edges, prunable_users, "business", "left")
        .filter(~contains_user("skipped"))
        .select("user_id", "business", contains_user("spare").alias("is_spare"))
    )
    right_edges = left_edges.filter(~F.col("is_spare")).select(
        "user_id", F.col("business").alias("other")
    )
    candidates = (
        tiled_join(left_edges, right_edges, "user_id")
        .filter(F.col("is_spare") | (F.col("business") < F.col("other")))
        .groupBy(F.least("business", "other"), F.greatest("business", "other"))
        .count()
        .toDF("a", "b", "met")
    )
    for side in "ab":
        user_lists = prunable_users.toDF(side, f"skipped_{side}", f"spare_{side}")
        candidates = skew_join(candidates, user_lists, side, "left")

    # A user skipped for one business counts as shared if they also reviewed the other.
    shared_spare_count = F.zeroifnull(
        F.array_size(F.array_intersect("spare_a", "spare_b"))
    )
    skipped_users = F.array_union(
        *(F.coalesce(f"skipped_{side}", F.array()) for side in "ab")
    )
    other_business = F.when(contains_user("skipped_a"), F.col("b")).otherwise(
        F.col("a")
    )
    lookups = (
        candidates.withColumn("met", F.col("met") + shared_spare_count)
        .filter(F.col("met") + F.size(skipped_users) >= min_shared)
        .withColumn("user_id", F.explode_outer(skipped_users))
        .select("a", "b", "met", "user_id", other_business.alias("business"))
    )
    return (
        skew_join(lookups, prolific_edges, ["user_id", "business"], "left")
        .groupBy("a", "b")
        .agg((F.max("met") + F.count("activity")).alias("shared_users"))
        .filter(F.col("shared_users") >= min_shared)
    )


def _find_similar_user_candidates(
    user_businesses: DataFrame, threshold: float, min_size: int
) -> DataFrame:
    """Return candidate user pairs (`smaller`, `larger`) and the sum of their set sizes.

    Two filters follow the prefix filter. The positional filter requires enough businesses after
    the matching position to reach `threshold` (Xiao et al., 2008). The bitmap filter bounds the
    Hamming distance of 64-bit set signatures by the largest allowed symmetric difference (Sandes,
    Teodoro and Melo, 2020). Neither produces false negatives.
    """
    signature = F.bit_or(F.expr("shiftleft(1L, int(pmod(xxhash64(business_id), 64)))"))
    user_stats = user_businesses.groupBy("user_id").agg(
        F.count("*").alias("size"), signature.alias("signature")
    )
    reviewer_counts = user_businesses.groupBy("business_id").agg(
        F.count("*").alias("audience")
    )
    set_elements = skew_join(
        user_businesses, user_stats.filter(F.col("size") >= min_size), "user_id"
    )
    position = row_number_lower_bound(
        "user_id", "business_id", "size", ["audience", "business_id"]
    )
    min_overlap_ratio = threshold / (1 + threshold)

    def is_in_prefix(overlap_ratio: float) -> Column:
        return F.col("remaining") >= F.col("size") * overlap_ratio - _EPSILON

    prefixes = materialize(
        skew_join(set_elements, reviewer_counts, "business_id")
        .withColumn("remaining", F.col("size") - position + 1)
        .filter(is_in_prefix(threshold) & (F.col("audience") > 1)),
        "prefixes",
    )
    entry = F.struct("size", "user_id", "signature", "remaining")
    smaller = prefixes.filter(is_in_prefix(2 * min_overlap_ratio)).select(
        "business_id", entry.alias("a")
    )
    larger = prefixes.select("business_id", entry.alias("b"))

    size_sum = F.col("a.size") + F.col("b.size")
    hamming_distance = F.bit_count(
        F.col("a.signature").bitwiseXOR(F.col("b.signature"))
    )
    max_overlap = F.least(
        F.col("a.remaining"), F.col("b.remaining"), (size_sum - hamming_distance) / 2
    )
    return (
        tiled_join(smaller, larger, "business_id")
        .filter(max_overlap >= F.ceil(size_sum * min_overlap_ratio - _EPSILON))
        .filter((F.col("a") < F.col("b")) & (F.col("a.user_id") != F.col("b.user_id")))
        .select("a.user_id", "b.user_id", size_sum)
        .toDF("smaller", "larger", "both_sizes")
        .distinct()
    )
