"""Test ranking and skew operators against naive equivalents and check their physical plans."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from highstreet.operators import checkins, ranking, skew
from highstreet.reports import listings, opinions, stages
from highstreet.sources.readers import read_table
from tests.support.comparing import get_physical_plan, rows
from tests.support.tables import make_df


@pytest.fixture
def values():
    rng = random.Random(1)
    edge_cases = [None, 0.0, -0.0, 5e-324, -5e-324, 1e150, -1e150, 7.0, 7.0]
    return [
        (i, rng.choice(["hot", "hot", "cold", None]), value)
        for i, value in enumerate(
            edge_cases * 3 + [round(rng.gauss(0, 40), 1) for _ in range(600)]
        )
    ]


def test_bucketed_rank_matches_window_rank(spark, values):
    df = make_df(spark, "id int, key string, value double", values)
    window_rank = F.rank().over(Window.partitionBy("key").orderBy(F.desc("value")))
    ranked_df = ranking.with_rank(df, ["key"], "value", "rank")
    assert rows(ranked_df) == rows(df.withColumn("rank", window_rank))


def test_bucketed_medians_are_exact(spark, values):
    df = make_df(
        spark, "id int, key string, value double", [*values, (-1, "none", None)]
    )
    expected = {
        key: statistics.median(
            value for _, k, value in values if k == key and value is not None
        )
        for key in ("hot", "cold", None)
    }
    medians_df = ranking.exact_median(df, ["key"], "value", "median")
    assert dict(rows(medians_df)) == pytest.approx(expected)


def test_shard_row_number_never_exceeds_global_row_number(spark):
    df = spark.range(1, 501).withColumns({"group": F.lit(1), "size": F.lit(500)})
    lower_bound_col = ranking.row_number_lower_bound(
        "group", "id", "size", ["id"], shard_rows=100
    )
    actual = rows(df.select("id", lower_bound_col))
    assert all(lower_bound <= row_number for row_number, lower_bound in actual)
    assert max(lower_bound for _, lower_bound in actual) < 150


def test_join_top_n_is_exact_for_groups_spanning_many_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(30_000).withColumn("group", F.col("id") >= 5)
    ranked_df = ranking.with_position(df, "group", [F.desc("id")])
    requests = [(True, 3), (False, 8), (True, 20_001)]
    requests_df = make_df(spark, "group boolean, wanted int", requests)

    actual = rows(
        ranking.join_top_n(requests_df, ranked_df, "group", F.col("wanted")),
        "wanted",
        "id",
    )
    top_ids = {3: range(29_997, 30_000), 8: range(5), 20_001: range(9_999, 30_000)}
    assert actual == [(n, row_id) for n, ids in top_ids.items() for row_id in ids]


def test_tiled_join_matches_plain_join_and_distributes_hot_key(
    spark, without_broadcasts
):
    left_df = spark.range(300).select(
        F.least("id", F.lit(3)).alias("key"), F.col("id").alias("a")
    )
    right_df = left_df.toDF("key", "b").filter("b <> 1")
    joined_df = skew.tiled_join(left_df, right_df, "key", tile_rows=30)
    actual = rows(joined_df.withColumn("task", F.spark_partition_id()))

    assert [row[:3] for row in actual] == rows(left_df.join(right_df, "key"))
    assert max(Counter(row[3] for row in actual).values()) < len(actual) / 4


@pytest.mark.parametrize(
    ("size", "inlined"), [(0, True), (10_000, True), (10_002, False)]
)
def test_only_small_tables_are_inlined_and_no_rows_are_dropped(spark, size, inlined):
    result_df = skew.inline_if_few(spark.range(size))
    assert ("LocalTableScan" in get_physical_plan(result_df)) == inlined
    assert rows(result_df) == [(i,) for i in range(size)]


def test_skew_join_splits_hot_key_when_joining_own_aggregate(
    spark, configure, without_broadcasts
):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    configure("spark.sql.shuffle.partitions", 64)
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000)
    facts_df = spark.range(200_000, numPartitions=8).withColumn("key", key)
    joined_df = skew.skew_join(facts_df, facts_df.groupBy("key").count(), "key")
    regrouped_df = joined_df.groupBy("key").agg(
        F.max("id"), F.count("*") == F.max("count")
    )

    assert all(counts_match for _, _, counts_match in regrouped_df.collect())
    assert "skew=true" in get_physical_plan(regrouped_df)


def test_broadcast_if_small_respects_row_limit(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", 1)

    def is_broadcast(max_rows):
        right_df = skew.broadcast_if_small(spark.range(10), max_rows)
        return "Broadcast" in get_physical_plan(spark.range(10).join(right_df, "id"))

    assert is_broadcast(skew.BROADCAST_ROW_LIMIT)
    assert not is_broadcast(skew.BROADCAST_ROW_LIMIT + 1)


def test_only_small_scans_are_repartitioned(spark, sample_dir):
    parallelism = spark.sparkContext.defaultParallelism
    large_df = spark.range(1000, numPartitions=2 * parallelism)
    assert skew.repartition_small_scan(large_df) is large_df
    assert (
        skew.repartition_small_scan(
            read_table(spark, sample_dir, "tips")
        ).rdd.getNumPartitions()
        == parallelism
    )


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    assert "row_number(), 1, Partial" in get_physical_plan(
        opinions.business_review_highlights(spark, sample_dir)
    )


def test_cleaning_filters_are_pushed_down_and_columns_are_pruned(spark, sample_dir):
    plan = get_physical_plan(listings.business_city_summary(spark, sample_dir))
    assert "EqualTo(is_open,1)" in plan and "GreaterThan(review_count,100)" in plan
    assert "address" not in plan
    assert "GreaterThanOrEqual(date,2017)" in get_physical_plan(
        stages.cleaned_tips(spark, sample_dir)
    )


def test_check_in_trends_use_one_shuffle_and_no_window(spark, sample_dir):
    check_ins_df = checkins.explode_check_ins(read_table(spark, sample_dir, "checkins"))
    plan = get_physical_plan(
        checkins.weekday_counts(checkins.visit_histograms(check_ins_df))
    )
    assert plan.count("+- Exchange") == 1
    assert "Window" not in plan
