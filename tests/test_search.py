"""Tests for the text index and BM25 ranking."""

import math
from itertools import product
from string import ascii_lowercase

import pytest

from highstreet.operators.reviews import business_words
from highstreet.reports.search import TextIndex, business_text_search
from highstreet.sources.sinks import OutputExistsError
from tests.support.comparing import get_physical_plan, rows
from tests.support.measuring import measured
from tests.support.tables import make_df, listing, review, table, tip


def test_search_scores_with_bm25_and_reuses_persisted_index(spark, tables, tmp_path):
    data_dir = tables(
        businesses=[
            listing("a"),
            listing("b"),
            listing("b", city="Zell"),
            listing("mute"),
        ],
        reviews=[review("r", business_id="a", text="PIZZA, pizza")] * 2,
        tips=[
            *[tip("pizza", business_id="b")] * 2,
            tip("fine soup and fine bread", business_id="unlisted"),
            tip("42", business_id="mute"),
            tip("pizza", business_id=None),
        ],
        topic_terms=[
            {"term": term, "topic": "food"} for term in ("pizza", "soup", "absent")
        ],
    )
    index_path = str(tmp_path / "index")
    # The corpus has three documents of 2, 2 and 5 words; two contain "pizza" twice.
    pizza_score = pytest.approx(math.log(1 + 1.5 / 2.5) * 4.4 / (2 + 1.2 * 0.75))
    assert rows(business_text_search(spark, data_dir, index_path)) == [
        ("food", "Ashby", 1, "a", pizza_score),
        ("food", "Ashby", 2, "b", pizza_score),
    ]

    queries_df = make_df(spark, "topic string, term string", [("bakery", "bread")] * 2)
    result_df = TextIndex(spark, index_path).search(queries_df)
    bread_score = pytest.approx(math.log(1 + 2.5 / 1.5) * 2.2 / (1 + 1.2 * 1.5))
    assert rows(result_df) == [("bakery", "unlisted", bread_score)]
    assert "PartitionFilters: [isnotnull(bucket" in get_physical_plan(result_df)
    assert data_dir not in get_physical_plan(result_df)
    with pytest.raises(OutputExistsError):
        business_text_search(spark, data_dir, index_path)


def test_postings_are_distributed_despite_single_shuffle_partition(
    spark, configure, tmp_path
):
    configure("spark.sql.shuffle.partitions", 1)
    words = list(map("".join, product(ascii_lowercase, repeat=2)))
    tips = [tip(" ".join(words), business_id=str(i)) for i in range(50)]
    index = TextIndex(spark, str(tmp_path / "index"))
    with measured(spark) as metrics:
        index.build(table(spark, "reviews", [review("r")]), table(spark, "tips", tips))
    assert metrics.rows_per_task < len(tips) * len(words) / 10


def test_word_count_partitions_scale_with_text_size_despite_skew(spark):
    reviews = [review(str(i), business_id="big", text="soup, Soup") for i in range(200)]
    reviews += [
        review(review_id, business_id="small", text="soup") for review_id in "ab"
    ]
    tips = [
        tip("soup", business_id=business_id) for business_id in ("big", "small", None)
    ]
    counts_df = business_words(
        table(spark, "reviews", reviews * 2),
        table(spark, "tips", tips * 3),
        task_bytes=100,
    )
    assert rows(counts_df) == [("big", "soup", 403), ("small", "soup", 5)]
    assert counts_df.rdd.getNumPartitions() > 40
