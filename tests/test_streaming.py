"""Tests for the streaming jobs, covering checkpoint restarts and micro-batch replay."""

import re
from datetime import date, datetime, timedelta
from itertools import islice, product
from string import ascii_lowercase

import pytest

from highstreet.operators.sentiment import WordList, label_texts
from highstreet.sources.stored_tables import KeyedTable
from highstreet.streaming import checkins, reviews, tips
from highstreet.streaming.runner import read_file_stream, with_history
from tests.support.comparing import get_physical_plan, rows
from tests.support.measuring import measured
from tests.support.tables import (
    DEFAULT_TIMESTAMP,
    make_df,
    listing,
    review,
    table,
    tip,
    visits,
    write_export,
)


class StreamHarness:
    """Writes input files for a streaming job, then rebuilds and runs the job for each batch."""

    def __init__(self, spark, root, build_job, *entities):
        self._spark = spark
        self._root = root
        self._build = build_job
        self._entities = entities
        self._deliveries = 0

    def deliver(self, *batches):
        for entity, records in zip(self._entities, batches):
            write_export(self._root / entity / f"{self._deliveries}.json", records)
        self._deliveries += 1
        streams = [
            read_file_stream(self._spark, self._root / name, name)
            for name in self._entities
        ]
        return self._build(*streams, str(self._root / "job")).catch_up()

    def crash(self):
        """Simulate a crash after the last batch was written but before its checkpoint commit."""
        for template in ("{}", ".{}.crc"):
            commit_file = template.format(self._deliveries - 1)
            (self._root / "job" / "checkpoint" / "commits" / commit_file).unlink()


@pytest.fixture
def feed(spark, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", 2)
    return lambda build_job, *entities: StreamHarness(
        spark, tmp_path, build_job, *entities
    )


def at(hour, minute=0, second=0):
    return datetime(2021, 3, 14, hour, minute, second)


def test_tips_are_appended_exactly_once(feed):
    job = feed(tips.enrichment_job, "tip")
    job.deliver([tip("lovely"), tip("old", date="2016-01-01"), tip(None)])
    job.crash()
    result_df = job.deliver([tip("lovely"), tip("awful", date="2017-01-01")])
    assert rows(result_df, "date", "vibe_keywords", "sentiment_score") == [
        (date(2017, 1, 1), ["undefined"], -1),
        *[(date(2020, 6, 1), ["romantic"], 1)] * 2,
    ]


def test_streaming_and_batch_scores_match_with_large_lexicon(spark, feed):
    words = map("".join, islice(product(ascii_lowercase, repeat=3), 5000))
    entries = [(word, i % 3 - 1.0) for i, word in enumerate(words)]
    lexicon = WordList(make_df(spark, "word string, polarity double", entries))
    records = [tip("aaa"), tip("aac aac aaa"), tip("unlisted"), tip("aaa")]

    job = feed(lambda df, path: tips.enrichment_job(df, path, lexicon), "tip")
    job.deliver(records[:2])
    job.crash()
    streamed_rows = rows(job.deliver(records[2:]), "text", "sentiment_score")
    batch_df = label_texts(table(spark, "tips", records), lexicon)
    assert streamed_rows == rows(batch_df, "text", "sentiment_score")
    assert [score for _, score in streamed_rows] == [-1, -1, 1, 0]


def test_batch_duplicates_are_aggregated_before_shuffle(spark, tmp_path):
    batch_df = spark.range(1000).selectExpr("id % 2 AS key")
    result_df = with_history(
        batch_df, KeyedTable(spark, str(tmp_path), batch_df.schema, ["key"])
    )
    assert rows(result_df) == [(0, True), (1, True)]
    assert re.search(
        r"Exchange \(\d+\)\s+\+- HashAggregate", get_physical_plan(result_df)
    )


def test_superseded_peak_hour_is_removed(feed):
    job = feed(checkins.peak_hours_job, "checkin")
    initial_df = job.deliver(
        [visits("a", str(at(2)), str(at(9)), "junk"), visits("b", DEFAULT_TIMESTAMP)]
    )
    assert rows(initial_df) == [("a", 2, 1, 2), ("a", 9, 1, 2), ("b", 12, 1, 1)]
    job.crash()
    updated_df = job.deliver([visits("a", str(at(9))), visits(None, DEFAULT_TIMESTAMP)])
    assert rows(updated_df) == [("a", 9, 2, 3), ("b", 12, 1, 1)]


def test_late_checkin_updates_all_seven_sliding_windows(spark, feed):
    businesses = [
        listing("a"),
        listing("a", city="Brook"),
        listing("nowhere", city=None),
    ]
    businesses_df = table(spark, "businesses", businesses)
    job = feed(
        lambda df, path: checkins.city_windows_job(df, businesses_df, path), "checkin"
    )
    job.deliver(
        [visits("a", "2020-06-10 00:00:00"), visits("nowhere", DEFAULT_TIMESTAMP)]
    )
    job.crash()
    result_df = job.deliver([visits("a", "2020-06-08 23:59:59")])
    counts = zip(range(2, 11), [1, 1, 2, 2, 2, 2, 2, 1, 1])
    assert rows(result_df) == [
        ("Ashby", date(2020, 6, day), count) for day, count in counts
    ]


def test_ratings_job_deduplicates_redelivered_reviews(feed):
    job = feed(reviews.ratings_job, "review")
    job.deliver([review("1", stars=5), review("2", business_id="c", date="junk")])
    job.crash()
    late_review = review("3", stars=2, date="2012-01-01")
    result_df = job.deliver(
        [review("1", stars=5), late_review, review("4", stars=None)]
    )
    assert rows(result_df) == [
        ("b", 2, 3.5, 7.0, date(2020, 6, 1)),
        ("c", 1, 4.0, 4.0, None),
    ]


def test_late_review_merges_two_sessions(feed):
    def make_review(timestamp, stars):
        return review(str(timestamp), date=str(timestamp), stars=stars)

    job = feed(reviews.sessions_job, "review")
    first_batch = [
        make_review(at(2), 5),
        make_review(at(3), 2),
        make_review(at(3, 30, 1), None),
    ]
    assert job.deliver(first_batch).count() == 3
    job.crash()
    assert rows(job.deliver([make_review(at(2, 30), None), first_batch[0]])) == [
        ("u", at(2), at(3), 3, 3.5),
        ("u", at(3, 30, 1), at(3, 30, 1), 1, None),
    ]


def test_session_can_span_months(feed):
    timestamps = [at(0) + timedelta(minutes=30 * i) for i in range(4000)]
    records = [review(str(timestamp), date=str(timestamp)) for timestamp in timestamps]
    job = feed(reviews.sessions_job, "review")
    assert job.deliver(records[::2]).count() == 2000
    assert rows(job.deliver(records[1::2])) == [
        ("u", timestamps[0], timestamps[-1], 4000, 4.0)
    ]


def test_tips_and_reviews_join_regardless_of_arrival_order(feed):
    job = feed(tips.review_match_job, "tip", "review")
    day_before = "2020-05-31 12:00:00"
    after_window = "2020-06-02 12:00:01"
    job.deliver([tip(date=day_before)], [review("first", business_id="c")])
    job.crash()
    unmatched_tips = [
        tip(date=after_window),
        tip(date="2020-06-01"),
        tip(user_id="other"),
    ]
    result_df = job.deliver(
        [tip("again", date=day_before), tip(business_id="c"), *unmatched_tips],
        [review("second"), review("second"), review("first", business_id="c")],
    )
    assert rows(result_df, "review_id", "gap_seconds") == [
        ("first", 0),
        ("second", -86_400),
    ]


def test_review_match_shuffle_volume_is_bounded(spark, feed, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "1k")
    job = feed(tips.review_match_job, "tip", "review")
    job.deliver([tip(user_id="u0")], [review("first")])
    records = [review(str(i), user_id=f"u{i}") for i in range(3000)]
    with measured(spark) as metrics:
        assert rows(job.deliver([tip(user_id="u1")], records), "review_id") == [
            ("0",),
            ("1",),
        ]
    assert len(records) < metrics.shuffled_rows < 7 * len(records)


def test_null_join_keys_and_duplicates_add_no_matches_in_skewed_time_bucket(feed):
    gaps = range(1500)
    skewed_tips = [tip(date=str(at(2) + timedelta(seconds=gap))) for gap in gaps]
    unrated = review("unrated", date=str(at(2)), stars=None)
    null_fields = [{column: None} for column in ("user_id", "business_id", "date")]
    invalid_tips = [skewed_tips[0] | field for field in null_fields]
    invalid_reviews = [
        unrated | field | {"review_id": str(field)} for field in null_fields
    ]

    job = feed(tips.review_match_job, "tip", "review")
    assert rows(job.deliver(invalid_tips, invalid_reviews)) == []
    job.deliver(skewed_tips[:1200] * 2, [unrated, unrated])
    job.crash()
    result_df = job.deliver(
        [*skewed_tips[1000:], *invalid_tips], [unrated, *invalid_reviews]
    )
    assert rows(result_df, "review_id", "stars", "gap_seconds") == [
        ("unrated", None, gap) for gap in gaps
    ]
