"""Tests for the month-partitioned post history."""

from datetime import date

import pytest

from highstreet.feeds.history import PostHistory
from highstreet.feeds.merging import parse_typed_records
from highstreet.sources.stored_tables import KeyedTable
from tests.support.comparing import rows
from tests.support.tables import snapshot_files, feed_line, review, table

MAY, JUNE, JULY, AUGUST = (date(2020, month, 1) for month in (5, 6, 7, 8))


def test_redated_review_is_in_one_partition_after_interrupted_merge(
    spark, tmp_path, monkeypatch
):
    def make_batch(*versions):
        lines = [
            feed_line(line_id, "review", review("moves", date=day))
            for line_id, day in versions
        ]
        return parse_typed_records(table(spark, "feed_lines", lines), "review", {})

    def upsert_then_fail(*args, upsert=KeyedTable.upsert):
        upsert(*args)
        raise InterruptedError

    history = PostHistory(spark, str(tmp_path), "review")
    initial_reviews = [
        review("stays", date="2020-05-31"),
        review("moves"),
        review("bad", date="2020-02-30"),
    ]
    history.start(table(spark, "reviews", initial_reviews * 2))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        history.merge(make_batch((5, "2020-07-04")))

    history = PostHistory(spark, str(tmp_path), "review")
    history.merge(make_batch((5, "2020-07-04"), (8, "2020-08-09"), (9, "no day")))
    assert rows(history.read(), "review_id", "month_start", "line_id", "stars") == [
        ("moves", AUGUST, 8, 4.0),
        ("stays", MAY, None, 4.0),
    ]
    assert rows(history.read(JUNE, JULY)) == []
    (only_file,) = history.read(date(2020, 5, 17)).inputFiles()
    assert "=202005_" in only_file

    before = snapshot_files(tmp_path)
    history.merge(make_batch((2, "2020-06-02"), (8, "2020-08-09")))
    assert snapshot_files(tmp_path) == before
