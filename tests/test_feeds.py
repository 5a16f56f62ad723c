"""Tests for feed validation and merging. Lines are synthetic, and many are invalid by design."""

from datetime import date, datetime, timedelta

import pytest

from highstreet.feeds import merging, validation
from highstreet.sources import sinks
from highstreet.sources.stored_tables import KeyedTable
from tests.support.comparing import assert_meets_spec, rows
from tests.support.measuring import measured
from tests.support.tables import DEFAULT_TIMESTAMP, feed_line, listing, table, visits


def test_loads_valid_lines_and_quarantines_invalid_lines(spark, tmp_path):
    valid_lines = [
        ' {"stars": 4, "review_id": "\\u0061", "unknown": [1]} ',
        '{"review_id": "b", "useful": 9223372036854775807, "stars": null}',
        '{"review_id": "c", "stars": "n/a", "stars": 2.5}',
    ]
    error_by_line = {
        "  ": "blank",
        '{"review_id": "a"': "malformed",
        '[{"review_id": "a"}]': "malformed",
        '{"review_id": 1}': "mistyped",
        '{"review_id": "a", "stars": "4"}': "mistyped",
        '{"review_id": "a", "useful": 1.0}': "mistyped",
        '{"review_id": "a", "useful": 9223372036854775808}': "mistyped",
        '{"text": true}': "mistyped",
        '{"Review_ID": "a"}': "incomplete",
        '{"review_id": null}': "incomplete",
    }
    lines = [
        feed_line(i, "review", text)
        for i, text in enumerate([*valid_lines, *error_by_line])
    ]
    feed_df = table(spark, "feed_lines", [*lines, feed_line(99, "photo", "{}")])
    loaded_tables = validation.load_feed(feed_df, str(tmp_path))

    assert rows(loaded_tables["review"], "review_id", "stars", "useful") == [
        ("a", 4.0, None),
        ("b", None, 2**63 - 1),
        ("c", 2.5, None),
    ]
    quarantined = dict(rows(loaded_tables["quarantine"], "raw_line", "status"))
    assert quarantined == error_by_line | {"{}": "unknown_entity"}
    with pytest.raises(sinks.OutputExistsError):
        validation.load_feed(feed_df, str(tmp_path))


def test_late_and_duplicate_deliveries_do_not_overwrite_newer_records(spark, tmp_path):
    def parse_changes(*lines):
        return merging.parse_change_records(
            table(spark, "feed_lines", lines), "business"
        )

    def reopen_store():
        store = merging.CurrentRecords(spark, str(tmp_path), "business")
        snapshot = [
            listing("a"),
            listing("kept", review_count=None),
            listing("kept", stars=1),
        ]
        store.start(table(spark, "businesses", [*snapshot, listing(None)]))
        return store

    newer_df = parse_changes(
        feed_line(5, "business", {"business_id": "a", "review_count": 1, "stars": "?"})
    )
    older_df = parse_changes(
        feed_line(3, "business", listing("a")), feed_line(4, "business", listing("new"))
    )
    for delivery_df in (newer_df, older_df, older_df):
        reopen_store().merge(delivery_df)

    assert rows(reopen_store().read(), "business_id", "city", "stars", "line_id") == [
        ("a", None, None, 5),
        ("kept", "Ashby", 1.0, None),
        ("new", "Ashby", 4.0, 4),
    ]


def test_check_in_merge_is_idempotent(spark, tmp_path):
    counts = merging.MonthlyCheckIns(spark, str(tmp_path))
    counts.start(
        table(spark, "checkins", [visits("a", DEFAULT_TIMESTAMP, DEFAULT_TIMESTAMP)])
    )
    delivery = [
        visits(
            "a", DEFAULT_TIMESTAMP, "2020-06-01 08:00:00", "2012-01-31 23:59:59", "junk"
        )
    ]
    for _ in range(2):
        counts.merge(table(spark, "checkins", delivery))
    assert rows(counts.read()) == [
        ("a", date(2012, 1, 1), 1, datetime(2012, 1, 31, 23, 59, 59)),
        ("a", date(2020, 6, 1), 2, datetime(2020, 6, 1, 12)),
    ]


def test_restart_counts_check_ins_stored_before_crash(spark, tmp_path, monkeypatch):
    snapshot_df = table(spark, "checkins", [visits("a", DEFAULT_TIMESTAMP)])
    with monkeypatch.context() as patch:
        patch.setattr(merging.MonthlyCheckIns, "_count", lambda *_: None)
        merging.MonthlyCheckIns(spark, str(tmp_path)).start(snapshot_df)
    counts = merging.MonthlyCheckIns(spark, str(tmp_path))
    counts.start(snapshot_df)
    assert rows(counts.read(), "business_id", "check_ins") == [("a", 1)]


def test_stored_check_ins_are_not_rescanned_per_delivery(spark, tables):
    timestamps = [
        str(datetime(2020, 6, 1) + timedelta(minutes=i)) for i in range(20_000)
    ]
    lines = [
        feed_line(
            day,
            "checkin",
            visits("a", *timestamps[:50], f"2020-07-0{day} 12:00:00"),
            day,
        )
        for day in (1, 2, 3)
    ]
    data_dir = tables(checkins=[visits("a", *timestamps)], feed_lines=lines)
    with measured(spark) as usage:
        assert_meets_spec(merging.checkin_counts_incremental, spark, data_dir)
    # Allow two scans: one to count the check-ins and one to detect redelivered duplicates.
    assert usage.rows_read < 2.5 * len(timestamps)


def test_counts_exclude_invalid_and_duplicate_check_ins(spark, tables):
    invalid = [
        visits(None, DEFAULT_TIMESTAMP),
        visits("b"),
        visits("b", "junk"),
        {"business_id": "b", "date": None},
    ]
    payloads = [
        *invalid,
        "{",
        *[visits("a", DEFAULT_TIMESTAMP, "2020-06-01 08:00:00", "2020-02-30 08:00:00")]
        * 2,
    ]
    lines = [feed_line(i, "checkin", payload) for i, payload in enumerate(payloads)]
    undated_line = feed_line(99, "checkin", visits("a", "2020-06-09 09:00:00")) | {
        "received_at": None
    }
    data_dir = tables(
        checkins=[*invalid, *[visits("a", DEFAULT_TIMESTAMP)] * 2],
        feed_lines=[*lines, undated_line],
    )
    assert rows(merging.checkin_counts_incremental(spark, data_dir)) == [
        ("a", date(2020, 6, 1), 2, datetime(2020, 6, 1, 12))
    ]
    assert_meets_spec(
        merging.checkin_counts_incremental, spark, tables(feed_lines=lines)
    )


@pytest.mark.parametrize(
    ("stop_in", "so_far"), [("counts", (2, 13)), ("applied", (4, 15))]
)
def test_interrupted_run_commits_deliveries_atomically_and_resumes(
    spark, tables, tmp_path, monkeypatch, stop_in, so_far
):
    lines = [
        feed_line(
            -day,
            "checkin",
            visits("a", *(f"2020-06-01 {hour}:00:00" for hour in hours)),
            day,
        )
        for day, hours in {3: (15, 18), 2: (13, 10, 15), 1: (12, 13)}.items()
    ]
    data_dir = tables(checkins=[visits("a", DEFAULT_TIMESTAMP)], feed_lines=lines)
    state_dir = str(tmp_path)
    second_delivery_path = f"/{stop_in}/changes/{2 if stop_in == 'counts' else 1:010d}-"

    def failing_write(df, folder, *args, original_write=sinks.write, **kwargs):
        if second_delivery_path in folder:
            raise InterruptedError
        return original_write(df, folder, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(sinks, "write", failing_write)
        merging.checkin_counts_incremental(spark, data_dir, state_dir)
    exprs = ["check_ins", "hour(last_check_in)"]
    assert rows(
        merging.MonthlyCheckIns(spark, state_dir).read().selectExpr(*exprs)
    ) == [so_far]
    resumed_df = merging.checkin_counts_incremental(spark, data_dir, state_dir)
    assert rows(resumed_df.selectExpr(*exprs)) == [(5, 18)]


def get_applied_batches(spark, folder, line_ids):
    """Apply a feed and return each batch's line IDs. Line n + 1 arrives an hour before line n."""
    lines = [
        feed_line(i, "tip", "{}")
        | {"received_at": datetime(2024, 2, 1) - timedelta(hours=i)}
        for i in line_ids
    ]
    batches = []
    feed_df = table(spark, "feed_lines", lines).coalesce(1)
    merging.apply_deliveries(
        feed_df, str(folder), lambda df: batches.append(rows(df, "line_id"))
    )
    return batches


def test_applies_deliveries_one_at_a_time_in_arrival_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "upsert", lambda *_: True)
    assert get_applied_batches(spark, tmp_path, range(60)) == [
        [(i,)] for i in reversed(range(60))
    ]


def test_rerun_skips_already_applied_lines(spark, tmp_path):
    assert get_applied_batches(spark, tmp_path, [1, 3]) == [[(3,)], [(1,)]]
    assert get_applied_batches(spark, tmp_path, [1, 2, 3]) == [[(2,)]]
