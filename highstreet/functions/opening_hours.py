"""Opening hours as intervals in minutes since Monday 00:00."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from highstreet.functions.lists import evaluate_once
from highstreet.sources.schemas import WEEKDAYS

_MINUTES_PER_DAY = 24 * 60
_MINUTES_PER_WEEK = 7 * _MINUTES_PER_DAY
_TIME_PATTERN = r"([01]?\d|2[0-3]):([0-5]?\d)"
_TIME_RANGE_PATTERN = rf"^{_TIME_PATTERN}-{_TIME_PATTERN}\z"


def minute_of_week(timestamp: Column) -> Column:
    """Return the minutes since Monday 00:00 for a local timestamp."""
    return (
        F.weekday(timestamp) * _MINUTES_PER_DAY
        + F.hour(timestamp) * 60
        + F.minute(timestamp)
    )


def daily_hours(hours: Column) -> Column:
    """Return an array of the raw opening hours for each weekday, starting with Monday."""
    return F.array(*(hours[day] for day in WEEKDAYS))


def opening_span(text: Column, weekday: Column) -> Column:
    """Parse a weekday's ``H:M-H:M`` hours into (`opens`, `minutes`); both are null if malformed.

    An end at or before the start falls on the next day, so ``0:0-0:0`` means open for 24 hours.
    """

    def extract_int(group: int) -> Column:
        return F.regexp_extract(text, _TIME_RANGE_PATTERN, group).cast("int")

    start = extract_int(1) * 60 + extract_int(2)
    end = extract_int(3) * 60 + extract_int(4)
    opens = weekday * _MINUTES_PER_DAY + start
    minutes = F.pmod(end - start - 1, F.lit(_MINUTES_PER_DAY)) + 1
    is_valid = text.rlike(_TIME_RANGE_PATTERN)
    return F.struct(
        F.when(is_valid, opens).alias("opens"),
        F.when(is_valid, minutes).alias("minutes"),
    )


def is_open_at(spans: Column | str, minute: Column) -> Column:
    """Check whether a minute of the week is in any span; Sunday night wraps around to Monday."""
    week_minutes = F.lit(_MINUTES_PER_WEEK)
    return evaluate_once(
        minute,
        lambda m: F.exists(
            spans,
            lambda span: F.pmod(m - span["opens"], week_minutes) < span["minutes"],
        ),
    )
