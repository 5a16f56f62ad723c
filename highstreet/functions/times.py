"""Parsing of the exports' local timestamps.

Timestamps are local to each business and have no time zone. They are stored as ``timestamp_ntz``,
so results do not depend on the session time zone or on daylight saving gaps. Invalid timestamps
become null and never fail a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from highstreet.functions.lists import SEPARATOR

WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
SECONDS_PER_DAY = 24 * 60 * 60

# Casting validates dates much faster than parsing with a format, but it accepts many formats.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" \d\d:\d\d:\d\d"


def exact_time(text: Column | str) -> Column:
    """Parse a timestamp formatted exactly as ``yyyy-MM-dd HH:mm:ss``, or return null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(
        text.rlike(rf"^{_TIMESTAMP_PATTERN}\z"), text.try_cast("timestamp_ntz")
    )


def extract_timestamps(delimited: Column | str) -> Column:
    """Parse the elements of a delimited string that match the `exact_time` format, in one pass."""
    pattern = rf"(?:^|{SEPARATOR})({_TIMESTAMP_PATTERN})(?={SEPARATOR}|\z)"
    return F.regexp_extract_all(delimited, F.lit(pattern)).try_cast(
        "array<timestamp_ntz>"
    )


def leading_day(text: Column | str) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date, ignoring any trailing text, or return null."""
    date_prefix = F.substring(text, 1, len("yyyy-MM-dd"))
    return F.when(date_prefix.rlike(f"^{_DATE_PATTERN}"), date_prefix.try_cast("date"))


def wall_clock_seconds(timestamp: Column) -> Column:
    """Return wall-clock seconds since 1970-01-01, ignoring daylight saving transitions."""
    return (timestamp - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast("long")


def weekday_name(weekday: Column | str) -> Column:
    """Return the full English day name for an `F.weekday` index (Monday is 0)."""
    return F.get(F.lit(list(WEEKDAY_NAMES)), weekday)
