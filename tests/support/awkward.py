"""Synthetic test data with edge cases, duplicates and hot keys. Many rows are invalid by design."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from highstreet.sources import schemas
from tests.support.tables import (
    feed_line,
    listing,
    profile,
    read_rows,
    review,
    tip,
    visits,
)

DATES = [
    *(
        "",
        "soon",
        "2021-02-29 10:00:00",
        "2021-13-01",
        "2021-05-05T10:00:00",
        "2021/05/05",
    ),
    *(
        "20210505",
        "2021-5-5 1:2:3",
        "2021-05-05",
        " 2021-05-05 10:00:00",
        "2021-05-05 24:00:00",
    ),
    *("2021-05-05 10:00:00 ", "2021-05-05 10:00:00\n", "2021-05-05 10:00:00.5"),
    *(
        "2016-12-31 23:59:59",
        "2017-01-01 00:00:00",
        "2020-02-29 23:59:59",
        "2021-03-14 02:30:00",
    ),
]
TEXTS = [
    *(
        "",
        "   ",
        "GREAT FUNERAL!!!",
        "not good. not, bad? not",
        "old time charm",
        "old  time",
    ),
    *('a "quoted" \\ line\nand\tmore', "très bon café 😀 好吃", "é lovely", "good4bad"),
    "the staff was rude. " * 400 + "wonderful and serene",
]
CATEGORIES = [
    "",
    "Food,Pizza",
    "Food, ",
    "Bars, Bars",
    " Food , food",
    ", ".join("ABCDEFGHIJKL"),
]


def make_edge_case_tables(sample_dir: Path) -> dict[str, list[dict]]:
    """Return the sample tables with edge-case rows added, partly duplicated and shuffled."""
    rng = random.Random(5)
    tables = {name: read_rows(sample_dir, name) for name in schemas.SCHEMA_BY_TABLE}
    user_ids = [row["user_id"] for row in tables["user_profiles"]]
    business_ids = [row["business_id"] for row in tables["businesses"]]
    edge_cases = {
        "businesses": _make_listings(rng),
        "checkins": _make_checkin_lists(rng),
        "tips": _make_tips(rng),
        "reviews": _reviews(rng, user_ids, business_ids),
        "user_profiles": _make_profiles(user_ids),
    }
    for name, rows in edge_cases.items():
        tables[name] += rows + rng.sample(rows, len(rows) // 5)
        rng.shuffle(tables[name])
    tables["feed_lines"] += _make_feed_lines()
    return tables


def _make_null_variants(row: dict, *non_null_fields: str) -> list[dict]:
    return [row | {field: None} for field in row if field not in non_null_fields]


def _random_timestamp(rng: random.Random) -> str:
    return str(datetime(2022, 10, 1) + timedelta(minutes=10 * rng.randrange(40_000)))


def _make_listings(rng: random.Random) -> list[dict]:
    late_hours = {
        "sunday": "17:0-2:0",
        "monday": "0:0-0:0",
        "tuesday": "24:0-3:0",
        "friday": "ask",
    }
    coords = [
        (90, 0),
        (89.9999, 120),
        (0, 179.9999),
        (0, -179.9999),
        (91, 0),
        (math.nan, 0),
    ]
    return [
        *_make_null_variants(listing("gaps")),
        *(listing(f"count{n}", review_count=n) for n in (-1, 100, 101, 3_000_000_000)),
        *(
            listing(f"labels{i}", categories=text)
            for i, text in enumerate(CATEGORIES * 3)
        ),
        *(
            listing(f"city{i}", city=city)
            for i, city in enumerate(["ASHBY", "Ashby ", "", None])
        ),
        *(
            listing(f"pos{i}", latitude=lat, longitude=lon)
            for i, (lat, lon) in enumerate(coords)
        ),
        listing("swapped", latitude=-100.0, longitude=40.0, hours=None),
        listing("unrated", stars=None, city="Nowhere", state=None),
        listing(
            "undecided", is_open=2, hours={}, attributes={"wifi": "None"}, name="?!"
        ),
        listing("b", hours=late_hours, state="BB"),
        *(listing("b", stars=rng.randrange(2, 11) / 2) for _ in range(40)),
    ]


def _make_checkin_lists(rng: random.Random) -> list[dict]:
    return [
        *_make_null_variants(visits("gaps", "2020-01-01 10:00:00")),
        *(visits("city0", date) for date in DATES),
        visits("b", *DATES, ""),
        visits(
            "swapped",
            *(f"2020-01-01 {hour:02}:00:00" for hour in [22, 23, 1] * 7 + [12]),
        ),
        visits(
            "unlisted", "2020-01-01 10:00:00,2020-01-02 10:00:00", "2020-01-03 10:00:00"
        ),
        visits("count101", "2019-01-01 10:00:00", *["2019-01-29 10:00:00"] * 5),
        *(visits("b", *(_random_timestamp(rng) for _ in range(50))) for _ in range(20)),
    ]


def _make_tips(rng: random.Random) -> list[dict]:
    return [
        *_make_null_variants(tip()),
        *(tip(date=date) for date in DATES),
        *(tip(text, date=_random_timestamp(rng)) for text in TEXTS * 10),
    ]


def _reviews(
    rng: random.Random, user_ids: list[str], business_ids: list[str]
) -> list[dict]:
    def make_random_review(**fields: object) -> dict:
        return review(
            "", stars=float(rng.randint(1, 5)), date=_random_timestamp(rng), **fields
        )

    rows = [
        *_make_null_variants(review(""), "review_id"),
        *_make_null_variants(review("", date="2023-06-01 12:00:00"), "review_id"),
        *(review("", date=date) for date in DATES),
        *(make_random_review(text=text) for text in TEXTS * 3),
        *(make_random_review(user_id=user) for user in user_ids * 2),
        *(
            make_random_review(user_id=user, business_id=business)
            for user in "uvw"
            for business in business_ids
        ),
    ]
    rows = [row | {"review_id": f"odd{i}"} for i, row in enumerate(rows)]
    return rows + rows[-1:] * 200


def _make_profiles(user_ids: list[str]) -> list[dict]:
    clique = [f"clique{i}" for i in range(11)]
    return [
        *_make_null_variants(profile("gaps", *clique[:9], "stranger")),
        *(
            profile(f"count{n}", *"abcdefghij", review_count=n)
            for n in (-2, -1, 0, 20, 21)
        ),
        *(
            profile(f"count{n}", *"abcdefghij", review_count=n)
            for n in (2**31 - 1, 2**31)
        ),
        *(
            profile(f"since{i}", member_since=date, friends="")
            for i, date in enumerate(DATES)
        ),
        *(profile(member, *clique) for member in clique),
        *(profile(f"chain{i}", f"chain{i + 1}") for i in range(5)),
        profile("chain5", elite="2019,2020"),
        profile("u", *filter(None, user_ids), "u", "u", name=" ", elite="None"),
    ]


def _make_feed_lines() -> list[dict]:
    redelivered = visits("b", "2021-03-14 02:30:00", "2001-01-01 00:00:00", "never")
    line_args = [
        ("business", listing("b", stars=1), 29),
        ("business", listing("b", stars="n/a", is_open=1.0), 2),
        ("business", listing("b", review_count=2.5), 2),
        ("business", {"review_count": 5, "business_id": "new", "owner": {"a": [1]}}, 2),
        ("business", {"business_id": 7, "review_count": 5}, 2),
        ("user", profile("u", fans="many"), 2),
        ("user", profile("new", review_count=True), 2),
        ("checkin", redelivered, 2),
        ("checkin", redelivered, 29),
        ("checkin", {"business_id": "b", "date": ["2002-01-01 00:00:00"]}, 2),
        *(
            ("tip", text, 2)
            for text in ("", "  ", "{}", "[]", "null", '{"user_id": "u"} x', "{")
        ),
    ]
    return [feed_line(10**9 + i, *args) for i, args in enumerate(line_args)]
