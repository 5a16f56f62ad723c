"""Tests for column expressions, using synthetic and often deliberately malformed values."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from highstreet.functions import geo
from highstreet.functions.json_lines import json_fields
from highstreet.functions.lists import category_labels, list_length, split_list
from highstreet.functions.opening_hours import is_open_at, minute_of_week, opening_span
from highstreet.functions.text import word_ngrams, sentences, words
from highstreet.functions.times import (
    wall_clock_seconds,
    exact_time,
    extract_timestamps,
    leading_day,
)
from highstreet.functions.vibes import vibe_keywords
from tests.support.awkward import DATES
from tests.support.tables import make_df


@pytest.fixture
def check(spark):
    """Assert that an expression over a string column maps each key of a dict to its value."""

    def assert_mapping(expression, expected):
        df = make_df(spark, "text string", zip(expected))
        assert dict(df.select("text", expression(F.col("text"))).collect()) == expected

    return assert_mapping


def test_exact_time_parses_only_valid_timestamps_in_strict_format(check):
    valid = {text: datetime.fromisoformat(text) for text in DATES[-4:]}
    check(exact_time, dict.fromkeys([*DATES, None, "2021-05-05 10:00:60"]) | valid)


def test_extract_timestamps_parses_each_list_element(check):
    valid = [datetime.fromisoformat(text) for text in DATES[-4:]]
    expected = {
        ", ".join(DATES): valid,
        ",".join(DATES[-2:]): [],
        DATES[-1] + ", ": valid[-1:],
    }
    check(
        lambda text: F.array_compact(extract_timestamps(text)),
        expected | {"": [], None: None},
    )


def test_leading_day_ignores_trailing_characters(check):
    day = date(2021, 5, 5)
    invalid = dict.fromkeys(["2021-02-29", " 2021-05-05", "2021-5-5", "2021", "", None])
    check(leading_day, {"2021-05-05": day, "2021-05-05T99": day} | invalid)


def test_wall_clock_seconds_ignores_daylight_saving_time(check):
    start = 1_615_685_400
    expected = {"2021-03-14 01:30:00": start, "2021-03-14 03:30:00": start + 7200}
    check(lambda text: wall_clock_seconds(exact_time(text)), expected)


def test_delimited_lists_keep_empty_and_duplicate_elements(check):
    check(split_list, {"a, a, ": ["a", "a", ""], "a,b": ["a,b"], "": [""], None: None})
    check(list_length, {"None": 1, "": 1, "a, b": 2, None: None})


def test_category_labels_are_trimmed_and_distinct(check):
    check(category_labels, {" Food ,Food, food,": ["Food", "food"], "": [], None: None})


def test_text_splits_into_words_sentences_and_ngrams(check):
    check(
        words, {"Don't GO\nto café 4u": ["don", "t", "go", "to", "caf", "u"], "?": []}
    )
    check(sentences, {"One. Two!? Three": ["One", " Two", " Three"]})
    check(
        lambda text: word_ngrams(words(text), 3),
        {"a b. C d": ["a b c", "b c d"], "a b": []},
    )


def test_vibe_keywords_have_fixed_order_and_match_substrings(check):
    expected = {
        "FUNERAL": ["playful"],
        "old time, sweet and thrilling": ["adventure", "romantic", "nostalgic"],
        "old  time": ["undefined"],
        "": ["undefined"],
        "x" * 20_000 + "quiet": ["peaceful"],
    }
    check(vibe_keywords, expected)


def test_custom_taxonomy_is_matched_literally(check):
    taxonomy = {"cheap, really": ["$5", "B.Y.O"], "unused": []}
    expected = {
        "only $5": ["cheap, really"],
        "b.y.o": ["cheap, really"],
        "bxyxo": ["undefined"],
    }
    check(lambda text: vibe_keywords(text, taxonomy), expected)


@pytest.mark.parametrize(
    ("sunday", "expected"),
    [
        ("17:0-2:0", [False, True, True, False]),
        ("0:0-0:0", [True, True, False, False]),
        ("09:30-17:00", [True, False, False, False]),
    ],
)
def test_opening_spans_are_start_inclusive_and_cross_midnight(check, sunday, expected):
    timestamps = ["2024-01-07 16:59:59", "2024-01-07 17:00:00", "2024-01-08 01:59:59"]
    spans = F.array(opening_span(F.lit(sunday), F.lit(6)))
    check(
        lambda text: is_open_at(spans, minute_of_week(exact_time(text))),
        dict(zip([*timestamps, "2024-01-08 02:00:00"], expected)),
    )


def test_json_fields_distinguishes_all_json_types(check):
    def get_field_types(line):
        return F.transform(
            json_fields(line), lambda e: F.concat_ws(":", e.field, e.json_type)
        )

    expected = {
        ' {"a": "4", "b": 4, "c": 4.0, "d": 1e2} ': [
            "a:string",
            "b:integer",
            "c:float",
            "d:float",
        ],
        '{"a": true, "b": [], "c": {}, "d": null}': [
            "a:boolean",
            "b:array",
            "c:object",
            "d:null",
        ],
        '{"a": "{\\"x\\\\", "\\u0062": "true"}': ["a:string", "b:string"],
        '{"a": 1, "a": "last", "A": 123456789012345678901234}': [
            "A:integer",
            "a:string",
        ],
        "{}": [],
    }
    invalid_lines = [
        *(
            "",
            "null",
            "4",
            '"a"',
            '[{"a": 1}]',
            '{"a": 1',
            '{"a": 1} x',
            '{"a": 1}{"a": 2}',
        ),
        *(
            '{"a": 1},{"end": null}',
            '{"a": 1}]}',
            "{'a': 1}",
            '{"a": NaN}',
            '{"a": 1,}',
            "{a: 1}",
        ),
    ]
    check(
        lambda line: F.array_sort(get_field_types(line)),
        expected | dict.fromkeys(invalid_lines),
    )


def test_distance_across_antimeridian_and_pole(spark):
    coordinates = [(0.0, 179.5), (0.0, -179.5), (89.5, 10.0), (89.5, -170.0)]
    points_df = make_df(
        spark, "latitude double, longitude double", coordinates
    ).coalesce(1)
    df = points_df.agg(F.collect_list(geo.point()).alias("p"))
    (distances,) = df.select(
        [geo.distance_m(df.p[i], df.p[i + 1]) for i in (0, 2)]
    ).collect()
    assert list(distances) == pytest.approx([111_194.9266] * 2)
