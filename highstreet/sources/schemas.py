"""Declared schemas of the exports.

Schema inference costs a full pass over the input and is data-dependent: a single NaN coordinate,
which JSON can only represent as a string, would make its whole column a string column.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
AMENITIES = (
    "takes_cards",
    "price_range",
    "wifi",
    "outdoor_seating",
    "good_for_kids",
    "noise_level",
)

_TEXT = StringType()
_WHOLE = LongType()
_REAL = DoubleType()


def _build_struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


BUSINESSES = _build_struct(
    business_id=_TEXT,
    name=_TEXT,
    address=_TEXT,
    city=_TEXT,
    state=_TEXT,
    postal_code=_TEXT,
    latitude=_REAL,
    longitude=_REAL,
    stars=_REAL,
    review_count=_WHOLE,
    is_open=_WHOLE,
    attributes=_build_struct(**dict.fromkeys(AMENITIES, _TEXT)),
    categories=_TEXT,
    hours=_build_struct(**dict.fromkeys(WEEKDAYS, _TEXT)),
)
CHECKINS = _build_struct(business_id=_TEXT, date=_TEXT)
TIPS = _build_struct(
    user_id=_TEXT, business_id=_TEXT, text=_TEXT, date=_TEXT, compliment_count=_WHOLE
)
REVIEWS = _build_struct(
    review_id=_TEXT,
    user_id=_TEXT,
    business_id=_TEXT,
    stars=_REAL,
    useful=_WHOLE,
    funny=_WHOLE,
    cool=_WHOLE,
    text=_TEXT,
    date=_TEXT,
)
USER_PROFILES = _build_struct(
    user_id=_TEXT,
    name=_TEXT,
    review_count=_WHOLE,
    member_since=_TEXT,
    friends=_TEXT,
    fans=_WHOLE,
    elite=_TEXT,
    average_stars=_REAL,
)
FEED_LINES = _build_struct(
    line_id=_WHOLE, entity=_TEXT, received_at=TimestampNTZType(), raw_line=_TEXT
)
SENTIMENT_WORDS = _build_struct(word=_TEXT, polarity=_REAL)
TOPIC_TERMS = _build_struct(term=_TEXT, topic=_TEXT)

SCHEMA_BY_TABLE = {
    "businesses": BUSINESSES,
    "checkins": CHECKINS,
    "tips": TIPS,
    "reviews": REVIEWS,
    "user_profiles": USER_PROFILES,
    "feed_lines": FEED_LINES,
    "sentiment_words": SENTIMENT_WORDS,
    "topic_terms": TOPIC_TERMS,
}

# Entity names identify the record type in export configuration and in feed lines.
TABLE_BY_ENTITY = {
    "business": "businesses",
    "checkin": "checkins",
    "tip": "tips",
    "user": "user_profiles",
    "review": "reviews",
}
SCHEMA_BY_ENTITY = {
    entity: SCHEMA_BY_TABLE[table] for entity, table in TABLE_BY_ENTITY.items()
}


def merge_schemas(declared: StructType, inferred: StructType) -> StructType:
    """Add inferred fields to a declared schema. Structs present in both use the inferred type."""
    fields = {field.name: field.dataType for field in declared}
    for field in inferred:
        current_type = fields.setdefault(field.name, field.dataType)
        if isinstance(current_type, StructType) and isinstance(
            field.dataType, StructType
        ):
            fields[field.name] = field.dataType
    return _build_struct(**fields)
