"""Tests for merging duplicate listings of the same place."""

import pytest

from highstreet.operators.same_place import place_ids
from highstreet.plans.consolidation import place_consolidation_job
from highstreet.sources.sinks import OutputExistsError
from tests.support.comparing import rows
from tests.support.tables import (
    DEFAULT_TIMESTAMP,
    listing,
    read_rows,
    review,
    table,
    tip,
    visits,
)

DEGREES_PER_METRE = 1 / 111_194.9266


def make_listing_at_offset(business_id, name, metres, **fields):
    return listing(
        business_id, name=name, latitude=40 + metres * DEGREES_PER_METRE, **fields
    )


def test_merges_transitive_matches_and_preserves_activity(spark, tables, tmp_path):
    data_dir = tables(
        businesses=[
            make_listing_at_offset("a", "Joe's Bar", 0, review_count=None),
            make_listing_at_offset("b", "JOE BAR", 90, review_count=5),
            make_listing_at_offset("b", "JOE BAR", 90, review_count=9),
            make_listing_at_offset("c", "Joe Car", 180, review_count=9),
            make_listing_at_offset("far", "Joe Car", 290),
            make_listing_at_offset("swapped", "Joe's Bra", 0),
        ],
        reviews=[*[review("1", business_id="a")] * 2, review("2", business_id="c")],
        tips=[tip(business_id=business) for business in ("a", "a", "unlisted", None)],
        checkins=[
            visits("c", DEFAULT_TIMESTAMP, "junk"),
            {"business_id": "far", "date": None},
        ],
    )
    assert rows(place_consolidation_job(spark, data_dir, str(tmp_path))) == [
        ("b", ["a", "b", "c"], 2, 2, 2),
        ("far", ["far"], 0, 0, 0),
        ("swapped", ["swapped"], 0, 0, 0),
    ]
    tip_business_ids = sorted(
        str(row["business_id"]) for row in read_rows(tmp_path, "tips")
    )
    assert tip_business_ids == ["None", "b", "b", "unlisted"]
    listings = read_rows(tmp_path, "businesses")
    review_counts = [(row["business_id"], row["review_count"]) for row in listings]
    assert sorted(review_counts) == [("b", 9), ("far", 200), ("swapped", 200)]
    with pytest.raises(OutputExistsError):
        place_consolidation_job(spark, data_dir, str(tmp_path))


def test_colocated_dense_clusters_with_different_names_are_not_merged(spark):
    names = ("inn", "spa")
    listings = [
        make_listing_at_offset(f"{name}{i:02}", name, i)
        for name in names
        for i in range(40)
    ]
    actual = rows(place_ids(table(spark, "businesses", listings), 100, crowded_sites=8))
    assert actual == [(row["business_id"], f"{row['name']}00") for row in listings]
