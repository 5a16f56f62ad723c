"""Tests for the geospatial reports, including dense areas that trigger grid subdivision."""

import random
import re

import pytest

from highstreet.functions import geo
from highstreet.operators import proximity
from highstreet.operators.overlaps import sum_overlapping_weights
from highstreet.reports import places
from tests.support.comparing import assert_meets_spec, get_physical_plan, rows
from tests.support.tables import make_df, listing

DEGREES_PER_METRE = 1 / 111_194.9266


@pytest.fixture
def crowded_dir(tables):
    rng = random.Random(3)

    def make_random_listing(index, stddev_m):
        return listing(
            f"b{index}",
            latitude=rng.gauss(0, stddev_m) * DEGREES_PER_METRE,
            longitude=30 + rng.gauss(0, stddev_m) * DEGREES_PER_METRE,
            categories=", ".join(rng.sample("ABCDEFGH", rng.randint(0, 3))),
            is_open=rng.choice([1, 1, 0, None]),
        )

    stddevs = [0] * 60 + [60] * 120 + [700] * 160
    return tables(
        businesses=[make_random_listing(i, stddev) for i, stddev in enumerate(stddevs)]
    )


@pytest.mark.parametrize(
    "report", [places.nearby_competitors, places.business_districts]
)
def test_dense_cells_match_brute_force(spark, crowded_dir, report):
    assert_meets_spec(report, spark, crowded_dir, crowded_sites=20)


def test_cells_dense_in_one_category_match_brute_force(spark, crowded_dir):
    assert_meets_spec(places.nearby_competitors, spark, crowded_dir, crowded_sites=3)


@pytest.mark.parametrize(("kinds", "is_crowded"), [(1, True), (20, False)])
def test_cell_density_is_based_on_most_frequent_item(spark, kinds, is_crowded):
    records = [
        (i, [f"kind{i % kinds}"], i * DEGREES_PER_METRE, 30.0) for i in range(40)
    ]
    schema = "id int, kinds array<string>, latitude double, longitude double"
    probes_df = make_df(spark, schema, records).select(
        "id", "kinds", geo.point().alias("point")
    )
    sites_df = probes_df.toDF("site", "site_kinds", "site_point")
    matches = proximity.find_sites_within_radius(
        probes_df, sites_df, 500, crowded_sites=5, site_items="site_kinds"
    )
    assert (matches.covered is not None) == is_crowded
    assert matches.pairs_by_item("kinds", "site_kinds").count() == (
        0 if is_crowded else 80
    )


def test_neighbours_without_shared_category_are_not_paired(spark):
    records = [
        ("a", ["X", "Y"], 0, 0),
        ("b", ["Y"], 0, DEGREES_PER_METRE),
        ("c", ["Z"], DEGREES_PER_METRE, 0),
    ]
    schema = "id string, kinds array<string>, latitude double, longitude double"
    probes_df = make_df(spark, schema, records).select(
        "id", "kinds", geo.point().alias("point")
    )
    matches = proximity.find_sites_within_radius(
        probes_df, probes_df.toDF("site", "site_kinds", "site_point"), 500
    )
    pairs_df = matches.pairs_by_item("kinds", "site_kinds")
    non_self_pairs_df = pairs_df.filter("id <> site")
    assert rows(non_self_pairs_df, "id", "site", "item") == [
        ("a", "b", "Y"),
        ("b", "a", "Y"),
    ]
    assert re.search(r"Left keys .*item#.*cell#", get_physical_plan(pairs_df))


def test_overlapping_weight_is_exact_for_small_and_large_sets(spark):
    rng = random.Random(6)
    item_sets = {
        (i % 2, *rng.sample("ABCDEFGHIJKL", rng.randint(1, 5))) for i in range(80)
    }
    weighted_sets = [
        (group, items, rng.randint(1, 9)) for group, *items in sorted(item_sets)
    ]
    expected = [
        (
            group,
            items,
            sum(
                w for g, other, w in weighted_sets if g == group and {*items} & {*other}
            ),
        )
        for group, items, _ in weighted_sets
    ]
    weighted_df = make_df(
        spark, "group int, items array<string>, weight long", weighted_sets
    )
    assert (
        rows(
            sum_overlapping_weights(
                weighted_df.drop("weight"), weighted_df, small_items=3
            )
        )
        == expected
    )


def test_swapped_coordinates_are_distinguished_from_other_outliers(spark, tables):
    listings = [
        *(listing(f"near{i}", latitude=40 + i / 10) for i in range(8)),
        listing("swapped", latitude=-100.2, longitude=40.1),
        listing("zeroed", latitude=0, longitude=0),
        listing("unknown", latitude=float("nan")),
        listing("alone", city="Brook", latitude=10),
    ]
    result_df = places.misplaced_listings(spark, tables(businesses=listings))
    assert rows(result_df, "business_id", "fault") == [
        ("swapped", "swapped"),
        ("zeroed", "far"),
    ]


def test_duplicate_listings_are_nearby_and_within_edit_distance_one(spark, tables):
    records = [
        ("a", "Joe's Cafe", 0),
        ("b", "JOES CAFÉ!", 99),
        ("c", "Joe's Cafe", -101),
        ("d", "Jeos Cafe", 1),
        ("e", "???", 0),
        ("f", "!!!", 0),
    ]
    listings = [
        listing(id_, name=name, latitude=metres * DEGREES_PER_METRE)
        for id_, name, metres in records
    ]
    result_df = places.duplicate_business_listings(
        spark, tables(businesses=listings * 2)
    )
    assert rows(result_df) == [("a", "b", pytest.approx(99))]
