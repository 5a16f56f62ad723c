"""Geospatial reports on businesses. Distances are great-circle metres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.functions import geo
from highstreet.operators import graph, proximity
from highstreet.operators.adjacency import build_simple_edges
from highstreet.operators.businesses import business_category_lists, business_positions
from highstreet.operators.overlaps import sum_overlapping_weights
from highstreet.operators.ranking import numbered, top_n_per_group
from highstreet.operators.rules import all_not_null
from highstreet.operators.same_place import find_duplicate_candidates
from highstreet.operators.skew import skew_join, tiled_join
from highstreet.sources import sinks
from highstreet.sources.readers import read_table
from highstreet.workspace import materialize


def duplicate_business_listings(
    spark: SparkSession, data_dir: str, radius_m: float = 100
) -> DataFrame:
    """Find pairs of likely duplicate listings by proximity and fuzzy name matching.

    Names are compared on their alphanumeric characters, with a maximum edit distance of one.
    """
    candidates = find_duplicate_candidates(
        read_table(spark, data_dir, "businesses"), radius_m
    )
    return (
        tiled_join(
            candidates.toDF("variant", "a"), candidates.toDF("variant", "b"), "variant"
        )
        .filter(F.col("a.business_id") < F.col("b.business_id"))
        .withColumn("distance_m", geo.distance_m(F.col("a.point"), F.col("b.point")))
        .filter(
            (F.col("distance_m") <= radius_m)
            & (F.levenshtein("a.name", "b.name", 1) >= 0)
        )
        .groupBy(
            F.col("a.business_id").alias("business_id_a"),
            F.col("b.business_id").alias("business_id_b"),
        )
        .agg(F.min("distance_m").alias("distance_m"))
    )


def nearby_competitors(
    spark: SparkSession,
    data_dir: str,
    radius_m: float = 500,
    crowded_sites: int = proximity.DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Count each business's competitors within `radius_m` and find the distance to the nearest.

    A competitor is another open business that shares a category. Businesses with the same position,
    categories and open status have the same result, so they are grouped into one `spot` with their
    count as its `weight`.
    """
    listings = read_table(spark, data_dir, "businesses")
    is_open = F.bool_or(F.col("is_open").eqNullSafe(1)).alias("is_open")
    businesses = materialize(
        business_positions(listings)
        .join(listings.groupBy("business_id").agg(is_open), "business_id")
        .join(business_category_lists(listings), "business_id", "left")
        .withColumn(
            "spot",
            F.unhex(F.md5(F.to_json(F.struct("point", "categories", "is_open")))),
        ),
        "places",
    )
    business_groups = materialize(
        businesses.filter(F.col("categories").isNotNull())
        .groupBy("spot", "point", "categories", "is_open")
        .agg(F.count("*").alias("weight")),
        "spots",
    )
    probes = business_groups.drop("weight")
    competitors = business_groups.filter("is_open").select(
        *(
            F.col(name).alias(f"site_{name}")
            for name in ("spot", "point", "categories")
        ),
        "weight",
    )

    search_result = proximity.find_sites_within_radius(
        probes, competitors, radius_m, crowded_sites, "site_categories"
    )
    has_other_business = (F.col("spot") != F.col("site_spot")) | (F.col("weight") > 1)
    first_shared_category = F.array_min(
        F.array_intersect("categories", "site_categories")
    )
    partial_results = [
        search_result.pairs_by_item("categories", "site_categories")
        .filter(F.col("item") == first_shared_category)
        .select(
            "spot",
            "weight",
            F.when(has_other_business, F.col("distance_m")).alias("distance_m"),
        )
    ]
    if search_result.covered is not None:
        partial_results.append(_count_competitors_in_covered_cells(search_result))
        dense_cell_probes = search_result.covered.drop("cell").distinct()
        partial_results.append(
            _find_nearest_competitors(
                dense_cell_probes, competitors, radius_m, crowded_sites
            )
        )

    competitor_stats = (
        sinks.union_by_name(partial_results)
        .groupBy("spot")
        .agg(F.sum("weight").alias("in_range"), F.min("distance_m").alias("nearest_m"))
    )
    count_excluding_self = F.col("in_range") - F.col("is_open").cast("int")
    return skew_join(businesses, competitor_stats, "spot", "left").select(
        "business_id",
        F.zeroifnull(count_excluding_self).alias("competitors"),
        "nearest_m",
    )


def business_districts(
    spark: SparkSession,
    data_dir: str,
    radius_m: float = 200,
    min_businesses: int = 5,
    crowded_sites: int = proximity.DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Cluster businesses into commercial districts: connected components of the proximity graph.

    All businesses in a grid cell of half the radius are neighbours, so the graph has one node per
    cell and a bounded number of edges per node, regardless of business density.
    """
    positions = numbered(
        business_positions(read_table(spark, data_dir, "businesses")), "number"
    )
    positions_with_cell = positions.rows.withColumn(
        "cube", geo.grid_cell(F.col("point"), radius_m / 2)
    )
    cell_nodes = positions_with_cell.groupBy("cube").agg(F.min("number").alias("node"))
    business_nodes = materialize(
        skew_join(positions_with_cell, cell_nodes, "cube").drop("cube", "number"),
        "places",
    )

    points = materialize(business_nodes.select("node", "point").distinct(), "points")
    edges = proximity.build_connectivity_edges(points, [], radius_m, crowded_sites)
    components = graph.connected_components(build_simple_edges(edges))
    districts = graph.name_groups(business_nodes, components, "business_id", "district")
    meets_min_size = F.col("district_size") >= min_businesses
    return districts.withColumns(
        {
            name: F.when(meets_min_size, F.col(name))
            for name in ("district_id", "district_size")
        }
    )


def misplaced_listings(
    spark: SparkSession, data_dir: str, radius_m: float = 150_000, min_listings: int = 3
) -> DataFrame:
    """Flag listings far from their city: "swapped" if swapping lat/lon fixes them, else "far".

    A city's centre is the mode of its listings' coordinates rounded to whole degrees, provided at
    least `min_listings` share it. Unlike the mean, the mode is robust to the outliers being sought.
    """
    city_keys = ["state", "city"]
    listings = read_table(spark, data_dir, "businesses").filter(
        all_not_null(["business_id", *city_keys, "latitude", "longitude"])
        & ~F.isnan(F.col("latitude") + F.col("longitude"))
    )
    coordinate_counts = (
        listings.filter(geo.has_valid_coordinates())
        .groupBy(
            *city_keys,
            F.round("latitude").alias("north"),
            F.round("longitude").alias("east"),
        )
        .count()
        .filter(F.col("count") >= min_listings)
    )
    city_centres = top_n_per_group(
        coordinate_counts, city_keys, [F.desc("count"), "north", "east"], 1
    )
    within_radius, swapped_within_radius = (
        geo.distance_m(geo.point(*coordinate_columns), geo.point("north", "east"))
        <= radius_m
        for coordinate_columns in (("latitude", "longitude"), ("longitude", "latitude"))
    )
    error_type = F.when(swapped_within_radius, "swapped").otherwise("far")
    return (
        skew_join(listings, city_centres, city_keys)
        .filter(~within_radius)
        .select(
            "business_id",
            *city_keys,
            "latitude",
            "longitude",
            error_type.alias("fault"),
        )
        .distinct()
    )


def _count_competitors_in_covered_cells(
    search_result: proximity.RadiusSearchResult,
) -> DataFrame:
    """Sum competitor `weight` per `spot` and covered cell, computing it once per category set."""
    query_categories = search_result.covered.select("cell", "categories").distinct()
    competitor_weights = (
        skew_join(
            search_result.members,
            query_categories.select("cell").distinct(),
            "cell",
            "left_semi",
        )
        .groupBy("cell", "site_categories")
        .agg(F.sum("weight"))
    )
    counts = sum_overlapping_weights(
        materialize(query_categories.toDF("group", "items"), "asked"),
        materialize(competitor_weights.toDF("group", "items", "weight"), "offered"),
    ).toDF("cell", "categories", "weight")
    return skew_join(search_result.covered, counts, ["cell", "categories"]).select(
        "spot", "weight"
    )


def _find_nearest_competitors(
    probes: DataFrame, competitors: DataFrame, radius_m: float, crowded_sites: int
) -> DataFrame:
    """Return candidate distances per `spot`, including its nearest competitor in each category."""
    sites = (
        competitors.select(
            F.explode("site_categories").alias("category"), "site_point", "weight"
        )
        .groupBy("category", "site_point")
        .agg(F.sum("weight").alias("weight"))
    )
    category_probes = probes.select(
        "spot", "point", "is_open", F.explode("categories").alias("category")
    )
    candidates = proximity.find_nearest_candidates(
        materialize(category_probes),
        materialize(sites),
        ["category"],
        radius_m,
        crowded_sites,
    )
    is_self_match = F.col("is_open") & (F.col("point") == F.col("site_point"))
    return candidates.filter(F.col("weight") > is_self_match.cast("int")).select(
        "spot", "distance_m"
    )
