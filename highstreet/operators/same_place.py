"""Entity resolution for listings: match nearby listings whose names are within one edit.

Names are normalised to lowercase letters and digits before comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highstreet.functions import geo
from highstreet.operators import graph, proximity
from highstreet.operators.adjacency import build_simple_edges
from highstreet.operators.ranking import numbered, top_n_per_group
from highstreet.operators.skew import skew_join, repartition_small_scan
from highstreet.workspace import materialize

# Cell width as a multiple of the radius. At this size, most listings only search their own cell.
_CELL_RADII = 16


def find_duplicate_candidates(businesses: DataFrame, radius_m: float) -> DataFrame:
    """Return (`variant`, `listing`) rows in which any two matching listings share a variant.

    Names one edit apart become equal after deleting at most one character from each, so the
    blocking key combines these deletion variants with the grid cell. A dense area of dissimilar
    names produces no rows.
    """
    normalised_name = F.regexp_replace(F.lower("name"), "[^a-z0-9]+", "").alias("name")
    listings = (
        repartition_small_scan(businesses)
        .filter(F.col("business_id").isNotNull() & geo.has_valid_coordinates())
        .select("business_id", normalised_name, geo.point().alias("point"))
        .filter(F.col("name") != "")
    )
    cell_size_m = _CELL_RADII * radius_m
    variants = (
        listings.withColumn(
            "cell",
            F.explode(
                geo.grid_cells_within_radius(F.col("point"), radius_m, cell_size_m)
            ),
        )
        .withColumn("deleted", F.explode(F.sequence(F.lit(1), F.length("name") + 1)))
        .select(
            F.xxhash64("cell", F.overlay("name", F.lit(""), "deleted", 1)).alias(
                "variant"
            ),
            F.struct(*listings.columns).alias("listing"),
        )
    )
    id_hash = F.xxhash64("listing.business_id")
    blocks = variants.groupBy("variant").agg(
        (F.min(id_hash) < F.max(id_hash)).alias("shared")
    )
    return materialize(
        skew_join(variants, blocks.filter("shared"), "variant", "left_semi").distinct(),
        "suspects",
    )


def place_ids(
    businesses: DataFrame,
    radius_m: float,
    crowded_sites: int = proximity.DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Map each `business_id` to a canonical `place_id` shared by all its transitive matches.

    The canonical ID is the one with the highest review count, with ties broken by lowest ID.
    Matching pairs are not all enumerated, which avoids quadratic cost for heavily duplicated places.
    """
    nodes = numbered(
        businesses.filter(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(F.max("review_count").alias("review_count")),
        "node",
    ).rows
    candidates = (
        find_duplicate_candidates(businesses, radius_m).select("listing.*").distinct()
    )
    points = materialize(
        _explode_name_patterns(skew_join(candidates, nodes, "business_id")), "patterns"
    )
    edges = proximity.build_connectivity_edges(
        points, ["pattern"], radius_m, crowded_sites
    )
    components = graph.connected_components(build_simple_edges(edges))
    members = skew_join(nodes, components, "node", "left")
    members = members.withColumn("label", F.coalesce("label", "node"))
    canonical_ids = top_n_per_group(
        members, ["label"], [F.desc("review_count"), "business_id"], 1
    )
    canonical_ids = canonical_ids.select(
        "label", F.col("business_id").alias("place_id")
    )
    return skew_join(members, canonical_ids, "label").select("business_id", "place_id")


def _explode_name_patterns(listings: DataFrame) -> DataFrame:
    """Emit a row for each `pattern` made by substituting or inserting one wildcard in the name.

    Two names share a pattern if and only if they are at most one edit apart.
    """
    pattern = F.overlay("name", F.lit("*"), "at", "replaced")
    return (
        listings.withColumn("replaced", F.explode(F.lit([0, 1])))
        .withColumn(
            "at",
            F.explode(F.sequence(F.lit(1), F.length("name") + 1 - F.col("replaced"))),
        )
        .select(F.unhex(F.md5(pattern)).alias("pattern"), "node", "point")
    )
