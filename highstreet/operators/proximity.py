"""Radius search on an adaptive grid that avoids all-pairs comparisons in dense areas.

Sites are bucketed into grid cells, and each probe (query point) is compared with the sites in
nearby cells. Dense cells are handled differently. One that is entirely within the radius is
returned as a single match; otherwise it is recursively subdivided until its subcells are small
enough or out of range. Results are exact, and cost scales with the perimeter of the search circle
rather than its area.

Probes have a `point` column and sites a `site_point`; their other column names must not overlap.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from highstreet.functions import geo
from highstreet.operators.skew import skew_join, repartition_small_scan
from highstreet.workspace import ScratchTable, materialize

DENSE_CELL_THRESHOLD = 128
_DIVISIONS_PER_AXIS = 4
_MIN_CELL_SIZE_M = 0.001


@dataclass(frozen=True)
class RadiusSearchResult:
    """The sites within the radius of each probe, each represented exactly once.

    `opened` has the probe columns and a `cell` whose sites still need a distance check. `covered`
    has the probe columns and a `cell` whose sites are all in range, or is None if there are no such
    cells. `members` lists the sites in each `cell`.
    """

    opened: DataFrame
    covered: DataFrame | None
    members: DataFrame
    radius_m: float

    def pairs(self, keys: Sequence[str] = ()) -> DataFrame:
        """Join probes to the in-range sites in their `opened` cells, matching on `keys`."""
        return (
            skew_join(self.opened, self.members, [*keys, "cell"])
            .withColumn(
                "distance_m", geo.distance_m(F.col("point"), F.col("site_point"))
            )
            .filter(F.col("distance_m") <= self.radius_m)
            .drop("cell")
        )

    def pairs_by_item(self, probe_items: str, site_items: str) -> DataFrame:
        """Like `pairs`, but also join on each `item` shared by the two array columns."""
        opened = self.opened.withColumn("item", F.explode(probe_items))
        members = self.members.withColumn("item", F.explode(site_items))
        return replace(self, opened=opened, members=members).pairs(["item"])


def find_sites_within_radius(
    probes: DataFrame,
    sites: DataFrame,
    radius_m: float,
    crowded_sites: int = DENSE_CELL_THRESHOLD,
    site_items: str | None = None,
) -> RadiusSearchResult:
    """Find all sites within `radius_m` of each probe.

    When using `pairs_by_item`, pass the sites' array column as `site_items`. The item is then part
    of the join key, so a cell is dense only if too many of its sites share the same item. Sites
    with no items may be omitted.
    """
    return _search_grid(
        probes,
        sites,
        [],
        radius_m,
        crowded_sites,
        nearest_only=False,
        site_items=site_items,
    )


def find_nearest_candidates(
    probes: DataFrame,
    sites: DataFrame,
    keys: Sequence[str],
    radius_m: float,
    crowded_sites: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Return pairs matching on `keys` that include each probe's two nearest in-range sites.

    Two are needed because the nearest site may be the probe itself.
    """
    return _search_grid(
        probes, sites, keys, radius_m, crowded_sites, nearest_only=True
    ).pairs(keys)


def build_connectivity_edges(
    points: DataFrame,
    keys: Sequence[str],
    radius_m: float,
    crowded_sites: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Build (`node`, `neighbour`) edges that connect in-range points with matching `keys`.

    A covered cell's sites, and the points that cover it, link to a single representative site.
    This gives the same connected components as linking every in-range pair.
    """
    sites = points.withColumnsRenamed({"node": "neighbour", "point": "site_point"})
    result = _search_grid(
        points, sites, keys, radius_m, crowded_sites, nearest_only=False
    )
    edges = result.pairs(keys).select("node", "neighbour")
    if result.covered is None:
        return edges
    cell_keys = [*keys, "cell"]
    covered_cells = result.covered.select(*cell_keys).distinct()
    covered_sites = skew_join(
        result.members, covered_cells, cell_keys, "left_semi"
    ).select(*cell_keys, "neighbour")
    representatives = covered_sites.groupBy(*cell_keys).agg(
        F.min("neighbour").alias("neighbour")
    )
    cell_nodes = (
        result.covered.select(*cell_keys, "node").union(covered_sites).distinct()
    )
    return edges.unionByName(
        skew_join(cell_nodes, representatives, cell_keys).drop(*cell_keys)
    )


def _search_grid(
    probes: DataFrame,
    sites: DataFrame,
    keys: Sequence[str],
    radius_m: float,
    crowded_sites: int,
    nearest_only: bool,
    site_items: str | None = None,
) -> RadiusSearchResult:
    cell_size_m = max_cell_size_m = 2.0 * radius_m
    members = sites.withColumn(
        "parent", geo.grid_cell(F.col("site_point"), cell_size_m)
    )
    nearby_cells = geo.grid_cells_within_radius(F.col("point"), radius_m, cell_size_m)
    candidates = repartition_small_scan(probes).withColumn(
        "parent", F.explode(nearby_cells)
    )
    opened, covered, all_members = [], [], []

    while True:
        members = members.withColumn(
            "cell", geo.grid_cell(F.col("site_point"), cell_size_m)
        )
        all_members.append(members.drop("parent"))
        cells = ScratchTable(
            _compute_bounding_boxes(members, keys, site_items),
            "cells",
            fullest=F.max("sites"),
        )
        candidates = _filter_cells_within_radius(
            skew_join(candidates, cells.rows, [*keys, "parent"]), radius_m
        )
        if nearest_only:
            candidates = _prune_dominated_cells(candidates, probes.columns)
        if (
            cells.metrics["fullest"] or 0
        ) <= crowded_sites or cell_size_m < _MIN_CELL_SIZE_M:
            opened.append(candidates)
            break

        is_dense = F.col("sites") > crowded_sites
        is_covered = (F.col("farthest_m") <= radius_m) & (
            is_dense | F.lit(cell_size_m < max_cell_size_m)
        )
        is_covered = is_covered & F.lit(not nearest_only)
        level = ScratchTable(
            candidates,
            "visits",
            covered=F.count_if(is_covered),
            undecided=F.count_if(is_dense & ~is_covered),
        )
        if level.metrics["covered"]:
            covered.append(level.rows.filter(is_covered))
        opened.append(level.rows.filter(~is_dense & ~is_covered))
        if not level.metrics["undecided"]:
            break

        cell_as_parent = F.col("cell").alias("parent")
        candidates = level.rows.filter(is_dense & ~is_covered).select(
            *probes.columns, cell_as_parent
        )
        members = skew_join(
            members, cells.rows.filter(is_dense), [*keys, "cell"], "left_semi"
        )
        members = materialize(members.select(*sites.columns, cell_as_parent), "sites")
        cell_size_m /= _DIVISIONS_PER_AXIS

    def union_levels(levels: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, levels).select(*probes.columns, "cell")

    members = reduce(DataFrame.unionByName, all_members)
    return RadiusSearchResult(
        union_levels(opened),
        union_levels(covered) if covered else None,
        members,
        radius_m,
    )


def _compute_bounding_boxes(
    members: DataFrame, keys: Sequence[str], site_items: str | None
) -> DataFrame:
    """Compute each cell's site count (`sites`) and bounding box corners (`low`, `high`).

    With `site_items`, `sites` counts only the sites that have the cell's most frequent item.
    """
    cell_keys = [*keys, "parent", "cell"]
    corners = [
        F.struct(*(agg_fn(f"{name}.{axis}").alias(axis) for axis in geo.AXES)).alias(
            name
        )
        for name, agg_fn in (("low", F.min), ("high", F.max))
    ]
    points = members.withColumns(
        {"low": F.col("site_point"), "high": F.col("site_point")}
    )
    if site_items is None:
        return points.groupBy(*cell_keys).agg(F.count("*").alias("sites"), *corners)
    return (
        points.withColumn("item", F.explode(site_items))
        .groupBy(*cell_keys, "item")
        .agg(F.count("*").alias("sites"), *corners)
        .groupBy(*cell_keys)
        .agg(F.max("sites").alias("sites"), *corners)
    )


def _filter_cells_within_radius(candidates: DataFrame, radius_m: float) -> DataFrame:
    min_distance, max_distance = geo.distance_bounds_m(
        F.col("point"), F.col("low"), F.col("high")
    )
    with_distances = candidates.withColumns(
        {"nearest_m": min_distance, "farthest_m": max_distance}
    )
    return with_distances.filter(F.col("nearest_m") <= radius_m).drop(
        "parent", "low", "high"
    )


def _prune_dominated_cells(
    candidates: DataFrame, probe_columns: Sequence[str]
) -> DataFrame:
    """Drop cells entirely farther from the probe than another cell with at least two sites."""
    upper_bound = F.when(F.col("sites") > 1, F.col("farthest_m"))
    bounded = candidates.withColumn(
        "bound_m", F.min(upper_bound).over(Window.partitionBy(*probe_columns))
    )
    is_dominated = (F.col("nearest_m") > F.col("bound_m")).eqNullSafe(True)
    return bounded.filter(~is_dominated).drop("bound_m")
