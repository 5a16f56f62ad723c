"""Great-circle distances and a spatial grid index for radius searches.

The grid uses cubic cells in Earth-centred Cartesian coordinates rather than degrees, so it needs no
special cases at the poles or the antimeridian.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Check that `latitude` and `longitude` are not null, NaN or out of range."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def point(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> Column:
    """Convert latitude and longitude in degrees to Earth-centred (x, y, z) in metres."""
    latitude = F.radians(latitude)
    longitude = F.radians(longitude)
    return F.struct(
        (EARTH_RADIUS_M * F.cos(latitude) * F.cos(longitude)).alias("x"),
        (EARTH_RADIUS_M * F.cos(latitude) * F.sin(longitude)).alias("y"),
        (EARTH_RADIUS_M * F.sin(latitude)).alias("z"),
    )


def distance_m(point_a: Column, point_b: Column) -> Column:
    """Return the great-circle distance between two points in metres."""
    return _great_circle_distance([point_a[axis] - point_b[axis] for axis in AXES])


def distance_bounds_m(
    origin: Column, box_min: Column, box_max: Column
) -> tuple[Column, Column]:
    """Return the minimum and maximum distance from `origin` to a point in the bounding box."""
    gaps = [
        (box_min[axis] - origin[axis], origin[axis] - box_max[axis]) for axis in AXES
    ]
    min_distance = _great_circle_distance(
        [F.greatest(below, above, F.lit(0.0)) for below, above in gaps]
    )
    max_distance = _great_circle_distance(
        [F.least(below, above) for below, above in gaps]
    )
    return min_distance, max_distance


def grid_cell(origin: Column, side_m: float) -> Column:
    """Return the grid cell that contains the point."""
    return _cell_struct(side_m, *(F.floor(origin[axis] / side_m) for axis in AXES))


def grid_cells_within_radius(origin: Column, radius_m: float, side_m: float) -> Column:
    """Return the candidate cells for a radius search, at most eight if side_m >= 2 * radius_m."""
    axis_ranges = [
        F.sequence(
            F.floor((origin[axis] - radius_m) / side_m),
            F.floor((origin[axis] + radius_m) / side_m),
        )
        for axis in AXES
    ]

    def build_row(x: Column, y: Column) -> Column:
        return F.transform(axis_ranges[2], lambda z: _cell_struct(side_m, x, y, z))

    def build_layer(x: Column) -> Column:
        return F.flatten(F.transform(axis_ranges[1], lambda y: build_row(x, y)))

    return F.flatten(F.transform(axis_ranges[0], build_layer))


def _cell_struct(side_m: float, x: Column, y: Column, z: Column) -> Column:
    return F.struct(
        F.lit(float(side_m)).alias("side"), x.alias("x"), y.alias("y"), z.alias("z")
    )


def _great_circle_distance(offsets: list[Column]) -> Column:
    """Convert the per-axis `offsets` between two points to their great-circle distance."""
    x, y, z = offsets
    half_chord = F.sqrt(x * x + y * y + z * z) / (2 * EARTH_RADIUS_M)
    return 2 * EARTH_RADIUS_M * F.asin(F.least(half_chord, F.lit(1.0)))
