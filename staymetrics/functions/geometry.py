"""Geospatial helpers using Earth-centred Cartesian coordinates, in metres.

Chord distance preserves the ordering of great-circle distance, and a 3D grid has no discontinuity
at the antimeridian and no distortion at the poles.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Check whether ``latitude`` and ``longitude`` are in range and not the placeholder (0, 0)."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    in_range = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def to_cartesian(latitude: Column, longitude: Column) -> Column:
    """Convert latitude and longitude to an (x, y, z) struct. Longitude is ignored at the poles."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(F.when(F.abs(latitude) < 90, longitude).otherwise(0))
    return F.struct(
        (EARTH_RADIUS_M * F.cos(lat_rad) * F.cos(lon_rad)).alias("x"),
        (EARTH_RADIUS_M * F.cos(lat_rad) * F.sin(lon_rad)).alias("y"),
        (EARTH_RADIUS_M * F.sin(lat_rad)).alias("z"),
    )


def build_axis_struct(component_fn: Callable[[str], Column]) -> Column:
    """Build an (x, y, z) struct by calling ``component_fn`` for each axis."""
    return F.struct(*(component_fn(axis).alias(axis) for axis in AXES))


def length(component_fn: Callable[[str], Column]) -> Column:
    """Return the Euclidean norm of the vector whose components are given by ``component_fn``."""
    x_sq, y_sq, z_sq = (F.pow(component_fn(axis), 2) for axis in AXES)
    return F.sqrt(x_sq + y_sq + z_sq)


def chord_distance(point_a: Column, point_b: Column) -> Column:
    """Return the Euclidean distance between two points."""
    return length(lambda axis: point_a[axis] - point_b[axis])


def arc_to_chord(arc_m: float) -> float:
    """Convert a great-circle distance to a chord distance."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_m / (2 * EARTH_RADIUS_M))


def chord_to_arc(chord_m: Column) -> Column:
    """Convert a chord distance to a great-circle distance."""
    return 2 * EARTH_RADIUS_M * F.asin(chord_m / (2 * EARTH_RADIUS_M))


def grid_cell(point: Column, cell_size: Column | float) -> Column:
    """Return the index of the 3D grid cell that contains the point."""
    return build_axis_struct(lambda axis: F.floor(point[axis] / cell_size))
