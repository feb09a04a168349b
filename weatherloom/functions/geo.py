"""Geospatial expressions for a spherical Earth model.

Distances are computed from Earth-centred Cartesian coordinates in metres. Chord (straight-line)
distance ranks pairs in the same order as great-circle distance, and a 3D grid has no
discontinuity at the poles or the antimeridian.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    least,
    lit,
    pmod,
    radians,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def cartesian() -> dict[str, Column]:
    """Convert ``latitude`` and ``longitude`` to ``x``, ``y`` and ``z``. At a pole, all longitudes map to one point."""
    latitude = radians("latitude")
    longitude = radians("longitude")
    xy_radius = when(F.abs("latitude") == 90, 0.0).otherwise(
        cos(latitude) * EARTH_RADIUS_M
    )
    # Adding zero normalizes -0.0 to 0.0.
    return {
        "x": xy_radius * cos(longitude) + 0.0,
        "y": xy_radius * sin(longitude) + 0.0,
        "z": sin(latitude) * EARTH_RADIUS_M + 0.0,
    }


def squared_length(components: Sequence[Column]) -> Column:
    """Return the squared length of a vector."""
    first_square, *other_squares = (component * component for component in components)
    return sum(other_squares, first_square)


def chord_threshold(distance_m: int) -> float:
    """Return the chord length below which the great-circle distance rounds to at most ``distance_m``."""
    angle = min((distance_m + 0.5) / EARTH_RADIUS_M, math.pi)
    return 2 * EARTH_RADIUS_M * math.sin(angle / 2)


def great_circle_metres(squared_chord: Column) -> Column:
    """Convert a squared chord length to great-circle distance, rounded to the nearest metre."""
    half_angle = asin(least(sqrt(squared_chord) / (2 * EARTH_RADIUS_M), lit(1.0)))
    return floor(half_angle * (2 * EARTH_RADIUS_M) + 0.5).cast("int")


def cell_latitude(cell_size_deg: int) -> Column:
    """Return the southern edge of a position's grid cell. The North Pole maps to the northernmost row."""
    return (
        least(
            floor(col("latitude") / cell_size_deg) * cell_size_deg,
            lit(90 - cell_size_deg),
        )
        .cast("int")
        .alias("cell_lat")
    )


def cell_longitude(cell_size_deg: int) -> Column:
    """Return the western edge of a position's grid cell. Longitude 180 wraps to the cell at -180."""
    return (
        wrap_longitude(floor(col("longitude") / cell_size_deg) * cell_size_deg)
        .cast("int")
        .alias("cell_lon")
    )


def wrap_longitude(longitude: Column) -> Column:
    """Normalize a longitude in degrees to the range [-180, 180)."""
    return pmod(longitude + 180, lit(360)) - 180
