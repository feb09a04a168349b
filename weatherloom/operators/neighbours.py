"""Exact k-nearest-neighbour search on the sphere, avoiding an all-pairs comparison in dense areas.

A fixed grid would compare every pair of points in a dense cell. Instead each site (a distinct
location) gets its own search radius, derived from the smallest enclosing cube with enough
candidates, and then searches a grid with cubes of about that size. The radius ranges from metres
in a dense cluster to the maximum for an isolated site, so both check a few dozen candidates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    sequence,
    sqrt,
)

from weatherloom.functions.geo import (
    AXES,
    cartesian,
    chord_threshold,
    squared_length,
    great_circle_metres,
)
from weatherloom.operators.joins import join_lookup, repartition_for_fanout
from weatherloom.operators.ranking import top_rows
from weatherloom.session import materialize

_CUBE_KEY = ["level", "cube_x", "cube_y", "cube_z"]

# Candidates this much farther than the k-th neighbour can still tie with it after rounding.
_ROUNDING_SLACK_M = 1.001


def nearest_stations(
    positions: DataFrame,
    candidates: DataFrame | None = None,
    count: int = 5,
    radius_m: int = 100_000,
) -> DataFrame:
    """Find each station's ``count`` nearest other stations within ``radius_m``, ranked by whole metres, then id.

    Both inputs have one row per ``station_id``, with ``latitude`` and ``longitude``. Neighbours are
    taken from ``candidates``, which defaults to the stations themselves.
    """
    stations = materialize(_to_cartesian_points(positions), "stations")
    # Fetch one extra neighbour, as a station may match itself.
    k = count + 1
    # Co-located stations tie on distance, so only the lowest ids at each site can ever be selected.
    candidate_points = top_rows(
        stations if candidates is None else _to_cartesian_points(candidates),
        AXES,
        ["station_id"],
        k,
    ).drop("place")

    max_chord = chord_threshold(radius_m)
    levels = range(1, max(1, math.ceil(math.log2(max_chord))) + 1)
    candidates_by_cube = _assign_cubes(
        repartition_for_fanout(candidate_points, AXES), levels
    )
    sites = _search_radii(
        repartition_for_fanout(stations.select(*AXES).distinct(), AXES),
        candidates_by_cube,
        levels,
        k,
        max_chord,
    )

    nearest = top_rows(
        _candidates_within_radius(
            repartition_for_fanout(sites, AXES), candidates_by_cube
        ),
        AXES,
        ["distance_m", "neighbour_id"],
        k,
    )
    neighbours_by_site = nearest.groupBy(*AXES).agg(
        expr("sort_array(collect_list(struct(distance_m, neighbour_id))) AS found")
    )

    neighbours = F.slice(
        F.filter("found", lambda match: match.neighbour_id != col("station_id")),
        1,
        count,
    )
    return (
        join_lookup(stations, neighbours_by_site, AXES, spread_by=["station_id"])
        .select("station_id", posexplode(neighbours))
        .select(
            "station_id",
            (col("pos") + 1).alias("place"),
            "col.neighbour_id",
            "col.distance_m",
        )
    )


def _to_cartesian_points(positions: DataFrame) -> DataFrame:
    return positions.withColumns(cartesian()).select("station_id", *AXES)


def _cube_index(coordinate: Column) -> Column:
    """Return the grid index along one axis, for cubes with sides of 2**level metres."""
    return call_function("shiftright", floor(coordinate), col("level")).cast("int")


def _assign_cubes(points: DataFrame, levels: range) -> DataFrame:
    """Explode each point into one row per grid level, with the indices of its enclosing cube."""
    by_level = points.withColumn(
        "level", explode(sequence(lit(levels[0]), lit(levels[-1])))
    )
    return by_level.withColumns(
        {f"cube_{axis}": _cube_index(col(axis)) for axis in AXES}
    )


def _search_radii(
    sites: DataFrame,
    candidates_by_cube: DataFrame,
    levels: range,
    k: int,
    max_chord: float,
) -> DataFrame:
    """Compute a search radius (``reach``) per site that covers ``k`` candidates, capped at ``max_chord``."""
    dense_cubes = (
        candidates_by_cube.groupBy(*_CUBE_KEY)
        .agg(
            F.count("*").alias("members"),
            *(F.min(axis).alias(f"low_{axis}") for axis in AXES),
            *(F.max(axis).alias(f"high_{axis}") for axis in AXES),
        )
        .filter(col("members") >= k)
    )
    far_corner_distance = sqrt(
        squared_length(
            [
                greatest(
                    col(axis) - col(f"low_{axis}"), col(f"high_{axis}") - col(axis)
                )
                for axis in AXES
            ]
        )
    )
    return (
        join_lookup(
            _assign_cubes(sites, levels),
            dense_cubes,
            _CUBE_KEY,
            spread_by=AXES,
            how="left",
        )
        .groupBy(*AXES)
        .agg(
            least(F.min(far_corner_distance) + _ROUNDING_SLACK_M, lit(max_chord)).alias(
                "reach"
            )
        )
    )


def _candidates_within_radius(
    sites: DataFrame, candidates_by_cube: DataFrame
) -> DataFrame:
    """Join each site to all candidates within its search radius, probing up to 27 cubes of at least that size."""
    radius = col("reach")
    probes = sites.withColumn("level", greatest(ceil(log2(radius)), lit(1)).cast("int"))
    for axis in AXES:
        cube_indices = sequence(
            _cube_index(col(axis) - radius), _cube_index(col(axis) + radius)
        )
        probes = probes.withColumn(f"cube_{axis}", explode(cube_indices))

    column_renames = {
        "station_id": "neighbour_id",
        **{axis: f"other_{axis}" for axis in AXES},
    }
    squared_chord = squared_length([col(axis) - col(f"other_{axis}") for axis in AXES])
    # Force a sort-merge join: the optimizer ignores the per-level explode, so it would underestimate and broadcast.
    return (
        probes.join(
            candidates_by_cube.withColumnsRenamed(column_renames).hint("merge"),
            _CUBE_KEY,
        )
        .filter(squared_chord < radius * radius)
        .select(
            *AXES,
            "neighbour_id",
            great_circle_metres(squared_chord).alias("distance_m"),
        )
    )
