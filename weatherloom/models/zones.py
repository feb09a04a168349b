"""Climate zones: k-means over each station's twelve monthly means of the maximum temperature.

Lloyd iterations run on Spark over all stations and collect only per-zone aggregates. To initialize the
centroids, Spark first averages the stations on a coarse climate grid, and the best of several k-means
restarts on those averages is used. This keeps the iteration count low and, unlike MLlib's random
initialization, makes the zones independent of the input partitioning.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    count_if,
    desc,
    element_at,
    expr,
    lit,
    sqrt,
)

from weatherloom.functions.numbers import clamp
from weatherloom.functions.readings import exact_mean
from weatherloom.operators.series import COMPLETE_MONTH_DAYS
from weatherloom.session import materialize

MONTHS = 12
NUM_RESTARTS = 24

# Clustering has converged once at most this fraction of stations would be reassigned.
CONVERGENCE_TOLERANCE = 0.005

_ANNUAL_MEAN = f"aggregate(profile, 0D, (total, mean) -> total + mean) / {MONTHS}"

# The climate grid bins stations by annual mean, July minus January, and October minus April.
# It has 51 * 41 * 5 cells, regardless of the number of stations.
_GRID = (
    clamp(f"rint({_ANNUAL_MEAN} / 2)", 25),
    clamp("rint((profile[6] - profile[0]) / 4)", 20),
    clamp("rint((profile[9] - profile[3]) / 8)", 2),
)

# Restarts only select the initial centroids, so they can stop at this limit without converging.
_MAX_RESTART_ITERATIONS = 100


def station_profiles(daily_readings: DataFrame) -> DataFrame:
    """Return the ``profile`` of each station with enough days in every calendar month, pooled across years."""
    monthly_means = (
        daily_readings.repartition("station_id")
        .groupBy("station_id", F.month("measurement_date").alias("month"))
        .agg(exact_mean("tmax").alias("mean_tmax"), F.count("tmax").alias("days"))
        .filter(col("days") >= COMPLETE_MONTH_DAYS)
    )
    means_sql = ", ".join(
        f"max(if(month = {month + 1}, mean_tmax, NULL))" for month in range(MONTHS)
    )
    profiles = monthly_means.groupBy("station_id").agg(
        expr(f"array({means_sql}) AS profile"), F.count("*").alias("months")
    )
    return profiles.filter(col("months") == MONTHS).drop("months")


def climate_zones(profiles: DataFrame, count: int = 6) -> DataFrame:
    """Return each station's ``zone``, numbered from 1, and its ``distance`` from that zone's centroid.

    There are fewer than ``count`` zones only if there are fewer distinct profiles.
    """
    profiles = materialize(profiles, "profiles")
    assignment_centroids = centroids = _initial_centroids(profiles, count)
    if len(assignment_centroids):
        assignment_centroids, centroids = _run_lloyd_iterations(
            profiles, assignment_centroids
        )
    return profiles.select(
        "station_id",
        expr(_ANNUAL_MEAN).alias("annual_mean"),
        _nearest_zone(assignment_centroids).alias("zone"),
        sqrt(
            element_at(
                _squared_distances(centroids), _nearest_zone(assignment_centroids)
            )
        ).alias("distance"),
    )


def _run_lloyd_iterations(
    profiles: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm. Return the centroids used for the final assignment and the resulting zone means."""
    previous_centroids = None
    while True:
        is_reassigned = (
            lit(True)
            if previous_centroids is None
            else col("zone") != _nearest_zone(previous_centroids)
        )
        zones = (
            profiles.withColumn("zone", _nearest_zone(centroids))
            .groupBy("zone")
            .agg(
                _mean_profile(),
                F.count("*").alias("stations"),
                count_if(is_reassigned).alias("moved"),
            )
            .collect()
        )
        if sum(zone.moved for zone in zones) <= CONVERGENCE_TOLERANCE * sum(
            zone.stations for zone in zones
        ):
            return previous_centroids, centroids
        new_centroids = np.array([zone.mean for zone in sorted(zones)])
        if len(new_centroids) < len(centroids):
            previous_centroids = None
            centroids = _add_farthest_centroids(profiles, new_centroids, len(centroids))
        elif np.allclose(new_centroids, centroids, rtol=0, atol=1e-9):
            return centroids, new_centroids
        else:
            previous_centroids = centroids
            centroids = new_centroids


def _initial_centroids(profiles: DataFrame, count: int) -> np.ndarray:
    """Return the centroids of the best k-means restart on the climate grid, sorted from coldest to hottest."""
    cells = sorted(
        profiles.groupBy(*map(expr, _GRID))
        .agg(_mean_profile(), F.count("*").alias("stations"))
        .collect()
    )
    centroids = points = np.array([cell.mean for cell in cells]).reshape(-1, MONTHS)
    if len(points) > count:
        weights = np.array([cell.stations for cell in cells], dtype=float)
        rng = np.random.default_rng(0)
        candidates = (
            _run_weighted_kmeans(points, weights, count, rng)
            for _ in range(NUM_RESTARTS)
        )
        centroids = min(
            candidates,
            key=lambda candidate: weights
            @ _pairwise_squared_distances(points, candidate).min(axis=1),
        )
    elif cells:
        centroids = _add_farthest_centroids(profiles, points, count)
    return centroids[np.argsort(centroids.sum(axis=1), kind="stable")]


def _add_farthest_centroids(
    profiles: DataFrame, centroids: np.ndarray, count: int
) -> np.ndarray:
    """Add centroids by farthest-first traversal until there are ``count`` or no distinct profiles remain."""
    while len(centroids) < count:
        min_squared_distance = array_min(_squared_distances(centroids)).alias("misfit")
        farthest = (
            profiles.select("profile", min_squared_distance)
            .orderBy(desc("misfit"), "profile")
            .first()
        )
        if farthest.misfit < 1e-18:
            break
        centroids = np.vstack([centroids, farthest.profile])
    return centroids


def _mean_profile() -> Column:
    return expr(
        f"array({', '.join(f'avg(profile[{month}])' for month in range(MONTHS))}) AS mean"
    )


def _squared_distances(centroids: np.ndarray) -> Column:
    def squared_distance_sql(centroid: list[float]) -> str:
        return " + ".join(
            f"pow(profile[{month}] - {mean!r}D, 2)"
            for month, mean in enumerate(centroid)
        )

    return expr(
        f"cast(array({', '.join(map(squared_distance_sql, centroids.tolist()))}) AS array<double>)"
    )


def _nearest_zone(centroids: np.ndarray) -> Column:
    squared_distances = _squared_distances(centroids)
    return array_position(squared_distances, array_min(squared_distances)).cast("int")


def _run_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Run k-means++ (Arthur and Vassilvitskii, 2007) once on weighted points and return the centroids."""
    centroids = points[:0]
    for _ in range(count):
        sampling_weights = (
            weights * _pairwise_squared_distances(points, centroids).min(axis=1)
            if len(centroids)
            else weights
        )
        centroids = np.vstack(
            [
                centroids,
                points[
                    rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
                ],
            ]
        )
    for _ in range(_MAX_RESTART_ITERATIONS):
        member_weights = (
            _pairwise_squared_distances(points, centroids).argmin(axis=1)
            == np.arange(count)[:, None]
        ) * weights
        cluster_sizes = member_weights.sum(axis=1, keepdims=True)
        previous_centroids = centroids
        centroids = np.where(
            cluster_sizes > 0,
            member_weights @ points / np.maximum(cluster_sizes, 1),
            centroids,
        )
        if np.array_equal(previous_centroids, centroids):
            break
    return centroids


def _pairwise_squared_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    return ((points[:, None, :] - centroids) ** 2).sum(axis=2)
