"""Inverse-distance weighted interpolation of daily weather onto a one-degree grid, for places without a station."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    degrees,
    explode,
    expr,
    floor,
    greatest,
    lit,
    radians,
    sequence,
    when,
)

from weatherloom.functions import geo
from weatherloom.operators.joins import repartition_for_fanout

ELEMENTS = ("TMAX", "TMIN", "PRCP")


def interpolate(
    daily_df: DataFrame,
    positions: DataFrame,
    radius_m: int = 100_000,
    min_distance_m: int = 1_000,
) -> DataFrame:
    """Compute the weighted mean per cell, day and element over stations within ``radius_m`` of the cell centre.

    Weights are inverse squared distances, with distances clamped to at least ``min_distance_m``. Distances
    are computed once per station and cell, and daily rows are joined only to their station's few nearby cells.
    """
    station_cells = cells_within_radius(positions, radius_m)
    weights = station_cells.withColumn(
        "weight", 1 / F.pow(greatest("distance_m", lit(min_distance_m)), 2)
    )
    agg_exprs, stack_rows = [], []
    for element in ELEMENTS:
        value_col = element.lower()
        agg_exprs.append(expr(f"count({value_col}) AS {value_col}_count"))
        agg_exprs.append(
            expr(
                f"sum({value_col} * weight) / sum(nvl2({value_col}, weight, NULL)) AS {value_col}_mean"
            )
        )
        stack_rows.append(f"'{element}', {value_col}_count, {value_col}_mean")
    group_cols = ("cell_lat", "cell_lon", "measurement_date")
    return (
        daily_df.join(repartition_for_fanout(weights, ["station_id"]), "station_id")
        .groupBy(*group_cols)
        .agg(*agg_exprs)
        .selectExpr(
            *group_cols,
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (element, station_count, value_estimate)",
        )
        .filter("station_count > 0")
    )


def cells_within_radius(positions: DataFrame, radius_m: int) -> DataFrame:
    """Pair each station with every cell whose centre is at most ``radius_m`` away, including the ``distance_m``.

    Only cells in the circle's bounding box are checked. Near a pole the box spans all longitudes.
    """
    lat_delta = math.degrees((radius_m + 1) / geo.EARTH_RADIUS_M)
    lon_delta = degrees(
        asin(math.sin(math.radians(lat_delta)) / cos(radians("latitude")))
    )
    lat_range = sequence(
        floor(col("latitude") - lat_delta), floor(col("latitude") + lat_delta)
    )
    lon_range = when(
        F.abs("latitude") + lat_delta >= 90, sequence(lit(-180), lit(179))
    ).otherwise(
        sequence(
            floor(col("longitude") - lon_delta), floor(col("longitude") + lon_delta)
        )
    )
    centres = (
        positions.withColumns(geo.cartesian())
        .withColumn("row", explode(lat_range))
        .filter("row BETWEEN -90 AND 89")
        .withColumn("column", explode(lon_range))
        .withColumn("cell_lat", col("row").cast("int"))
        .withColumn("cell_lon", geo.wrap_longitude(col("column")).cast("int"))
        .withColumns(
            {"latitude": col("cell_lat") + 0.5, "longitude": col("cell_lon") + 0.5}
        )
    )
    chord_sq = geo.squared_length(
        [col(axis) - centre for axis, centre in geo.cartesian().items()]
    )
    distances = centres.select(
        "station_id",
        "cell_lat",
        "cell_lon",
        geo.great_circle_metres(chord_sq).alias("distance_m"),
    )
    return distances.filter(col("distance_m") <= radius_m)
