"""Fast, sketch-based approximations for queries that don't need exact results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weatherloom.dataset import open_data
from weatherloom.operators import sketches


def approx_active_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct reporting stations by country and file year, with subtotals for each and a grand total."""
    return sketches.active_stations(open_data(spark, folder).raw_observations)


def approx_rolling_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct reporting stations per continent and day over a trailing 30-day window."""
    data = open_data(spark, folder)
    return sketches.rolling_stations(
        data.staged_measurements, data.staged_stations, data.summary
    )


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the central and tail quantiles of each element by continent."""
    return sketches.value_quantiles(open_data(spark, folder).fact)


def approx_heavy_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: stations with a disproportionate share of a yearly file's rows."""
    return sketches.heavy_hitter_stations(open_data(spark, folder).raw_observations)
