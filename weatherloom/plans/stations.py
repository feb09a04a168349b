"""Per-station time series and spatial relationships between stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weatherloom.dataset import open_data
from weatherloom.operators import audits, colocation, neighbours, series


def station_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per station and day, with a column for each main element."""
    return open_data(spark, folder).station_days


def station_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's monthly mean and extreme temperatures and precipitation totals."""
    return open_data(spark, folder).station_months


def station_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the period of record and completeness for each station and element."""
    return series.coverage(open_data(spark, folder).staged_measurements)


def network_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Count stations gained and lost per country and year, which indicates how reliable the unadjusted trend is."""
    return audits.network_turnover(open_data(spark, folder).staged_measurements)


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of a week or more in each station's time series."""
    return series.reporting_gaps(open_data(spark, folder).staged_measurements)


def fill_short_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate the maximum temperature across gaps of up to three days."""
    return series.interpolate_gaps(open_data(spark, folder).only("TMAX").station_days)


def nearest_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's five nearest neighbours within 100 km."""
    return neighbours.nearest_stations(open_data(spark, folder).positions)


def colocated_station_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group stations at nearly the same location, such as relocated stations or duplicate listings."""
    return colocation.colocated_groups(open_data(spark, folder).positions)
