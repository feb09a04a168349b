"""Climate reports: anomalies, trends, indices and extremes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weatherloom.dataset import open_data
from weatherloom.functions.dates import STUDY_DATE_RANGE
from weatherloom.functions.readings import TEMPERATURES
from weatherloom.operators import anomalies, extremes, indices


def monthly_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's monthly maximum temperature anomaly relative to its own normal."""
    return anomalies.monthly_anomalies(open_data(spark, folder).complete_months)


def gridded_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly anomalies to a five-degree grid, so that dense networks don't dominate maps."""
    data = open_data(spark, folder)
    return anomalies.gridded_anomalies(
        anomalies.monthly_anomalies(data.complete_months), data.positions
    )


def global_anomaly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the area-weighted monthly anomaly, globally and per hemisphere."""
    return anomalies.regional_series(gridded_anomalies(spark, folder))


def station_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's temperature trend from 2020 to 2024, with its standard error."""
    months = open_data(spark, folder).between(*STUDY_DATE_RANGE).complete_months
    return anomalies.station_trends(anomalies.monthly_anomalies(months))


def country_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each country's typical monthly precipitation, using only nearly complete station-months."""
    data = open_data(spark, folder)
    return indices.country_precipitation(
        data.only("PRCP").station_months, data.staged_stations
    )


def annual_temperature_indices(spark: SparkSession, folder: str) -> DataFrame:
    """Return frost, ice, summer and tropical day counts and heating and cooling degree days per station and year."""
    return indices.temperature_indices(
        open_data(spark, folder).only(*TEMPERATURES).station_days
    )


def annual_precipitation_indices(spark: SparkSession, folder: str) -> DataFrame:
    """Return total precipitation, its one-day and five-day maxima, and the longest dry spell per station and year."""
    return indices.precipitation_indices(
        open_data(spark, folder).only("PRCP").station_days
    )


def precipitation_deficits(spark: SparkSession, folder: str) -> DataFrame:
    """Find the three-month windows in which a station's precipitation was below 75% of normal."""
    return anomalies.precipitation_deficits(
        open_data(spark, folder).only("PRCP").station_months
    )


def growing_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's frost-free seasons, from the last spring frost to the first autumn frost."""
    data = open_data(spark, folder)
    return indices.growing_seasons(data.only("TMIN").station_days, data.positions)


def snow_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return snowfall, snow cover days, first and last cover dates, and maximum depth per station and season."""
    data = open_data(spark, folder)
    return indices.snow_seasons(data.only("SNOW", "SNWD").station_days, data.positions)


def heat_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive days that are unusually hot for the station and time of year."""
    return extremes.heat_waves(open_data(spark, folder).only("TMAX").station_days)


def regional_heat_events(spark: SparkSession, folder: str) -> DataFrame:
    """Group hot days that are connected in space and time into events, with their duration and extent."""
    data = open_data(spark, folder)
    return extremes.regional_heat_events(
        extremes.hot_cell_days(data.only("TMAX").station_days, data.positions)
    )


def record_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find the days on which a station broke its own record high or low for the calendar month."""
    return extremes.record_days(
        open_data(spark, folder).only(*TEMPERATURES).station_days
    )


def top_extreme_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return each country's ten hottest, coldest, wettest and snowiest station-days."""
    data = open_data(spark, folder).only(*extremes.RANKED_ELEMENTS)
    return extremes.top_extreme_days(data.staged_measurements, data.staged_stations)
