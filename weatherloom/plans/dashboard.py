"""Dashboard tiles and the supporting queries on countries, continents, trends and seasons."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from weatherloom.dataset import open_data
from weatherloom.functions.dates import STUDY_DATE_RANGE
from weatherloom.functions.readings import TEMPERATURES
from weatherloom.operators import dashboard
from weatherloom.sources.inputs import Inputs


def mean_tmax_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return each country's mean maximum temperature from 2020 to 2024 (the first tile)."""
    data = open_data(spark, folder).between(*STUDY_DATE_RANGE).only("TMAX")
    return dashboard.country_means(data.station_totals())


def mean_tmax_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean maximum temperature over all dates at country, continent and global level."""
    return dashboard.level_means(open_data(spark, folder).only("TMAX").country_totals())


def hottest_coldest_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five hottest and five coldest countries from 2020 to 2024."""
    data = open_data(spark, folder).between(*STUDY_DATE_RANGE).only("TMAX")
    return dashboard.rank_countries(data.country_totals())


def yearly_trend_global(spark: SparkSession, folder: str) -> DataFrame:
    """Return the global trend in mean maximum and minimum temperatures from 2020 to 2024."""
    data = open_data(spark, folder).between(*STUDY_DATE_RANGE).only(*TEMPERATURES)
    return dashboard.global_trend(data.station_totals("measurement_year"))


def yearly_trend_by_continent(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean maximum temperature by continent and year (the second tile)."""
    return dashboard.continent_trend(open_data(spark, folder).only("TMAX").summary)


def extreme_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the highest and lowest temperature per continent and country, with location and date."""
    data = open_data(spark, folder).only(*TEMPERATURES)
    return dashboard.extreme_records(data.staged_measurements, data.staged_stations)


def seasonality_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize temperatures by continent and calendar month."""
    return dashboard.seasonality(
        open_data(spark, folder).only(*TEMPERATURES).country_totals("measurement_month")
    )


def season_means(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean and spread of temperatures by continent and local season."""
    return dashboard.season_means(
        open_data(spark, folder).only(*TEMPERATURES).station_totals("measurement_month")
    )


def rolling_country_tmax(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trailing 30-day rolling average of each country's daily mean maximum temperature."""
    return dashboard.rolling_country_means(
        open_data(spark, folder).only("TMAX").summary
    )


def filtered_dashboard_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute both tiles for every saved filter from the daily summary."""
    summary = open_data(spark, folder).only("TMAX").summary
    return dashboard.filtered_tiles(
        summary, Inputs(spark, folder).read("dashboard_filters")
    )


def fact_extract(
    spark: SparkSession,
    folder: str,
    countries: Collection[str] = ("IN", "US", "UK"),
    continents: Collection[str] = ("Asia", "North America"),
    elements: Collection[str] = ("TMAX",),
    start: date | None = date(2022, 1, 1),
    end: date | None = date(2022, 12, 31),
) -> DataFrame:
    """Return the fact rows matching a dashboard selection. An empty list or a ``None`` bound applies no filter."""
    data = open_data(spark, folder).between(start, end).only(*elements)
    return dashboard.filter_by_region(data.fact, countries, continents)
