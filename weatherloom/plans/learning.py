"""Reports that fit a model. Predictive models train only on the years before ``first_test_year``."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from weatherloom.dataset import open_data
from weatherloom.functions.dates import (
    STUDY_DATE_RANGE,
    STUDY_YEARS,
    DateRange,
    is_between,
)
from weatherloom.functions.readings import TEMPERATURES
from weatherloom.models import flags, forecast, homogenization, location, network, zones
from weatherloom.models.homogenization import HomogenizationConfig

FIRST_TEST_YEAR = STUDY_YEARS[1]


def network_adjusted_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each continent's yearly maximum temperature, adjusted for stations that open, close or miss months."""
    return network.year_effects(
        open_data(spark, folder).between(*STUDY_DATE_RANGE).complete_months
    )


def climate_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster stations into six zones by the annual cycle of their maximum temperature."""
    return zones.climate_zones(
        zones.station_profiles(open_data(spark, folder).only("TMAX").station_days)
    )


def tmax_from_location(
    spark: SparkSession, folder: str, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Return monthly maximum temperatures predicted from coordinates, elevation and month, with the actual values."""
    data = open_data(spark, folder)
    train_df, test_df = (
        location.examples(data.between(*span).complete_months, data.positions)
        for span in _train_test_spans(first_test_year)
    )
    return location.predict(location.fit(train_df), test_df)


def next_day_tmax(
    spark: SparkSession, folder: str, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Backtest one-day-ahead forecasts of each station's maximum temperature."""
    data = open_data(spark, folder).only("TMAX")
    train_span, (test_start, test_end) = _train_test_spans(first_test_year)
    model = forecast.fit(forecast.history(data.between(*train_span).station_days))
    test_data = data.between(test_start - timedelta(forecast.HISTORY_DAYS), test_end)
    return forecast.predict(
        model,
        forecast.history(test_data.station_days).filter(
            is_between(test_start, test_end)
        ),
    )


def quality_flag_scores(
    spark: SparkSession, folder: str, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Return each temperature reading's predicted probability of failing the quality checks, with the actual label."""
    data = open_data(spark, folder).only(*TEMPERATURES)
    train_df, test_df = (
        flags.examples(data.between(*span).measurements)
        for span in _train_test_spans(first_test_year)
    )
    return flags.predict(flags.fit(train_df), test_df)


def station_level_shifts(
    spark: SparkSession,
    folder: str,
    limits: HomogenizationConfig = HomogenizationConfig(),
) -> DataFrame:
    """Return the month and size of each level shift in a station's maximum temperature relative to its neighbours."""
    _, differences = _series_and_differences(spark, folder, limits)
    return homogenization.detect_level_shifts(differences, limits)


def homogenize_station_series(
    spark: SparkSession,
    folder: str,
    limits: HomogenizationConfig = HomogenizationConfig(),
) -> DataFrame:
    """Remove level shifts caused by relocations and new instruments from each station's monthly maximum temperatures."""
    return homogenization.homogenize(
        *_series_and_differences(spark, folder, limits), limits
    )


def homogenized_trends(
    spark: SparkSession,
    folder: str,
    limits: HomogenizationConfig = HomogenizationConfig(),
) -> DataFrame:
    """Return each station's trend from 2020 to 2024, before and after homogenization."""
    return homogenization.compare_trends(
        homogenize_station_series(spark, folder, limits)
    )


def _series_and_differences(
    spark: SparkSession, folder: str, limits: HomogenizationConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each station's monthly series and its differences from neighbouring stations."""
    data = open_data(spark, folder)
    series = homogenization.monthly_series(data.complete_months)
    return series, homogenization.neighbour_differences(series, data.positions, limits)


def _train_test_spans(first_test_year: int) -> tuple[DateRange, DateRange]:
    """Return the training and test date ranges."""
    return (date.min, date(first_test_year - 1, 12, 31)), (
        date(first_test_year, 1, 1),
        date.max,
    )
