"""Profiling and data quality reports on the lake, incoming updates and rows dropped by cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weatherloom.dataset import open_data
from weatherloom.functions.dates import collect_distinct_dates
from weatherloom.functions.readings import TEMPERATURES
from weatherloom.operators import audits, data_tests, profiles, sensor_checks, staging
from weatherloom.sources.inputs import Inputs
from weatherloom.sources.parsing import read_station_fields


def ingest_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing values, failed quality checks and missing sources for each yearly file."""
    return profiles.yearly_quality(open_data(spark, folder).raw_observations)


def top_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most frequent elements in each yearly file."""
    return profiles.top_elements(open_data(spark, folder).raw_observations)


def lake_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each yearly file's coverage, and register all files as a single ``lake_observations`` view."""
    return profiles.lake_inventory(open_data(spark, folder).view("lake_observations"))


def station_list_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stations, countries and rejected lines in the downloaded station list."""
    return profiles.station_list_profile(
        read_station_fields(Inputs(spark, folder).read("station_lines"))
    )


def source_test_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source values that fail the data tests, before cleaning masks the failures."""
    data = open_data(spark, folder)
    sources = {"measurements": data.measurements, "stations": data.raw_stations}
    return data_tests.failing_values(sources, data_tests.SOURCE_TESTS)


def grain_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find the keys that violate the fact table's grain of one row per station, day and element."""
    data = open_data(spark, folder)
    return data_tests.grain_violations(data.staged_measurements, data.staged_stations)


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Break down all lake rows by outcome: dropped by a given cleaning rule, or retained in the fact table."""
    data = open_data(spark, folder)
    return profiles.cleaning_funnel(data.raw_observations, data.staged_stations)


def orphan_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Find stations whose cleaned readings are excluded from the fact table due to missing or invalid metadata."""
    data = open_data(spark, folder)
    return profiles.orphan_stations(
        data.staged_measurements, data.staged_stations, data.raw_stations
    )


def quality_flag_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Report quality check failure rates and flags by country, source and element."""
    return profiles.flag_rates(open_data(spark, folder).measurements)


def delivery_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Report each country's delivery latency in days, which determines the lookback window a daily load needs."""
    return profiles.delivery_latency(Inputs(spark, folder).read("observation_updates"))


def correction_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run a merge of the updates, counting the readings it would add, correct, withdraw or restore."""
    data = open_data(spark, folder)
    updates = staging.usable_updates(Inputs(spark, folder).read("observation_updates"))
    return audits.merge_outcomes(
        data.measurements_on(collect_distinct_dates(updates)), updates
    )


def thin_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find days on which a country has less than half its usual reading count. These may need reloading."""
    return audits.find_low_volume_days(open_data(spark, folder).summary)


def inconsistent_temperatures(spark: SparkSession, folder: str) -> DataFrame:
    """Find unflagged temperatures that contradict the day's other reading or spike relative to both adjacent days."""
    return sensor_checks.inconsistent_temperatures(
        open_data(spark, folder).only(*TEMPERATURES).station_days
    )


def inconsistent_snow(spark: SparkSession, folder: str) -> DataFrame:
    """Find unflagged snow and precipitation amounts that contradict each other or the day's temperature."""
    return sensor_checks.inconsistent_snow(
        open_data(spark, folder).only("TMIN", "PRCP", "SNOW", "SNWD").station_days
    )


def stuck_sensor_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of five or more days in which a temperature sensor reported the same value."""
    return sensor_checks.stuck_runs(
        open_data(spark, folder).only(*TEMPERATURES).station_days
    )


def neighbour_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find unflagged maximum temperatures that are outliers relative to nearby long-running stations that day."""
    data = open_data(spark, folder).only("TMAX")
    return sensor_checks.neighbour_outliers(data.staged_measurements, data.positions)
