"""Trial runs of the streaming jobs. Each processes all available input and returns its stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weatherloom.plans.trials import empty_warehouse, landed_warehouse, loaded_warehouse
from weatherloom.schemas import MEASUREMENTS, OBSERVATION
from weatherloom.sources.inputs import Inputs
from weatherloom.streaming import conditions, loading, monitoring


def stream_land_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest incoming CSV lines into an empty lake, and return the accepted rows with their line numbers."""
    warehouse = empty_warehouse(spark)
    loading.land_lines(
        warehouse, Inputs(spark, folder).stream("observation_lines")
    ).awaitTermination()
    return warehouse.observations.read().selectExpr(
        "file_year", "line_no", *OBSERVATION.names
    )


def stream_load_new_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Append incoming readings whose keys are not yet in the measurement table, and return the appended rows."""
    warehouse = loaded_warehouse(spark, folder)
    loading.load_new_keys(
        warehouse, _read_delivery_stream(spark, folder)
    ).awaitTermination()
    return (
        warehouse.measurements.read()
        .filter("update_id IS NOT NULL")
        .selectExpr(*MEASUREMENTS.names, "update_id")
    )


def stream_latest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return current conditions: the latest cleaned reading for each station and main element."""
    warehouse = empty_warehouse(spark)
    conditions.keep_latest_readings(
        warehouse, _read_delivery_stream(spark, folder)
    ).awaitTermination()
    return conditions.latest_readings(warehouse)


def stream_dashboard_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return a live daily summary of incoming readings, in which corrections supersede earlier values."""
    warehouse = landed_warehouse(spark, folder)
    conditions.keep_summary(
        warehouse, _read_delivery_stream(spark, folder)
    ).awaitTermination()
    return conditions.live_summary(warehouse)


def stream_record_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts for incoming temperatures that break their station's record for the calendar month."""
    warehouse = landed_warehouse(spark, folder)
    conditions.raise_record_alerts(
        warehouse, _read_delivery_stream(spark, folder)
    ).awaitTermination()
    return conditions.record_alerts(warehouse)


def stream_daily_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return the temperature range per station and day, pairing a maximum and a minimum that arrive separately."""
    warehouse = empty_warehouse(spark)
    conditions.pair_temperatures(
        warehouse, _read_delivery_stream(spark, folder)
    ).awaitTermination()
    return conditions.daily_ranges(warehouse)


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Count total rows, missing values, flagged rows, invalid dates and late arrivals per delivery date."""
    warehouse = empty_warehouse(spark)
    monitoring.monitor_quality(
        warehouse, _read_delivery_stream(spark, folder)
    ).awaitTermination()
    return monitoring.delivery_reports(warehouse)


def stream_reporting_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each station's deliveries to help identify stations that stop reporting."""
    warehouse = empty_warehouse(spark)
    monitoring.track_sessions(
        warehouse, _read_delivery_stream(spark, folder)
    ).awaitTermination()
    return monitoring.reporting_sessions(warehouse)


def _read_delivery_stream(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).stream("observation_updates")
