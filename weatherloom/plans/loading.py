"""Trial runs of the jobs that build and update the measurement table, the fact table and the summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weatherloom.dataset import open_data
from weatherloom.jobs import load, marts, workflows
from weatherloom.operators.profiles import load_balance
from weatherloom.plans.trials import built_warehouse, landed_warehouse, loaded_warehouse
from weatherloom.schemas import MEASUREMENTS
from weatherloom.sources.downloads import LineTables
from weatherloom.sources.inputs import Inputs


def rebuild_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Build the partitioned, clustered measurement table from the lake, filtering by country and parsing dates."""
    return (
        loaded_warehouse(spark, folder)
        .measurements.read()
        .selectExpr(*MEASUREMENTS.names)
    )


def daily_load(spark: SparkSession, folder: str, year: int = 2025) -> DataFrame:
    """Ingest the current year's latest file, and return the readings added to the measurement table."""
    warehouse = loaded_warehouse(spark, folder)
    return load.daily_load(warehouse, LineTables(spark, folder), year).selectExpr(
        *MEASUREMENTS.names
    )


def backfill_year(spark: SparkSession, folder: str, year: int = 2019) -> DataFrame:
    """Backfill a past year, and count existing and added rows by country and year."""
    warehouse = loaded_warehouse(spark, folder)
    existing_df = warehouse.measurements.read()
    return load_balance(
        existing_df, load.backfill_year(warehouse, LineTables(spark, folder), year)
    )


def load_new_dates(spark: SparkSession, folder: str, year: int = 2025) -> DataFrame:
    """Append the updates for dates not yet in the measurement table, and return them."""
    warehouse = loaded_warehouse(spark, folder)
    appended_df = load.append_new_dates(
        warehouse, Inputs(spark, folder).read("observation_updates"), year
    )
    return appended_df.selectExpr(*MEASUREMENTS.names)


def merge_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the updates, and return the whole table. Merged rows have an ``update_id``."""
    warehouse = loaded_warehouse(spark, folder)
    load.merge_corrections(warehouse, Inputs(spark, folder).read("observation_updates"))
    return warehouse.measurements.read().drop("received_at")


def refresh_touched_days(spark: SparkSession, folder: str) -> DataFrame:
    """Propagate the updates to an existing dashboard, and return the summary for the recomputed dates."""
    warehouse = built_warehouse(spark, folder)
    affected_dates = workflows.apply_corrections(
        warehouse, Inputs(spark, folder).read("observation_updates")
    )
    return warehouse.summary.read_days(affected_dates)


def stage_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned readings in standard units, and register them as the ``staged_measurements`` view."""
    return open_data(spark, folder).view("staged_measurements")


def stage_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid stations with country name and continent, and register them as the ``staged_stations`` view."""
    return open_data(spark, folder).view("staged_stations")


def build_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the fact table of cleaned readings enriched with station metadata."""
    return marts.build_fact(landed_warehouse(spark, folder)).read()


def build_dashboard_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the small table of daily aggregates that the dashboard reads."""
    return marts.build_summary(landed_warehouse(spark, folder)).read()


def run_data_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Run the 25 declared tests on the staging views and the fact rows, and return every result."""
    return marts.run_data_tests(landed_warehouse(spark, folder)).results
