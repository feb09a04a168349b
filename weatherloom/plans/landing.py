"""Trial runs of the jobs that ingest downloads into the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weatherloom.jobs import ingest, workflows
from weatherloom.operators.profiles import element_profile
from weatherloom.plans.trials import empty_warehouse, landed_warehouse
from weatherloom.sources.downloads import LineTables
from weatherloom.sources.inputs import Inputs


def ingest_station_list(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the fixed-width station list into an empty lake, and return the ingested stations."""
    warehouse = empty_warehouse(spark)
    ingest.land_stations(warehouse, LineTables(spark, folder))
    return warehouse.raw_stations()


def ingest_yearly_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every downloaded yearly file into an empty lake, unfiltered, and return the ingested rows."""
    warehouse = empty_warehouse(spark)
    ingest.land_years(warehouse, LineTables(spark, folder))
    return warehouse.raw_observations()


def ingest_missing_years(
    spark: SparkSession, folder: str, first_year: int = 2019, last_year: int = 2025
) -> DataFrame:
    """Ingest the station list and the given years if missing, and return the action and row count for each."""
    warehouse = landed_warehouse(spark, folder)
    actions = ingest.ingest(
        warehouse, LineTables(spark, folder), range(first_year, last_year + 1)
    )
    return ingest.summarize_ingest(warehouse, actions)


def ingest_forced_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Re-ingest every downloaded year, overwriting the existing copy, then profile the whole lake."""
    warehouse = landed_warehouse(spark, folder)
    ingest.land_years(warehouse, LineTables(spark, folder), force=True)
    return element_profile(warehouse.raw_observations())


def validate_observation_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid lines from the downloaded files, and return each with its rejection reason."""
    warehouse = empty_warehouse(spark)
    return ingest.quarantine_invalid_lines(
        warehouse, Inputs(spark, folder).read("observation_lines")
    )


def merge_station_list(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the downloaded station list into the existing one, and return the changes per station."""
    warehouse = landed_warehouse(spark, folder)
    return ingest.merge_station_list(warehouse, LineTables(spark, folder))


def republished_year_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Diff republished yearly files against the lake, and return the added, withdrawn and corrected readings."""
    warehouse = landed_warehouse(spark, folder)
    return ingest.compare_republished_years(warehouse, LineTables(spark, folder))


def files_to_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline from the downloaded text to the dashboard, and return the summary."""
    warehouse = empty_warehouse(spark)
    workflows.run_full_pipeline(warehouse, LineTables(spark, folder), years=None)
    return warehouse.summary.read()
