"""End-to-end workflows for a scheduler to invoke. An interrupted workflow can be safely rerun."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from weatherloom.dataset import Dataset
from weatherloom.jobs import load, marts
from weatherloom.jobs.ingest import (
    DEFAULT_YEARS,
    ingest,
    land_stations,
    merge_station_list,
)
from weatherloom.operators.changes import find_affected_stations
from weatherloom.operators.staging import stage_stations
from weatherloom.session import run_concurrently
from weatherloom.sources.downloads import Downloads
from weatherloom.sources.warehouse import LAYOUTS, Warehouse

# Number of appends to a partition that triggers compaction.
COMPACTION_WRITE_THRESHOLD = 8


def run_full_pipeline(
    warehouse: Warehouse,
    downloads: Downloads,
    years: Collection[int] | None = DEFAULT_YEARS,
    force: bool = False,
    header: bool = True,
) -> marts.DataTestRun:
    """Ingest the downloads, then build the measurements, the fact table, the test results and the summary.

    Previously ingested files and up-to-date days are skipped, and merged or streamed rows
    are preserved. ``years=None`` processes every downloaded year.
    """
    ingest(warehouse, downloads, years, force, header)
    load.catch_up_with_lake(warehouse)
    return publish(warehouse)


def run_daily_load(
    warehouse: Warehouse,
    downloads: Downloads,
    year: int | None = None,
    header: bool = True,
) -> marts.DataTestRun:
    """Run the daily incremental load of the current year's new readings, then refresh the marts."""
    land_stations(warehouse, downloads)
    load.daily_load(warehouse, downloads, year, header)
    warehouse.measurements.compact(COMPACTION_WRITE_THRESHOLD)
    return publish(warehouse)


def run_backfill(
    warehouse: Warehouse,
    downloads: Downloads,
    year: int | None = None,
    header: bool = True,
) -> marts.DataTestRun:
    """Backfill the missing readings of a past year (2024 by default), then refresh the marts."""
    land_stations(warehouse, downloads)
    load.backfill_year(warehouse, downloads, year or load.DEFAULT_BACKFILL_YEAR, header)
    return publish(warehouse)


def apply_corrections(warehouse: Warehouse, delivery_df: DataFrame) -> list[date]:
    """Merge a delivery of corrections, refresh the fact table and its aggregates, and return the affected days."""
    affected_days = load.merge_corrections(warehouse, delivery_df)
    _refresh_marts(warehouse)
    return affected_days


def apply_station_list(warehouse: Warehouse, downloads: Downloads) -> DataFrame:
    """Merge a newer station list, refresh the marts, and return the stations whose fact rows changed."""
    old_stations_df = stage_stations(
        warehouse.raw_stations(warehouse.fact.marks.get("stations"))
    )
    merge_station_list(warehouse, downloads)
    _refresh_marts(warehouse)
    dataset = Dataset(warehouse)
    return find_affected_stations(
        dataset.staged_measurements, old_stations_df, dataset.staged_stations
    )


def publish(warehouse: Warehouse) -> marts.DataTestRun:
    """Refresh the fact table, then run the data tests and refresh the country and station aggregates."""
    marts.refresh_fact(warehouse)
    steps = (marts.run_data_tests, marts.refresh_summary, marts.refresh_station_totals)
    test_run, *_ = run_concurrently(
        warehouse.spark, *(partial(step, warehouse) for step in steps)
    )
    warehouse.republish()
    return test_run


def compact(warehouse: Warehouse) -> list[str]:
    """Compact the small directories left by appends in every table, and return the unreferenced directories.

    Nothing is deleted, because concurrent readers or writers may still be using those directories.
    """
    unreferenced_dirs = []
    for table_name in LAYOUTS:
        table = warehouse.table(table_name)
        table.compact()
        unreferenced_dirs += table.unused_folders()
    return unreferenced_dirs


def _refresh_marts(warehouse: Warehouse) -> None:
    marts.refresh_fact(warehouse)
    marts.refresh_summary(warehouse)
    if warehouse.station_totals.version:
        marts.refresh_station_totals(warehouse)
    warehouse.republish()
