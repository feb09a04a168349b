"""Build, refresh and test the data marts that the dashboard reads.

Each table records the versions of its source tables, so a job can check whether it is
stale and, if so, which days have changed.
"""

from __future__ import annotations

import logging
import zlib
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from weatherloom.dataset import Dataset
from weatherloom.functions.dates import collect_distinct_dates
from weatherloom.operators import gridding, staging
from weatherloom.operators.changes import relisted_stations
from weatherloom.operators.data_tests import (
    MODEL_TESTS,
    count_violations,
    evaluate_tests,
)
from weatherloom.session import materialize
from weatherloom.sizes import broadcast_limit, fits_broadcast
from weatherloom.sources.layout import Grain
from weatherloom.sources.table import Table
from weatherloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Broadcasting the stations avoids shuffling all the readings, which justifies a hash table of about 250 MB.
BROADCAST_STATIONS = 1_200_000


@dataclass(frozen=True)
class DataTestRun:
    """Results of a data test run, with error-level failures listed as 'model.column: test'."""

    results: DataFrame
    errors: list[str]

    @property
    def passed(self) -> bool:
        """True if no test has error status. Warnings are ignored."""
        return not self.errors


def build_fact(warehouse: Warehouse) -> Table:
    """Register the two staging views and overwrite the fact table with their join."""
    dataset = Dataset(warehouse)
    table = warehouse.fact
    source_versions = _get_fact_source_versions(warehouse)
    staged_df = dataset.view("staged_measurements")
    is_stored = bool(source_versions["measurements"])
    readings_df = dataset.measurements if is_stored else dataset.raw_observations
    stations_df, broadcast = _prune_stations(
        readings_df, dataset.view("staged_stations")
    )
    fact_df = staging.fact_rows(
        table.arrange(staged_df) if broadcast and not is_stored else staged_df,
        stations_df,
        broadcast,
    )
    table.replace(
        fact_df, marks=source_versions, gather=not broadcast, sort=not broadcast
    )
    return table


def build_summary(warehouse: Warehouse) -> Table:
    """Rebuild the dashboard summary from the fact table if it exists, otherwise from the staging views."""
    fact, table = warehouse.fact, warehouse.summary
    if fact.version:
        summary_df = staging.daily_summary(fact.read())
    else:
        dataset = Dataset(warehouse)
        summary_df = staging.daily_summary_of_views(
            dataset.staged_measurements, dataset.staged_stations
        )
    table.replace(summary_df, marks={"fact": fact.version})
    return table


def build_grid(warehouse: Warehouse) -> Table:
    """Rebuild the daily weather grid."""
    dataset = Dataset(warehouse).only(*gridding.ELEMENTS)
    table = warehouse.grid
    table.replace(gridding.interpolate(dataset.station_days, dataset.positions))
    return table


def refresh_fact(warehouse: Warehouse) -> Table:
    """Incrementally refresh the fact table, recomputing only days with changed measurements or station metadata."""
    measurements = warehouse.measurements
    table = warehouse.fact
    source_versions = _get_fact_source_versions(warehouse, measurements)
    days = _get_changed_days(measurements, table.marks.get("measurements"))
    if days is None:
        return build_fact(warehouse)
    if table.marks == source_versions:
        return table
    stations_df = staging.stage_stations(
        warehouse.raw_stations(source_versions["stations"])
    )
    if table.marks["stations"] != source_versions["stations"]:
        old_stations_df = staging.stage_stations(
            warehouse.raw_stations(table.marks["stations"])
        )
        changed_stations_df = materialize(
            relisted_stations(old_stations_df, stations_df), "relisted-stations"
        )
        stored_df = measurements.read()
        changed_stations_df, broadcast = _prune_stations(stored_df, changed_stations_df)
        days.update(
            collect_distinct_dates(
                staging.with_listings(
                    staging.stage_measurements(stored_df),
                    changed_stations_df,
                    broadcast,
                )
            )
        )
    readings_df = measurements.read_days(days)
    stations_df, broadcast = _prune_stations(readings_df, stations_df)
    fact_df = staging.fact_rows(
        staging.stage_measurements(readings_df), stations_df, broadcast
    )
    table.replace_days(
        days, fact_df, marks=source_versions, gather=not broadcast, sort=not broadcast
    )
    return table


def refresh_summary(warehouse: Warehouse) -> Table:
    """Incrementally refresh the dashboard summary, recomputing only days whose fact rows have changed."""
    fact, table = warehouse.fact, warehouse.summary
    days = _get_changed_days(fact, table.marks.get("fact"))
    if days is None:
        return build_summary(warehouse)
    if days:
        table.replace_days(
            days,
            staging.daily_summary(fact.read_days(days)),
            marks={"fact": fact.version},
        )
    return table


def refresh_station_totals(warehouse: Warehouse) -> Table:
    """Incrementally refresh the monthly station totals, recomputing only months whose fact rows have changed."""
    fact = warehouse.fact
    table = warehouse.station_totals
    days = _get_changed_days(fact, table.marks.get("fact"))
    source_versions = {"fact": fact.version}
    if days is None:
        table.replace(
            staging.monthly_station_totals(Dataset(warehouse).fact),
            marks=source_versions,
        )
    elif days:
        months = {day and Grain.MONTH.start_of(day) for day in days}
        days.update(
            day for month in months if month for day in Grain.MONTH.days_from(month)
        )
        table.replace_days(
            months,
            staging.monthly_station_totals(fact.read_days(days)),
            marks=source_versions,
        )
    return table


def run_data_tests(warehouse: Warehouse) -> DataTestRun:
    """Run every declared data test on the staging views and the fact table, and store the results.

    A failing test neither raises nor removes rows; the caller decides how to handle it.
    """
    station_violations_df = count_violations(
        {"stations": Dataset(warehouse).staged_stations}, MODEL_TESTS
    )
    table = warehouse.test_results
    reading_violations_df = _get_reading_violations(warehouse).select(
        *station_violations_df.columns
    )
    table.replace(
        evaluate_tests(station_violations_df.union(reading_violations_df), MODEL_TESTS),
        gather=False,
    )
    results_df = table.read()
    errors = sorted(
        f"{row.model}.{row.column_name}: {row.test}"
        for row in results_df.filter("status = 'error'").collect()
    )
    for error in errors:
        log.warning("Data test failed: %s", error)
    return DataTestRun(results_df, errors)


def _get_reading_violations(warehouse: Warehouse) -> DataFrame:
    """Count violations in staged measurements and facts. Counts are stored by day, so only changed days are scanned."""
    measurements = warehouse.measurements
    fact = warehouse.fact
    table = warehouse.table("marts/test_offences")
    if not (measurements.version and fact.version):
        dataset = Dataset(warehouse)
        if fact.version:
            fact_df = dataset.fact
        else:
            readings_df = (
                dataset.measurements
                if measurements.version
                else dataset.raw_observations
            )
            fact_df = staging.fact_rows(
                dataset.staged_measurements,
                *_prune_stations(readings_df, dataset.staged_stations),
            )
        return count_violations(
            {"measurements": dataset.staged_measurements, "fact": fact_df}, MODEL_TESTS
        )

    def count_by_day(measurement_rows: DataFrame, fact_rows: DataFrame) -> DataFrame:
        models = {
            "measurements": staging.stage_measurements(measurement_rows),
            "fact": fact_rows,
        }
        return count_violations(models, MODEL_TESTS, "measurement_date")

    versions = {
        "measurements": measurements.version,
        "fact": fact.version,
        "tests": zlib.crc32(str(MODEL_TESTS).encode()),
    }
    tested_versions = table.marks
    changed_day_sets = [
        _get_changed_days(measurements, tested_versions.get("measurements")),
        _get_changed_days(fact, tested_versions.get("fact")),
    ]
    if None in changed_day_sets or tested_versions["tests"] != versions["tests"]:
        table.replace(count_by_day(measurements.read(), fact.read()), marks=versions)
    elif days := set.union(*changed_day_sets):
        table.replace_days(
            days,
            count_by_day(measurements.read_days(days), fact.read_days(days)),
            marks=versions,
        )
    return table.read()


def _prune_stations(readings: DataFrame, stations: DataFrame) -> tuple[DataFrame, bool]:
    """Return ``stations``, pruned to those with ``readings`` if needed, and whether the result can be broadcast.

    A broadcast join preserves the partitioning and sort order of stored measurements when building fact rows.
    """
    if (can_broadcast := fits_broadcast(stations)) or broadcast_limit(
        stations.sparkSession
    ) < 0:
        return stations, can_broadcast
    if stations.count() <= BROADCAST_STATIONS:
        return stations, True
    station_ids_df = readings.select("station_id").distinct()
    pruned_df = materialize(
        stations.join(station_ids_df, "station_id", "left_semi"), "reporting-stations"
    )
    return pruned_df, pruned_df.count() <= BROADCAST_STATIONS


def _get_fact_source_versions(
    warehouse: Warehouse, measurements: Table | None = None
) -> dict[str, int]:
    return {
        "measurements": (measurements or warehouse.measurements).version,
        "stations": warehouse.stations.version,
    }


def _get_changed_days(
    source: Table, since_version: int | None
) -> set[date | None] | None:
    """Return the days changed in ``source`` after ``since_version``, or None if a full rebuild is required.

    An incremental refresh requires a target built from a stored source version, and changes limited to specific days.
    """
    return source.days_changed_since(since_version) if since_version else None
