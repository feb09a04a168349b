"""Tests for batch jobs: skipped inputs, rejected records and idempotent reruns after an interruption."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark import TaskContext

from tests.support import (
    count_occurrences,
    make_df,
    station_line,
    write_downloads,
    write_inputs,
)
from weatherloom import TextDownloads, open_data
from weatherloom.jobs import history, ingest, workflows
from weatherloom.plans import quality
from weatherloom.schemas import OBSERVATION_UPDATES
from weatherloom.sources.table import Table

US, CA = "US000000001", "CA000000001"
STATIONS = [station_line(US), station_line(CA)]
# The data quality issues in these lines are synthetic.
YEARS = {
    2023: [
        f"{US},20230701,TMAX,300,,,7,",
        f"{US},20230702,TMAX,999,,I,7,",
        f"{US},20230230,TMAX,,,,7,",
    ],
    2024: [
        f"{US},20240101,TMAX,10,,,7,",
        f"{US},20240101,TMAX,10,,,7,",
        f"{US},20240101,,5,,,7,",
        f"{US},,TMAX,1.5",
    ],
}


@pytest.fixture
def downloads(spark, tmp_path):
    return TextDownloads(
        spark, write_downloads(tmp_path / "downloads", YEARS, STATIONS)
    )


@pytest.fixture
def newer_downloads(spark, tmp_path):
    """Return an updated 2024 download with one corrected reading and two new ones, one of them duplicated."""
    lines = [
        f"{US},20240101,TMAX,11",
        f"{US},20240101,,5",
        f"{CA},20240101,TMAX,20",
        *[f"{US},20240102,TMAX,30"] * 2,
    ]
    return TextDownloads(
        spark,
        write_downloads(
            tmp_path / "newer", {2024: lines}, [station_line(US, name="CITY")]
        ),
    )


def make_delivery_df(spark, *rows):
    """Build an updates DataFrame from (arrival hour, *observation fields) rows. The hour is also the update ID."""
    return make_df(
        spark,
        OBSERVATION_UPDATES,
        [(hour, datetime(2024, 2, 1, hour), *fields) for hour, *fields in rows],
    )


def collect_daily_sums(warehouse):
    return count_occurrences(
        warehouse.summary.read(),
        "country_code",
        "string(measurement_date)",
        "value_sum",
    )


def test_ingest_skips_landed_targets_unless_forced(
    warehouse, downloads, newer_downloads
):
    assert ingest.ingest(warehouse, downloads, [2022, 2023, 2024]) == {
        "stations": "landed",
        "2022": "missing",
        "2023": "landed",
        "2024": "landed",
    }
    folders = warehouse.observations.folders
    assert ingest.ingest(warehouse, newer_downloads, [2024]) == {
        "stations": "skipped",
        "2024": "skipped",
    }
    assert warehouse.observations.folders == folders

    assert ingest.ingest(warehouse, newer_downloads, [2024], force=True) == {
        "stations": "landed",
        "2024": "landed",
    }
    assert count_occurrences(
        warehouse.raw_observations().filter("file_year = 2024"), "data_value"
    ) == Counter([11, 5, 20, 30, 30])
    assert count_occurrences(warehouse.raw_stations(), "station_name") == Counter(
        ["CITY"]
    )
    assert {name for name in folders if "file_year=2023" in name} == set(folders) & set(
        warehouse.observations.folders
    )


def test_force_landing_empty_year_overrides_adopted_data(spark, warehouse, tmp_path):
    archive = write_inputs(
        tmp_path / "archive", raw_observations=[(*[None] * 8, year) for year in YEARS]
    )
    warehouse.adopt(f"{archive}/raw_observations.parquet")
    ingest.land_years(
        warehouse,
        TextDownloads(spark, write_downloads(tmp_path / "bare", {2024: []})),
        force=True,
    )
    assert count_occurrences(warehouse.raw_observations(), "file_year") == Counter(
        [2023]
    )


def test_task_retry_does_not_duplicate_or_double_count_rows(
    spark, warehouse, downloads, monkeypatch
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    lines_df = downloads.observation_lines(2023)
    flaky_df = lines_df.mapInArrow(fail_first_attempt, lines_df.schema)
    monkeypatch.setattr(downloads, "observation_lines", lambda _: flaky_df)
    ingest.land_years(warehouse, downloads, [2023])
    assert (
        warehouse.raw_observations().count()
        == warehouse.landing_reports()[2023]["rows"]
        == 3
    )


def test_interrupted_pipeline_skips_completed_steps_on_resume(
    warehouse, downloads, run_with_stops
):
    assert (
        run_with_stops(lambda: workflows.run_full_pipeline(warehouse, downloads)) >= 7
    )
    assert collect_daily_sums(warehouse) == Counter(
        [("US", "2023-07-01", 30.0), ("US", "2024-01-01", 2.0)]
    )
    tables = (
        warehouse.stations,
        warehouse.observations,
        warehouse.measurements,
        warehouse.fact,
        warehouse.summary,
    )
    assert [table.version for table in tables] == [1, len(YEARS), 1, 1, 1]
    assert count_occurrences(warehouse.test_results.read(), "status") == {"pass": 25}


def test_open_data_raises_when_path_has_no_tables(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_data(spark, str(tmp_path / "mistyped"))
