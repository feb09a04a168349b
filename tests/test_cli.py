"""End-to-end tests for the CLI, from text file ingestion to reports."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    count_occurrences,
    station_line,
    write_downloads,
    write_inputs,
)
from weatherloom.cli import COMMANDS, build_parser, main
from weatherloom.plans.catalog import QUERIES
from weatherloom.schemas import OBSERVATION, OBSERVATION_UPDATES, RAW_STATIONS

STATION = "US000000001"


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args([command, "--help"])
    assert exc_info.value.code == 0 and "warehouse" in capsys.readouterr().out


def test_readme_lists_every_command_and_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in (*COMMANDS, *QUERIES) if f"`{name}`" not in readme] == []


def test_ingest_defaults_to_five_study_years_without_force():
    args = build_parser().parse_args(["ingest", "warehouse", "downloads"])
    assert (list(args.years), args.force, args.header) == (
        [2020, 2021, 2022, 2023, 2024],
        False,
        True,
    )


def test_builds_extends_corrects_and_queries_warehouse(
    spark, warehouse, tmp_path, capsys
):
    lines_by_year = {
        year: [f"{STATION},{year}0101,TMAX,100,,,7,"] for year in (2019, 2024, 2025)
    }
    downloads = write_downloads(
        tmp_path / "downloads", lines_by_year, [station_line(STATION)]
    )
    update = (1, datetime(2025, 1, 2), STATION, "20240101", "TMAX", 400)
    inputs = write_inputs(tmp_path / "inputs", observation_updates=[update])

    assert main(["run", warehouse.root, downloads]) == 0
    assert main(["daily", warehouse.root, downloads, "--year", "2025"]) == 0
    assert main(["backfill", warehouse.root, downloads, "--year", "2019"]) == 0
    assert main(["correct", warehouse.root, inputs]) == 0
    assert (
        main(
            [
                "report",
                warehouse.root,
                "mean_tmax_levels",
                "--output",
                str(tmp_path / "report"),
            ]
        )
        == 0
    )
    assert count_occurrences(
        spark.read.parquet(str(tmp_path / "report")), "mean_tmax", "reading_count"
    ) == {(20.0, 3): 3}

    capsys.readouterr()
    assert (
        main(
            ["sql", warehouse.root, "SELECT sum(measurement_value) FROM daily_weather"]
        )
        == 0
    )
    assert "60.0" in capsys.readouterr().out


def test_failed_data_test_sets_exit_code_without_aborting_run(warehouse, tmp_path):
    downloads = write_downloads(
        tmp_path / "downloads",
        {2024: [f"{STATION},,TMAX,100"]},
        [station_line(STATION)],
    )
    assert main(["run", warehouse.root, downloads]) == 1
    assert count_occurrences(
        warehouse.summary.read(), "measurement_date", "value_sum"
    ) == Counter([(None, 10.0)])


def test_adopt_registers_yearly_parquet_files_in_place(warehouse, tmp_path):
    (tmp_path / "years").mkdir()
    for year in (2023, 2024):
        pq.write_table(
            make_arrow_table(OBSERVATION, [(STATION, "20231231")]),
            tmp_path / "years" / f"{year}.parquet",
        )
    pq.write_table(
        make_arrow_table(RAW_STATIONS, [(STATION, "US")]), tmp_path / "stations.parquet"
    )
    assert (
        main(
            [
                "adopt",
                warehouse.root,
                str(tmp_path / "years"),
                str(tmp_path / "stations.parquet"),
            ]
        )
        == 0
    )
    assert warehouse.landed_years(range(2020, 2030)) == {2023, 2024}
    assert count_occurrences(warehouse.raw_stations(), "station_id") == Counter(
        [STATION]
    )


def test_validate_reports_errors_without_ingesting(warehouse, tmp_path, capsys):
    downloads = write_downloads(
        tmp_path / "downloads", {2024: [f"{STATION},20240101,TMAX,1.5,,,7,"]}
    )
    assert main(["validate", warehouse.root, downloads]) == 0
    assert (
        "bad_value" in capsys.readouterr().out and warehouse.observations.version == 0
    )


def test_streaming_table_is_queryable_and_compact_lists_old_versions(
    warehouse, tmp_path, capsys
):
    updates_dir = tmp_path / "observation_updates.parquet"
    updates_dir.mkdir()
    for day in (1, 2):
        pq.write_table(
            make_arrow_table(OBSERVATION_UPDATES, [(day, datetime(2025, 1, day))]),
            updates_dir / f"{day}.parquet",
        )
    assert (
        main(
            [
                "stream",
                warehouse.root,
                "quality",
                str(tmp_path),
                "--files-per-batch",
                "1",
            ]
        )
        == 0
    )
    assert main(["compact", warehouse.root]) == 0
    assert "/live/delivery_quality/write=v1-" in capsys.readouterr().out
    assert (
        main(
            [
                "sql",
                warehouse.root,
                "SELECT max(delivery_date) FROM live_delivery_quality",
            ]
        )
        == 0
    )
    assert "2025-01-02" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "paths"),
    [("run", 2), ("daily", 2), ("adopt", 3), ("rebuild", 1), ("test", 1)],
)
def test_missing_path_is_reported_without_creating_files(
    spark, tmp_path, capsys, command, paths
):
    assert main([command, *[str(tmp_path / "mistyped")] * paths]) == 2
    assert "mistyped" in capsys.readouterr().err and not list(tmp_path.iterdir())
