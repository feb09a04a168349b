"""Tests for the climate reports against hand-calculated results."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tests.support import assert_rows, write_inputs
from weatherloom.plans import climate, quality

# US1 is listed twice; the position with the lower latitude is used. US9 is not listed.
STATIONS = [
    ("US1", "US", 60.0, 0.0, 1.0, "A"),
    ("US1", "US", 44.9, -0.1, 1.0, "A"),
    ("US2", "US", 40.0, -5.0, 1.0, "B"),
    ("NO1", "NO", 90.0, 180.0, 1.0, "C"),
    ("NZ1", "NZ", -40.0, 170.0, 1.0, "D"),
]


def make_daily_readings(station, element, start_date, values):
    return [
        (station, f"{start_date + timedelta(day):%Y%m%d}", element, value)
        for day, value in enumerate(values)
    ]


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a report on the given series, adding a duplicate and a null-date row per reading."""

    def run_report(query, *series):
        rows = [row for readings in series for row in readings]
        null_date_rows = [
            (station, None, element, 777) for station, _, element, _ in rows
        ]
        return query(
            spark,
            write_inputs(
                tmp_path,
                raw_observations=rows * 2 + null_date_rows,
                raw_stations=STATIONS,
            ),
        )

    return run_report


def test_gridded_anomalies_weight_stations_equally(report):
    january_tmax = {
        "US1": (10, 20, 60),
        "US2": (50, 50, 50),
        "NO1": (0, 30, 0),
        "US9": (0, 90, 0),
    }
    series = [
        make_daily_readings(station, "TMAX", date(year, 1, 1), [value] * 20)
        for station, values in january_tmax.items()
        for year, value in enumerate(values, 2020)
    ]
    assert_rows(
        report(
            climate.gridded_anomalies,
            *series,
            make_daily_readings("US1", "TMAX", date(2023, 1, 1), [500] * 19),
        ),
        [(40, -5, year, 1, 2, mean) for year, mean in enumerate((-1, -0.5, 1.5), 2020)]
        + [(85, -180, year, 1, 1, mean) for year, mean in enumerate((-1, 2, -1), 2020)],
    )


def test_country_precipitation_requires_nearly_complete_months_and_listed_stations(
    report,
):
    daily_prcp = {"US1": [10] * 25, "US2": [0] * 31, "US9": [90] * 31, "NO1": [10] * 24}
    series = [
        make_daily_readings(station, "PRCP", date(2024, 1, 1), values)
        for station, values in daily_prcp.items()
    ]
    assert_rows(
        report(climate.country_precipitation, *series),
        [("US", 2024, 1, 2, 12.5, 12.5, 25)],
    )


def test_temperature_indices_use_strict_thresholds_and_require_tmax_and_tmin(report):
    tmax = make_daily_readings("US1", "TMAX", date(2024, 1, 1), [-1, 0, 250, 251, 400])
    tmin = make_daily_readings("US1", "TMIN", date(2024, 1, 1), [-19, 0, 200, 201])
    assert_rows(
        report(climate.annual_temperature_indices, tmax, tmin),
        [("US1", 2024, 4, 1, 1, 1, 1, 37, 9.1)],
    )


def test_top_extreme_days_break_ties_by_date_then_station(report):
    series = [
        make_daily_readings(station, "TMAX", date(2024, 1, 1), [300] * 6)
        for station in ("US2", "US1", "US9")
    ]
    hottest_days = [
        (station, date(2024, 1, day), 30)
        for day in range(1, 6)
        for station in ("US1", "US2")
    ]
    assert_rows(
        report(
            climate.top_extreme_days,
            *series,
            make_daily_readings("NZ1", "TMIN", date(2024, 1, 1), [0, -10]),
        ),
        [("US", "TMAX", rank, *row) for rank, row in enumerate(hottest_days, 1)]
        + [
            ("NZ", "TMIN", 1, "NZ1", date(2024, 1, 2), -1),
            ("NZ", "TMIN", 2, "NZ1", date(2024, 1, 1), 0),
        ],
    )


def test_growing_seasons_extend_to_season_boundary_without_frost(report):
    def make_season_readings(station, start_date, frost_days, num_days=365):
        return make_daily_readings(
            station,
            "TMIN",
            start_date,
            [-1 if day in frost_days else 0 for day in range(num_days)],
        )

    result_df = report(
        climate.growing_seasons,
        make_season_readings("US1", date(2021, 1, 1), {5, 89, 273, 300}),
        make_season_readings("US1", date(2022, 1, 1), {89}),
        make_season_readings("US1", date(2023, 1, 1), {273}),
        make_season_readings("US1", date(2024, 1, 1), set()),
        make_season_readings("US2", date(2021, 1, 1), {89}, num_days=299),
        make_season_readings("NZ1", date(2021, 7, 1), {30}),
    )
    assert_rows(
        result_df,
        [
            ("US1", 2021, date(2021, 3, 31), date(2021, 10, 1), 183),
            ("US1", 2022, date(2022, 3, 31), None, 275),
            ("US1", 2023, None, date(2023, 10, 1), 273),
            ("US1", 2024, None, None, 366),
            ("NZ1", 2021, date(2021, 7, 31), None, 334),
        ],
    )


def test_snow_rules_trigger_at_their_thresholds(report):
    values_by_element = {
        "PRCP": [-1, 10, 10, 0, 0, 10, 10],
        "SNOW": [0, 5, 5, 100, 99, 0, 0],
        "SNWD": [0, 0, 0, 0, 0, 124, 150],
        "TMIN": [0, 70, 69, 0, 0, 0, 0],
    }
    series = [
        make_daily_readings("US1", element, date(2024, 1, 1), values)
        for element, values in values_by_element.items()
    ]
    result_df = report(quality.inconsistent_snow, *series).selectExpr(
        "day(measurement_date)", "rule"
    )
    assert_rows(
        result_df,
        [
            (1, "negative_amount"),
            (2, "warm_snowfall"),
            (4, "dry_snowfall"),
            (7, "depth_jump"),
        ],
    )


def test_precipitation_deficits_are_below_75_percent_of_normal(report):
    daily_prcp_tenths_mm = {"US1": (10, 15, 35), "US2": (1, 35)}
    series = [
        make_daily_readings(station, "PRCP", date(year, 1, 1), [value] * 90)
        for station, values in daily_prcp_tenths_mm.items()
        for year, value in enumerate(values, 2021)
    ]
    assert_rows(
        report(climate.precipitation_deficits, *series),
        [("US1", 2021, 3, 90, 180, 0.5)],
    )
