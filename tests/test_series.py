"""Boundary tests for time series operators (runs, gaps, records and quality checks) on short series."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tests.support import POSITIONS_SCHEMA, count_occurrences, make_df
from weatherloom.operators import audits, extremes, indices, sensor_checks, series
from weatherloom.schemas import BIGINT, CLEAN_READING, DATE, INT, STRING, schema

CELL_DAYS_SCHEMA = schema(cell_lat=INT, cell_lon=INT, measurement_date=DATE)

# Default start date, chosen so that series cross a year boundary.
START = date(2023, 12, 28)


def day(offset: int) -> date:
    return START + timedelta(offset)


def make_daily_readings(element, values, start=START, station="US1") -> list[tuple]:
    """Build one reading per day from ``start``, skipping days whose value is None."""
    dated_values = (
        (start + timedelta(offset), value) for offset, value in enumerate(values)
    )
    return [
        (station, reading_date, element, float(value))
        for reading_date, value in dated_values
        if value is not None
    ]


@pytest.fixture
def days_of(spark):
    return lambda rows: series.station_days(make_df(spark, CLEAN_READING, rows))


def test_same_day_readings_aggregate_to_daily_extremes(days_of):
    rows = [
        row
        for value in (1.1, 3.3, 2.2, 3.3)
        for element in ("TMAX", "TMIN")
        for row in make_daily_readings(element, [value])
    ]
    assert count_occurrences(
        days_of(rows), "tmax", "tmin", "prcp", "temperature_range"
    ) == {(3.3, 1.1, None, 2.2): 1}


def test_reporting_gap_requires_seven_missing_days(spark):
    rows = make_daily_readings("PRCP", [0, *[None] * 6, 0, *[None] * 7, 0])
    assert count_occurrences(
        series.reporting_gaps(make_df(spark, CLEAN_READING, rows))
    ) == {("US1", day(8), day(14), 7): 1}


def test_gaps_up_to_three_days_are_linearly_interpolated(days_of):
    interpolated_df = series.interpolate_gaps(
        days_of(
            make_daily_readings(
                "TMAX", [0, None, None, None, 8, None, None, None, None, 9]
            )
        )
    )
    assert set(
        count_occurrences(interpolated_df, "measurement_date", "tmax_estimate")
    ) == {(day(1), 2.0), (day(2), 4.0), (day(3), 6.0)}


def test_stuck_run_ends_at_missing_day_but_spans_year_boundary(days_of):
    runs_df = sensor_checks.stuck_runs(
        days_of(make_daily_readings("TMIN", [5, 5, 5, 5, 5, None, 5, 5, 5, 5, 6]))
    )
    assert count_occurrences(runs_df) == {("US1", "TMIN", day(0), day(4), 5, 5.0): 1}


def test_spike_differs_from_both_adjacent_days_by_more_than_ten_degrees(days_of):
    days_df = days_of(
        make_daily_readings("TMAX", [6.1, 16.1, 6.1, 16.2, 6.1, None, 30, 0])
    )
    assert count_occurrences(
        sensor_checks.inconsistent_temperatures(days_df), "measurement_date", "rule"
    ) == {(day(3), "tmax_spike"): 1}


def test_dry_spells_and_five_day_sums_reset_at_missing_days_and_year_boundary(days_of):
    indices_df = indices.precipitation_indices(
        days_of(
            make_daily_readings(
                "PRCP", [9, 9, 0, 0.9, 0, 0, 0, 1, 2, 3, 0, None, 0, 50]
            )
        )
    )
    assert set(
        count_occurrences(
            indices_df,
            "measurement_year",
            "wet_days",
            "max_five_days",
            "longest_dry_spell",
        )
    ) == {
        (2023, 2, None, 2),
        (2024, 4, 6.0, 3),
    }


def test_heat_waves_and_records_require_sixty_days_of_history(days_of):
    history = [
        row
        for year in (2020, 2021)
        for row in make_daily_readings("TMAX", [20] * 30, date(year, 6, 1))
    ]
    summer_tmax = [25, 27, 27, 20, 26, 26]
    june_1, june_2, june_3 = (date(2022, 6, day_of_month) for day_of_month in (1, 2, 3))
    days_df = days_of(
        history
        + make_daily_readings("TMAX", summer_tmax, june_1)
        + make_daily_readings("TMAX", summer_tmax, june_1, station="USNEW")
    )
    assert count_occurrences(extremes.heat_waves(days_df)) == {
        ("US1", june_1, june_3, 3, 27.0, june_2): 1
    }
    assert set(count_occurrences(extremes.record_days(days_df))) == {
        ("US1", june_1, "TMAX", 25.0, 20.0, date(2020, 6, 1)),
        ("US1", june_2, "TMAX", 27.0, 25.0, june_1),
    }


def test_heat_events_cross_antimeridian_but_not_space_time_diagonals(spark):
    cell_days = [
        (10, 179, day(0)),
        (9, -180, day(0)),
        (9, -180, day(1)),
        (9, -179, day(2)),
    ]
    events_df = extremes.regional_heat_events(
        make_df(spark, CELL_DAYS_SCHEMA, cell_days)
    )
    assert set(count_occurrences(events_df)) == {
        (day(0), 9, -180, day(1), 3, 2),
        (day(2), 9, -179, day(2), 1, 1),
    }


def test_snow_seasons_span_year_boundary_only_in_northern_hemisphere(spark, days_of):
    days_df = days_of(
        [
            row
            for station in ("NORTH", "SOUTH")
            for row in make_daily_readings("SNOW", [1] * 6, station=station)
        ]
    )
    seasons_df = indices.snow_seasons(
        days_df, make_df(spark, POSITIONS_SCHEMA, [("NORTH", 0.0), ("SOUTH", -0.1)])
    )
    assert {row[:3] for row in seasons_df.collect()} == {
        ("NORTH", 2023, 6.0),
        ("SOUTH", 2023, 4.0),
        ("SOUTH", 2024, 2.0),
    }


def test_outlier_is_over_eight_degrees_from_median_of_at_least_two_neighbours(spark):
    tmax_by_station = {
        "NEW": [18.1, 18.2, 40],
        "A": [10.0, 10.1, 10, 10],
        "B": [10.2, 10.2, None, 10, 10],
    }
    rows = [
        row
        for station, tmax in tmax_by_station.items()
        for row in make_daily_readings("TMAX", tmax, station=station)
    ]
    positions_df = make_df(
        spark, POSITIONS_SCHEMA, [(station, 50.0, 8.0) for station in tmax_by_station]
    )
    outliers_df = sensor_checks.neighbour_outliers(
        make_df(spark, CLEAN_READING, rows), positions_df, long_running_days=4
    )
    assert count_occurrences(outliers_df) == {("NEW", day(1), 18.2, 10.15, 2): 1}


def test_missing_days_within_date_range_are_flagged_as_low_volume(spark):
    counts = [
        ("US", day(offset), count)
        for offset, count in enumerate([20, 20, 10, 20, None, 4, 20])
        if count
    ]
    summary_df = make_df(
        spark,
        schema(country_code=STRING, measurement_date=DATE, reading_count=BIGINT),
        counts,
    )
    assert set(
        count_occurrences(audits.find_low_volume_days(summary_df, lookback_days=2))
    ) == {("US", day(4), 0, 15.0), ("US", day(5), 4, 15.0)}
