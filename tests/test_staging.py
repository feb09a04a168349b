"""Tests for cleaning rules, fact rows and data quality checks, using small, easily verified inputs."""

from __future__ import annotations

from collections import Counter
from datetime import date

from tests.support import count_occurrences, make_df
from weatherloom.functions.dates import with_measurement_date
from weatherloom.operators import profiles, staging
from weatherloom.operators.data_tests import (
    Expectations,
    count_violations,
    evaluate_tests,
)
from weatherloom.schemas import RAW_OBSERVATIONS, RAW_STATIONS, STRING, schema


def make_staged_df(spark, rows):
    return staging.stage_measurements(
        staging.to_measurements(make_df(spark, RAW_OBSERVATIONS, rows))
    )


def test_parses_only_valid_calendar_dates(spark):
    def try_parse_date(text):
        try:
            return date.fromisoformat(text)
        except ValueError:
            return None

    years = (0, 1, 999, 1582, 1900, 2000, 2023, 2024, 9999)
    date_strings = [
        f"{year:04d}{month:02d}{day:02d}"
        for year in years
        for month in range(14)
        for day in range(33)
    ]
    malformed = [
        "2024-01-01",
        "2024011",
        "020240101",
        " 20240101",
        "0240101 ",
        "+0240101",
        "-0240101",
        "240101.0",
    ]
    expected = {text: try_parse_date(text) for text in date_strings} | dict.fromkeys(
        [*malformed, "", None]
    )
    assert (
        dict(
            with_measurement_date(
                make_df(spark, schema(date=STRING), zip(expected))
            ).collect()
        )
        == expected
    )


def test_measurements_keep_null_dates_and_drop_invalid_dates_and_unsupported_countries(
    spark,
):
    rows = [
        ("US1", "20240229"),
        ("US2", None),
        ("US3", "20230229"),
        ("RS1", "20240101"),
        ("us1", "20240101"),
        (None,),
    ]
    measurements_df = staging.to_measurements(make_df(spark, RAW_OBSERVATIONS, rows))
    assert count_occurrences(
        measurements_df, "station_id", "measurement_date"
    ) == Counter([("US1", date(2024, 2, 29)), ("US2", None)])


def test_main_elements_are_converted_to_standard_units(spark):
    elements = ["TMAX", "TMIN", "PRCP", "SNOW", "SNWD", "TAVG", "tmax", "TMAX ", None]
    readings_df = make_staged_df(
        spark, [("US1", "20240101", element, 123) for element in elements]
    )
    assert set(
        count_occurrences(readings_df, "element", "measurement_value", "unit")
    ) == {
        ("TMAX", 12.3, "celsius"),
        ("TMIN", 12.3, "celsius"),
        ("PRCP", 12.3, "mm"),
        ("SNOW", 123.0, "mm"),
        ("SNWD", 123.0, "mm"),
    }


def test_flagged_and_missing_readings_are_dropped(spark):
    valid = [
        ("USKEPT", "20240101", "TMAX", 0, None, flag)
        for flag in (None, "", " ", "\t\r\n\f\v")
    ]
    flagged = [
        ("USGONE", "20240101", "TMAX", 0, None, flag)
        for flag in ("I", " I", "\N{NO-BREAK SPACE}", "\0")
    ]
    missing = [("USGONE", "20240101", "TMAX", value) for value in (None, -9999)]
    assert count_occurrences(
        make_staged_df(spark, valid + flagged + missing), "station_id"
    ) == {"USKEPT": 4}


def test_stations_require_name_supported_country_and_valid_coordinates(spark):
    valid = [
        ("A", "NZ", -90.0, 180.0, None, " Edge"),
        ("B", "KE", 90.0, -180.0, -999.9, "Edge"),
    ]
    invalid_latitude = [
        ("C", "US", latitude, 0.0, 1.0, "Name")
        for latitude in (90.0001, float("nan"), None)
    ]
    other_invalid = [
        ("D", "US", 0.0, -180.0001, 1.0, "X"),
        ("E", "US", 0.0, 0.0, 1.0, "\t"),
        ("F", "RS", 0.0, 0.0, 1.0, "X"),
    ]
    stations_df = staging.stage_stations(
        make_df(spark, RAW_STATIONS, valid + invalid_latitude + other_invalid)
    )
    expected = [("A", "New Zealand", "Oceania"), ("B", "Kenya", "Africa")]
    assert count_occurrences(
        stations_df, "station_id", "country_name", "continent"
    ) == Counter(expected)


def test_duplicate_station_double_counts_readings_in_both_summary_implementations(
    spark,
):
    readings_df = make_staged_df(
        spark,
        [
            ("US1", "20240101", "TMAX", 1),
            ("US1", "20240101", "TMAX", 2),
            ("US9", None, "TMAX", 9),
        ],
    )
    stations_df = staging.stage_stations(
        make_df(
            spark, RAW_STATIONS, [("US1", "US", 1.0, 1.0, 1.0, name) for name in "AB"]
        )
    )
    expected = Counter(
        [
            (
                "US",
                "United States",
                "North America",
                date(2024, 1, 1),
                "TMAX",
                4,
                0.6,
                0.1,
                0.2,
            )
        ]
    )
    assert (
        count_occurrences(
            staging.daily_summary(staging.fact_rows(readings_df, stations_df))
        )
        == expected
    )
    assert (
        count_occurrences(staging.daily_summary_of_views(readings_df, stations_df))
        == expected
    )


def test_nulls_fail_only_the_not_null_test(spark):
    rows = [
        ("a", "x", "1"),
        ("a", "y", "2"),
        ("a", "y", "3"),
        (None, None, "4"),
        (None, "z", "5"),
    ]
    df = make_df(spark, schema(code=STRING, kind=STRING, number=STRING), rows)
    expectations = Expectations(
        not_null=("code", "number"),
        unique=("code", "number"),
        accepted_values={"kind": ("x",)},
    )
    results_df = evaluate_tests(
        count_violations({"things": df}, {"things": expectations}, "number"),
        {"things": expectations},
    )
    assert set(
        count_occurrences(results_df, "column_name", "test", "failures", "status")
    ) == {
        ("code", "not_null", 2, "error"),
        ("number", "not_null", 0, "pass"),
        ("code", "unique", 1, "error"),
        ("number", "unique", 0, "pass"),
        ("kind", "accepted_values", 2, "warn"),
    }


def test_percentages_round_half_to_even(spark):
    rows = [
        ("US1", None, None, None if i < 1 else 0, None, "I" if i < 3 else None)
        for i in range(800)
    ]
    report = profiles.yearly_quality(make_df(spark, RAW_OBSERVATIONS, rows)).first()
    assert (report.missing_pct, report.q_flagged_pct) == (0.12, 0.38)
