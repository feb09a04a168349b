"""Tests for the data quality reports against hand-calculated results. All data defects are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from tests.support import assert_rows, make_df, station_line, write_inputs
from weatherloom.operators import audits
from weatherloom.plans import landing, quality, stations
from weatherloom.schemas import BIGINT, DATE, STRING, schema


def make_reading(year, station, day, element, value, q_flag=None, s_flag="7"):
    return station, day, element, value, None, q_flag, s_flag, None, year


def update(update_id, arrival_day, station, day, element="TMAX"):
    return update_id, datetime(2024, 1, arrival_day, 23, 59), station, day, element


TABLES = {
    "raw_stations": [
        *[("US1", "US", 40.0, -100.0, 1.0, "TWICE")] * 2,
        ("US2", "US", 91.0, 0.0, 1.0, "NOWHERE"),
    ],
    "raw_observations": [
        make_reading(2023, "US1", "20230101", "TMAX", 10),
        make_reading(2023, "US1", "20230101", "TMAX", 30, " "),
        make_reading(2023, "US1", None, "TMAX", 20),
        make_reading(2023, "US1", "20230102", "TMAX", 99, "X"),
        make_reading(2023, "US1", "20230103", "TMAX", None, " I", "7 "),
        make_reading(2023, "US1", "20230230", "TMIN", 10, "X"),
        make_reading(2023, "US2", "20221231", "TMIN", 10, None, None),
        make_reading(2023, "US2", None, "TMIN", 10, None, " "),
        make_reading(2023, "US1 ", None, "PRCP", 10),
        make_reading(2023, "US1", "20230101", "SNOW", -9999),
        make_reading(2023, "US1", "20230101", "SNWD", None),
        make_reading(2023, "US1", "20230101", "TAVG", None),
        make_reading(2023, None, "20230101", None, 10),
        make_reading(2024, "RS1", "a", "WT01", 1),
        make_reading(2024, "RS1", "a", "WT01", 1, " "),
        make_reading(2024, "RS1", "b", "WT01", 1),
        make_reading(2024, "RS1", "c", "WT01", 1),
    ],
    "observation_lines": [
        *(
            (2024, line_number, line)
            for line_number, line in enumerate(
                ["RS1,a,WT01,1", "RS1,b,WT01,1,,X", "RS1,,WT01,1"], 2
            )
        ),
        *((2024, line_number, "RS1,d,WT01,1") for line_number in (8, 9)),
        (2019, 2, "US1,20190101,TMAX,1"),
    ],
    "station_lines": enumerate(
        [
            *map(station_line, ["US1", "US1", "us1", "US2"]),
            station_line("CA1", "bad"),
            "",
        ],
        1,
    ),
    "observation_updates": [
        update(1, 2, "US1", "20240101"),
        update(2, 30, "US1", "20240101"),
        update(3, 9, "US1", "20240102"),
        update(4, 11, "US1", "20240103"),
        update(5, 1, "US1", "20240104"),
        update(6, 31, "US1", None),
        update(7, 31, "US1", "20240105", None),
        update(8, 31, "RS1", "20240101"),
    ],
}

EXPECTED = {
    quality.top_elements: [
        (2023, 1, "TMAX", 5),
        (2023, 2, "TMIN", 3),
        (2023, 3, "PRCP", 1),
        (2023, 4, "SNOW", 1),
        (2023, 5, "SNWD", 1),
        (2024, 1, "WT01", 4),
    ],
    quality.station_list_profile: [(6, 4, 2, 3, 2)],
    quality.lake_inventory: [
        (2023, 13, 3, date(2022, 12, 31), date(2023, 1, 3), 4, 3, 1, 1),
        (2024, 4, 1, None, None, 0, 0, 4, 0),
    ],
    quality.grain_violations: [
        ("US1", date(2023, 1, 1), "TMAX", 4, 2, 1, 3),
        ("US1", None, "TMAX", 2, 1, 2, 2),
    ],
    quality.cleaning_funnel: [
        (2023, "kept", 3, 6),
        (2023, "flagged", 2, 0),
        (2023, "no_station", 3, 0),
        *(
            (2023, drop_reason, 1, 0)
            for drop_reason in (
                "malformed_date",
                "sentinel",
                "null_value",
                "other_element",
            )
        ),
        (2023, "other_country", 1, 0),
        (2024, "other_country", 4, 0),
    ],
    quality.orphan_stations: [
        ("US2", "US", "filtered_out", 2, date(2022, 12, 31), date(2022, 12, 31)),
        ("US1 ", "US", "not_listed", 1, None, None),
    ],
    quality.quality_flag_rates: [
        ("US", "7", "TMAX", 5, 2, 0.4, "I"),
        ("US", "", "TMIN", 2, 0, 0, None),
        *(("US", "7", element, 1, 0, 0, None) for element in ("PRCP", "SNOW", "SNWD")),
    ],
    quality.delivery_latency: [("US", 4, 1, 8, 8, 1, 1)],
    landing.republished_year_diff: [
        (2024, "RS1", "b", "WT01", "changed", 1, 1),
        (2024, "RS1", "c", "WT01", "removed", 1, 0),
        (2024, "RS1", "d", "WT01", "added", 0, 2),
    ],
}


@pytest.fixture(scope="module")
def small_folder(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("audits"), **TABLES)


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_report_returns_expected_rows(spark, small_folder, report):
    assert_rows(report(spark, small_folder), EXPECTED[report])


def test_low_volume_days_cover_entire_outages_and_missing_trailing_days(spark):
    def date_at(offset):
        return date(2024, 1, 1) + timedelta(offset)

    daily_counts = {
        "US": [10] * 14 + [0] * 29 + [4, 5] + [10] * 5,
        "CA": [20] * 45,
        "NZ": [4] * 20,
    }
    rows = [
        (country, date_at(offset), count)
        for country, series in daily_counts.items()
        for offset, count in enumerate(series)
        if count
    ]
    outlier_rows = [
        ("US", None, 99),
        ("US", date_at(80), 1),
        ("US", date(2099, 1, 1), 99),
    ]
    summary_df = make_df(
        spark,
        schema(country_code=STRING, measurement_date=DATE, reading_count=BIGINT),
        rows + outlier_rows,
    )
    outage_rows = [
        ("US", date_at(offset), daily_counts["US"][offset], 10)
        for offset in range(14, 44)
    ]
    assert_rows(
        audits.find_low_volume_days(summary_df),
        outage_rows + [("CA", date_at(offset), 0, 20) for offset in range(45, 50)],
    )


def test_network_turnover_reports_country_that_loses_all_stations(spark, tmp_path):
    years_by_station = {
        "CA1": [2021],
        "CA2": [2021, 2021],
        "CA3": [2021],
        "US1": [2021, 2023],
        "US2": [2022, 2023],
    }
    rows = [
        (station, f"{year}0101", "TMAX", 1)
        for station in years_by_station
        for year in years_by_station[station]
    ]
    folder = write_inputs(tmp_path, raw_observations=[*rows, ("US3", None, "TMAX", 1)])
    assert_rows(
        stations.network_turnover(spark, folder),
        [
            ("CA", 2021, 3, None, None),
            ("CA", 2022, 0, 0, 3),
            ("US", 2021, 1, None, None),
            ("US", 2022, 1, 1, 1),
            ("US", 2023, 2, 1, 0),
        ],
    )
