"""Tests for reading text files and parsing their lines into rows. The malformed lines are synthetic."""

from __future__ import annotations

import gzip
from collections import Counter

from tests.support import (
    HEADER,
    count_occurrences,
    make_df,
    station_line,
    write_downloads,
)
from weatherloom import TextDownloads
from weatherloom.schemas import OBSERVATION_LINES, STATION_LINES
from weatherloom.sources.parsing import (
    accepted_observations,
    find_malformed_lines,
    parse_observations,
    parse_stations,
)


def make_observation_lines_df(spark, *lines):
    return make_df(
        spark,
        OBSERVATION_LINES,
        [(2024, line_no, line) for line_no, line in enumerate(lines, start=1)],
    )


def make_station_lines_df(spark, *lines):
    return make_df(spark, STATION_LINES, enumerate(lines, start=1))


def test_fixed_width_station_fields_are_parsed_and_trimmed(spark):
    lines_df = make_station_lines_df(
        spark,
        station_line("US000000001", "-12.3456", "-123.4567", "-999.9", "\tSÃO 🌍 JOSÉ")
        + " GSN     72345",
        station_line("us000000002", ".5", "1e3", "nAn")[:38],
    )
    assert set(count_occurrences(parse_stations(lines_df))) == {
        ("US000000001", "US", -12.3456, -123.4567, -999.9, "SÃO 🌍 JOSÉ"),
        ("us000000002", "us", 0.5, 1000.0, None, ""),
    }


def test_station_lines_with_invalid_numeric_fields_are_skipped(spark):
    invalid_lines = [
        station_line("US000000001", longitude=text)
        for text in ("", "bad", "1.0d", "0x1p3", "inf", "1 2")
    ]
    assert parse_stations(
        make_station_lines_df(spark, "", "US0", "US000000001", *invalid_lines)
    ).isEmpty()


def test_observation_fields_are_preserved_except_null_markers(spark):
    lines_df = make_observation_lines_df(
        spark, HEADER, 'US1,2024-13,"TMAX",+012,NA, ,null,0700', " \t", "US2,20240101"
    )
    assert set(count_occurrences(accepted_observations(lines_df))) == {
        ("US1", "2024-13", '"TMAX"', 12, None, " ", None, "0700", 2024),
        ("US2", "20240101", None, None, None, None, None, None, 2024),
    }


def test_data_value_accepts_only_integers_up_to_18_digits(spark):
    accepted = {
        "0": 0,
        "-0": 0,
        "+7": 7,
        "007": 7,
        "-9999": -9999,
        "9" * 18: 10**18 - 1,
        "-" + "9" * 18: 1 - 10**18,
    }
    rejected = [
        "1" * 19,
        "0" * 19,
        "12.5",
        "12.",
        "1e3",
        " 12",
        "12 ",
        "12\t",
        "+",
        "--1",
        "1L",
        "１２",
    ]
    lines_df = make_observation_lines_df(
        spark,
        HEADER,
        *(f"{text},20240101,TMAX,{text}" for text in [*accepted, *rejected]),
    )
    parsed = parse_observations(lines_df).collect()
    assert {
        row.station_id: row.data_value for row in parsed if row.line is None
    } == accepted
    assert sorted(row.station_id for row in parsed if row.line) == sorted(rejected)


def test_first_line_is_skipped_unless_header_is_false(spark):
    lines_df = make_observation_lines_df(
        spark, "US1,20240101,TMAX,1,,,,", "US2,20240101,TMAX,2,,,,"
    )
    assert count_occurrences(accepted_observations(lines_df), "station_id") == Counter(
        ["US2"]
    )
    assert count_occurrences(
        accepted_observations(lines_df, header=False), "station_id"
    ) == Counter(["US1", "US2"])


def test_malformed_line_reports_first_matching_reason(spark):
    reasons = {
        "x,x,x,x,,,,,": "too_many_fields",
        "x,x,x,x": "bad_value",
        "x,x,x,1": "too_few_fields",
        "us000000001,x,x,1,,,,": "bad_station_id",
        "US000000001,20240230,x,1,,,,": "bad_date",
        "US000000001,20231231,x,1,,,,": "wrong_year",
        "US000000001,20240229,TMAX ,1,,,,": "bad_element",
    }
    lines_df = make_observation_lines_df(
        spark, HEADER, "", "US000000001,20240229,TMAX,NA,,,,", *reasons
    )
    assert count_occurrences(
        find_malformed_lines(lines_df), "line", "reason"
    ) == Counter(reasons.items())


def test_reading_file_in_splits_drops_only_header(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    folder = write_downloads(
        tmp_path, {2024: [f"US1,20240101,TMAX,{value},,,," for value in range(500)]}
    )
    lines_df = TextDownloads(session, folder).observation_lines(2024)
    assert lines_df.rdd.getNumPartitions() > 4
    rows = sorted(
        (row.line_no, row.data_value) for row in parse_observations(lines_df).collect()
    )
    assert [value for _, value in rows] == list(range(500))
    assert len(dict(rows)) == 500


def test_gzipped_file_is_read_unless_uncompressed_file_exists(spark, tmp_path):
    write_downloads(tmp_path, {2023: ["PLAIN,20230101"]})
    for year in (2023, 2024):
        (tmp_path / f"{year}.csv.gz").write_bytes(
            gzip.compress(f"{HEADER}\r\nPACKED,{year}0101\r\n".encode())
        )
    (tmp_path / "2025.csv").touch()
    downloads = TextDownloads(spark, str(tmp_path))
    actual = {
        year: accepted_observations(downloads.observation_lines(year)).first()[:2]
        for year in downloads.years()
    }
    assert actual == {2023: ("PLAIN", "20230101"), 2024: ("PACKED", "20240101")}
    assert downloads.station_lines().isEmpty()
