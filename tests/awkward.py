"""Small input tables of malformed records and edge cases. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import itertools
import math
import random
from collections.abc import Iterator
from datetime import date, datetime, timedelta

from tests.support import HEADER, station_line

NAN = float("nan")

# Stations with five years of data: three near the antimeridian, one duplicated, and one with a mismatched country.
LONG_RECORD_STATIONS = {
    "NZ000000001": (-44.2, 179.9),
    "NZ000000002": (-44.3, -179.8),
    "NZ000000003": (-43.9, 180.0),
    "US000000001": (45.0, -100.0),
    "CA000000001": (0.0, 0.0),
}
FLOODING, MOVED = "US000000001", "NZ000000002"

STATION_IDS = [
    *LONG_RECORD_STATIONS,
    "NO000000001",
    "UK000000001",
    "US000000404",
    "RS000000001",
]
BAD_IDS = ["us000000001", "US000000001 ", "US", "", None]
DATES = "00010101 15821010 20191231 20220101 20221231 20240229 20241231 20250101 20250102 99991231".split()
BAD_DATES = [
    "20230229",
    "20221301",
    "00000101",
    "2022-04-05",
    "2022040",
    " 20220101",
    "+2022010",
    "２０２２０１０１",
    "",
    None,
]
ELEMENTS = [
    "TMAX",
    "TMAX",
    "TMIN",
    "TMIN",
    "PRCP",
    "SNOW",
    "SNWD",
    "TAVG",
    "tmax",
    "TMAX ",
    None,
]
VALUES = [0, -1, 10, 250, 251, 999, -600, 123_456, -9999, None]
FLAGS = [
    None,
    None,
    None,
    None,
    "",
    " ",
    "\t",
    "\v\f",
    "I",
    " I",
    "X",
    "\N{NO-BREAK SPACE}",
]


def build_input_tables() -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    edge_case_rows = [
        (*_random_edge_case_reading(rng), rng.choice([2022, 2024, 2025]))
        for _ in range(2_500)
    ]
    hot_key_rows = [
        (FLOODING, "20220701", "TMAX", value % 300, None, None, "7", None, 2022)
        for value in range(12_000)
    ]
    outlier_rows = [
        ("NO000000001", "20240102", element, 10**18 - 1, None, None, None, None, 2024)
        for element in ELEMENTS
    ]
    return {
        "raw_observations": [
            *_generate_daily_readings(rng),
            *edge_case_rows,
            *hot_key_rows,
            *outlier_rows,
        ],
        "raw_stations": _build_stations(),
        "observation_lines": list(_generate_observation_lines(rng)),
        "station_lines": list(enumerate(_build_station_lines(), start=1)),
        "observation_updates": list(_generate_updates(rng)),
        "dashboard_filters": [
            (filter_id, *criteria)
            for filter_id, criteria in enumerate(_generate_filters())
        ],
    }


def _random_edge_case_reading(rng: random.Random) -> tuple:
    choices = (
        STATION_IDS + BAD_IDS,
        DATES * 3 + BAD_DATES,
        ELEMENTS,
        VALUES,
        FLAGS,
        FLAGS,
        FLAGS,
        ["0700", None, "9" * 300],
    )
    return tuple(map(rng.choice, choices))


def _generate_daily_readings(rng: random.Random) -> Iterator[tuple]:
    """Yield daily readings with seasonality, warm spells, gaps, spikes, stuck sensors and a station relocation."""
    anomaly = 0.0
    for day_index in range(1_860):
        day = date(2020, 1, 1) + timedelta(day_index)
        anomaly = 0.8 * anomaly + rng.gauss(0, 20)
        for station_index, (station_id, (latitude, _)) in enumerate(
            LONG_RECORD_STATIONS.items()
        ):
            phase = (day_index + 90 * station_index) % 500
            seasonality = math.copysign(120, latitude) * math.cos(
                2 * math.pi * day_index / 365.25
            )
            tmax = (
                111
                if phase < 6
                else round(
                    130 - seasonality + anomaly + rng.gauss(0, 5) + 150 * (phase == 50)
                )
            )
            tmax += 20 * (station_id == MOVED and day_index > 900)
            readings = {
                "TMAX": tmax,
                "TMIN": tmax - 90,
                "PRCP": rng.choice([0, 0, 0, 0, 9, 10, 85, 600]),
            }
            if tmax < 30:
                readings |= {
                    "SNOW": rng.choice([0, 0, 120]),
                    "SNWD": rng.choice([0, 50, 300]),
                }
            for element, value in readings.items():
                if not 100 <= phase < 106 + station_index and rng.random() > 0.03:
                    yield station_id, f"{day:%Y%m%d}", element, value, None, None, "7", "0700", day.year


def _build_stations() -> list[tuple]:
    return [
        *(
            (station_id, station_id[:2], *coords, 10.0, "LONG")
            for station_id, coords in LONG_RECORD_STATIONS.items()
            if station_id != "CA000000001"
        ),
        ("CA000000001", "KE", 0.0, 0.0, NAN, "LISTED ABROAD"),
        ("US000000001", "US", -1.0, -100.0, None, "A SECOND PLACE"),
        *[("NO000000001", "NO", 90.0, 10.0, -999.9, "POLE")] * 2,
        ("NO000000002", "NO", 90.0, -170.0, 0.0, "PÔLE 🌍"),
        ("NO000000003", "NO", 89.999, 180.0, 0.0, " NEAR THE POLE "),
        *(
            (f"GM00000000{index}", "GM", 50.0, 8.0, 100.0, "ONE SITE")
            for index in range(9)
        ),
        *(
            (f"FR00000000{index}", "FR", 45 + 0.004 * index, 2.0, 100.0, "CHAIN")
            for index in range(9)
        ),
        ("UK000000001", "UK", 51.0, 0.0, 5.0, "\t "),
        ("UK000000002", "UK", NAN, 0.0, 5.0, "NOT A NUMBER"),
        ("UK000000003", "UK", 90.0001, 0.0, 5.0, "TOO FAR NORTH"),
        ("UK000000004", "UK", 51.0, None, 5.0, "NO LONGITUDE"),
        ("RS000000001", "RS", 55.0, 37.0, 150.0, "NOT KEPT"),
        ("us000000001", "us", 45.0, -100.0, 10.0, "LOWER CASE"),
    ]


def _build_station_lines() -> list[str]:
    raw_values = [
        "bad",
        "",
        "NaN",
        "nan",
        "1.0d",
        "0x1p3",
        "1e3",
        ".5",
        "+12",
        "5.",
        "-0.0",
        "1e999",
        "inf",
        "1_0",
        "１２",
    ]
    return [
        *(
            station_line(station_id, *coords, 10.0, "LONG")
            for station_id, coords in LONG_RECORD_STATIONS.items()
        ),
        *(
            station_line(f"IT{index:09d}", value)
            for index, value in enumerate(raw_values)
        ),
        *(
            station_line(f"SP{index:09d}", elevation=value)
            for index, value in enumerate(raw_values)
        ),
        *[station_line("NO000000001", 90.0, 10.0, -999.9, "\tPÔLE 🌍")] * 2,
        station_line("UK000000002", "NaN", 0.0, 5.0, "NOT A NUMBER"),
        station_line("UK000000001") + "x" * 5_000,
        station_line("us000000001")[:41],
        station_line(""),
        "US000000002",
        "US0",
        "",
    ]


def _generate_observation_lines(rng: random.Random) -> Iterator[tuple]:
    malformed_lines = [
        "",
        " \t",
        ",,,,,,,",
        "NA,N/A,NULL,null,NaN",
        "US0000",
        '"US000000001","20250101"',
        "a,b,c,1,e,f,g,h,i",
    ]
    raw_values = ["12.5", "T", " 12", "12 ", "+12", "-", "007", "1" * 19, "1e3", "１２"]
    for year in (2019, 2025):
        readings = (_random_edge_case_reading(rng) for _ in range(600))
        lines = [
            ",".join("" if field is None else str(field) for field in reading)
            for reading in readings
        ]
        lines += malformed_lines + [
            f"US000000001,{year}0301,TMAX,{value},,,7," for value in raw_values
        ]
        yield from (
            (year, 2 * index + 1, line)
            for index, line in enumerate([HEADER] * (year == 2025) + lines)
        )


def _generate_updates(rng: random.Random) -> Iterator[tuple]:
    """Yield updates whose arrival timestamps tie, straddle midnight, and are exactly or just over 72 hours apart."""
    microsecond = timedelta(microseconds=1)
    gaps = [
        timedelta(hours=72),
        microsecond,
        timedelta(hours=72) + microsecond,
        timedelta(hours=30),
    ] * 10
    arrival_times = list(
        itertools.accumulate(gaps, initial=datetime(2024, 12, 28, 23, 59, 59, 999_999))
    )
    for update_id in rng.sample(range(10_000), 1_500):
        yield update_id, rng.choice(arrival_times), *_random_edge_case_reading(rng)
    for offset, (value, element) in enumerate(
        itertools.product([5, 6], ["TMAX", None])
    ):
        yield 10_000 + offset, arrival_times[-1], FLOODING, "20250301", element, value


def _generate_filters() -> Iterator[tuple]:
    countries = [None, [], ["US", "US", "CA"], [None], ["us", "XX", "NZ"]]
    continents = [None, [], ["Africa", None], ["Oceania", "Oceania"]]
    start_dates = [None, date(2022, 1, 1)]
    end_dates = [None, date(2021, 12, 31), date(2022, 1, 1), date(2023, 6, 15)]
    return itertools.product(countries, continents, start_dates, end_dates)
