"""Tests that approximate aggregates match the exact results within their documented error bounds."""

from __future__ import annotations

from datetime import timedelta

import pytest

from tests.support import connect_duckdb, run_reference_sql_as_pandas
from weatherloom.operators import sketches
from weatherloom.plans import estimates


def approx_station_count(station_count: int):
    return pytest.approx(station_count, rel=0.05, abs=2)


def test_active_stations(spark, folder):
    exact_counts = connect_duckdb(folder).sql(
        """SELECT left(station_id, 2) AS code, file_year, count(*), count(DISTINCT station_id)
           FROM raw_observations WHERE station_id IS NOT NULL GROUP BY CUBE (code, file_year)"""
    )
    expected = {
        (country, year): (row_count, approx_station_count(station_count))
        for country, year, row_count, station_count in exact_counts.fetchall()
    }
    assert {
        row[:2]: row[2:]
        for row in estimates.approx_active_stations(spark, folder).collect()
    } == expected


def test_rolling_stations(spark, folder):
    daily_groups = (
        run_reference_sql_as_pandas("build_fact_table", folder)
        .groupby(["continent", "measurement_date"])
        .station_id
    )
    daily_stations = daily_groups.agg(set).to_dict()
    expected = {}
    for (continent, day), row_count in daily_groups.size().items():
        window_stations = set().union(
            *(
                daily_stations.get((continent, window_day), ())
                for window_day in last_30_days(day)
            )
        )
        expected[continent, day] = (
            row_count,
            approx_station_count(len(window_stations)),
        )
    assert {
        row[:2]: row[2:]
        for row in estimates.approx_rolling_stations(spark, folder).collect()
    } == expected


def last_30_days(end_date):
    return [
        end_date - timedelta(offset) for offset in range(min(30, end_date.toordinal()))
    ]


def test_value_quantiles(spark, folder):
    groups = (
        run_reference_sql_as_pandas("build_fact_table", folder)
        .groupby(["continent", "element"])
        .measurement_value
    )
    actual = sorted(estimates.approx_value_quantiles(spark, folder).collect())
    assert [row[:3] for row in actual] == [
        (*key, percentile)
        for key in groups.groups
        for percentile in (1, 10, 50, 90, 99)
    ]
    assert actual == sorted(actual, key=lambda row: (*row[:2], row.value_estimate))
    for continent, element, percentile, count, estimate in actual:
        values = groups.get_group((continent, element))
        quantile = percentile / 100
        assert count == len(values) and (values == estimate).any()
        assert (values < estimate).sum() <= (quantile + 0.005) * count + 1
        assert (values <= estimate).sum() >= (quantile - 0.005) * count - 1


def test_heavy_hitter_stations(spark, folder):
    row_counts = (
        connect_duckdb(folder)
        .sql("FROM raw_observations")
        .df()
        .groupby(["file_year", "station_id"])
        .size()
    )
    year_totals = row_counts.groupby("file_year").transform("sum")
    actual = {
        row[:2]: row[2:]
        for row in estimates.approx_heavy_stations(spark, folder).collect()
    }
    assert (
        set(row_counts.index[row_counts >= 0.01 * year_totals])
        <= set(actual)
        <= set(row_counts.index[row_counts >= 0.005 * year_totals])
    )
    for key, counts in actual.items():
        assert counts == (
            pytest.approx(row_counts[key], abs=0.005 * year_totals[key]),
            year_totals[key],
        )


def test_sketches_stay_accurate_when_cardinality_far_exceeds_capacity(spark):
    station_id_expr = "CASE WHEN id % 3 = 0 THEN 'USHEAVY' WHEN id % 99 = 1 THEN 'USBUSY' ELSE concat('US', id) END"
    observations = spark.range(297_000).selectExpr(
        f"{station_id_expr} AS station_id", "2024 AS file_year"
    )
    assert sketches.active_stations(observations).first()[2:] == (
        297_000,
        approx_station_count(195_002),
    )
    heavy_hitters = {
        row.station_id: row.row_estimate
        for row in sketches.heavy_hitter_stations(observations).collect()
    }
    assert heavy_hitters == pytest.approx(
        {"USHEAVY": 99_000, "USBUSY": 3_000}, abs=0.005 * 297_000
    )
