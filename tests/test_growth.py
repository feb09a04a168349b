"""Tests that runtime, memory and disk usage scale with input size by limiting sampling, shuffles and sorts."""

from __future__ import annotations

import re
from datetime import date, datetime
from itertools import groupby, product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    assert_same_rows,
    count_occurrences,
    run_reference_sql,
    make_df,
    get_physical_plan,
    station_line,
    write_inputs,
)
from weatherloom import Warehouse, session
from weatherloom.jobs import history, marts
from weatherloom.operators import changes, joins
from weatherloom.plans.catalog import QUERIES
from weatherloom.plans.trials import landed_warehouse, loaded_warehouse
from weatherloom.schemas import MEASUREMENTS
from weatherloom.sources import layout

STATIONS = [f"US{number:09d}" for number in range(40)]


@pytest.fixture(scope="module")
def month(tmp_path_factory) -> str:
    """Write synthetic inputs: 25 days for 40 stations, one correction, one new reading and a renamed station."""
    readings = [
        (station, f"202501{day:02d}", "TMAX", day)
        for day in range(1, 26)
        for station in STATIONS
    ]
    return write_inputs(
        tmp_path_factory.mktemp("month"),
        raw_observations=[(*reading, *[None] * 4, 2025) for reading in readings],
        raw_stations=[
            (station, "US", 40.0, -100.0, 12.0, "TOWN")
            for station in [*STATIONS, STATIONS[1], "US-IDLE"]
        ],
        observation_updates=[
            (day, datetime(2025, 2, 1), STATIONS[0], f"202501{day}", "TMAX", 99)
            for day in (11, 28)
        ],
        observation_lines=[(2025, 2, f"{STATIONS[0]},20250130,TMAX,30,,,7,")],
        station_lines=[(1, station_line(STATIONS[0], name="CITY"))],
    )


@pytest.fixture
def tight(spark):
    """Return a session whose broadcast threshold is too low for any table to be broadcast automatically."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    return new_session


@pytest.fixture
def writes(monkeypatch):
    """Capture the physical plans of Parquet writes and return a function that filters them by path substring."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        plans.append((path, get_physical_plan(writer._df)))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return lambda table: [plan for path, plan in plans if table in path]


def has_shuffle(plan: str) -> bool:
    return bool(re.search(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def spy_on_row_counts(monkeypatch, module, func_name: str, arg_index: int) -> list[int]:
    """Patch a function and return a list that records the row count of argument ``arg_index`` on each call."""
    counts = []
    original_func = getattr(module, func_name)

    def spy(*args, **kwargs):
        counts.append(args[arg_index].count())
        return original_func(*args, **kwargs)

    monkeypatch.setattr(module, func_name, spy)
    return counts


def test_fact_table_matches_reference_when_stations_exceed_broadcast_limit(
    tight, month, writes, monkeypatch
):
    monkeypatch.setattr(marts, "BROADCAST_STATIONS", len(STATIONS))
    assert_same_rows(
        marts.build_fact(loaded_warehouse(tight, month)).read(),
        run_reference_sql("build_fact_table", month),
    )
    assert ["Broadcast" in plan for plan in writes("marts/fact")] == [False]


def test_large_partition_is_split_into_files_by_station(cluster, month, monkeypatch):
    monkeypatch.setattr(layout, "BYTES_PER_DAILY_SLICE", 10_000)
    files = list(
        Path(loaded_warehouse(cluster, month).measurements.path).rglob("*.parquet")
    )
    stations = [
        station
        for file in files
        for station in set(pq.ParquetFile(file).read()["station_id"].to_pylist())
    ]
    assert len(files) > 1 and sorted(stations) == STATIONS


def test_small_tasks_restores_config_on_outermost_exit_even_after_error(tight):
    tight.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    tight.conf.set("spark.sql.files.openCostInBytes", "1k")
    original_conf = tight.conf.getAll
    with pytest.raises(InterruptedError), session.small_tasks(tight):
        with session.small_tasks(tight):
            assert tight.conf.get("spark.sql.files.openCostInBytes") == "1k"
        assert int(tight.conf.get("spark.sql.files.maxPartitionBytes")) == 4 * 2**20
        raise InterruptedError
    assert tight.conf.getAll == original_conf


def test_quantiles_use_shuffled_hash_join_without_sort(cluster, month):
    plan = get_physical_plan(QUERIES["approx_value_quantiles"](cluster, month))
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def joins_before_aggregation(rows) -> bool:
    """Return whether the plan joins readings to stations before aggregating them."""
    nodes = re.findall(
        r"Join (?:LeftSemi|LeftAnti|Inner)|Aggregate|Generate|Scan",
        get_physical_plan(rows).split("\n\n")[0],
    )
    return any(
        node.startswith("Join") and child in ("Generate", "Scan")
        for node, child in zip(nodes, nodes[1:])
    )


def test_orphan_stations_aggregates_before_join(spark, month):
    assert not joins_before_aggregation(QUERIES["orphan_stations"](spark, month))


@pytest.mark.parametrize("words", [1, 2**20], ids=["crowded filter", "roomy filter"])
def test_split_join_candidates_preserves_rows_without_false_negatives(
    spark, monkeypatch, words
):
    monkeypatch.setattr(changes, "_FILTER_WORDS", words)
    days = [None, *(datetime(year, 1, 1).date() for year in (1763, 2025))]
    keys = [
        ("US", station, day, element)
        for station in [None, *STATIONS]
        for day in days
        for element in (None, "X")
    ]
    df = make_df(spark, MEASUREMENTS, keys * 2)
    lookup_keys = [key for key in keys if all(key)][::3]
    candidates_df, unmatched_df = changes.split_join_candidates(
        df, make_df(spark, MEASUREMENTS, lookup_keys)
    )
    assert count_occurrences(candidates_df) + count_occurrences(
        unmatched_df
    ) == count_occurrences(df)
    assert not set(lookup_keys) & {row[:4] for row in count_occurrences(unmatched_df)}


def test_data_tests_avoid_sort_merge_join(cluster, month, writes):
    assert_same_rows(
        QUERIES["run_data_tests"](cluster, month),
        run_reference_sql("run_data_tests", month),
    )
    assert ["SortMergeJoin" in plan for plan in writes("marts/test_results")] == [False]


def test_top_extreme_days_aggregates_before_join(spark, month):
    assert not joins_before_aggregation(QUERIES["top_extreme_days"](spark, month))


def test_fact_build_from_lake_shuffles_once(tight, month, writes):
    assert_same_rows(
        QUERIES["build_fact_table"](tight, month),
        run_reference_sql("build_fact_table", month),
    )
    assert [len(re.findall(r"\) Exchange", plan)) for plan in writes("marts/fact")] == [
        1
    ]


def test_merge_does_not_replicate_keys_to_every_partition(cluster, month, writes):
    assert_same_rows(
        QUERIES["merge_corrections"](cluster, month),
        run_reference_sql("merge_corrections", month),
    )
    plan = writes("marts/measurements")[-1]
    assert "rangepartitioning" not in plan
    assert int(re.search(r"pmod\(hash\(data_value.*?\), (\d+)\)", plan)[1]) < 8


def test_daily_load_avoids_recomputation_from_range_partitioning(tight, month, writes):
    assert count_occurrences(QUERIES["daily_load"](tight, month), "data_value") == {
        30: 1
    }
    assert ["rangepartitioning" in plan for plan in writes("marts/measurements")] == [
        False,
        False,
    ]


@pytest.mark.parametrize(("first_day", "kept"), [(1, 0), (2, len(STATIONS))])
def test_replace_days_scans_partition_only_on_partial_overwrite(
    tight, month, writes, first_day, kept
):
    table = loaded_warehouse(tight, month).measurements
    days = [date(2025, 1, day) for day in range(first_day, 32)]
    table.replace_days(
        days, make_df(tight, MEASUREMENTS, [("US", STATIONS[0], days[-1], "TMAX", 99)])
    )
    assert sorted(count_occurrences(table.read(), "data_value").elements()) == [
        1
    ] * kept + [99]
    assert ("Scan parquet" in writes("marts/measurements")[-1]) == bool(kept)


def test_data_tests_use_only_broadcast_joins(tight, month, writes):
    assert_same_rows(
        QUERIES["run_data_tests"](tight, month),
        run_reference_sql("run_data_tests", month),
    )
    (plan,) = writes("marts/test_results")
    assert set(re.findall(r"\) (\w+Join)", plan)) == {"BroadcastHashJoin"}


def test_join_lookup_uses_hash_join_for_large_inputs(cluster):
    df = cluster.range(10**12).selectExpr("id % 1000000 AS id", "id AS value")
    lookup_df = cluster.range(10**7)
    plan = get_physical_plan(joins.join_lookup(df, lookup_df, ["id"], ["value"]))
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def read_rows_per_file(table, *columns: str) -> list[list[tuple]]:
    """Read the given columns from each of the table's files, preserving row order."""
    arrow_tables = (
        pq.ParquetFile(uri.removeprefix("file://")).read()
        for uri in table.read().inputFiles()
    )
    return [
        list(zip(*(arrow_table[name].to_pylist() for name in columns)))
        for arrow_table in arrow_tables
    ]


def is_clustered(rows: list[tuple]) -> bool:
    """Return whether (country, element, station, date) rows are clustered.

    Rows must be sorted by country and element. Within each pair, a station's rows must be contiguous and in date order.
    """
    sort_keys = [[(value is not None, value) for value in row[:2]] for row in rows]
    date_runs = [
        [row[3] for row in group] for _, group in groupby(rows, lambda row: row[:3])
    ]
    is_contiguous = len(date_runs) == len({row[:3] for row in rows})
    return (
        sort_keys == sorted(sort_keys)
        and is_contiguous
        and all(days == sorted(days) for days in date_runs)
    )


def test_daily_load_sorts_by_numeric_key_first(tight, month, writes):
    assert count_occurrences(QUERIES["daily_load"](tight, month), "data_value") == {
        30: 1
    }
    assert [
        bool(re.search(r"\[_key#\d+L ASC", plan))
        for plan in writes("marts/measurements")
    ] == [True, True]


@pytest.mark.parametrize("grain", layout.Grain)
def test_files_are_clustered_with_edge_case_keys_and_many_files_per_task(
    spark, tmp_path, grain
):
    country_codes = [None, "", "AR", "AS", "B", "US", "us", "Ü"]
    elements = [None, "PRCP", "TAVG", "TAXN", "TMAX", "WT01"]
    days = [
        date(year, 12, day) for year in (1763, *range(1958, 1982)) for day in (31, 1)
    ]
    rows = list(product(country_codes, [None, *STATIONS[:3]], days, elements))[::-1]
    table = Warehouse(spark, str(tmp_path), grain).measurements
    table.replace(make_df(spark, MEASUREMENTS, rows).coalesce(1), gather=False)
    rows_per_file = read_rows_per_file(table, *table.layout.cluster_by)
    assert len(rows_per_file) == len(set(map(grain.start_of, days))) and sum(
        map(len, rows_per_file)
    ) == len(rows)
    assert all(map(is_clustered, rows_per_file))


def test_fact_table_preserves_measurement_clustering(tight, month):
    table = marts.build_fact(loaded_warehouse(tight, month))
    assert list(
        map(is_clustered, read_rows_per_file(table, *table.layout.cluster_by))
    ) == [True]


def test_fact_build_from_lake_joins_stations_after_shuffle_and_sort(
    tight, month, writes
):
    table = marts.build_fact(landed_warehouse(tight, month))
    assert_same_rows(table.read(), run_reference_sql("build_fact_table", month))
    (plan,) = writes("marts/fact")
    assert re.findall(r"\) (Exchange|Sort|\w+Join)", plan) == [
        "Exchange",
        "Sort",
        "BroadcastHashJoin",
    ]
    assert list(
        map(is_clustered, read_rows_per_file(table, *table.layout.cluster_by))
    ) == [True]
