"""Tests for table storage layout and atomic writes."""

from __future__ import annotations

from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.support import count_occurrences, make_df, get_physical_plan
from weatherloom import Warehouse
from weatherloom.schemas import MEASUREMENTS, RAW_OBSERVATIONS
from weatherloom.sources.layout import Grain
from weatherloom.sources.manifests import ConcurrentWriteError
from weatherloom.sources.storage import Folder

NEW_YEARS_EVE = date(2023, 12, 31)
JANUARY_1 = date(2024, 1, 1)
JANUARY_2 = date(2024, 1, 2)
MARCH_1 = date(2024, 3, 1)
DAYS = [NEW_YEARS_EVE, JANUARY_1, JANUARY_2, MARCH_1]


def make_measurements_df(spark, days, value=0):
    return make_df(
        spark, MEASUREMENTS, [("US", "US1", day, "TMAX", value) for day in days]
    )


def values(df):
    return count_occurrences(df, "measurement_date", "data_value")


def test_measurements_are_partitioned_by_day_regardless_of_size(spark, warehouse):
    warehouse.measurements.append(make_measurements_df(spark, [JANUARY_1]))
    assert (
        warehouse.measurements.grain is Grain.DAY
        and warehouse.summary.grain is Grain.YEAR
    )
    assert warehouse.measurements.days_changed_since(0) == {JANUARY_1}


def test_append_preserves_grain_and_marks_only_appended_days_as_changed(
    spark, warehouse
):
    Warehouse(spark, warehouse.root, "year").measurements.replace(
        make_measurements_df(spark, DAYS)
    )
    warehouse.measurements.append(make_measurements_df(spark, [JANUARY_2, None]))
    assert warehouse.measurements.grain is Grain.YEAR
    assert warehouse.measurements.days_changed_since(1) == {JANUARY_2, None}
    assert "GreaterThanOrEqual(measurement_date,2024-01-02)" in get_physical_plan(
        warehouse.measurements.read_days([JANUARY_2])
    )


def test_open_warehouse_detects_new_versions_without_directory_listing(
    spark, warehouse, monkeypatch
):
    assert warehouse.measurements.version == 0
    Warehouse(spark, warehouse.root).measurements.append(
        make_measurements_df(spark, [JANUARY_1])
    )
    monkeypatch.delattr(Folder, "find_last")
    assert warehouse.measurements.version == 1


@pytest.mark.parametrize(
    ("grain", "length"), [(Grain.DAY, 1), (Grain.MONTH, 29), (Grain.YEAR, 366)]
)
def test_days_from_returns_all_days_in_period(grain, length):
    days = grain.days_from(grain.start_of(date(2024, 2, 29)))
    assert len(days) == length and date(2024, 2, 29) in days
    assert grain.days_from(grain.start_of(date.max))[-1] == date.max


@pytest.mark.parametrize(("grain", "periods"), [("day", 4), ("month", 3), ("year", 2)])
def test_replace_days_rewrites_only_affected_partition(spark, tmp_path, grain, periods):
    table = Warehouse(spark, str(tmp_path), grain).measurements
    table.replace(make_measurements_df(spark, [*DAYS, None]))
    dirs_before = set(table.folders)
    assert len(dirs_before) == periods + 1

    table.replace_days([JANUARY_1], make_measurements_df(spark, [JANUARY_1], value=5))
    assert len(dirs_before - set(table.folders)) == 1
    assert values(table.read()) == Counter(
        (day, 5 * (day == JANUARY_1)) for day in [*DAYS, None]
    )
    assert values(table.read_between(JANUARY_2, date.max)) == Counter(
        [(JANUARY_2, 0), (MARCH_1, 0)]
    )
    assert len(table.read_days([NEW_YEARS_EVE]).inputFiles()) == 1
    assert (table.days_changed_since(1), table.days_changed_since(0)) == (
        {JANUARY_1},
        None,
    )


def test_any_date_filter_prunes_daily_partitions(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path), "day").measurements
    table.replace(make_measurements_df(spark, DAYS))
    assert "PartitionFilters: [isnotnull(period" in get_physical_plan(
        table.read().filter("measurement_date > '2024-02-01'")
    )


def test_files_are_sorted_by_country_and_element(spark, warehouse):
    rows = [
        (code, "X", JANUARY_1, element)
        for element in ("TMIN", "PRCP", "TMAX")
        for code in ("US", "CA", "NZ")
    ]
    warehouse.measurements.replace(make_df(spark, MEASUREMENTS, rows))
    (file,) = Path(warehouse.measurements.path).rglob("*.parquet")
    stored_keys = [
        (row["country_code"], row["element"])
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert stored_keys == sorted((row[0], row[3]) for row in rows)


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.measurements.replace(make_measurements_df(spark, DAYS))
    stored_df = warehouse.measurements.read()
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        warehouse.measurements.replace(
            stored_df.withColumn("data_value", 1 / stored_df.data_value)
        )
    assert values(warehouse.measurements.read()) == Counter((day, 0) for day in DAYS)


def test_reads_have_snapshot_isolation(spark, warehouse):
    warehouse.measurements.replace(make_measurements_df(spark, [JANUARY_1], value=1))
    snapshot_df = warehouse.measurements.read()
    warehouse.measurements.replace(
        make_measurements_df(spark, [NEW_YEARS_EVE], value=2)
    )
    assert values(snapshot_df) == {(JANUARY_1, 1): 1}
    assert values(warehouse.measurements.read()) == {(NEW_YEARS_EVE, 2): 1}


def test_second_concurrent_write_is_rejected(spark, warehouse):
    first_writer = warehouse.measurements
    second_writer = warehouse.measurements
    first_writer.append(make_measurements_df(spark, [JANUARY_1], value=1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(make_measurements_df(spark, [JANUARY_1], value=2))
    assert values(warehouse.measurements.read()) == {(JANUARY_1, 1): 1}


def test_replace_partitions_rejects_rows_outside_target_partitions(spark, warehouse):
    df = make_df(spark, RAW_OBSERVATIONS, [(*[None] * 8, 2023)])
    with pytest.raises(ValueError, match="2023"):
        warehouse.observations.replace_partitions([2024], df)
    assert warehouse.observations.version == 0


def test_compaction_merges_appends_without_changing_data_or_deleting_files(
    spark, tmp_path
):
    table = Warehouse(spark, str(tmp_path), "year").measurements
    table.append(make_measurements_df(spark, [NEW_YEARS_EVE, JANUARY_1]))
    table.append(make_measurements_df(spark, [JANUARY_2, MARCH_1]))
    assert table.compact(min_writes=3) == table.compact(target_bytes=100) == []
    assert table.compact() == ["2024-01-01"]
    assert table.partitions() == {"2023-01-01": 1, "2024-01-01": 1}
    assert values(table.read()) == Counter((day, 0) for day in DAYS)
    assert table.days_changed_since(2) == set()
    assert [Path(directory).exists() for directory in table.unused_folders()] == [
        True,
        True,
    ]


def test_compaction_leaves_one_file_per_requested_day(spark, warehouse):
    table = warehouse.measurements
    table.append(
        make_measurements_df(spark, [JANUARY_1] * 2 + [JANUARY_2] * 2).repartition(4),
        gather=False,
    )
    unaffected_files = set(table.read_days([JANUARY_2]).inputFiles())
    table.append(make_measurements_df(spark, [JANUARY_1, MARCH_1]))
    assert table.compact(min_writes=9, days=[JANUARY_1, MARCH_1]) == ["2024-01-01"]
    assert (
        len(table.read_days([JANUARY_1]).inputFiles()) == 1
        and table.read().count() == 6
    )
    assert set(table.read_days([JANUARY_2]).inputFiles()) == unaffected_files
    assert table.compact(days=[JANUARY_1, MARCH_1]) == []
