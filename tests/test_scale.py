"""Tests for scalability: scan pruning, shuffle counts and data skew handling."""

from __future__ import annotations

import re
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import get_physical_plan
from weatherloom import Warehouse
from weatherloom.operators import staging
from weatherloom.operators.changes import latest_deliveries, exclude_loaded_keys
from weatherloom.plans import climate, dashboard, estimates, quality, stations
from weatherloom.session import (
    materialize,
    shared_folder,
    run_concurrently,
    apply_tuning,
)
from weatherloom.sizes import fits_broadcast

NUM_ROWS = 240_000


@pytest.fixture(scope="module")
def flooded(cluster):
    """Return skewed measurements in which a third of the rows share one (station, date, element) key."""
    df = cluster.range(0, NUM_ROWS, numPartitions=8).selectExpr(
        "'US' AS country_code",
        "concat('US', if(id % 3 = 0, 0, id % 1000)) AS station_id",
        "date_add(DATE '2024-01-01', int(if(id % 3 = 0, 0, id div 1000))) AS measurement_date",
        "'TMAX' AS element",
        "bigint(hash(id)) AS data_value",
        *(
            f"string(NULL) AS {name}"
            for name in ("m_flag", "q_flag", "s_flag", "obs_time")
        ),
    )
    return materialize(df, "flooded")


def get_partition_sizes(df):
    """Return the row count of each non-empty partition, evaluating all columns so that none are pruned."""
    return Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    ).values()


def count_shuffles(df) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", get_physical_plan(df), re.MULTILINE))


def test_fact_join_spreads_skewed_station_across_partitions(cluster, flooded):
    stations_df = cluster.range(1_000).selectExpr(
        "concat('US', id) AS station_id",
        "'US' AS country_code",
        *(f"0D AS {name}" for name in ("latitude", "longitude", "elevation_m")),
        "'TOWN' AS station_name",
    )
    sizes = get_partition_sizes(
        staging.fact_rows(
            staging.stage_measurements(flooded), staging.stage_stations(stations_df)
        )
    )
    assert sum(sizes) == NUM_ROWS and max(sizes) < NUM_ROWS / 10


def test_exclude_loaded_keys_spreads_hot_key_across_partitions(flooded):
    sizes = get_partition_sizes(
        exclude_loaded_keys(flooded, flooded.filter("station_id = 'US1'"))
    )
    assert sum(sizes) == NUM_ROWS - 160 and max(sizes) < NUM_ROWS / 10


def test_exclude_loaded_keys_drops_already_loaded_hot_key(flooded):
    assert (
        exclude_loaded_keys(flooded, flooded.filter("station_id != 'US1'")).count()
        == 160
    )


def test_exclude_loaded_keys_shuffles_each_side_once(flooded):
    assert (
        count_shuffles(
            exclude_loaded_keys(flooded.filter("station_id != 'US0'"), flooded)
        )
        == 2
    )


def test_approx_rolling_stations_avoids_per_reading_sketches(spark, sample_folder):
    assert not re.search(
        "(ObjectHash|Sort)Aggregate",
        get_physical_plan(estimates.approx_rolling_stations(spark, sample_folder)),
    )


def test_skewed_partition_is_written_by_multiple_tasks(cluster, flooded, tmp_path):
    table = Warehouse(cluster, str(tmp_path), "year").measurements
    table.replace(flooded)
    assert len(table.partitions()) == 1 and len(table.read().inputFiles()) >= 8


def test_latest_deliveries_partially_deduplicates_before_shuffle(flooded):
    updates_df = flooded.selectExpr(
        "*", "data_value AS update_id", "data_value AS received_at"
    )
    assert re.search(
        r"row_number\(\), 1, Partial", get_physical_plan(latest_deliveries(updates_df))
    )


def test_dashboard_query_prunes_columns_and_pushes_down_filters(spark, sample_folder):
    plan = get_physical_plan(dashboard.mean_tmax_by_country(spark, sample_folder))
    assert (
        "struct<station_id:string,date:string,element:string,data_value:bigint,q_flag:string>"
        in plan
    )
    assert (
        "EqualTo(element,TMAX)" in plan and "GreaterThanOrEqual(date,20200101)" in plan
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (quality.ingest_quality_report, 1),
        (stations.station_days, 1),
        (stations.station_months, 2),
        (climate.station_trends, 2),
        (climate.heat_waves, 2),
        (climate.precipitation_deficits, 2),
        (dashboard.fact_extract, 0),
    ],
)
def test_query_has_expected_shuffle_count(spark, sample_folder, query, expected):
    assert count_shuffles(query(spark, sample_folder)) == expected


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    assert shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    assert all(
        shared_folder(spark) in file
        for file in materialize(spark.range(3), "numbers").inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)


@pytest.mark.parametrize(
    ("threshold", "rows", "fits"),
    [
        ("1m", 10, True),
        ("1m", 2**17, True),
        ("1m", 2**17 + 1, False),
        ("-1", 10, False),
    ],
)
def test_fits_broadcast_respects_threshold(spark, threshold, rows, fits):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert fits_broadcast(session.range(rows)) is fits


def test_tuning_does_not_override_user_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "7m")
    assert apply_tuning(session).conf.get("spark.sql.files.openCostInBytes") == "7m"


def test_report_does_not_modify_session_config(spark, sample_folder):
    session = spark.newSession()
    original_conf = session.conf.getAll
    dashboard.mean_tmax_by_country(session, sample_folder)
    assert session.conf.getAll == original_conf


def test_run_concurrently_finishes_other_steps_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
