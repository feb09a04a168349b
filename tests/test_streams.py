"""Tests that streaming results are independent of input order, batching and restarts."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    assert_same_rows,
    count_occurrences,
    run_reference_sql,
)
from weatherloom.schemas import MEASUREMENTS, OBSERVATION, OBSERVATION_UPDATES
from weatherloom.sources.inputs import Inputs
from weatherloom.streaming import conditions, loading, monitoring, runner

NUM_BATCHES = 3

# Maps each reference SQL query to the functions that start the stream and read its output table.
STREAMS = {
    "stream_latest_readings": (
        conditions.keep_latest_readings,
        conditions.latest_readings,
    ),
    "stream_dashboard_summary": (conditions.keep_summary, conditions.live_summary),
    "stream_record_alerts": (conditions.raise_record_alerts, conditions.record_alerts),
    "stream_daily_range": (conditions.pair_temperatures, conditions.daily_ranges),
    "stream_quality_monitor": (monitoring.monitor_quality, monitoring.delivery_reports),
    "stream_reporting_sessions": (
        monitoring.track_sessions,
        monitoring.reporting_sessions,
    ),
}


@pytest.fixture
def inbox(spark, tmp_path):
    """Provide a helper that appends a file to an input table and streams the table one file per micro-batch."""

    def append_input_file(table_name, arrow_table):
        table_dir = tmp_path / "inbox" / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table, table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        )
        return Inputs(spark, str(table_dir.parent)).stream(
            table_name, files_per_batch=1
        )

    return append_input_file


@pytest.fixture
def run_in_batches(warehouse, awkward_folder, inbox, run_with_stops, monkeypatch):
    """Stream a table in micro-batches, interrupting the second between its write and checkpoint to force a replay."""
    monkeypatch.setattr(runner, "COMPACT_EVERY_BATCHES", 2)
    warehouse.adopt(
        f"{awkward_folder}/raw_observations.parquet",
        f"{awkward_folder}/raw_stations.parquet",
    )

    def run_stream(start, table_name="observation_updates"):
        rows = pq.read_table(f"{awkward_folder}/{table_name}.parquet")
        *_, stream_df = (
            inbox(table_name, rows.take(list(range(offset, len(rows), NUM_BATCHES))))
            for offset in range(NUM_BATCHES)
        )
        assert (
            run_with_stops(
                lambda: start(warehouse, stream_df).awaitTermination(),
                after=True,
                versions=[2],
            )
            > 0
        )

    return run_stream


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_reference_sql_across_batches_and_restarts(
    warehouse, awkward_folder, run_in_batches, name
):
    start, read_output = STREAMS[name]
    run_in_batches(start)
    expected = run_reference_sql(name, awkward_folder)
    assert expected.num_rows > 0
    assert_same_rows(read_output(warehouse), expected)


def test_each_line_is_ingested_or_rejected_exactly_once(
    warehouse, awkward_folder, run_in_batches
):
    run_in_batches(loading.land_lines, "observation_lines")
    ingested_df = warehouse.observations.read().select(
        "file_year", "line_no", *OBSERVATION.names
    )
    assert_same_rows(
        ingested_df, run_reference_sql("stream_land_lines", awkward_folder)
    )
    invalid_rows = run_reference_sql(
        "validate_observation_lines", awkward_folder
    ).to_pylist()
    expected_rejected = Counter(
        row["line"]
        for row in invalid_rows
        if row["reason"] in ("too_many_fields", "bad_value")
    )
    assert (
        count_occurrences(warehouse.observations.read_rejected(), "line")
        == expected_rejected
    )
    assert set(warehouse.observations.partitions().values()) == {NUM_BATCHES - 1}


@pytest.mark.parametrize(
    ("start", "table"),
    [
        (conditions.keep_latest_readings, "live/latest_readings"),
        (conditions.keep_summary, "live/deliveries"),
        (conditions.pair_temperatures, "live/temperature_pairs"),
    ],
)
def test_batch_is_evaluated_once_and_rewrites_only_affected_partition(
    spark, warehouse, inbox, start, table
):
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(len(batch))
            yield batch

    rows = [
        (key, datetime(2024, 2, 1), f"US{key}", f"202401{key % 20 + 1:02d}", "TMAX", 1)
        for key in range(60)
    ]
    for batch in (rows[:1], rows, rows[7:8]):
        dirs_before = set(warehouse.table(table).folders)
        updates_df = inbox(
            "observation_updates", make_arrow_table(OBSERVATION_UPDATES, batch)
        )
        start(
            warehouse, updates_df.mapInArrow(count_rows, updates_df.schema)
        ).awaitTermination()
    assert (
        len(dirs_before) >= 20
        and len(set(warehouse.table(table).folders) - dirs_before) == 1
    )
    assert rows_evaluated.value == 62


def test_late_row_merges_two_sessions_without_rewriting_older_sessions(
    warehouse, inbox
):
    def process_batch(*arrival_times):
        rows = make_arrow_table(
            OBSERVATION_UPDATES,
            [(0, received_at, "US1") for received_at in arrival_times],
        )
        monitoring.track_sessions(
            warehouse, inbox("observation_updates", rows)
        ).awaitTermination()
        return monitoring.reporting_sessions(warehouse)

    before_df = process_batch(
        datetime(2020, 6, 1), datetime(2023, 12, 29), datetime(2024, 1, 4)
    )
    after_df = process_batch(datetime(2024, 1, 1))
    assert before_df.count() == 3
    assert set(count_occurrences(after_df)) == {
        ("US1", date(2020, 6, 1), date(2020, 6, 1), 1),
        ("US1", date(2023, 12, 29), date(2024, 1, 4), 3),
    }
    assert len(set(before_df.inputFiles()) & set(after_df.inputFiles())) == 1
