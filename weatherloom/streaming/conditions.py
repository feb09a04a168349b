"""Streaming jobs that maintain tables of current weather conditions.

All except the alerts merge by latest, maximum or minimum value, so replaying a batch is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, pmod, when
from pyspark.sql.streaming import StreamingQuery

from weatherloom.dataset import Dataset
from weatherloom.functions.dates import delivery_date, collect_distinct_dates
from weatherloom.functions.readings import (
    TEMPERATURES,
    exact_difference,
    is_element,
    severity,
)
from weatherloom.operators import staging
from weatherloom.operators.changes import latest_deliveries, latest_first
from weatherloom.operators.extremes import standing_records
from weatherloom.operators.joins import join_lookup
from weatherloom.operators.ranking import first_row
from weatherloom.schemas import DELIVERY, LATEST_READINGS, STATION_DAY
from weatherloom.sources.warehouse import Warehouse
from weatherloom.streaming.runner import MicroBatch, start_stream

# Number of hash partitions in the latest readings table. Must not change once the table exists.
STATION_BUCKETS = 64


def keep_latest_readings(
    warehouse: Warehouse, updates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest clean reading per station and main element. Rows dated after their arrival are ignored.

    Stations are hashed into evenly sized buckets, and each batch rewrites only the affected buckets.
    """

    def upsert(batch: MicroBatch) -> None:
        table = warehouse.table("live/latest_readings")
        buckets = [
            bucket
            for (bucket,) in batch.rows.select("station_bucket").distinct().collect()
        ]
        combined_df = table.read_partitions(buckets).unionByName(batch.rows)
        latest_df = first_row(
            combined_df,
            ["station_id", "element"],
            [desc("measurement_date"), *latest_first()],
        )
        table.replace_partitions(buckets, latest_df)

    valid_df = _stage_updates(updates).filter(
        col("measurement_date") <= delivery_date()
    )
    bucket = pmod(F.hash("station_id"), lit(STATION_BUCKETS))
    bucketed_df = valid_df.withColumn("station_bucket", bucket).selectExpr(
        *LATEST_READINGS.names
    )
    return start_stream(warehouse, "latest_readings", bucketed_df, upsert, every)


def latest_readings(warehouse: Warehouse) -> DataFrame:
    """Return the readings written by ``keep_latest_readings``."""
    df = warehouse.table("live/latest_readings").read()
    return df.selectExpr(
        "station_id",
        "element",
        "measurement_date",
        "measurement_value",
        "unit",
        "update_id",
    )


def keep_summary(
    warehouse: Warehouse, updates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain a daily summary of delivered readings, with corrections replacing earlier values.

    Min and max aggregates don't support retraction, so the latest delivery of each reading
    is stored and used to recompute the days affected by a batch.
    """

    def refresh_summary(batch: MicroBatch) -> None:
        days = collect_distinct_dates(batch.rows)
        deliveries = warehouse.table("live/deliveries")
        deliveries.replace_days(
            days, latest_deliveries(deliveries.read_days(days).unionByName(batch.rows))
        )
        staged_df = staging.stage_measurements(deliveries.read_days(days))
        summary_df = staging.daily_summary_of_views(
            staged_df, staging.stage_stations(warehouse.raw_stations())
        )
        warehouse.table("live/summary").replace_days(days, summary_df)

    return start_stream(
        warehouse, "summary", staging.usable_updates(updates), refresh_summary, every
    )


def live_summary(warehouse: Warehouse) -> DataFrame:
    """Return the daily summary written by ``keep_summary``."""
    return warehouse.table("live/summary").read()


def raise_record_alerts(
    warehouse: Warehouse, updates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append exactly one alert for each delivered temperature that breaks its station's record for the month.

    The records are computed and stored on the first run, so a restart compares against the same baseline.
    """
    records = warehouse.table("live/records")
    if not records.version:
        records.replace(
            standing_records(Dataset(warehouse).only(*TEMPERATURES).station_days),
            gather=False,
        )

    def append_alerts(batch: MicroBatch) -> None:
        table = warehouse.table("live/record_alerts")
        if not batch.is_in(table):
            join_keys = ["station_id", "element", "measurement_month"]
            joined_df = join_lookup(
                batch.rows, records.read(), join_keys, spread_by=["update_id"]
            )
            table.append(
                joined_df.filter(severity() > severity("record_value")),
                marks=batch.mark,
            )
        batch.tidy(table)

    return start_stream(
        warehouse,
        "record_alerts",
        _stage_updates(updates).filter(is_element(*TEMPERATURES)),
        append_alerts,
        every,
    )


def record_alerts(warehouse: Warehouse) -> DataFrame:
    """Return the alerts written by ``raise_record_alerts``."""
    return warehouse.table("live/record_alerts").read()


def pair_temperatures(
    warehouse: Warehouse, updates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the highest TMAX and lowest TMIN per station and day, however far apart they arrive."""

    def upsert(batch: MicroBatch) -> None:
        days = collect_distinct_dates(batch.rows)
        table = warehouse.table("live/temperature_pairs")
        min_aggs = (
            F.min(name).alias(name) for name in ("tmin", "tmax_arrived", "tmin_arrived")
        )
        combined_df = table.read_days(days).unionByName(batch.rows)
        table.replace_days(
            days,
            combined_df.groupBy(*STATION_DAY.names).agg(
                F.max("tmax").alias("tmax"), *min_aggs
            ),
        )

    pivot_cols = {}
    for element in TEMPERATURES:
        pivot_cols[element.lower()] = when(
            is_element(element), col("measurement_value")
        )
        pivot_cols[f"{element.lower()}_arrived"] = when(
            is_element(element), delivery_date()
        )
    df = (
        _stage_updates(updates)
        .filter(is_element(*TEMPERATURES))
        .withColumns(pivot_cols)
        .select(*STATION_DAY.names, *pivot_cols)
    )
    return start_stream(warehouse, "temperature_pairs", df, upsert, every)


def daily_ranges(warehouse: Warehouse) -> DataFrame:
    """Return the complete TMAX/TMIN pairs from ``pair_temperatures``, with their range and completion date."""
    return (
        warehouse.table("live/temperature_pairs")
        .read()
        .filter("tmax IS NOT NULL AND tmin IS NOT NULL")
        .select(
            *STATION_DAY.names,
            "tmax",
            "tmin",
            exact_difference("tmax", "tmin").alias("temperature_range"),
            greatest("tmax_arrived", "tmin_arrived").alias("completed_on"),
        )
    )


def _stage_updates(updates: DataFrame) -> DataFrame:
    return staging.stage_measurements(staging.usable_updates(updates), *DELIVERY.names)
