"""Streaming jobs that monitor delivery data quality and station reporting activity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, when
from pyspark.sql.streaming import StreamingQuery

from weatherloom.functions.dates import delivery_date
from weatherloom.operators.profiles import delivery_quality
from weatherloom.sources.warehouse import Warehouse
from weatherloom.streaming.runner import MicroBatch, start_stream

# A station's session ends when it is inactive for longer than this.
SESSION_GAP_HOURS = 72


def monitor_quality(
    warehouse: Warehouse, updates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain one row of data quality counts per delivery day.

    The result is small enough to keep in Spark's state store indefinitely and to rewrite in full on each batch.
    """

    def write_metrics(batch: MicroBatch) -> None:
        warehouse.table("live/delivery_quality").replace(batch.rows, gather=False)

    metrics_df = delivery_quality(updates)
    return start_stream(
        warehouse,
        "delivery_quality",
        metrics_df,
        write_metrics,
        every,
        "complete",
        rereads=False,
    )


def delivery_reports(warehouse: Warehouse) -> DataFrame:
    """Return the data quality counts written by ``monitor_quality``."""
    return warehouse.table("live/delivery_quality").read()


def track_sessions(
    warehouse: Warehouse, updates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Sessionize each station's deliveries. A late-arriving row may merge two sessions.

    Sessions are partitioned by end date. Those that ended more than the session gap before a batch's
    earliest row cannot change, so the cost of a batch doesn't grow with the history.
    """

    def update_sessions(batch: MicroBatch) -> None:
        table = warehouse.table("live/sessions")
        (start_date,) = batch.rows.selectExpr(
            f"date(min(received_at) - INTERVAL {SESSION_GAP_HOURS} HOURS)"
        ).first()
        if start_date and not batch.is_in(table):
            sessions_df = _merge_intervals(
                table.read_between(start_date, date.max).unionByName(
                    _aggregate_daily_intervals(batch.rows)
                )
            )
            table.replace_between(start_date, date.max, sessions_df, marks=batch.mark)

    arrivals_df = updates.filter("station_id IS NOT NULL").select(
        "station_id", "received_at"
    )
    return start_stream(warehouse, "sessions", arrivals_df, update_sessions, every)


def reporting_sessions(warehouse: Warehouse) -> DataFrame:
    """Return the sessions written by ``track_sessions``, including open ones, with UTC start and end dates."""
    sessions_df = warehouse.table("live/sessions").read()
    return sessions_df.selectExpr(
        "station_id", "date(first_seen) AS first_day", "last_day", "row_count"
    )


def _aggregate_daily_intervals(arrivals_df: DataFrame) -> DataFrame:
    """Aggregate to one row per station and UTC day. A day is shorter than the gap, so its rows share a session.

    Pre-aggregating prevents a high-volume station from skewing the downstream window.
    """
    return arrivals_df.groupBy("station_id", delivery_date().alias("last_day")).agg(
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
        count("*").alias("row_count"),
    )


def _merge_intervals(intervals_df: DataFrame) -> DataFrame:
    """Merge each station's intervals that overlap or are at most ``SESSION_GAP_HOURS`` apart."""
    station_window = Window.partitionBy("station_id").orderBy("first_seen", "last_seen")
    previous_max_end = F.max("last_seen").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = expr(
        f"first_seen - seen_before > INTERVAL {SESSION_GAP_HOURS} HOURS"
    )
    return (
        intervals_df.withColumn("seen_before", previous_max_end)
        .withColumn("session", count(when(is_new_session, 1)).over(station_window))
        .groupBy("station_id", "session")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("row_count").alias("row_count"),
            F.max("last_day").alias("last_day"),
        )
    )
