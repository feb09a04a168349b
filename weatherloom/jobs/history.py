"""SCD Type 2 history of readings, used to reproduce figures published before a correction.

The lake provides the initial versions. Each delivery date adds one version per reading, taken from that day's latest
delivery. A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive); null means unbounded.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lead

from weatherloom.functions.dates import delivery_date, collect_distinct_dates
from weatherloom.operators.changes import (
    latest_first,
    look_up_readings,
    split_join_candidates,
)
from weatherloom.operators.ranking import first_row
from weatherloom.operators.staging import to_measurements, usable_updates
from weatherloom.schemas import MEASUREMENTS, READING_KEY, READING_VERSIONS
from weatherloom.session import materialize
from weatherloom.sources.table import Table
from weatherloom.sources.warehouse import Warehouse

_VERSION_KEY = (*READING_KEY, "valid_from")


def record_deliveries(warehouse: Warehouse, delivery_df: DataFrame) -> Table:
    """Merge a delivery into the history table, rewriting only the affected days.

    The first call initializes the table from the lake. Out-of-order and duplicate deliveries are supported.
    """
    table = warehouse.history
    if not table.version:
        null_exprs = (
            f"NULL AS {name}"
            for name in READING_VERSIONS.names
            if name not in MEASUREMENTS.names
        )
        table.replace(to_measurements(warehouse.raw_observations(), *null_exprs))
    updates_df = usable_updates(delivery_df).withColumn("valid_from", delivery_date())
    days = collect_distinct_dates(updates_df)
    stored_df = table.read_days(days).drop("valid_to")

    versions_df = first_row(
        stored_df.filter("update_id IS NOT NULL").unionByName(updates_df),
        _VERSION_KEY,
        latest_first(),
    )
    next_valid_from = lead("valid_from").over(
        Window.partitionBy(*READING_KEY).orderBy("valid_from")
    )
    versions_df = materialize(
        versions_df.withColumn("valid_to", next_valid_from), "delivered-versions"
    )
    initial_expiry_df = versions_df.groupBy(*READING_KEY).agg(
        F.min("valid_from").alias("valid_to")
    )
    candidates_df, unchanged_df = split_join_candidates(
        stored_df.filter("update_id IS NULL"), versions_df
    )
    changed_df = table.gather(
        look_up_readings(candidates_df, initial_expiry_df).unionByName(versions_df)
    )
    table.replace_days(
        days,
        unchanged_df.unionByName(changed_df, allowMissingColumns=True),
        gather=False,
        sort=False,
    )
    return table


def measurements_as_of(warehouse: Warehouse, as_of_date: date) -> DataFrame:
    """Return a point-in-time snapshot of the measurements, reflecting deliveries on or before ``as_of_date``."""
    validity_filter = f"(valid_from > DATE '{as_of_date}' OR valid_to <= DATE '{as_of_date}') IS NOT TRUE"
    return (
        warehouse.history.read()
        .filter(validity_filter)
        .selectExpr(*MEASUREMENTS.names, "update_id")
    )
