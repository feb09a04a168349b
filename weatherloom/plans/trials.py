"""Scratch warehouses for trial runs. Each gets a new path in the cluster's shared folder and never modifies its input."""

from __future__ import annotations

from pyspark.sql import SparkSession

from weatherloom.jobs import marts
from weatherloom.jobs.load import rebuild_measurements
from weatherloom.session import scratch_folder
from weatherloom.sources.inputs import Inputs
from weatherloom.sources.layout import Grain
from weatherloom.sources.warehouse import Warehouse

# A trial writes the full history and updates it once, so daily partitions would only increase the file count.
TRIAL_GRAIN = Grain.MONTH


def empty_warehouse(spark: SparkSession, grain: Grain = TRIAL_GRAIN) -> Warehouse:
    """Create a warehouse with no tables."""
    return Warehouse(spark, scratch_folder(spark, "warehouse"), grain)


def landed_warehouse(
    spark: SparkSession, folder: str, grain: Grain = TRIAL_GRAIN
) -> Warehouse:
    """Create a warehouse that uses ``raw_observations`` and ``raw_stations`` in ``folder``, if present, as its lake."""
    inputs = Inputs(spark, folder)
    return empty_warehouse(spark, grain).adopt(
        inputs.find("raw_observations"), inputs.find("raw_stations")
    )


def loaded_warehouse(
    spark: SparkSession, folder: str, grain: Grain = TRIAL_GRAIN
) -> Warehouse:
    """Create a warehouse over the lake in ``folder``, and build the measurement table."""
    warehouse = landed_warehouse(spark, folder, grain)
    rebuild_measurements(warehouse)
    return warehouse


def built_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Create a warehouse over the lake in ``folder``, and build the measurement, fact and summary tables."""
    warehouse = loaded_warehouse(spark, folder)
    marts.build_fact(warehouse)
    marts.build_summary(warehouse)
    return warehouse
