"""Approximate aggregates from mergeable sketches: one pass, with shuffle size independent of station count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    floor,
    get,
    greatest,
    inline,
    lag,
    lit,
    percentile_approx,
    posexplode,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_date,
    xxhash64,
)

from weatherloom.functions.countries import country_code

# 2**14 entries give distinct counts a standard error of 0.8%.
LOG_SKETCH_SIZE = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Enough counters to keep an item's count error below 0.1% of all rows.
FREQUENT_ITEM_COUNTERS = 8_192


def active_stations(observations: DataFrame) -> DataFrame:
    """Count rows and estimate distinct stations by country and file year. A null in either key marks a total.

    A theta sketch keeps the lowest id hashes, so duplicates and row order don't affect the estimate.
    """
    station_sketch = theta_sketch_agg(xxhash64("station_id"), LOG_SKETCH_SIZE)
    sketches = (
        observations.filter(col("station_id").isNotNull())
        .groupBy(country_code(), "file_year")
        .agg(count("*").alias("rows"), station_sketch.alias("stations"))
    )
    return (
        sketches.cube("country_code", "file_year")
        .agg(
            F.sum("rows").alias("row_count"),
            theta_sketch_estimate(theta_union_agg("stations", LOG_SKETCH_SIZE)).alias(
                "station_estimate"
            ),
        )
        .filter(col("row_count") > 0)
    )


def rolling_stations(
    staged_measurements: DataFrame,
    staged_stations: DataFrame,
    summary: DataFrame,
    window_days: int = 30,
) -> DataFrame:
    """Return the fact row count per continent and day, and the distinct station count over the last ``window_days``.

    The count is exact and needs no sketch. For each block of ``window_days``, a station is active from its first
    reading until ``window_days`` after its last. Readings are reduced to those two dates on the map side; each
    interval then contributes +1 to a running total at its start and -1 at its end.
    """
    epoch_day = unix_date("measurement_date")
    intervals = (
        staged_measurements.filter("measurement_date IS NOT NULL")
        .groupBy("station_id", floor(epoch_day / window_days))
        .agg(
            F.min(epoch_day).alias("start"),
            (F.max(epoch_day) + window_days).alias("end"),
        )
    )
    prev_end = lag("end").over(Window.partitionBy("station_id").orderBy("start"))
    deltas = (
        intervals.withColumn("start", greatest("start", prev_end))
        .join(
            staged_stations.select("station_id", "continent").distinct(), "station_id"
        )
        .selectExpr(
            "continent",
            "stack(2, start, 1, end, -1) AS (day, change)",
            "0L AS day_rows",
        )
    )
    reading_counts = summary.filter("measurement_date IS NOT NULL").select(
        "continent", epoch_day, lit(0), "reading_count"
    )
    return (
        deltas.union(reading_counts)
        .groupBy("continent", "day")
        .agg(F.sum("change").alias("change"), F.sum("day_rows").alias("day_rows"))
        .withColumn(
            "station_estimate",
            F.sum("change").over(Window.partitionBy("continent").orderBy("day")),
        )
        .filter("day_rows > 0")
        .selectExpr(
            "continent",
            "date_from_unix_date(day) AS measurement_date",
            "day_rows",
            "station_estimate",
        )
    )


def value_quantiles(
    fact: DataFrame, percentiles: Sequence[int] = (1, 10, 50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of readings per continent and element. Each is an observed value."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("measurement_value", probabilities, QUANTILE_ACCURACY)
    return (
        fact.groupBy("continent", "element")
        .agg(count("*").alias("reading_count"), estimates.alias("estimates"))
        .select("*", posexplode("estimates").alias("index", "value_estimate"))
        .select(
            "continent",
            "element",
            get(lit(list(percentiles)), "index").alias("percentile"),
            "reading_count",
            "value_estimate",
        )
    )


def heavy_hitter_stations(
    observations: DataFrame, min_fraction: float = 0.01
) -> DataFrame:
    """Find stations with at least ``min_fraction`` of a yearly file's rows, possibly including some just below it.

    The threshold is 75% of ``min_fraction``, so sketch error cannot cause false negatives.
    """
    threshold = 0.75 * min_fraction
    max_heavy_hitters = int(1 / threshold) + 1
    num_counters = max(FREQUENT_ITEM_COUNTERS, 32 * max_heavy_hitters)
    top_k = call_function(
        "approx_top_k", col("station_id"), lit(2 * max_heavy_hitters), lit(num_counters)
    )
    return (
        observations.filter(col("station_id").isNotNull())
        .groupBy("file_year")
        .agg(count("*").alias("file_rows"), top_k.alias("frequent"))
        .select(
            "file_year",
            inline("frequent").alias("station_id", "row_estimate"),
            "file_rows",
        )
        .filter(col("row_estimate") >= threshold * col("file_rows"))
    )
