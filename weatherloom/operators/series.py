"""Station time series: daily and monthly aggregates, coverage and gaps.

``station_days`` removes skew from high-volume stations: it aggregates duplicates on the map side
and shuffles by station and day. Its output has at most one row per station and day, so downstream
steps can safely partition by station alone.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    lag,
    lead,
    lit,
    row_number,
    sequence,
)

from weatherloom.functions.countries import country_code
from weatherloom.functions.dates import with_month
from weatherloom.functions.readings import (
    MAIN_ELEMENTS,
    UNKNOWN_ELEVATION,
    exact_difference,
    exact_mean,
    exact_sum,
)
from weatherloom.operators.ranking import first_row

STATION_MONTH = ("station_id", "measurement_year", "measurement_month")

# Minimum days of data for a reliable monthly mean temperature and precipitation total, respectively.
COMPLETE_MONTH_DAYS = 20
COMPLETE_TOTAL_DAYS = 25


def station_date_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by station and any additional ``keys``, ordered by date."""
    return Window.partitionBy("station_id", *keys).orderBy("measurement_date")


def station_positions(staged_stations: DataFrame) -> DataFrame:
    """Deduplicate station positions by lowest latitude, then longitude, then elevation. Unknown elevations are null."""
    positions = staged_stations.selectExpr(
        "station_id", "latitude", "longitude", "elevation_m"
    )
    deduplicated = first_row(
        positions,
        ["station_id"],
        ["latitude", "longitude", asc_nulls_last("elevation_m")],
    )
    has_elevation_sql = (
        f"elevation_m != {UNKNOWN_ELEVATION}D AND abs(elevation_m) < double('inf')"
    )
    return deduplicated.withColumn(
        "elevation_m", expr(f"if({has_elevation_sql}, elevation_m, NULL)")
    )


def station_days(staged_measurements: DataFrame) -> DataFrame:
    """Pivot measurements to one row per station and day, with a column per main element.

    Intraday updates are reduced to the final value: the minimum for TMIN, otherwise the maximum.
    """
    dated = staged_measurements.filter("measurement_date IS NOT NULL")

    def aggregate_element(element: str) -> Column:
        agg_func = "min" if element == "TMIN" else "max"
        return expr(
            f"{agg_func}(if(element = '{element}', measurement_value, NULL)) AS {element.lower()}"
        )

    daily = dated.groupBy("station_id", "measurement_date").agg(
        *map(aggregate_element, MAIN_ELEMENTS)
    )
    return daily.select(
        "station_id",
        "measurement_date",
        country_code(),
        *(element.lower() for element in MAIN_ELEMENTS),
        exact_difference("tmax", "tmin").alias("temperature_range"),
    )


def unpivot_elements(daily: DataFrame, elements: Sequence[str]) -> DataFrame:
    """Unpivot daily data to one row per station, day and element, dropping null values."""
    pairs = ", ".join(f"'{element}', {element.lower()}" for element in elements)
    stack_sql = f"stack({len(elements)}, {pairs}) AS (element, measurement_value)"
    return daily.selectExpr("station_id", "measurement_date", stack_sql).filter(
        "measurement_value IS NOT NULL"
    )


def station_months(daily: DataFrame) -> DataFrame:
    """Compute each station's monthly means, extremes and total precipitation, with their day counts.

    The result is partitioned by station, so per-station windows and aggregations need no further shuffle.
    """
    return (
        with_month(daily.repartition("station_id"))
        .groupBy(*STATION_MONTH)
        .agg(
            *(
                expr(f"int(count({name})) AS {name}_days")
                for name in ("tmax", "tmin", "prcp")
            ),
            exact_mean("tmax").alias("mean_tmax"),
            exact_mean("tmin").alias("mean_tmin"),
            F.max("tmax").alias("highest_tmax"),
            F.min("tmin").alias("lowest_tmin"),
            exact_sum("prcp").alias("total_prcp"),
        )
    )


def complete_months(monthly: DataFrame) -> DataFrame:
    """Return the station months with enough days of data for a reliable ``mean_tmax``."""
    return monthly.filter(col("tmax_days") >= COMPLETE_MONTH_DAYS).select(
        *STATION_MONTH, "mean_tmax"
    )


def coverage(staged_measurements: DataFrame) -> DataFrame:
    """Compute the period of record per station and element, and the fraction of its days with a reading.

    Dates are packed into bitmaps of 64 days per row, which shuffles far less data than distinct dates.
    """
    blocks = (
        staged_measurements.filter("measurement_date IS NOT NULL")
        .groupBy(
            "station_id", "element", expr("shiftright(unix_date(measurement_date), 6)")
        )
        .agg(
            F.min("measurement_date").alias("first_date"),
            F.max("measurement_date").alias("last_date"),
            expr("bit_or(shiftleft(1L, unix_date(measurement_date) & 63)) AS days"),
            count("*").alias("row_count"),
        )
    )
    return (
        blocks.groupBy("station_id", "element")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum(bit_count("days")).alias("day_count"),
            F.sum("row_count").alias("row_count"),
        )
        .withColumn(
            "coverage", col("day_count") / (datediff("last_date", "first_date") + 1)
        )
    )


def reporting_gaps(staged_measurements: DataFrame, min_days: int = 7) -> DataFrame:
    """Find gaps of at least ``min_days`` between a station's consecutive reports.

    No such gap fits inside a block of ``min_days + 1`` days, so only each block's first and last
    report dates need to be shuffled.
    """
    blocks = (
        staged_measurements.filter("measurement_date IS NOT NULL")
        .groupBy(
            "station_id", expr(f"floor(unix_date(measurement_date) / {min_days + 1})")
        )
        .agg(
            F.min("measurement_date").alias("measurement_date"),
            F.max("measurement_date").alias("last_date"),
        )
    )
    prev_date = lag("last_date").over(station_date_window())
    return blocks.select(
        "station_id",
        date_add(prev_date, 1).alias("gap_start"),
        date_sub("measurement_date", 1).alias("gap_end"),
        (datediff("measurement_date", prev_date) - 1).alias("missing_days"),
    ).filter(col("missing_days") >= min_days)


def interpolate_gaps(daily: DataFrame, max_days: int = 3) -> DataFrame:
    """Linearly interpolate ``tmax`` for the missing days in gaps no longer than ``max_days``."""
    gaps = (
        daily.filter(col("tmax").isNotNull())
        .withColumns(
            {
                "tmax_after": lead("tmax").over(station_date_window()),
                "gap_days": datediff(
                    lead("measurement_date").over(station_date_window()),
                    "measurement_date",
                )
                - 1,
            }
        )
        .filter(col("gap_days").between(1, max_days))
    )
    fraction = col("step") / (col("gap_days") + 1)
    return gaps.withColumn("step", explode(sequence(lit(1), "gap_days"))).select(
        "station_id",
        date_add("measurement_date", "step").alias("measurement_date"),
        (col("tmax") + (col("tmax_after") - col("tmax")) * fraction).alias(
            "tmax_estimate"
        ),
        "gap_days",
    )


def run_group_key(*keys: str) -> Column:
    """Return a gaps-and-islands key: a date that identifies each run of consecutive days within a group."""
    return date_sub(
        "measurement_date",
        row_number().over(Window.partitionBy(*keys).orderBy("measurement_date")),
    )


def find_consecutive_runs(
    daily: DataFrame,
    keys: Sequence[str],
    min_days: int,
    extra_aggs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Find maximal runs of at least ``min_days`` consecutive days within ``keys``, computing ``extra_aggs`` per run."""
    return (
        daily.withColumn("run", run_group_key(*keys))
        .groupBy(*keys, "run")
        .agg(
            F.min("measurement_date").alias("start_date"),
            F.max("measurement_date").alias("end_date"),
            count("*").cast("int").alias("day_count"),
            *(aggregate.alias(name) for name, aggregate in (extra_aggs or {}).items()),
        )
        .filter(col("day_count") >= min_days)
        .drop("run")
    )
