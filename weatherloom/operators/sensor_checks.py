"""Checks for invalid readings that the source's own quality flags miss."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    datediff,
    explode,
    expr,
    lag,
    lead,
    least,
    rint,
    when,
)

from weatherloom.functions.numbers import sorted_array_median
from weatherloom.functions.readings import TEMPERATURES, to_tenths
from weatherloom.operators.joins import repartition_for_fanout
from weatherloom.operators.neighbours import nearest_stations
from weatherloom.operators.series import (
    station_date_window,
    unpivot_elements,
    find_consecutive_runs,
)
from weatherloom.session import materialize

# Thresholds for the snow checks, in degrees Celsius and millimetres.
TOO_WARM_FOR_SNOW = 7
HEAVY_SNOWFALL = 100
DEPTH_TOLERANCE = 25

# Neighbour values are joined in blocks of this many days instead of one row per day.
_BLOCK_DAYS = 32


def inconsistent_temperatures(daily: DataFrame, spike_degrees: int = 10) -> DataFrame:
    """Return one row per station, day and violated ``rule``: a minimum above the maximum, or a one-day spike.

    A spike is more than ``spike_degrees`` above both adjacent calendar days, or below both.
    """
    window = station_date_window()
    threshold = spike_degrees * 10
    has_adjacent_days = (
        datediff(
            lead("measurement_date").over(window), lag("measurement_date").over(window)
        )
        == 2
    )

    def is_spike(col_name: str) -> Column:
        prev_diff, next_diff = (
            to_tenths(col_name) - rint(shift(col_name).over(window) * 10)
            for shift in (lag, lead)
        )
        return has_adjacent_days & (
            ((prev_diff > threshold) & (next_diff > threshold))
            | ((prev_diff < -threshold) & (next_diff < -threshold))
        )

    rules = {
        "min_above_max": expr("tmin > tmax"),
        "tmax_spike": is_spike("tmax"),
        "tmin_spike": is_spike("tmin"),
    }
    return _rule_violations(daily, rules, "tmax", "tmin")


def inconsistent_snow(daily: DataFrame) -> DataFrame:
    """Return one row per station, day and violated precipitation or snow ``rule``.

    The rules follow Durre et al., "Comprehensive automated quality assurance of daily surface
    observations" (2010). Depth and snowfall may be measured at different hours, so a depth increase is
    compared with the total snowfall of both days.
    """
    snow, snwd = col("snow"), col("snwd")

    def previous_value(col_name: str) -> Column:
        return lag(col_name).over(station_date_window())

    unexplained_rise = (
        snwd - previous_value("snwd") > snow + previous_value("snow") + DEPTH_TOLERANCE
    )
    rules = {
        "negative_amount": least("prcp", snow, snwd) < 0,
        "warm_snowfall": (snow > 0) & (col("tmin") >= TOO_WARM_FOR_SNOW),
        "dry_snowfall": (snow >= HEAVY_SNOWFALL) & (col("prcp") == 0),
        "depth_jump": (
            datediff("measurement_date", previous_value("measurement_date")) == 1
        )
        & unexplained_rise,
    }
    candidates = daily.filter("snow IS NOT NULL OR least(prcp, snwd) < 0")
    return _rule_violations(candidates, rules, "prcp", "snow", "snwd", "tmin")


def stuck_runs(daily: DataFrame, min_days: int = 5) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days with an identical temperature reading.

    Only the few rows that repeat the previous day's value reach the aggregation.
    """
    window = station_date_window()
    is_consecutive = (
        datediff("measurement_date", lag("measurement_date").over(window)) == 1
    )
    repeat_exprs = {
        name: when(is_consecutive & (col(name) == lag(name).over(window)), col(name))
        for name in ("tmax", "tmin")
    }
    repeats = unpivot_elements(daily.withColumns(repeat_exprs), TEMPERATURES)
    return find_consecutive_runs(
        repeats, ["station_id", "element", "measurement_value"], min_days - 1
    ).selectExpr(
        "station_id",
        "element",
        "date_sub(start_date, 1) AS start_date",
        "end_date",
        "day_count + 1 AS day_count",
        "measurement_value AS stuck_value",
    )


def neighbour_outliers(
    staged_measurements: DataFrame,
    positions: DataFrame,
    max_deviation: int = 8,
    long_running_days: int = 365,
    count: int = 5,
) -> DataFrame:
    """Find days whose ``tmax`` is more than ``max_deviation`` degrees from the median of neighbouring stations.

    A station's neighbours are its ``count`` nearest stations with at least ``long_running_days`` days
    of data, selected once. A day is checked if at least two of them have a value. Values are joined on
    neighbour and block, so a neighbour shared by many stations does not become a single hot key.
    """
    blocks = materialize(_tmax_blocks(staged_measurements), "tmax-blocks")
    day_counts = blocks.groupBy("station_id").agg(F.sum("day_count").alias("day_count"))
    stations = materialize(positions.join(day_counts, "station_id"), "reporting")
    neighbours = nearest_stations(
        stations, stations.filter(col("day_count") >= long_running_days), count
    )

    blocks_with_neighbours = (
        blocks.select("station_id", "block")
        .join(
            repartition_for_fanout(
                neighbours.select("station_id", "neighbour_id"), ["station_id"]
            ),
            "station_id",
        )
        .join(
            blocks.selectExpr(
                "station_id AS neighbour_id", "block", "tenths AS theirs"
            ),
            ["neighbour_id", "block"],
        )
        .groupBy("station_id", "block")
        .agg(collect_list("theirs").alias("theirs"))
        .filter("size(theirs) >= 2")
        .join(blocks, ["station_id", "block"])
    )
    neighbour_values = [f"get(get(theirs, {index}), offset)" for index in range(count)]
    threshold = max_deviation * 10
    return (
        blocks_with_neighbours.selectExpr(
            "station_id", "block", "theirs", "posexplode(tenths) AS (offset, own)"
        )
        # The median lies between the minimum and maximum, so most days can be filtered out without sorting.
        .filter(
            " OR ".join(
                f"abs(own - {value}) > {threshold}" for value in neighbour_values
            )
        )
        .withColumn(
            "sorted",
            expr(f"sort_array(array_compact(array({', '.join(neighbour_values)})))"),
        )
        .withColumn("median", sorted_array_median("sorted"))
        .filter(f"size(sorted) >= 2 AND abs(own - median) > {threshold}")
        .selectExpr(
            "station_id",
            f"date_from_unix_date(block * {_BLOCK_DAYS} + offset) AS measurement_date",
            "own / 10 AS tmax",
            "median / 10 AS neighbour_median",
            "size(sorted) AS neighbour_count",
        )
    )


def _rule_violations(
    daily: DataFrame, rules: Mapping[str, Column], *extra_cols: str
) -> DataFrame:
    """Return one row per station, day and rule whose condition is true, including ``extra_cols``."""
    violations = daily.withColumns(dict(rules)).filter(" OR ".join(rules))
    rule = explode(array_compact(array(*(when(col(name), name) for name in rules))))
    return violations.select(
        "station_id", "measurement_date", rule.alias("rule"), *extra_cols
    )


def _tmax_blocks(staged_measurements: DataFrame) -> DataFrame:
    """Pack each day's highest TMAX, or null, into a ``tenths`` array per station and ``block`` of days."""
    readings = staged_measurements.filter(
        "element = 'TMAX' AND measurement_date IS NOT NULL"
    ).selectExpr(
        "station_id",
        f"int(floor(unix_date(measurement_date) / {_BLOCK_DAYS})) AS block",
        f"pmod(unix_date(measurement_date), {_BLOCK_DAYS}) AS offset",
        "rint(measurement_value * 10) AS value",
    )
    daily_max_sql = ", ".join(
        f"max(if(offset = {offset}, value, NULL))" for offset in range(_BLOCK_DAYS)
    )
    return readings.groupBy("station_id", "block").agg(
        expr(f"array({daily_max_sql}) AS tenths"),
        expr("bit_count(bit_or(shiftleft(1L, offset))) AS day_count"),
    )
