"""Operational audits for the warehouse: merge dry runs, low-volume loads and station turnover."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    struct,
    unix_date,
    when,
)

from weatherloom.functions.countries import country_code
from weatherloom.functions.readings import has_value, is_flagged
from weatherloom.operators.changes import latest_deliveries
from weatherloom.schemas import READING_KEY
from weatherloom.session import materialize


def merge_outcomes(measurements: DataFrame, updates: DataFrame) -> DataFrame:
    """Preview a merge of ``updates`` by counting reading keys per country, element and ``outcome``.

    A key is 'added' if it is not in the table. Otherwise only valid values (present and unflagged)
    are compared: the key is 'withdrawn' if it loses its valid value, 'restored' if it gains one,
    'corrected' if the value changes, and 'unchanged' otherwise. A key is also 'unchanged' if its
    existing row came from a later delivery than any of its ``updates``.
    """
    valid_value = when(has_value() & ~is_flagged(), col("data_value"))
    delivery_version = when(isnotnull("update_id"), struct("received_at", "update_id"))
    # A key has either rows from the lake or one delivered row, so this yields one row per key.
    existing = measurements.groupBy(*READING_KEY, "received_at", "update_id").agg(
        F.min(valid_value).alias("low"), F.max(valid_value).alias("high")
    )
    existing = existing.select(
        *READING_KEY,
        "low",
        "high",
        delivery_version.alias("merged"),
        lit(True).alias("is_stored"),
    )
    incoming = latest_deliveries(updates).select(
        *READING_KEY, valid_value.alias("new"), delivery_version.alias("offered")
    )
    outcome = (
        when(isnull("is_stored"), "added")
        .when(expr("merged >= offered OR new <=> low AND new <=> high"), "unchanged")
        .when(isnull("new"), "withdrawn")
        .when(isnull("low"), "restored")
        .otherwise("corrected")
    )
    return (
        incoming.join(existing, list(READING_KEY), "left")
        .groupBy(country_code(), "element", outcome.alias("outcome"))
        .agg(count("*").alias("key_count"))
    )


def find_low_volume_days(
    summary: DataFrame,
    lookback_days: int = 14,
    threshold_ratio: float = 0.5,
    min_baseline: int = 5,
) -> DataFrame:
    """Find days when a country's volume is below ``threshold_ratio`` of its baseline, e.g. after a failed download.

    The baseline is the mean reading count of the country's last ``lookback_days`` days that were not low-volume,
    so an outage of any length is reported in full. Baselines below ``min_baseline`` are too small to check against.
    Missing days count as zero readings, up to the table's last loaded day. To exclude outlier dates, that day
    must have at least ``min_baseline`` readings in total and follow another such day within a year.
    """
    day = unix_date("measurement_date").alias("day")
    by_country_day = summary.filter("measurement_date IS NOT NULL").groupBy(
        "country_code", day
    )
    daily_counts = materialize(
        by_country_day.agg(F.sum("reading_count").alias("readings")), "daily-counts"
    )
    daily_totals = daily_counts.groupBy("day").agg(F.sum("readings").alias("readings"))
    loaded_days = sorted(
        row.day
        for row in daily_totals.filter(col("readings") >= min_baseline).collect()
    )
    last_loaded_day = max(
        (later for earlier, later in pairwise(loaded_days) if later - earlier <= 366),
        default=None,
    )

    # Nested so that they are pickled by value for the executors. Group size is bounded: one row per country and day.
    def scan_daily_counts(counts: dict[int, int]) -> Iterator[dict]:
        recent_counts = deque([0] * lookback_days)
        rolling_sum = 0
        for day in range(
            min(counts), min(counts) if last_loaded_day is None else last_loaded_day + 1
        ):
            reading_count = counts.get(day, 0)
            baseline = rolling_sum / lookback_days
            if baseline >= min_baseline and reading_count < threshold_ratio * baseline:
                yield {
                    "day": day,
                    "reading_count": reading_count,
                    "usual_count": baseline,
                }
            else:
                recent_counts.append(reading_count)
                rolling_sum += reading_count - recent_counts.popleft()

    @arrow_udf("array<struct<day: int, reading_count: bigint, usual_count: double>>")
    def low_volume_days_udf(country_counts: pa.Array) -> pa.Array:
        row_type = pa.struct(
            [
                ("day", pa.int32()),
                ("reading_count", pa.int64()),
                ("usual_count", pa.float64()),
            ]
        )
        return pa.array(
            [
                list(scan_daily_counts(dict(counts)))
                for counts in country_counts.to_pylist()
            ],
            pa.list_(row_type),
        )

    return (
        daily_counts.groupBy("country_code")
        .agg(map_from_entries(collect_list(struct("day", "readings"))).alias("counts"))
        .select("country_code", inline(low_volume_days_udf("counts")))
        .selectExpr(
            "country_code",
            "date_from_unix_date(day) AS measurement_date",
            "reading_count",
            "usual_count",
        )
    )


def network_turnover(staged_measurements: DataFrame) -> DataFrame:
    """Count reporting stations per country and year, with year-over-year gains and losses.

    Includes the year in which a country loses all its stations. Gains and losses are null in the first
    year of the data, since there is no prior year to compare with.
    """
    station_years = (
        staged_measurements.select("station_id", "measurement_year").dropna().distinct()
    )
    current_and_next_year = "stack(2, measurement_year, true, measurement_year + 1, false) AS (measurement_year, current)"
    turnover = (
        station_years.selectExpr("station_id", current_and_next_year)
        .groupBy("station_id", "measurement_year")
        .agg(
            expr("bool_or(current) AS reports"),
            expr("bool_or(NOT current) AS reported"),
        )
        .groupBy(country_code(), "measurement_year")
        .agg(
            expr("count_if(reports) AS station_count"),
            expr("count_if(NOT reported) AS stations_gained"),
            expr("count_if(NOT reports) AS stations_lost"),
        )
    )
    # With one row per country and year, the data is small enough for an unpartitioned window.
    global_window = Window.partitionBy()
    year_bounds = {
        "first": F.min("measurement_year").over(global_window),
        "last": F.max("measurement_year").over(global_window) - 1,
    }
    change_columns = (
        f"if(measurement_year > first, {name}, NULL) AS {name}"
        for name in ("stations_gained", "stations_lost")
    )
    return (
        turnover.withColumns(year_bounds)
        .filter("measurement_year <= last")
        .selectExpr(
            "country_code", "measurement_year", "station_count", *change_columns
        )
    )
