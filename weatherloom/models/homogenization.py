"""Detect and adjust level shifts in station records caused by relocations or instrument changes.

Nearby stations have similar weather, so their difference series is flat unless one of them has
changed. Change points are detected in the median difference from all neighbours, by binary segmentation
with Alexandersson's standard normal homogeneity test (SNHT, 1986). Each shift is then estimated pairwise
against every neighbour, following Menne and Williams (2009), and accepted only if a majority confirm it.
This prevents one station's shift from being attributed to its neighbours.

After the neighbour join, processing is per station, so group size is bounded by the number of months.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    greatest,
    isnotnull,
    lag,
    lit,
    median,
    percentile,
    posexplode,
    sort_array,
    struct,
    when,
)

from weatherloom.functions.numbers import clamp
from weatherloom.operators.anomalies import monthly_anomalies, station_trends
from weatherloom.operators.joins import repartition_for_fanout
from weatherloom.operators.neighbours import nearest_stations
from weatherloom.operators.series import STATION_MONTH
from weatherloom.session import materialize

# With a single neighbour, a shift cannot be attributed to either station of the pair.
MIN_NEIGHBOURS = 2

# Converts the median absolute month-to-month change to the standard deviation of Gaussian noise.
_STEP_TO_NOISE = 1.048
# Noise floor, in degrees, for the difference between two monthly means.
_MIN_NOISE = 0.1

_MONTH_INDEX = "measurement_year * 12 + measurement_month - 1 AS month"


@dataclass(frozen=True)
class HomogenizationConfig:
    """Settings for neighbour selection and shift detection.

    Attributes:
        neighbours: Number of nearest stations within ``radius_m`` to compare each station with.
        min_months: Minimum number of complete months for a station to be tested or used as a neighbour.
        min_segment_months: Minimum segment length. Neighbours must overlap by at least twice this length.
        critical_value: SNHT threshold. The default is well above the 99% level for records of up to a century.
        min_shift: Minimum shift magnitude to adjust for, in degrees.
    """

    neighbours: int = 7
    radius_m: int = 400_000
    min_months: int = 18
    min_segment_months: int = 6
    critical_value: float = 16
    min_shift: float = 0.3


def monthly_series(complete_months: DataFrame) -> DataFrame:
    """Add a sequential ``month`` index and materialize the result, since every later step reads it."""
    return materialize(complete_months.selectExpr("*", _MONTH_INDEX), "monthly-series")


def neighbour_differences(
    series: DataFrame,
    positions: DataFrame,
    config: HomogenizationConfig = HomogenizationConfig(),
) -> DataFrame:
    """Return the monthly ``difference`` for each station-neighbour pair, materialized and partitioned by station."""
    eligible_stations = (
        series.groupBy("station_id").count().filter(col("count") >= config.min_months)
    )
    candidates = positions.join(eligible_stations, "station_id")
    neighbour_pairs = nearest_stations(
        candidates, count=config.neighbours, radius_m=config.radius_m
    )
    neighbour_series = series.selectExpr(
        "station_id AS neighbour_id", "month", "mean_tmax AS theirs"
    )
    paired = series.join(
        repartition_for_fanout(neighbour_pairs, ["station_id"]), "station_id"
    ).join(neighbour_series, ["neighbour_id", "month"])
    differences = paired.selectExpr(
        "station_id", "neighbour_id", "month", "mean_tmax - theirs AS difference"
    )
    return (
        materialize(differences, "differences")
        .repartition("station_id")
        .withColumn(
            "shared_months",
            count("*").over(Window.partitionBy("station_id", "neighbour_id")),
        )
        .filter(col("shared_months") >= 2 * config.min_segment_months)
        .drop("shared_months")
    )


def detect_level_shifts(
    differences: DataFrame, config: HomogenizationConfig = HomogenizationConfig()
) -> DataFrame:
    """Return one row per shift: the first month at the new level, the ``shift`` in degrees and the neighbour count."""
    segments = _assign_segments(
        _median_difference(differences),
        config.min_segment_months,
        config.critical_value,
    )
    pair_window = Window.partitionBy("station_id", "neighbour_id").orderBy("segment")
    steps = (
        differences.join(segments, ["station_id", "month"])
        .groupBy("station_id", "neighbour_id", "segment", "previous_segment")
        .agg(median("difference").alias("level"), count("*").alias("months"))
        .filter(col("months") * 2 > config.min_segment_months)
        .withColumns(
            {
                "step": col("level") - lag("level").over(pair_window),
                "compared": lag("segment").over(pair_window),
            }
        )
        .filter("compared = previous_segment")
    )
    # Use whichever of the low and high medians is closer to zero, or zero if their signs differ.
    median_low = "steps[int((size(steps) - 1) / 2)]"
    median_high = "steps[int(size(steps) / 2)]"
    return (
        steps.groupBy("station_id", "segment")
        .agg(sort_array(collect_list("step")).alias("steps"))
        .selectExpr(
            "station_id",
            "int(segment div 12) AS measurement_year",
            "segment % 12 + 1 AS measurement_month",
            f"round(greatest({median_low}, 0) + least({median_high}, 0), 2) AS shift",
            "size(steps) AS neighbour_count",
        )
        .filter(
            f"neighbour_count >= {MIN_NEIGHBOURS} AND abs(shift) >= {config.min_shift}"
        )
    )


def homogenize(
    series: DataFrame,
    differences: DataFrame,
    config: HomogenizationConfig = HomogenizationConfig(),
) -> DataFrame:
    """Return each complete month with ``adjusted_tmax``, its mean adjusted to the station's most recent level.

    Tested stations have a ``status`` of 'adjusted' or 'homogeneous'. Untested stations keep their values,
    and ``status`` gives the reason: 'short_record' or 'few_neighbours' (see ``neighbour_count``).
    """
    station_window = Window.partitionBy("station_id")
    later_months_window = station_window.orderBy(desc("month")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    adjustment = F.round(
        coalesce(F.sum("shift").over(later_months_window), lit(0.0)), 2
    )
    neighbour_counts = differences.groupBy("station_id").agg(
        count_distinct("neighbour_id").cast("int").alias("neighbours")
    )
    num_neighbours = coalesce("neighbours", lit(0))
    status = (
        when(count("*").over(station_window) < config.min_months, "short_record")
        .when(num_neighbours < MIN_NEIGHBOURS, "few_neighbours")
        .when(count("shift").over(station_window) > 0, "adjusted")
        .otherwise("homogeneous")
    )
    return (
        series.join(neighbour_counts, "station_id", "left")
        .join(detect_level_shifts(differences, config), list(STATION_MONTH), "left")
        .select(
            *STATION_MONTH,
            "mean_tmax",
            isnotnull("shift").alias("starts_level"),
            adjustment.alias("adjustment"),
            (col("mean_tmax") + adjustment).alias("adjusted_tmax"),
            status.alias("status"),
            num_neighbours.alias("neighbour_count"),
        )
    )


def compare_trends(homogenized: DataFrame) -> DataFrame:
    """Return each station's measured and adjusted trends in degrees per year, with its homogenization status."""
    materialized = materialize(homogenized, "homogenized").repartition("station_id")
    measured, adjusted = (
        station_trends(
            monthly_anomalies(
                materialized.selectExpr(*STATION_MONTH, f"{value_column} AS mean_tmax")
            )
        )
        for value_column in ("mean_tmax", "adjusted_tmax")
    )
    return (
        measured.selectExpr(
            "station_id", "month_count", "slope_per_year AS measured_slope"
        )
        .join(
            adjusted.selectExpr(
                "station_id", "slope_per_year AS adjusted_slope", "standard_error"
            ),
            "station_id",
        )
        .join(
            materialized.select("station_id", "status", "neighbour_count").distinct(),
            "station_id",
        )
    )


def _median_difference(differences: DataFrame) -> DataFrame:
    """Compute the monthly ``signal``: the median centred difference, normalized by the station's ``noise``.

    Single-month outliers are clipped to a band around the rolling median.
    """
    station_window = Window.partitionBy("station_id")
    ordered_window = station_window.orderBy("month")
    centred = col("difference") - median("difference").over(
        Window.partitionBy("station_id", "neighbour_id")
    )
    rolling_median = percentile("median", 0.5).over(ordered_window.rowsBetween(-3, 3))
    return (
        differences.withColumn("centred", centred)
        .groupBy("station_id", "month")
        .agg(median("centred").alias("median"))
        .withColumns(
            {
                "around": rolling_median,
                "step": F.abs(col("median") - lag("median").over(ordered_window)),
            }
        )
        .withColumn(
            "noise",
            greatest(
                median("step").over(station_window) * _STEP_TO_NOISE, lit(_MIN_NOISE)
            ),
        )
        .selectExpr(
            "station_id",
            "month",
            f"around / noise + {clamp('(median - around) / noise', 2)} AS signal",
        )
    )


def _assign_segments(
    signals: DataFrame, min_months: int, critical_value: float
) -> DataFrame:
    """Assign each month a ``segment`` and ``previous_segment``, both identified by their first month.

    Segments are split repeatedly at the maximum SNHT statistic until none reaches ``critical_value``.
    """

    # Nested so that they are pickled by value and executors don't need this package installed.
    def find_segment_starts(signal: np.ndarray) -> np.ndarray:
        starts = np.zeros(len(signal), np.int32)
        pending = [(0, len(signal))]
        while pending:
            start, stop = pending.pop()
            segment, length = signal[start:stop], stop - start
            left_sizes = np.arange(min_months, length - min_months + 1)
            statistics = (
                np.cumsum(segment - segment.mean())[left_sizes - 1] ** 2
                * length
                / (left_sizes * (length - left_sizes))
            )
            if len(left_sizes) and statistics.max() >= critical_value:
                change_point = start + left_sizes[statistics.argmax()]
                starts[change_point:stop] = change_point
                pending += [(start, change_point), (change_point, stop)]
        return starts

    @arrow_udf("array<int>")
    def segment_starts_udf(station_signals: pa.Array) -> pa.Array:
        return pa.array(
            [
                find_segment_starts(signal.values.to_numpy())
                for signal in station_signals
            ],
            pa.list_(pa.int32()),
        )

    prior_segments_window = (
        Window.partitionBy("station_id")
        .orderBy("segment")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        signals.groupBy("station_id")
        .agg(sort_array(collect_list(struct("month", "signal"))).alias("record"))
        .select(
            "station_id",
            "record",
            posexplode(segment_starts_udf("record.signal")).alias("place", "start"),
        )
        .selectExpr(
            "station_id",
            "record[place].month AS month",
            "record[start].month AS segment",
        )
        .withColumn("previous_segment", F.max("segment").over(prior_segments_window))
    )
