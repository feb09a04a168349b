"""Anomalies relative to each station's climate normal, which can be compared and averaged across locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    count,
    explode,
    expr,
    lit,
    radians,
    sqrt,
    try_divide,
    when,
)

from weatherloom.functions.dates import STUDY_YEARS
from weatherloom.functions.geo import cell_latitude, cell_longitude
from weatherloom.functions.readings import to_tenths
from weatherloom.operators.series import COMPLETE_TOTAL_DAYS, STATION_MONTH

GRID_DEGREES = 5

# Minimum number of years required to compute a climate normal.
MIN_NORMAL_YEARS = 3


def monthly_anomalies(
    complete_months: DataFrame,
    base_years: tuple[int, int] = STUDY_YEARS,
    min_years: int = MIN_NORMAL_YEARS,
) -> DataFrame:
    """Subtract the station's normal for the calendar month from each complete month's ``mean_tmax``.

    The normal is the mean over ``base_years`` and requires the month to be complete in at least ``min_years`` of them.
    """
    calendar_month_window = Window.partitionBy("station_id", "measurement_month")
    baseline_tmax = when(col("measurement_year").between(*base_years), col("mean_tmax"))
    normal = when(
        count(baseline_tmax).over(calendar_month_window) >= min_years,
        avg(baseline_tmax).over(calendar_month_window),
    )
    return (
        complete_months.withColumn("normal_tmax", normal)
        .filter(col("normal_tmax").isNotNull())
        .withColumn("anomaly", col("mean_tmax") - col("normal_tmax"))
    )


def gridded_anomalies(anomalies: DataFrame, positions: DataFrame) -> DataFrame:
    """Average anomalies per grid cell and month, so that dense station networks aren't overweighted."""
    cells = positions.select(
        "station_id", cell_latitude(GRID_DEGREES), cell_longitude(GRID_DEGREES)
    )
    return (
        anomalies.join(cells, "station_id")
        .groupBy("cell_lat", "cell_lon", "measurement_year", "measurement_month")
        .agg(count("*").alias("station_count"), avg("anomaly").alias("mean_anomaly"))
    )


def regional_series(grid: DataFrame) -> DataFrame:
    """Return global and hemispheric monthly anomalies, weighting grid cells by area."""
    hemisphere = when(col("cell_lat") >= 0, "north").otherwise("south")
    area_weight = cos(radians(col("cell_lat") + GRID_DEGREES / 2))
    return (
        grid.withColumn("region", explode(array(hemisphere, lit("world"))))
        .groupBy("region", "measurement_year", "measurement_month")
        .agg(
            (F.sum(area_weight * col("mean_anomaly")) / F.sum(area_weight)).alias(
                "anomaly"
            ),
            count("*").alias("cell_count"),
            F.sum("station_count").alias("station_count"),
        )
    )


def station_trends(
    anomalies: DataFrame, years: tuple[int, int] = STUDY_YEARS, min_months: int = 24
) -> DataFrame:
    """Return each station's least-squares trend of ``anomaly`` in degrees per year, with its standard error.

    Residuals are computed from centred values, which keeps the standard error numerically stable for a close fit.
    """
    station_window = Window.partitionBy("station_id")
    elapsed_years = (
        col("measurement_year") - years[0] + (col("measurement_month") - 0.5) / 12
    )
    x, y = col("x"), col("y")
    centred = anomalies.filter(col("measurement_year").between(*years)).select(
        "station_id",
        (elapsed_years - avg(elapsed_years).over(station_window)).alias("x"),
        (col("anomaly") - avg("anomaly").over(station_window)).alias("y"),
    )
    fitted = centred.withColumn(
        "slope",
        try_divide(
            F.sum(x * y).over(station_window), F.sum(x * x).over(station_window)
        ),
    )
    sum_squared_residuals = F.sum(F.pow(y - col("slope") * x, 2))
    return (
        fitted.groupBy("station_id")
        .agg(
            count("*").cast("int").alias("month_count"),
            F.max("slope").alias("slope_per_year"),
            sqrt(
                try_divide(sum_squared_residuals, (count("*") - 2) * F.sum(x * x))
            ).alias("standard_error"),
        )
        .filter(col("month_count") >= min_months)
    )


def precipitation_deficits(
    monthly_stats: DataFrame, window_months: int = 3, threshold_ratio: float = 0.75
) -> DataFrame:
    """Find rolling ``window_months`` totals below ``threshold_ratio`` of the station's normal, keyed by end month.

    Every month in a window must be nearly complete. The normal is the mean of such totals for that time of year.
    """
    month_index = expr("measurement_year * 12 + measurement_month")
    rolling_window = (
        Window.partitionBy("station_id")
        .orderBy(month_index)
        .rangeBetween(1 - window_months, 0)
    )
    calendar_month_window = Window.partitionBy("station_id", "measurement_month")
    total = when(
        count("*").over(rolling_window) == window_months,
        F.sum(to_tenths("total_prcp")).over(rolling_window),
    )
    normal = when(
        count("total").over(calendar_month_window) >= MIN_NORMAL_YEARS,
        avg("total").over(calendar_month_window),
    )
    return (
        monthly_stats.filter(col("prcp_days") >= COMPLETE_TOTAL_DAYS)
        .withColumn("total", total)
        .withColumn("normal", normal)
        .filter((col("normal") > 0) & (col("total") < threshold_ratio * col("normal")))
        .selectExpr(
            *STATION_MONTH,
            "total / 10 AS total_prcp",
            "normal / 10 AS normal_prcp",
            "total / normal AS share_of_normal",
        )
    )
