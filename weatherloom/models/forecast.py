"""Forecast the next day's maximum temperature from the station's previous month of readings.

Temperatures revert to the mean, so the model learns how much of the gap between yesterday and the
recent means closes in one day. A single model is shared by all stations, so it also covers new ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, unix_date

from weatherloom.functions.numbers import clamp
from weatherloom.models.regression import LinearModel, fit_least_squares

# Lookback period. ``history`` needs this many days of input before the first forecast date.
HISTORY_DAYS = 30

# Beyond this many degrees from the weekly mean, yesterday's value is more likely a measurement error than real.
_MAX_PLAUSIBLE_DELTA = 9

_WEEK_MEAN_DELTA = "coalesce(week_mean - previous_tmax, 0)"

FEATURES = (
    clamp(_WEEK_MEAN_DELTA, _MAX_PLAUSIBLE_DELTA),
    f"{clamp(_WEEK_MEAN_DELTA, 100)} - {clamp(_WEEK_MEAN_DELTA, _MAX_PLAUSIBLE_DELTA)}",
    clamp("coalesce(month_mean - previous_tmax, 0)", _MAX_PLAUSIBLE_DELTA),
    clamp("coalesce(day_before - previous_tmax, 0)", _MAX_PLAUSIBLE_DELTA),
)


def history(daily_df: DataFrame) -> DataFrame:
    """Build lag and trailing-mean features for each day where both it and the previous day have a ``tmax``."""
    station_window = Window.partitionBy("station_id").orderBy(
        unix_date("measurement_date")
    )

    def trailing_mean(max_lag: int, min_lag: int) -> Column:
        return avg("tmax").over(station_window.rangeBetween(-max_lag, -min_lag))

    return (
        daily_df.filter("tmax IS NOT NULL")
        .select(
            "station_id",
            "measurement_date",
            "tmax",
            trailing_mean(1, 1).alias("previous_tmax"),
            trailing_mean(2, 2).alias("day_before"),
            trailing_mean(7, 2).alias("week_mean"),
            trailing_mean(HISTORY_DAYS, 2).alias("month_mean"),
        )
        .filter("previous_tmax IS NOT NULL")
    )


def fit(training_df: DataFrame) -> LinearModel:
    """Fit the day-over-day change on the output of ``history``. With no training data, the model predicts no change."""
    return fit_least_squares(
        training_df, FEATURES, clamp("tmax - previous_tmax", 100), ridge=100
    )


def predict(model: LinearModel, history_df: DataFrame) -> DataFrame:
    """Compute ``predicted_tmax`` for each row returned by ``history``."""
    predicted = (col("previous_tmax") + model.value()).alias("predicted_tmax")
    return history_df.select(
        "station_id", "measurement_date", "tmax", "previous_tmax", predicted
    )
