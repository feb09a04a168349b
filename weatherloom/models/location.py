"""Predict monthly mean maximum temperature from location and calendar month."""

from __future__ import annotations

from pyspark.sql import DataFrame

from weatherloom.functions.numbers import clamp
from weatherloom.models.regression import LinearModel, fit_least_squares
from weatherloom.operators.series import STATION_MONTH

_SCALED_LATITUDE = "latitude / 90"
_MONTH_ANGLE = "radians(30 * measurement_month)"

# Temperature falls towards the poles and with elevation. Seasonality grows with latitude and reverses at the equator.
FEATURES = (
    "1",
    _SCALED_LATITUDE,
    f"abs({_SCALED_LATITUDE})",
    f"pow({_SCALED_LATITUDE}, 2)",
    f"coalesce({clamp('elevation_m / 1000', 9)}, 0)",
    "int(elevation_m IS NULL)",
    *(
        f"{trig_function}({_MONTH_ANGLE}) * {amplitude}"
        for trig_function in ("cos", "sin")
        for amplitude in (
            f"sign({_SCALED_LATITUDE})",
            _SCALED_LATITUDE,
            f"{_SCALED_LATITUDE} * abs({_SCALED_LATITUDE})",
        )
    ),
)


def examples(complete_months: DataFrame, positions: DataFrame) -> DataFrame:
    """Join complete months to station positions, dropping unlisted stations."""
    return complete_months.join(positions, "station_id")


def fit(training: DataFrame) -> LinearModel:
    """Fit a model of ``mean_tmax`` on the output of ``examples``, clipping impossible means to limit their influence."""
    return fit_least_squares(training, FEATURES, clamp("mean_tmax", 100), ridge=0.1)


def predict(model: LinearModel, df: DataFrame) -> DataFrame:
    """Compute ``predicted_tmax`` for the output of ``examples``. Return no rows if the model had no training data."""
    predictions = df.select(
        *STATION_MONTH, "mean_tmax", model.value().alias("predicted_tmax")
    )
    return predictions if model.examples else predictions.limit(0)
