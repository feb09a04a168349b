"""Predict the probability that a temperature reading fails the quality checks.

Most failed readings are outliers relative to the same station's readings on nearby days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, when

from weatherloom.functions.numbers import clamp
from weatherloom.functions.readings import (
    TEMPERATURES,
    has_value,
    is_element,
    is_flagged,
)
from weatherloom.models.regression import LinearModel, fit_logistic

EXAMPLE_KEY = ("station_id", "measurement_date", "element", "data_value")

# Departures are rounded to whole degrees and capped, leaving only about twenty distinct values.
FEATURES = ("1", "int(departure IS NULL)", "least(rint(coalesce(departure, 0)), 20)")

# Readings are compared within the same third of a month, over which seasonal change is negligible.
_TEN_DAY_PERIOD_START = "date_add(trunc(measurement_date, 'month'), least(int((day(measurement_date) - 1) / 10), 2))"

# In tenths of a degree. Larger magnitudes are equally invalid and would only risk overflowing a sum.
_MAX_ABS_VALUE = 2_000


def examples(measurements: DataFrame) -> DataFrame:
    """Return each distinct temperature reading, whether it was ever ``flagged``, and its ``departure`` in degrees.

    Departures are computed from values only, never from flags. The baseline is a trimmed mean that drops the
    highest and lowest value so that an outlier does not skew it. The departure is null if no values remain.
    Temperature values have low cardinality, so even a very high-volume station yields few examples per day.
    """
    period_window = Window.partitionBy("station_id", "element", "stretch")
    total, min_value, max_value, count = (
        aggregate("value").over(period_window)
        for aggregate in (F.sum, F.min, F.max, F.count)
    )
    trimmed_mean = when(count > 2, (total - min_value - max_value) / (count - 2))
    return (
        measurements.filter(
            is_element(*TEMPERATURES) & has_value() & isnotnull("measurement_date")
        )
        .groupBy(*EXAMPLE_KEY)
        .agg(bool_or(is_flagged()).alias("flagged"))
        .selectExpr(
            "*",
            f"{clamp('data_value', _MAX_ABS_VALUE)} AS value",
            f"{_TEN_DAY_PERIOD_START} AS stretch",
        )
        .select(
            *EXAMPLE_KEY,
            "flagged",
            (F.abs(col("value") - trimmed_mean) / 10).alias("departure"),
        )
    )


def fit(training_df: DataFrame) -> LinearModel:
    """Fit a logistic regression that predicts ``flagged`` from the output of ``examples``."""
    return fit_logistic(training_df, FEATURES, "flagged", ridge=1)


def predict(model: LinearModel, examples_df: DataFrame) -> DataFrame:
    """Predict a ``score`` from 0 to 1 for each row returned by ``examples``."""
    return examples_df.select(
        *EXAMPLE_KEY, "flagged", model.probability().alias("score")
    )
