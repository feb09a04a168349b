"""Estimate yearly temperature effects that are robust to stations opening, closing or missing months.

Each monthly mean is modelled as a fixed effect for its station and calendar month plus a year effect.
Demeaning each station and calendar month series eliminates its fixed effect, regardless of the number
of series. This leaves one small linear system per continent, whose coefficients Spark aggregates in one pass.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, count, expr

from weatherloom.functions.countries import continent
from weatherloom.schemas import BIGINT, DOUBLE, INT, STRING, schema

YEAR_EFFECTS_SCHEMA = schema(
    continent=STRING,
    measurement_year=INT,
    month_count=BIGINT,
    plain_mean=DOUBLE,
    year_effect=DOUBLE,
)


def year_effects(complete_months: DataFrame) -> DataFrame:
    """Return the least-squares ``year_effect`` and the unadjusted ``plain_mean`` per continent and year.

    The normal equations matrix is the Laplacian of the year overlap graph. Its pseudo-inverse gives
    the minimum-norm solution, so the effects sum to zero.
    """

    # Nested so that it is pickled by value and executors don't need this package installed.
    def solve_year_effects(pairs: pd.DataFrame) -> pd.DataFrame:
        years = pairs[pairs.measurement_year == pairs.other_year].sort_values(
            "measurement_year"
        )
        overlaps = (
            pairs.pivot(
                index="measurement_year", columns="other_year", values="overlap"
            )
            .fillna(0)
            .to_numpy()
        )
        overlaps = overlaps - np.diag(overlaps.diagonal())
        laplacian = np.diag(overlaps.sum(axis=1)) - overlaps
        effects = (
            np.linalg.pinv(laplacian, rcond=1e-12, hermitian=True)
            @ years.departure.to_numpy()
        )
        return years.assign(year_effect=effects)[YEAR_EFFECTS_SCHEMA.names]

    return (
        _year_pairs(complete_months)
        .groupBy("continent")
        .applyInPandas(solve_year_effects, YEAR_EFFECTS_SCHEMA)
    )


def _year_pairs(complete_months: DataFrame) -> DataFrame:
    """Return one row per continent and pair of years that share a series. Self-pairs hold the per-year aggregates."""
    series_window = Window.partitionBy("station_id", "measurement_month")
    centred = complete_months.select(
        continent("left(station_id, 2)"),
        "measurement_year",
        "mean_tmax",
        (col("mean_tmax") - avg("mean_tmax").over(series_window)).alias("departure"),
        collect_list("measurement_year").over(series_window).alias("years"),
    )
    return (
        centred.selectExpr("*", "explode(years) AS other_year")
        .groupBy("continent", "measurement_year", "other_year")
        .agg(
            expr("sum(1 / size(years)) AS overlap"),
            count("*").alias("month_count"),
            avg("mean_tmax").alias("plain_mean"),
            F.sum("departure").alias("departure"),
        )
    )
