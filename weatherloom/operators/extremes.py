"""Extreme weather detection: heat waves, record-breaking days, top extreme days and regional heat events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    lag,
    min_by,
    rank,
    struct,
    unix_date,
)

from weatherloom.functions.countries import country_code
from weatherloom.functions.dates import with_month
from weatherloom.functions.geo import cell_latitude, cell_longitude, wrap_longitude
from weatherloom.functions.readings import TEMPERATURES, is_element, severity
from weatherloom.operators.graph import connected_components
from weatherloom.operators.ranking import top_rows
from weatherloom.operators.series import (
    station_date_window,
    unpivot_elements,
    run_group_key,
    find_consecutive_runs,
)
from weatherloom.session import materialize

RANKED_ELEMENTS = ("TMAX", "TMIN", "PRCP", "SNOW")

# Minimum days of history per station and calendar month for a threshold or record to be meaningful.
MIN_HISTORY_DAYS = 60

# Latitude and longitude offsets to four of the eight adjacent cells; the other four follow by symmetry.
_FORWARD_NEIGHBOUR_OFFSETS = "stack(4, 0, 1, 1, -1, 1, 0, 1, 1) AS (north, east)"


def mark_hot_days(daily_df: DataFrame, percentile: int = 90) -> DataFrame:
    """Flag days as ``hot`` if ``tmax`` exceeds the threshold for their station and calendar month.

    The threshold is the nearest-rank percentile, so a day exceeds it if and only if at least
    ``percentile`` percent of the values are lower. Days without enough history for a threshold are dropped.
    """
    month_window = Window.partitionBy("station_id", "measurement_month").orderBy("tmax")
    ranked = with_month(
        daily_df.filter(col("tmax").isNotNull()).repartition("station_id")
    ).select(
        "station_id",
        "measurement_date",
        "tmax",
        (rank().over(month_window) - 1).cast("bigint").alias("lower"),
        count("*")
        .over(
            month_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        .alias("history"),
    )
    is_hot = col("lower") * 100 >= col("history") * percentile
    return ranked.filter(col("history") >= MIN_HISTORY_DAYS).select(
        "station_id", "measurement_date", "tmax", is_hot.alias("hot")
    )


def heat_waves(daily_df: DataFrame, min_days: int = 3) -> DataFrame:
    """Find each station's runs of at least ``min_days`` consecutive hot days, with the peak and its earliest date."""
    peak_aggs = {
        "peak_tmax": F.max("tmax"),
        "peak_date": min_by(
            "measurement_date", struct(-col("tmax"), "measurement_date")
        ),
    }
    return find_consecutive_runs(
        mark_hot_days(daily_df).filter("hot"), ["station_id"], min_days, peak_aggs
    )


def record_days(daily_df: DataFrame) -> DataFrame:
    """Find days that break a station's temperature record for the calendar month, given enough history."""
    history_window = station_date_window("measurement_month").rowsBetween(
        Window.unboundedPreceding, -1
    )
    unpivot_sql = """stack(2, 'TMAX', tmax, tmax_before, tmax_days, 'TMIN', tmin, tmin_before, tmin_days)
              AS (element, record_value, previous_value, history)"""
    new_extremes = (
        with_month(daily_df)
        .withColumns(
            {
                "tmax_before": F.max("tmax").over(history_window),
                "tmin_before": F.min("tmin").over(history_window),
                "tmax_days": count("tmax").over(history_window),
                "tmin_days": count("tmin").over(history_window),
            }
        )
        .selectExpr("station_id", "measurement_date", "measurement_month", unpivot_sql)
        .filter("record_value IS NOT NULL")
        .filter(
            isnull("previous_value")
            | (severity("record_value") > severity("previous_value"))
        )
    )
    # Every remaining row set a record, so the preceding row holds the previous record's date.
    return (
        new_extremes.withColumn(
            "previous_date",
            lag("measurement_date").over(
                station_date_window("measurement_month", "element")
            ),
        )
        .filter(col("history") >= MIN_HISTORY_DAYS)
        .drop("measurement_month", "history")
    )


def standing_records(daily_df: DataFrame) -> DataFrame:
    """Return each station's highest TMAX and lowest TMIN per calendar month, given enough history."""
    return (
        with_month(unpivot_elements(daily_df, TEMPERATURES))
        .groupBy("station_id", "element", "measurement_month")
        .agg(F.max(severity()).alias("most_severe"), count("*").alias("history"))
        .filter(col("history") >= MIN_HISTORY_DAYS)
        .select(
            "station_id",
            "element",
            "measurement_month",
            severity("most_severe").alias("record_value"),
        )
    )


def top_extreme_days(
    staged_measurements: DataFrame, staged_stations: DataFrame, top_n: int = 10
) -> DataFrame:
    """Rank each country's hottest, coldest, wettest and snowiest days at listed stations; earlier dates win ties.

    If ``top_n`` stations reach a value, at least ``top_n`` station-days do too. The first scan finds this
    lower bound per country and element, so the second shuffles only the few readings that reach it.
    """
    group_cols = ["country_code", "element"]
    readings = staged_measurements.filter(is_element(*RANKED_ELEMENTS)).filter(
        "measurement_date IS NOT NULL"
    )
    # Use an inner join: Spark would push a semi join below the aggregation, where it would process every reading.
    station_ids = staged_stations.select("station_id").distinct()
    max_score = F.max(severity()).alias("score")

    station_extremes = (
        readings.groupBy("station_id", "element")
        .agg(max_score)
        .join(station_ids, "station_id")
    )
    top_stations = top_rows(
        station_extremes.select("*", country_code()), group_cols, [desc("score")], top_n
    )
    # At most one row per supported country and ranked element, so it is safe to broadcast.
    cutoffs = broadcast(
        top_stations.filter(col("place") == top_n).select(
            *group_cols, col("score").alias("floor")
        )
    )

    candidate_days = (
        readings.join(cutoffs, group_cols, "left")
        .filter(isnull("floor") | (severity() >= col("floor")))
        .groupBy(*group_cols, "station_id", "measurement_date")
        .agg(max_score)
        .join(station_ids, "station_id")
    )
    ranked = top_rows(
        candidate_days,
        group_cols,
        [desc("score"), "measurement_date", "station_id"],
        top_n,
    )
    value = severity("score").alias("measurement_value")
    return ranked.select(*group_cols, "place", "station_id", "measurement_date", value)


def hot_cell_days(daily_df: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the one-degree cells and dates where more than half of the stations with a threshold were hot."""
    station_cells = positions.select("station_id", cell_latitude(1), cell_longitude(1))
    return (
        mark_hot_days(daily_df)
        .join(station_cells, "station_id")
        .groupBy("cell_lat", "cell_lon", "measurement_date")
        .agg((count_if("hot") * 2 > count("*")).alias("hot"))
        .filter("hot")
        .drop("hot")
    )


def regional_heat_events(cell_days: DataFrame) -> DataFrame:
    """Group hot cell-days into events, linking consecutive days in a cell and adjacent cells on the same day.

    Each run of consecutive hot days in a cell is first collapsed into one node, so the
    connected-components search only handles edges between adjacent cells.
    """
    cell_cols = ["cell_lat", "cell_lon"]
    run_id = (
        unix_date(run_group_key(*cell_cols)).cast("bigint") * (180 * 360) + _cell_id()
    )
    runs = materialize(cell_days.withColumn("node", run_id), "hot-cell-days")

    neighbours = runs.selectExpr("*", _FORWARD_NEIGHBOUR_OFFSETS).select(
        (col("cell_lat") + col("north")).alias("cell_lat"),
        wrap_longitude(col("cell_lon") + col("east")).alias("cell_lon"),
        "measurement_date",
        col("node").alias("other"),
    )
    components = connected_components(
        runs.join(neighbours, [*cell_cols, "measurement_date"]).select("node", "other")
    )

    events = (
        runs.join(components, "node", "left")
        .groupBy(coalesce("component", "node"))
        .agg(
            F.min(struct("measurement_date", *cell_cols)).alias("origin"),
            F.max("measurement_date").alias("end_date"),
            count("*").alias("cell_days"),
            count_distinct(*cell_cols).alias("cell_count"),
        )
    )
    return events.select(
        col("origin.measurement_date").alias("start_date"),
        col("origin.cell_lat").alias("origin_lat"),
        col("origin.cell_lon").alias("origin_lon"),
        "end_date",
        "cell_days",
        "cell_count",
    )


def _cell_id() -> Column:
    return (col("cell_lat") + 90) * 360 + col("cell_lon") + 180
