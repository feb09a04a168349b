"""Dashboard reports: means, trends, seasons, extremes and filtered tiles.

All fact rows, including duplicates, have equal weight, but no report scans the fact table. Reports
use pre-aggregated *totals*: rows with a ``reading_count`` and a ``value_sum``, from either the daily
summary or ``station_totals``.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    expr,
    rint,
    unix_date,
    year,
)

from weatherloom.functions.countries import SUPPORTED_COUNTRY_CODES
from weatherloom.functions.readings import TEMPERATURES, is_element, severity
from weatherloom.functions.text import to_sql_literals
from weatherloom.operators.ranking import first_row, top_rows
from weatherloom.operators.staging import count_listings

# Meteorological seasons of the northern hemisphere, starting with December to February.
SEASONS = ("winter", "spring", "summer", "autumn")

# Bits per field in a packed long: the value in tenths within its band, and the days until the maximum date.
_BITS = 24


def filter_by_region(
    df: DataFrame, countries: Collection[str] = (), continents: Collection[str] = ()
) -> DataFrame:
    """Keep rows that match both ``countries`` and ``continents``. An empty collection disables that filter."""
    for column, allowed_values in (
        ("country_code", countries),
        ("continent", continents),
    ):
        if allowed_values:
            df = df.filter(col(column).isin(list(allowed_values)))
    return df


def station_totals(
    staged_measurements: DataFrame, staged_stations: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute totals per station, country, hemisphere, element and ``keys``; ``square_sum`` is in squared tenths.

    Readings are aggregated before the join to the station list. This avoids the need to broadcast the
    list and prevents skew, as a high-volume station is reduced to one row per group before the join.
    """
    sums = staged_measurements.groupBy("station_id", "element", *keys).agg(
        expr("count(*) AS readings"),
        expr("sum(rint(measurement_value * 10)) AS total"),
        expr(
            "sum(rint(measurement_value * 10) * rint(measurement_value * 10)) AS squares"
        ),
    )
    stations = count_listings(
        staged_stations.selectExpr("*", "latitude < 0 AS south"),
        "country_name",
        "continent",
        "south",
    )
    return sums.join(stations, "station_id").selectExpr(
        "station_id",
        "country_name",
        "continent",
        "south",
        "element",
        *keys,
        "readings * listings AS reading_count",
        "total * listings / 10 AS value_sum",
        "squares * listings AS square_sum",
    )


def country_means(totals_by_station: DataFrame) -> DataFrame:
    """Compute each country's mean maximum temperature, with reading and station counts."""
    return (
        _filter_tmax(totals_by_station)
        .groupBy("country_name", "continent")
        .agg(*_tile_aggregates(), _station_count())
    )


def level_means(totals: DataFrame) -> DataFrame:
    """Compute the mean maximum temperature at country, continent and world level."""
    regions = _explode_regions(
        country="country_name", continent="continent", world="'World'"
    )
    return (
        _filter_tmax(totals)
        .select("*", regions)
        .groupBy("level", "region")
        .agg(*_tile_aggregates())
    )


def rank_countries(totals: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` hottest and coldest countries by mean maximum temperature, breaking ties by name."""
    means = (
        _filter_tmax(totals)
        .groupBy("country_name")
        .agg(_weighted_mean().alias("mean_tmax"))
    )
    means_by_ranking = means.selectExpr(
        "*", "explode(array('hottest', 'coldest')) AS ranking"
    )
    sort_key = expr("if(ranking = 'hottest', -mean_tmax, mean_tmax)")
    ranked = top_rows(means_by_ranking, ["ranking"], [sort_key, "country_name"], top_n)
    return ranked.select("ranking", "place", "country_name", "mean_tmax")


def global_trend(yearly_station_totals: DataFrame) -> DataFrame:
    """Compute yearly means of TMAX and TMIN, and their change from the previous calendar year."""
    means = (
        _filter_temperatures(yearly_station_totals, "measurement_year")
        .groupBy("element", "measurement_year")
        .agg(*_tile_aggregates("mean_value"), _station_count())
    )
    previous_year_window = (
        Window.partitionBy("element").orderBy("measurement_year").rangeBetween(-1, -1)
    )
    change = col("mean_value") - F.max("mean_value").over(previous_year_window)
    return means.select(
        "element",
        "measurement_year",
        "mean_value",
        change.alias("mean_change"),
        "reading_count",
        "station_count",
    )


def continent_trend(summary: DataFrame) -> DataFrame:
    """Compute each continent's yearly mean maximum temperature; ``day_count`` shows how complete the year is."""
    return (
        _filter_tmax(summary)
        .filter("measurement_date IS NOT NULL")
        .groupBy("continent", year("measurement_date").alias("measurement_year"))
        .agg(*_tile_aggregates(), count_distinct("measurement_date").alias("day_count"))
    )


def seasonality(monthly_totals: DataFrame) -> DataFrame:
    """Compute each continent's mean maximum and minimum temperature by calendar month, across all years."""
    means = (
        _weighted_mean(f"element = '{name}'").alias(f"mean_{name.lower()}")
        for name in TEMPERATURES
    )
    counts = (
        expr(f"sum(if(element = '{name}', reading_count, 0)) AS {name.lower()}_count")
        for name in TEMPERATURES
    )
    temperature_totals = _filter_temperatures(monthly_totals, "measurement_month")
    return temperature_totals.groupBy("continent", "measurement_month").agg(
        *means, *counts
    )


def season_means(monthly_station_totals: DataFrame) -> DataFrame:
    """Compute the mean and sample standard deviation of temperatures by continent and local season.

    Southern hemisphere seasons are shifted by six months.
    """
    season = expr(
        f"get(array({to_sql_literals(SEASONS)}), int((measurement_month + if(south, 6, 0)) % 12 / 3)) AS season"
    )
    sums = (
        _filter_temperatures(monthly_station_totals, "measurement_month")
        .groupBy("continent", season, "element")
        .agg(
            expr("sum(reading_count) AS reading_count"),
            expr("sum(rint(value_sum * 10)) AS total"),
            expr("sum(square_sum) AS squares"),
        )
    )
    # Both sums are whole numbers, so identical readings give a variance of exactly zero.
    squared_deviations_sql = "greatest(squares - total * (total / reading_count), 0)"
    return sums.selectExpr(
        "continent",
        "season",
        "element",
        "reading_count",
        "total / (reading_count * 10) AS mean_value",
        f"sqrt(try_divide({squared_deviations_sql}, reading_count - 1)) / 10 AS stddev_value",
    )


def extreme_records(
    staged_measurements: DataFrame, staged_stations: DataFrame
) -> DataFrame:
    """Return the highest TMAX and lowest TMIN per country and continent, with the station and date first observed.

    Readings are reduced to per-station extremes before the join to the station list.
    """
    record_cols = [
        "element",
        "measurement_value",
        "station_id",
        "station_name",
        "measurement_date",
    ]
    order_by = [
        severity().desc(),
        asc_nulls_last("measurement_date"),
        "station_id",
        "station_name",
    ]
    station_names = staged_stations.groupBy(
        "station_id", "country_name", "continent"
    ).agg(F.min("station_name").alias("station_name"))
    station_extremes = _station_records(staged_measurements).join(
        station_names, "station_id"
    )
    candidates = station_extremes.select(
        _explode_regions(continent="continent", country="country_name"), *record_cols
    )
    return first_row(candidates, ["level", "region", "element"], order_by)


def rolling_country_means(summary: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute each country's daily mean TMAX and the rolling mean of all readings in the last ``window_days`` days."""
    daily_totals = (
        _filter_tmax(summary)
        .filter("measurement_date IS NOT NULL")
        .repartition("country_name")
        .groupBy("country_name", "measurement_date")
        .agg(
            expr("sum(rint(value_sum * 10)) AS total"),
            expr("sum(reading_count) AS readings"),
        )
    )
    window = (
        Window.partitionBy("country_name")
        .orderBy(unix_date("measurement_date"))
        .rangeBetween(1 - window_days, 0)
    )
    return daily_totals.select(
        "country_name",
        "measurement_date",
        expr("total / (readings * 10) AS day_mean"),
        (F.sum("total").over(window) / (F.sum("readings").over(window) * 10)).alias(
            "rolling_mean"
        ),
        count("*").over(window).cast("int").alias("window_days"),
    )


def filtered_tiles(summary: DataFrame, filters: DataFrame) -> DataFrame:
    """Compute both tiles for every saved filter: mean TMAX by country, and by continent and year.

    Each filter is exploded to one row per allowed country, which turns the selection into an
    equi-join with a summary whose size is bounded by the number of dates. A summary row with a null
    date matches only filters with no date bounds.
    """
    supported_sql = f"array({to_sql_literals(SUPPORTED_COUNTRY_CODES)})"
    country_filters = filters.selectExpr(
        "filter_id",
        f"explode(if(size(countries) > 0, array_intersect({supported_sql}, countries), {supported_sql})) AS country_code",
        "if(size(continents) > 0, array_distinct(continents), NULL) AS continents",
        "start_date",
        "end_date",
    )
    yearly_totals = (
        _filter_tmax(summary)
        .join(country_filters, "country_code")
        .filter("start_date IS NULL OR measurement_date >= start_date")
        .filter("end_date IS NULL OR measurement_date <= end_date")
        .filter("continents IS NULL OR array_contains(continents, continent)")
        .groupBy(
            "filter_id",
            "country_name",
            "continent",
            year("measurement_date").alias("year"),
        )
        .agg(
            expr("sum(rint(value_sum * 10)) / 10 AS value_sum"),
            expr("sum(reading_count) AS reading_count"),
        )
    )
    tiles_sql = "stack(2, 'country', country_name, int(NULL), 'trend', continent, year) AS (tile, region, measurement_year)"
    return (
        yearly_totals.selectExpr("*", tiles_sql)
        .filter("tile = 'country' OR measurement_year IS NOT NULL")
        .groupBy("filter_id", "tile", "region", "measurement_year")
        .agg(*_tile_aggregates())
    )


def _station_records(staged_measurements: DataFrame) -> DataFrame:
    """Return the most extreme temperature and its earliest date per station, element and (very wide) value band.

    Value and date are packed into one long so that ``max`` runs as a hash aggregate; using a struct
    would sort every reading. Grouping by band keeps the packing exact for any value.
    """
    band_size = 2**_BITS
    max_date = "DATE '9999-12-31'"
    scored = staged_measurements.filter(is_element(*TEMPERATURES)).withColumn(
        "score", rint(severity() * 10)
    )
    tiebreaker_sql = f"coalesce(datediff({max_date}, measurement_date) + 1, 0)"
    packed_maxima = scored.groupBy(
        "station_id", "element", expr(f"floor(score / {band_size}) AS band")
    ).agg(
        expr(
            f"max(bigint(pmod(score, {band_size})) * {band_size} + {tiebreaker_sql}) AS packed"
        )
    )
    unpacked = packed_maxima.selectExpr(
        "station_id",
        "element",
        f"(double(band) * {band_size} + packed div {band_size}) / 10 AS score",
        f"date_sub({max_date}, int(nullif(packed % {band_size}, 0)) - 1) AS measurement_date",
    )
    return unpacked.withColumn("measurement_value", severity("score"))


def _filter_tmax(totals: DataFrame) -> DataFrame:
    return totals.filter(is_element("TMAX"))


def _filter_temperatures(totals: DataFrame, period_col: str) -> DataFrame:
    return totals.filter(is_element(*TEMPERATURES)).filter(f"{period_col} IS NOT NULL")


def _explode_regions(**levels: str) -> Column:
    """Expand each row to one row per level, with ``level`` and ``region`` columns."""
    stack_args = ", ".join(f"'{level}', {region}" for level, region in levels.items())
    return expr(f"stack({len(levels)}, {stack_args}) AS (level, region)")


def _weighted_mean(condition: str = "true") -> Column:
    """Aggregate the totals matching ``condition`` into the mean of their underlying fact rows."""
    return expr(
        f"sum(if({condition}, rint(value_sum * 10), NULL)) / (sum(if({condition}, reading_count, NULL)) * 10)"
    )


def _tile_aggregates(mean_alias: str = "mean_tmax") -> list[Column]:
    return [
        _weighted_mean().alias(mean_alias),
        expr("sum(reading_count) AS reading_count"),
    ]


def _station_count() -> Column:
    return expr("count(DISTINCT station_id) AS station_count")
