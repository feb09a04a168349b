"""Transformations from raw rows to the fact table and the dashboard summary."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, trunc

from weatherloom.functions import countries, readings
from weatherloom.functions.dates import with_measurement_date
from weatherloom.functions.text import blank_sql
from weatherloom.operators.joins import join_lookup
from weatherloom.schemas import (
    DELIVERY,
    FACT,
    MEASUREMENTS,
    MONTH,
    SUMMARY,
    SUMMARY_KEY,
)

# Salt columns that spread a station's readings across tasks when the station list is too large to broadcast.
_SALT_COLUMNS = ("measurement_date", "measurement_value")


@dataclass(frozen=True)
class ViewDefinition:
    """A filter and a projection in SQL, so that DataFrames and published views share one definition."""

    condition: str
    columns: tuple[str, ...]

    def of(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Apply the filter and projection to ``df``, also selecting ``extra_cols``."""
        return df.filter(self.condition).selectExpr(*self.columns, *extra_cols)

    def select_statement(self, source_table: str) -> str:
        """Build the view's SELECT statement over ``source_table``."""
        return f"SELECT {', '.join(self.columns)} FROM {source_table} WHERE {self.condition}"


STAGED_MEASUREMENTS = ViewDefinition(
    readings.IS_CLEAN_SQL,
    (
        "country_code",
        "station_id",
        "measurement_date",
        "element",
        f"{readings.STANDARD_VALUE_SQL} AS measurement_value",
        f"{readings.UNIT_SQL} AS unit",
        "year(measurement_date) AS measurement_year",
        "month(measurement_date) AS measurement_month",
    ),
)

STAGED_STATIONS = ViewDefinition(
    "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
    f" AND {countries.IS_SUPPORTED_COUNTRY_SQL} AND NOT {blank_sql('station_name')}",
    (
        "station_id",
        "country_code",
        f"{countries.label_sql(countries.NAME_BY_CODE)} AS country_name",
        f"{countries.label_sql(countries.CONTINENT_BY_CODE)} AS continent",
        "latitude",
        "longitude",
        "elevation_m",
        "station_name",
    ),
)


def parse_dates(observations: DataFrame) -> DataFrame:
    """Filter observations to supported countries and parse their dates. Unparseable dates go in ``malformed_date``."""
    supported = observations.select("*", countries.country_code()).filter(
        countries.is_supported_country()
    )
    return with_measurement_date(supported).selectExpr(
        "*", "if(measurement_date IS NULL, date, NULL) AS malformed_date"
    )


def to_measurements(observations: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert observations from supported countries to measurements with a parsed date, plus ``extra_cols``.

    Rows with null dates are kept and rows with malformed dates are dropped. Other values are unchanged.
    """
    return (
        parse_dates(observations)
        .filter("malformed_date IS NULL")
        .selectExpr(*MEASUREMENTS.names, *extra_cols)
    )


def usable_updates(updates: DataFrame) -> DataFrame:
    """Convert delivered rows to measurements, keeping only those with a station, date and element."""
    return to_measurements(updates, *DELIVERY.names).filter(
        "measurement_date IS NOT NULL AND element IS NOT NULL"
    )


def stage_measurements(measurements: DataFrame, *extra_cols: str) -> DataFrame:
    """Return clean readings of the main elements in standard units, plus ``extra_cols``."""
    return STAGED_MEASUREMENTS.of(measurements, *extra_cols)


def stage_stations(stations: DataFrame) -> DataFrame:
    """Keep named stations with valid coordinates in supported countries, adding country name and continent."""
    return STAGED_STATIONS.of(stations)


def fact_rows(
    staged_measurements: DataFrame, staged_stations: DataFrame, broadcast: bool = False
) -> DataFrame:
    """Inner join staged measurements to staged stations on ``station_id``, preserving duplicates.

    Set ``broadcast`` to force a broadcast join, regardless of estimated size, if the stations are known to fit.
    """
    station_attributes = staged_stations.drop("country_code")
    if broadcast:
        return staged_measurements.join(
            F.broadcast(station_attributes), "station_id"
        ).selectExpr(*FACT.names)
    return join_lookup(
        staged_measurements, station_attributes, ["station_id"], _SALT_COLUMNS
    ).selectExpr(*FACT.names)


def count_listings(staged_stations: DataFrame, *group_cols: str) -> DataFrame:
    """Count station list entries per station and ``group_cols``, as ``listings``.

    Each listing produces a copy of the station's readings in the fact table. Aggregations use this
    count as a weight to avoid that join fan-out.
    """
    return staged_stations.groupBy("station_id", *group_cols).agg(
        expr("count(*) AS listings")
    )


def with_listings(
    staged_measurements: DataFrame, station_listings: DataFrame, broadcast: bool = False
) -> DataFrame:
    """Join staged measurements to station listing counts. Each output row represents ``listings`` fact rows."""
    if broadcast:
        return staged_measurements.join(F.broadcast(station_listings), "station_id")
    return join_lookup(
        staged_measurements, station_listings, ["station_id"], _SALT_COLUMNS
    )


def daily_summary(fact: DataFrame) -> DataFrame:
    """Compute the count, sum, minimum and maximum per country, day and element.

    Storing sums and counts instead of means allows an exact mean over any subset of the summary rows.
    """
    return _summarize(fact, SUMMARY_KEY.names, weight="1")


def daily_summary_of_views(
    staged_measurements: DataFrame, staged_stations: DataFrame
) -> DataFrame:
    """Compute ``daily_summary`` from the staged views, for when the fact table is not materialized.

    Readings are grouped by their station's listed country code, and names are added after aggregation.
    """
    listing_counts = count_listings(
        staged_stations.withColumnRenamed("country_code", "listed_code"), "listed_code"
    )
    keys = ["country_code", "listed_code", "measurement_date", "element"]
    totals = _summarize(
        with_listings(staged_measurements, listing_counts), keys, weight="listings"
    )
    enriched = totals.select(
        "*", countries.country_name("listed_code"), countries.continent("listed_code")
    )
    return enriched.selectExpr(*SUMMARY.names)


def monthly_station_totals(fact: DataFrame) -> DataFrame:
    """Compute the count, sum and sum of squared tenths per station, country, hemisphere, month and element."""
    station_keys = (
        "station_id",
        "country_code",
        "country_name",
        "continent",
        expr("latitude < 0 AS south"),
    )
    month_keys = (trunc("measurement_date", "month").alias("month_start"), *MONTH.names)
    tenths = readings.to_tenths("measurement_value")
    return fact.groupBy(*station_keys, *month_keys, "element").agg(
        count("*").alias("reading_count"),
        readings.exact_sum("measurement_value").alias("value_sum"),
        F.sum(tenths * tenths).alias("square_sum"),
    )


def _summarize(df: DataFrame, keys: list[str], weight: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        expr(f"sum({weight}) AS reading_count"),
        readings.exact_sum("measurement_value", weight).alias("value_sum"),
        expr("min(measurement_value) AS value_min"),
        expr("max(measurement_value) AS value_max"),
    )
