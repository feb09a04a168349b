"""Read access to the tables and views used by reports."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from weatherloom.functions.dates import (
    Days,
    DateRange,
    date_text_between,
    is_in_dates,
    with_month,
)
from weatherloom.operators import dashboard, series, staging
from weatherloom.schemas import DELIVERY, MEASUREMENTS
from weatherloom.sources.layout import Grain
from weatherloom.sources.table import Table
from weatherloom.sources.warehouse import LAYOUTS, PUBLISHED_TABLES, Warehouse

# Maps each SQL view name to the ``Dataset`` attribute that backs it.
VIEWS = {
    "lake_observations": "raw_observations",
    "lake_stations": "raw_stations",
    "measurements": "measurements",
    "staged_measurements": "staged_measurements",
    "staged_stations": "staged_stations",
    "daily_weather": "fact",
    "daily_summary": "summary",
}


@dataclass(frozen=True)
class Dataset:
    """Access to all warehouse layers. Materialized layers are read from storage; the rest are lazy views.

    ``between`` and ``only`` push filters down to the scan for every layer of readings. This prunes
    partitions and row groups for other dates and elements before any other transformation runs.
    """

    warehouse: Warehouse
    span: DateRange | None = None
    elements: tuple[str, ...] = ()

    def between(self, start: date | None, end: date | None) -> Dataset:
        """Filter readings to an inclusive date range. None is unbounded; if both are None, null dates are kept too."""
        return replace(
            self, span=(start or date.min, end or date.max) if start or end else None
        )

    def only(self, *elements: str) -> Dataset:
        """Filter readings to the given elements, or include all elements if none are given."""
        return replace(self, elements=elements)

    @cached_property
    def raw_observations(self) -> DataFrame:
        """Raw observations from the yearly files in the data lake."""
        df = self._of_elements(self.warehouse.raw_observations())
        return df.filter(date_text_between(*self.span)) if self.span else df

    @cached_property
    def raw_stations(self) -> DataFrame:
        """The raw station list from the data lake."""
        return self.warehouse.raw_stations()

    @cached_property
    def measurements(self) -> DataFrame:
        """Readings from supported countries, with parsed dates and no other cleaning."""
        if (table := self.warehouse.measurements).version:
            return self._stored(table).selectExpr(*MEASUREMENTS.names)
        return staging.to_measurements(self.raw_observations)

    @cached_property
    def staged_measurements(self) -> DataFrame:
        """Cleaned readings in standard units."""
        return staging.stage_measurements(self.measurements)

    @cached_property
    def staged_stations(self) -> DataFrame:
        """Valid stations, enriched with country name and continent."""
        return staging.stage_stations(self.raw_stations)

    @cached_property
    def fact(self) -> DataFrame:
        """Cleaned readings joined with station attributes."""
        if (table := self.warehouse.fact).version:
            return self._stored(table)
        return staging.fact_rows(self.staged_measurements, self.staged_stations)

    @cached_property
    def summary(self) -> DataFrame:
        """Fact rows aggregated by country, day and element."""
        if (table := self.warehouse.summary).version:
            return self._stored(table)
        return staging.daily_summary_of_views(
            self.staged_measurements, self.staged_stations
        )

    @cached_property
    def positions(self) -> DataFrame:
        """One position per valid station."""
        return series.station_positions(self.staged_stations)

    @cached_property
    def station_days(self) -> DataFrame:
        """One row per station and day, with a column per main element."""
        return series.station_days(self.staged_measurements)

    @cached_property
    def station_months(self) -> DataFrame:
        """One row per station and month."""
        return series.station_months(self.station_days)

    @cached_property
    def complete_months(self) -> DataFrame:
        """The ``mean_tmax`` of station-months with enough daily coverage for a reliable mean."""
        return series.complete_months(self.only("TMAX").station_months)

    def measurements_on(self, days: Days) -> DataFrame:
        """Return measurements for the given days, including delivery metadata for merged rows."""
        if (table := self.warehouse.measurements).version:
            return self._of_elements(table.read_days(days))
        null_delivery_columns = {
            field.name: lit(None).cast(field.dataType) for field in DELIVERY
        }
        return self.measurements.filter(is_in_dates(days)).withColumns(
            null_delivery_columns
        )

    def station_totals(self, *keys: str) -> DataFrame:
        """Return fact counts and sums grouped by at least station, element and ``keys`` (year and/or month)."""
        start, end = self.span or (date.min, date.max)
        is_month_aligned = (
            start.day == 1 and Grain.MONTH.days_from(end.replace(day=1))[-1] == end
        )
        if is_month_aligned and (table := self.warehouse.station_totals).version:
            return self._stored(table)
        return dashboard.station_totals(
            self.staged_measurements, self.staged_stations, keys
        )

    def country_totals(self, *keys: str) -> DataFrame:
        """Return fact counts and sums grouped by at least country, element and ``keys``, from the cheapest source."""
        return (
            with_month(self.summary)
            if self.warehouse.summary.version
            else self.station_totals(*keys)
        )

    def view(self, name: str) -> DataFrame:
        """Register the named entry in ``VIEWS`` as a temporary view and return its DataFrame."""
        df = getattr(self, VIEWS[name])
        df.createOrReplaceTempView(name)
        return df

    def register_views(self) -> None:
        """Register temporary views for all ``VIEWS``, plus other tables as ``marts_<table>`` and ``live_<table>``."""
        for name in VIEWS:
            self.view(name)
        for name in LAYOUTS:
            if name.startswith(("live/", "marts/")) and name not in PUBLISHED_TABLES:
                self.warehouse.table(name).read().createOrReplaceTempView(
                    name.replace("/", "_")
                )

    def _stored(self, table: Table) -> DataFrame:
        return self._of_elements(
            table.read_between(*self.span) if self.span else table.read()
        )

    def _of_elements(self, df: DataFrame) -> DataFrame:
        return df.filter(col("element").isin(*self.elements)) if self.elements else df


def open_data(spark: SparkSession, path: str) -> Dataset:
    """Open a warehouse, or a data lake directory of plain Parquet tables, for reading."""
    return Dataset(Warehouse(spark, path).require_tables())
