"""The tables of one warehouse, stored under a single root directory."""

from __future__ import annotations

import json
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weatherloom import schemas
from weatherloom.functions.countries import SUPPORTED_COUNTRY_CODES
from weatherloom.functions.readings import MAIN_ELEMENTS
from weatherloom.schemas import BIGINT, STRING, schema
from weatherloom.sources.inputs import archive_sql, read_archive
from weatherloom.sources.layout import Grain, Layout
from weatherloom.sources.storage import Folder
from weatherloom.sources.table import Table

# Dashboards filter by date, country and element, so cluster on these columns to enable data skipping.
CLUSTERED_LAYOUT_OPTIONS = {
    "dated_by": "measurement_date",
    "cluster_by": ("country_code", "element", "measurement_date"),
}
# Readings are partitioned by day. At coarser grains a station's rows are adjacent, so its attributes compress well.
READINGS_LAYOUT_OPTIONS = {
    **CLUSTERED_LAYOUT_OPTIONS,
    "grain": Grain.DAY,
    "cluster_by": ("country_code", "element", "station_id", "measurement_date"),
    "split_by": "station_id",
    "usual": (SUPPORTED_COUNTRY_CODES, MAIN_ELEMENTS),
}

LAYOUTS = {
    "lake/stations": Layout(schemas.RAW_STATIONS),
    "lake/observations": Layout(
        schema(schemas.RAW_OBSERVATIONS, line_no=BIGINT),
        partition_by="file_year",
        optional=("line_no",),
        rejected_text="line",
    ),
    "lake/quarantine": Layout(
        schema(schemas.OBSERVATION_LINES, reason=STRING), partition_by="file_year"
    ),
    "lake/station_changes": Layout(schema(schemas.RAW_STATIONS, status=STRING)),
    # Merged rows keep their delivery metadata so that an older correction cannot overwrite them.
    "marts/measurements": Layout(
        schema(schemas.MEASUREMENTS, schemas.DELIVERY),
        optional=tuple(schemas.DELIVERY.names),
        rejected_text="malformed_date",
        **READINGS_LAYOUT_OPTIONS,
    ),
    "marts/fact": Layout(schemas.FACT, **READINGS_LAYOUT_OPTIONS),
    # The summary has only about 50,000 rows per year, regardless of input volume.
    "marts/summary": Layout(
        schemas.SUMMARY, grain=Grain.YEAR, **CLUSTERED_LAYOUT_OPTIONS
    ),
    "marts/station_totals": Layout(
        schemas.STATION_TOTALS,
        dated_by="month_start",
        grain=Grain.MONTH,
        cluster_by=("element", "station_id"),
    ),
    "marts/history": Layout(schemas.READING_VERSIONS, **READINGS_LAYOUT_OPTIONS),
    "marts/grid": Layout(
        schemas.WEATHER_GRID, dated_by="measurement_date", grain=Grain.MONTH
    ),
    "marts/test_offences": Layout(
        schemas.TEST_VIOLATIONS, dated_by="measurement_date", grain=Grain.YEAR
    ),
    "marts/test_results": Layout(schemas.TEST_RESULTS),
    "live/latest_readings": Layout(
        schemas.LATEST_READINGS, partition_by="station_bucket"
    ),
    "live/deliveries": Layout(
        schema(schemas.MEASUREMENTS, schemas.DELIVERY), **READINGS_LAYOUT_OPTIONS
    ),
    "live/summary": Layout(
        schemas.SUMMARY, grain=Grain.DAY, **CLUSTERED_LAYOUT_OPTIONS
    ),
    "live/records": Layout(schemas.RECORDS),
    "live/record_alerts": Layout(schemas.RECORD_ALERTS),
    "live/temperature_pairs": Layout(
        schemas.TEMPERATURE_PAIRS, dated_by="measurement_date", grain=Grain.DAY
    ),
    "live/delivery_quality": Layout(schemas.DELIVERY_QUALITY),
    "live/sessions": Layout(schemas.SESSIONS, dated_by="last_day", grain=Grain.DAY),
}

# Maps each published table to its view name in the catalog.
PUBLISHED_TABLES = {
    "lake/observations": "ext_measurements",
    "lake/stations": "ext_stations",
    "marts/measurements": "measurements",
    "marts/fact": "fact_weather_daily",
    "marts/summary": "dashboard_summary",
}

# Prefix of the keys in ``Table.marks`` that hold the report for each fully ingested year.
YEAR_REPORT_PREFIX = "year "

_ARCHIVE_METADATA_PATH = "lake/archive.json"
_CATALOG_METADATA_PATH = "catalog.json"


class Warehouse:
    """Opens tables by name. Each access returns the latest version of the table.

    Args:
        grain: 'month' or 'year' overrides the partition grain of tables declared with daily partitions.
        strict: Fail on an unparseable line or a malformed date instead of quarantining the row.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        grain: str | None = None,
        strict: bool = False,
    ):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.path
        self._grain = Grain(grain) if grain else None
        self._strict = strict
        self._opened: dict[str, Table] = {}

    def require_tables(self) -> Warehouse:
        """Raise if the root contains no tables, so that a mistyped path isn't treated as an empty warehouse."""
        if not self._folder.find_last("{lake,marts,live,*.parquet}"):
            raise FileNotFoundError(f"There are no tables in {self.root}.")
        return self

    def adopt(
        self, observations: str | None = None, stations: str | None = None
    ) -> Warehouse:
        """Bootstrap the lake, once, from existing Parquet files or directories of raw observations and stations.

        These archives are read in place and never modified. A year or station list ingested later takes
        precedence. A ``raw_observations.parquet`` or ``raw_stations.parquet`` in the root is used automatically.
        """
        source_paths = {"raw_observations": observations, "raw_stations": stations}
        paths = {
            table: Folder(self.spark, path).resolve()
            for table, path in source_paths.items()
            if path
        }
        self._folder.create_text(_ARCHIVE_METADATA_PATH, json.dumps(paths, indent=1))
        return self

    def table(self, name: str) -> Table:
        """Open the latest version of a table defined in ``LAYOUTS``."""
        if name in self._opened:
            table = self._opened[name].reopened()
        else:
            layout = LAYOUTS[name]
            grain = self._grain if layout.grain is Grain.DAY else None
            table = Table(
                self._folder / name,
                layout,
                grain,
                self._strict,
                partial(self.republish, [name]),
            )
        self._opened[name] = table
        return table

    @property
    def database(self) -> str | None:
        """The catalog database that the tables are published to, or None if they are unpublished."""
        return (
            json.loads(self._folder.read_text(_CATALOG_METADATA_PATH))
            if self._folder.has(_CATALOG_METADATA_PATH)
            else None
        )

    def publish_in(self, database: str) -> None:
        """Create and maintain views of ``PUBLISHED_TABLES`` in ``database``. A warehouse has one such database."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        if database != self.database:
            self._folder.create_text(_CATALOG_METADATA_PATH, json.dumps(database))
        self.republish()

    def republish(self, tables: Collection[str] = PUBLISHED_TABLES.keys()) -> None:
        """Point the published views of ``tables`` at their current data. Every commit does this for its table."""
        if (names := PUBLISHED_TABLES.keys() & tables) and (database := self.database):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
            for name in names:
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {database}.{PUBLISHED_TABLES[name]} AS {self._select_statement(name)}"
                )

    @property
    def stations(self) -> Table:
        """The ingested station list."""
        return self.table("lake/stations")

    @property
    def observations(self) -> Table:
        """Raw observations ingested from the yearly files."""
        return self.table("lake/observations")

    @property
    def quarantine(self) -> Table:
        """Invalid lines found by the last validation run."""
        return self.table("lake/quarantine")

    @property
    def station_changes(self) -> Table:
        """Each station's change status from the last station list merge."""
        return self.table("lake/station_changes")

    @property
    def measurements(self) -> Table:
        """Readings from supported countries, with parsed dates but no other cleaning."""
        return self.table("marts/measurements")

    @property
    def fact(self) -> Table:
        """Cleaned readings enriched with station attributes."""
        return self.table("marts/fact")

    @property
    def summary(self) -> Table:
        """The fact table aggregated by country, day and element."""
        return self.table("marts/summary")

    @property
    def station_totals(self) -> Table:
        """The fact table aggregated by station, month and element."""
        return self.table("marts/station_totals")

    @property
    def history(self) -> Table:
        """Every version of each reading, with its effective date range."""
        return self.table("marts/history")

    @property
    def grid(self) -> Table:
        """Daily weather on a one-degree grid."""
        return self.table("marts/grid")

    @property
    def test_results(self) -> Table:
        """The results of the last run of the data tests."""
        return self.table("marts/test_results")

    def raw_stations(self, version: int | None = None) -> DataFrame:
        """Return the lake's station list, ingested or archived, optionally as of an earlier ``version``."""
        table = self.stations if version is None else self.stations.at(version)
        archive_df = None if table.version else self._archived("raw_stations")
        return table.read() if archive_df is None else archive_df

    def raw_observations(self) -> DataFrame:
        """Return the lake's ingested and archived observations as one DataFrame."""
        table = self.observations
        archive_df = self._archived("raw_observations")
        if archive_df is None:
            return table.read().drop("line_no")
        if not table.version:
            return archive_df
        superseded_years = list(_get_year_reports(table))
        return archive_df.filter(~col("file_year").isin(superseded_years)).union(
            table.read().drop("line_no")
        )

    def landed_years(self, years: Collection[int]) -> set[int]:
        """Return the subset of ``years`` with data in the lake."""
        if self._archived("raw_observations") is None:
            return set(map(int, self.observations.partitions())).intersection(years)
        years_df = (
            self.raw_observations()
            .select("file_year")
            .filter(col("file_year").isin(list(years)))
        )
        return {year for (year,) in years_df.distinct().collect()}

    def landing_reports(self) -> dict[int, dict[str, int]]:
        """Return counts of rows, missing values, flagged rows and rejected lines for each fully ingested year."""
        return _get_year_reports(self.observations)

    def _archive_path(self, table_name: str) -> str | None:
        paths = (
            json.loads(self._folder.read_text(_ARCHIVE_METADATA_PATH))
            if self._folder.has(_ARCHIVE_METADATA_PATH)
            else {}
        )
        default_path = f"{table_name}.parquet"
        return paths.get(table_name) or (
            (self._folder / default_path).resolve()
            if self._folder.has(default_path)
            else None
        )

    def _archived(self, table_name: str) -> DataFrame | None:
        return (path := self._archive_path(table_name)) and read_archive(
            self.spark, table_name, path
        )

    def _select_statement(self, name: str) -> str:
        table = self.table(name)
        if (
            name == "lake/stations"
            and not table.version
            and (path := self._archive_path("raw_stations"))
        ):
            return archive_sql(self.spark, "raw_stations", path)
        if name != "lake/observations":
            return table.select_statement()
        ingested_sql = f"SELECT * EXCEPT (line_no) FROM ({table.select_statement()})"
        if not (path := self._archive_path("raw_observations")):
            return ingested_sql
        archive_filter = (
            " AND ".join(f"file_year != {year}" for year in _get_year_reports(table))
            or "true"
        )
        return f"{archive_sql(self.spark, 'raw_observations', path)} WHERE {archive_filter} UNION ALL {ingested_sql}"


def _get_year_reports(observations: Table) -> dict[int, dict[str, int]]:
    properties = observations.marks.items()
    return {
        int(key.removeprefix(YEAR_REPORT_PREFIX)): report
        for key, report in properties
        if key.startswith(YEAR_REPORT_PREFIX)
    }
