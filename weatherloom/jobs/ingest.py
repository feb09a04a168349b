"""Ingest downloaded text files into the lake without filtering."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_if, isnull, when

from weatherloom.functions.dates import STUDY_YEARS
from weatherloom.functions.readings import is_flagged
from weatherloom.functions.text import to_sql_literals
from weatherloom.operators.changes import merge_stations, republication_diff
from weatherloom.schemas import RAW_OBSERVATIONS
from weatherloom.session import run_concurrently
from weatherloom.sources.downloads import Downloads
from weatherloom.sources.parsing import (
    accepted_observations,
    find_malformed_lines,
    parse_observations,
    parse_stations,
)
from weatherloom.sources.table import Table, create_empty_df
from weatherloom.sources.warehouse import YEAR_REPORT_PREFIX, Warehouse

DEFAULT_YEARS = tuple(range(STUDY_YEARS[0], STUDY_YEARS[1] + 1))

# Ingestion status of a target: ingested, already in the lake, or no download available.
LANDED = "landed"
SKIPPED = "skipped"
MISSING = "missing"

log = logging.getLogger(__name__)


def ingest(
    warehouse: Warehouse,
    downloads: Downloads,
    years: Collection[int] | None = DEFAULT_YEARS,
    force: bool = False,
    header: bool = True,
) -> dict[str, str]:
    """Ingest the station list and then each year, and return the status of each target.

    Targets already in the lake are skipped unless ``force`` is set, so a rerun resumes an interrupted job.
    """
    statuses = {"stations": land_stations(warehouse, downloads, force)}
    status_by_year = land_years(warehouse, downloads, years, force, header)
    return statuses | {str(year): status for year, status in status_by_year.items()}


def land_stations(
    warehouse: Warehouse, downloads: Downloads, force: bool = False
) -> str:
    """Parse the fixed-width station list and write it to the lake."""
    if not force and not warehouse.raw_stations().isEmpty():
        return SKIPPED
    lines_df = downloads.station_lines()
    if lines_df.isEmpty():
        return MISSING
    warehouse.stations.replace(parse_stations(lines_df), gather=False)
    log.info("Landed the station list.")
    return LANDED


def land_years(
    warehouse: Warehouse,
    downloads: Downloads,
    years: Collection[int] | None = None,
    force: bool = False,
    header: bool = True,
) -> dict[int, str]:
    """Ingest the observation files for ``years``, defaulting to all downloaded years.

    Each year takes one scan and one write, with no shuffle, and its partition is overwritten in a single commit.
    """
    if years is None:
        available = years = downloads.years()
    else:
        available = downloads.years().intersection(years)
    existing = set() if force else warehouse.landed_years(years)
    table = warehouse.observations
    pending = sorted(available - existing)
    run_concurrently(
        warehouse.spark,
        *(partial(_land_year, table, downloads, year, header) for year in pending),
    )
    if missing := sorted(set(years) - available - existing):
        log.warning("There is no download for %s.", missing)
    return {
        year: SKIPPED if year in existing else LANDED if year in available else MISSING
        for year in sorted(years)
    }


def summarize_ingest(warehouse: Warehouse, statuses: Mapping[str, str]) -> DataFrame:
    """Summarize an ``ingest`` result as rows of ``target``, ``action`` and the current ``row_count`` in the lake."""
    values_sql = ", ".join(f"({to_sql_literals(pair)})" for pair in statuses.items())
    targets_df = warehouse.spark.sql(f"VALUES {values_sql} AS targets(target, action)")
    year_counts_df = (
        warehouse.raw_observations()
        .groupBy("file_year")
        .count()
        .selectExpr("string(file_year) AS target", "count")
    )
    counts_df = year_counts_df.union(
        warehouse.raw_stations().selectExpr("'stations'", "count(*)")
    )
    return targets_df.join(counts_df, "target", "left").selectExpr(
        "target", "action", "coalesce(count, 0) AS row_count"
    )


def quarantine_invalid_lines(
    warehouse: Warehouse, lines_df: DataFrame, header: bool = True
) -> DataFrame:
    """Validate lines before ingestion, overwrite the quarantine table with the malformed ones, and return it."""
    table = warehouse.quarantine
    table.replace(find_malformed_lines(lines_df, header))
    return table.read()


def compare_republished_years(
    warehouse: Warehouse, downloads: Downloads, header: bool = True
) -> DataFrame:
    """Report what re-ingesting would add, remove or change, for years with rows in both the lake and the downloads."""
    ingested_years = warehouse.landed_years(downloads.years())
    dfs_by_year = {
        year: accepted_observations(downloads.observation_lines(year), header)
        for year in ingested_years
    }
    nonempty_by_year = {
        year: df for year, df in dfs_by_year.items() if not df.isEmpty()
    }
    old_df = warehouse.raw_observations().filter(
        col("file_year").isin(list(nonempty_by_year))
    )
    new_df = reduce(
        DataFrame.union,
        nonempty_by_year.values(),
        create_empty_df(warehouse.spark, RAW_OBSERVATIONS),
    )
    return republication_diff(old_df, new_df)


def merge_station_list(warehouse: Warehouse, downloads: Downloads) -> DataFrame:
    """Merge a newer station list into the lake's station table, and return each station with its changes."""
    changes = warehouse.station_changes
    changes.replace(
        merge_stations(
            warehouse.raw_stations(), parse_stations(downloads.station_lines())
        ),
        gather=False,
    )
    warehouse.stations.replace(changes.read(), gather=False)
    return changes.read()


def _land_year(table: Table, downloads: Downloads, year: int, header: bool) -> None:
    """Overwrite one year's partition. Ingestion metrics are collected during the write and committed with the data."""
    is_valid = isnull("line")
    metrics = Observation()
    parsed_df = parse_observations(downloads.observation_lines(year), header).observe(
        metrics,
        count_if(is_valid).alias("rows"),
        count_if(is_valid & isnull("data_value")).alias("missing_values"),
        count_if(is_valid & is_flagged()).alias("flagged_rows"),
        count("line").alias("rejected_lines"),
    )
    # Keep line numbers only for rejected lines; storing all of them would double the file size.
    parsed_df = parsed_df.withColumn("line_no", when(~is_valid, col("line_no")))
    table.replace_partitions(
        [year],
        parsed_df,
        marks=lambda: {f"{YEAR_REPORT_PREFIX}{year}": metrics.get},
        gather=False,
    )
    log.info("Landed %d: %s", year, metrics.get)
