"""Readers that expose downloaded files as numbered lines of text."""

from __future__ import annotations

from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from weatherloom.schemas import OBSERVATION_LINES, STATION_LINES
from weatherloom.sources.inputs import Inputs
from weatherloom.sources.storage import Folder
from weatherloom.sources.table import create_empty_df

# monotonically_increasing_id() stores the row number within each partition in its lower 33 bits.
_ROW_ID_MODULUS = 2**33


class Downloads(Protocol):
    """Interface to a downloaded station list and yearly files awaiting ingestion."""

    def years(self) -> set[int]:
        """Return the years whose file has at least one line."""

    def observation_lines(self, year: int) -> DataFrame:
        """Return ``file_year``, ``line_no`` and ``line`` for one yearly file."""

    def station_lines(self) -> DataFrame:
        """Return ``line_no`` and ``line`` for the station list, or an empty DataFrame if there is none."""


class TextDownloads:
    """A folder with ``<year>.csv`` or ``<year>.csv.gz`` files and a fixed-width ``*stations.txt``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.resolve()

    def years(self) -> set[int]:
        return set(self._yearly_files())

    def observation_lines(self, year: int) -> DataFrame:
        lines = read_lines(self.spark, f"{self.path}/{self._yearly_files()[year]}")
        return lines.select(lit(year).alias("file_year"), "line_no", "line")

    def station_lines(self) -> DataFrame:
        name = self.folder.find_last("*stations.txt")
        return (
            read_lines(self.spark, f"{self.path}/{name}")
            if name
            else create_empty_df(self.spark, STATION_LINES)
        )

    def _yearly_files(self) -> dict[int, str]:
        # Prefer the uncompressed file if both exist: gzip is not splittable, so it can't be read in parallel.
        names = sorted(
            self.folder.find("[0-9][0-9][0-9][0-9].{csv,csv.gz}"), reverse=True
        )
        return {int(name[:4]): name for name in names if self.folder.size(name) > 0}


class LineTables:
    """Downloads already stored in a folder as the Parquet tables ``observation_lines`` and ``station_lines``."""

    def __init__(self, spark: SparkSession, path: str):
        self.inputs = Inputs(spark, path)

    def years(self) -> set[int]:
        return {
            year
            for (year,) in self.inputs.read("observation_lines")
            .select("file_year")
            .distinct()
            .collect()
        }

    def observation_lines(self, year: int) -> DataFrame:
        return self.inputs.read("observation_lines").filter(f"file_year = {year:d}")

    def station_lines(self) -> DataFrame:
        return self.inputs.read("station_lines")


def read_all_lines(spark: SparkSession, downloads: Downloads) -> DataFrame:
    """Union the lines of all downloaded yearly files."""
    yearly_dfs = map(downloads.observation_lines, sorted(downloads.years()))
    return reduce(
        DataFrame.union, yearly_dfs, create_empty_df(spark, OBSERVATION_LINES)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file and number its lines in file order, starting at 1.

    A large file is read in parallel splits, so the number of preceding lines is unknown. Numbering
    restarts at each split's byte offset, which leaves gaps but avoids a shuffle or a second
    pass. A gzipped file has only one split, so its lines are repartitioned before further processing.
    """
    line_no = (
        col("_metadata.file_block_start")
        + monotonically_increasing_id() % _ROW_ID_MODULUS
        + 1
    )
    lines = spark.read.text(path).select(
        line_no.alias("line_no"), col("value").alias("line")
    )
    return lines.hint("rebalance", "line_no") if path.endswith(".gz") else lines
