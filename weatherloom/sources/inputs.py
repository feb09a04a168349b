"""Readers for externally written Parquet tables. Each is a single file or a directory with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from weatherloom import schemas
from weatherloom.sources.storage import Folder
from weatherloom.sources.table import build_parquet_query

SCHEMAS = {
    "raw_observations": schemas.RAW_OBSERVATIONS,
    "raw_stations": schemas.RAW_STATIONS,
    "observation_lines": schemas.OBSERVATION_LINES,
    "station_lines": schemas.STATION_LINES,
    "observation_updates": schemas.OBSERVATION_UPDATES,
    "dashboard_filters": schemas.DASHBOARD_FILTERS,
}

_YEAR_FROM_FILE_NAME = "int(left(_metadata.file_name, 4))"


class Inputs:
    """An input directory containing a subset of the tables in ``SCHEMAS``, each stored as ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.path = self.folder.resolve()

    def find(self, table_name: str) -> str | None:
        """Return the table's path, or None if it doesn't exist."""
        return (
            f"{self.path}/{table_name}.parquet"
            if self.folder.has(f"{table_name}.parquet")
            else None
        )

    def read(self, table_name: str) -> DataFrame:
        """Read the table as a batch DataFrame."""
        table_schema = SCHEMAS[table_name]
        return (
            self.spark.read.schema(table_schema)
            .parquet(f"{self.path}/{table_name}.parquet")
            .selectExpr(*table_schema.names)
        )

    def stream(self, table_name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a streaming DataFrame that picks up new files."""
        reader = self.spark.readStream.schema(SCHEMAS[table_name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source requires a directory unless the path is a glob, which can also match a single file.
        return reader.parquet(f"{self.path}/{{{table_name}.parquet}}")


def read_archive(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    """Read a table in ``SCHEMAS`` from any path, inferring a missing ``file_year`` from ``<year>.parquet`` file names."""
    table_schema = SCHEMAS[table_name]
    df = spark.read.schema(table_schema).parquet(path)
    if "file_year" in table_schema.names and Folder(spark, path).find_last(
        "[0-9][0-9][0-9][0-9].parquet"
    ):
        df = df.withColumn(
            "file_year", expr(f"coalesce(file_year, {_YEAR_FROM_FILE_NAME})")
        )
    return df.selectExpr(*table_schema.names)


def archive_sql(spark: SparkSession, table_name: str, path: str) -> str:
    """Build a session-independent SQL query equivalent to ``read_archive``."""
    table_schema = SCHEMAS[table_name]
    existing_columns = spark.read.parquet(path).columns
    defaults = {
        name: _YEAR_FROM_FILE_NAME if name == "file_year" else "NULL"
        for name in table_schema.names
        if name not in existing_columns
    }
    return build_parquet_query(path, table_schema, defaults)
