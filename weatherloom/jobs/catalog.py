"""Register warehouse tables in the catalog so that sessions and tools can query them by name.

A table's directory also contains its old versions, so reading it as plain Parquet would return duplicate rows.
Each table is published as a view over its current directories, and every commit replaces the view. No data is copied.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from weatherloom.operators.staging import STAGED_MEASUREMENTS, STAGED_STATIONS
from weatherloom.schemas import DELIVERY
from weatherloom.sources.warehouse import PUBLISHED_TABLES, Warehouse

DEFAULT_DATABASE = "weather"

# Maps each staging view name to its definition and source table.
STAGING_VIEWS = {
    "stg_measurements": (STAGED_MEASUREMENTS, "marts/measurements"),
    "stg_stations": (STAGED_STATIONS, "lake/stations"),
}


def publish_catalog(warehouse: Warehouse, database: str = DEFAULT_DATABASE) -> None:
    """Publish the lake, the staging views and the tables in ``database`` of the session's catalog."""
    warehouse.publish_in(database)
    for view_name, (view, source_table) in STAGING_VIEWS.items():
        query = view.select_statement(f"{database}.{PUBLISHED_TABLES[source_table]}")
        warehouse.spark.sql(f"CREATE OR REPLACE VIEW {database}.{view_name} AS {query}")


def describe_catalog(
    spark: SparkSession, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Return the type, row count and null count of each published data column, with one scan per catalog table."""

    def profile_table(table_name: str) -> DataFrame:
        df = spark.table(f"{database}.{table_name}").drop(*DELIVERY.names)
        counts_df = df.selectExpr(
            "count(*) AS row_count",
            *(f"count({column}) AS {column}" for column in df.columns),
        )
        stack_args = ", ".join(
            f"'{column}', '{dtype}', row_count, row_count - {column}"
            for column, dtype in df.dtypes
        )
        stack_expr = f"stack({len(df.columns)}, {stack_args}) AS (column_name, data_type, row_count, null_count)"
        return counts_df.selectExpr(f"'{table_name}' AS table_name", stack_expr)

    return reduce(
        DataFrame.union,
        map(profile_table, (*PUBLISHED_TABLES.values(), *STAGING_VIEWS)),
    )
