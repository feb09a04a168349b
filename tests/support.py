"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weatherloom.plans.cross_checks import load_sql
from weatherloom.schemas import DOUBLE, STRING, schema
from weatherloom.sources.inputs import SCHEMAS

TOLERANCE = 1e-9

POSITIONS_SCHEMA = schema(station_id=STRING, latitude=DOUBLE, longitude=DOUBLE)

HEADER = "ID,DATE,ELEMENT,DATA_VALUE,M_FLAG,Q_FLAG,S_FLAG,OBS_TIME"


def make_arrow_table(table_schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from tuples, filling omitted trailing fields with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(table_schema.names, row)) for row in rows],
        to_arrow_schema(table_schema),
    )


def make_df(
    spark: SparkSession, table_schema: StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame from tuples, filling omitted trailing fields with nulls."""
    return spark.createDataFrame(make_arrow_table(table_schema, rows), table_schema)


def write_inputs(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write each named input table to Parquet and return the folder path."""
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), folder / f"{name}.parquet"
        )
    return str(folder)


def station_line(
    station_id: str,
    latitude: object = 40.0,
    longitude: object = -100.0,
    elevation: object = 12.0,
    name: str = "TOWN",
) -> str:
    """Format one line of the fixed-width station list."""
    return f"{station_id:11} {latitude:>8} {longitude:>9} {elevation:>6}    {name:30}"


def write_downloads(
    folder: Path,
    lines_by_year: Mapping[int, Sequence[str]],
    station_lines: Sequence[str] = (),
) -> str:
    """Write yearly CSV files with headers and an optional station list, and return the folder path."""
    folder.mkdir(exist_ok=True)
    for year, lines in lines_by_year.items():
        (folder / f"{year}.csv").write_text("\n".join([HEADER, *lines]) + "\n")
    if station_lines:
        (folder / "stations.txt").write_text("\n".join(station_lines) + "\n")
    return str(folder)


def count_occurrences(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each row as a tuple, or of each value if exactly one column is given."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return Counter(row[0] if len(columns) == 1 else tuple(row) for row in rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. ``explain`` only prints it, and capturing stdout is not thread-safe."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def run_reference_sql_as_pandas(name: str, folder: str | Path) -> pd.DataFrame:
    """Return the ``run_reference_sql`` result as a pandas DataFrame, without casting nullable integers to floats."""
    return run_reference_sql(name, folder).to_pandas(integer_object_nulls=True)


def run_reference_sql(name: str, folder: str | Path) -> pa.Table:
    """Run the named query's reference SQL in DuckDB against the tables in ``folder``."""
    with connect_duckdb(folder) as connection:
        return connection.sql(load_sql(name)).to_arrow_table()


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``folder``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(folder) / f"{table}.parquet"
        if path.exists():
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def assert_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match ``expected``, ignoring row order and rounding doubles to nine decimals."""

    def count_rounded_rows(rows: Iterable[tuple]) -> Counter:
        return Counter(
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    assert count_rounded_rows(actual.collect()) == count_rounded_rows(expected)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles may differ by ``TOLERANCE``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            for index, (actual_value, expected_value) in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist())
            ):
                assert _values_match(actual_value, expected_value), [
                    table.take([index]).to_pylist() for table in (actual, expected)
                ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=TOLERANCE, abs_tol=TOLERANCE
        )
    return actual == expected
