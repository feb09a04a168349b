"""Declarative data quality tests: not null, unique, accepted values and fact table grain."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    when,
)

from weatherloom.functions.countries import CONTINENTS
from weatherloom.functions.readings import MAIN_ELEMENTS
from weatherloom.functions.text import to_sql_literals
from weatherloom.operators.staging import count_listings
from weatherloom.schemas import READING_KEY

# Unexpected values are warnings; all other failures are errors.
SEVERITY = {"not_null": "error", "unique": "error", "accepted_values": "warn"}

_VIOLATION_KEY = ("source", "test", "column_name", "value")
_IS_VIOLATION_SQL = "test != 'unique' OR row_count > 1"


@dataclass(frozen=True)
class Expectations:
    """Column constraints for one table. Nulls pass ``unique`` and ``accepted_values``."""

    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    accepted_values: Mapping[str, tuple[str, ...]] = field(default_factory=dict)


_READING_COLUMNS = (
    "station_id",
    "country_code",
    "measurement_date",
    "element",
    "measurement_value",
    "unit",
)

MODEL_TESTS = {
    "measurements": Expectations(
        not_null=_READING_COLUMNS,
        accepted_values={"element": MAIN_ELEMENTS, "unit": ("celsius", "mm")},
    ),
    "stations": Expectations(
        not_null=(
            "station_id",
            "country_code",
            "country_name",
            "continent",
            "latitude",
            "longitude",
        ),
        unique=("station_id",),
        accepted_values={"continent": CONTINENTS},
    ),
    "fact": Expectations(
        not_null=(*_READING_COLUMNS, "country_name", "continent"),
        accepted_values={"element": MAIN_ELEMENTS},
    ),
}

SOURCE_TESTS = {
    "measurements": Expectations(
        not_null=("measurement_date", "element", "data_value"),
        accepted_values={"element": MAIN_ELEMENTS},
    ),
    "stations": Expectations(
        not_null=("latitude", "longitude", "elevation_m"), unique=("station_id",)
    ),
}


def count_violations(
    tables: Mapping[str, DataFrame], suite: Mapping[str, Expectations], *group_cols: str
) -> DataFrame:
    """Count rows per ``source``, test, column, failing value and ``group_cols``. Counts are additive across partitions.

    A table's row-level tests share one scan, and only violations are shuffled. Values under a ``unique``
    test are always counted, as a duplicate may be in another partition.
    """
    violation_dfs = [
        candidates.select(lit(table_name).alias("source"), "*")
        for table_name, df in tables.items()
        for candidates in _violation_candidates(df, suite[table_name], group_cols)
    ]
    return (
        reduce(DataFrame.union, violation_dfs)
        .groupBy(*_VIOLATION_KEY, *group_cols)
        .agg(count("*").alias("row_count"))
    )


def failing_values(
    tables: Mapping[str, DataFrame], suite: Mapping[str, Expectations]
) -> DataFrame:
    """Return one row per ``source``, test, column and failing value, with its row count."""
    return count_violations(tables, suite).filter(_IS_VIOLATION_SQL)


def evaluate_tests(
    violation_counts: DataFrame, suite: Mapping[str, Expectations]
) -> DataFrame:
    """Summarise ``count_violations`` output as ``failures`` and ``status`` ('pass', 'warn', 'error') per declared test.

    ``failures`` counts rows for ``not_null``, and distinct failing values for the other tests.
    """
    totals = violation_counts.groupBy(*_VIOLATION_KEY).agg(
        F.sum("row_count").alias("row_count")
    )
    declared_tests_sql = ", ".join(
        f"({to_sql_literals([model, column, test])}, 0L)"
        for model, expectations in suite.items()
        for test in SEVERITY
        for column in getattr(expectations, test)
    )
    violations = totals.filter(_IS_VIOLATION_SQL).selectExpr(
        "source AS model",
        "column_name",
        "test",
        "if(test = 'not_null', row_count, 1) AS failures",
    )
    severity = expr(
        f"map({to_sql_literals(chain(*SEVERITY.items()))})[test] AS severity"
    )
    return (
        violations.union(violations.sparkSession.sql(f"VALUES {declared_tests_sql}"))
        .groupBy("model", "column_name", "test", severity)
        .agg(F.sum("failures").alias("failures"))
        .selectExpr("*", "if(failures = 0, 'pass', severity) AS status")
    )


def grain_violations(
    staged_measurements: DataFrame, staged_stations: DataFrame
) -> DataFrame:
    """Return (station, date, element) keys with multiple fact rows, with their distinct value count and range."""
    value_counts = staged_measurements.groupBy(
        *READING_KEY, "measurement_value"
    ).count()
    key_stats = value_counts.groupBy(*READING_KEY).agg(
        F.sum("count").alias("readings"),
        count("*").alias("distinct_values"),
        F.min("measurement_value").alias("value_min"),
        F.max("measurement_value").alias("value_max"),
    )
    return (
        key_stats.join(count_listings(staged_stations), "station_id")
        .selectExpr(
            *READING_KEY,
            "readings * listings AS row_count",
            "distinct_values",
            "value_min",
            "value_max",
        )
        .filter("row_count > 1")
    )


def _violation_candidates(
    df: DataFrame, expectations: Expectations, group_cols: tuple[str, ...]
) -> Iterator[DataFrame]:
    """Yield DataFrames of ``test``, ``column_name`` and ``value`` for failing rows and values that must be unique."""
    checks = [("not_null", name, isnull(name)) for name in expectations.not_null]
    checks += [
        ("accepted_values", name, ~col(name).isin(*values))
        for name, values in expectations.accepted_values.items()
    ]
    if checks:
        invalid_df = df.filter(reduce(or_, (is_invalid for _, _, is_invalid in checks)))
        violations = array(
            *(
                when(is_invalid, _violation_struct(test, name))
                for test, name, is_invalid in checks
            )
        )
        yield invalid_df.select(inline(violations), *group_cols).filter(
            "test IS NOT NULL"
        )
    for name in expectations.unique:
        yield df.filter(isnotnull(name)).select(
            inline(array(_violation_struct("unique", name))), *group_cols
        )


def _violation_struct(test: str, column: str) -> Column:
    return expr(
        f"struct('{test}' AS test, '{column}' AS column_name, string({column}) AS value)"
    )
