"""Date parsing (yyyyMMdd), date filters and calendar helpers."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, month

# Inclusive start and end dates.
DateRange = tuple[date, date]
# A collection of dates, where None matches rows with a null date.
Days = Collection[date | None]

# Default period for reports and climate normals: five full calendar years.
STUDY_YEARS = (2020, 2024)
STUDY_DATE_RANGE = (date(STUDY_YEARS[0], 1, 1), date(STUDY_YEARS[1], 12, 31))

_EPOCH = date(1970, 1, 1)
# Spark shifts these ten dates during Parquet predicate pushdown.
_GREGORIAN_CUTOVER_GAP = (date(1582, 10, 5), date(1582, 10, 14))

# Integer arithmetic is several times faster than a pattern-based parser, and never raises.
_PARSE_DATE_SQL = """
    CASE WHEN (_number >= 10000000 AND octet_length(date) = 8 OR lpad(string(_number), 8, '0') = date)
              AND _year >= 1 AND _month BETWEEN 1 AND 12 AND _day >= 1
    THEN CASE WHEN _day <= 28 OR _day <= day(last_day(make_date(_year, _month, 1)))
         THEN make_date(_year, _month, _day) END
    END
"""


def with_measurement_date(df: DataFrame) -> DataFrame:
    """Add ``measurement_date`` by parsing the ``date`` string. Invalid dates become null.

    A valid date is exactly eight ASCII digits representing a Gregorian date in the years 1 to 9999.
    """
    date_parts_df = df.selectExpr("*", "try_cast(date AS int) AS _number").selectExpr(
        "*",
        "int(_number div 10000) AS _year",
        "int(_number div 100 % 100) AS _month",
        "_number % 100 AS _day",
    )
    # Exploding a one-element array prevents Catalyst from inlining the parser into every downstream filter.
    parsed_df = date_parts_df.selectExpr(
        "*", f"explode(array({_PARSE_DATE_SQL})) AS measurement_date"
    )
    return parsed_df.drop("_number", "_year", "_month", "_day")


def date_text_between(start: date, end: date) -> Column:
    """Build a range predicate on the raw ``date`` string that allows data skipping via Parquet statistics.

    Matches every valid date in the range, but may also match malformed strings.
    """
    lower_bound, upper_bound = (
        day.isoformat().replace("-", "") for day in (start, end)
    )
    return expr(f"date BETWEEN '{lower_bound}' AND '{upper_bound}'")


def is_between(start: date, end: date, column: str = "measurement_date") -> Column:
    """Check whether the date is between ``start`` and ``end``, inclusive."""
    return expr(f"{column} BETWEEN DATE '{start}' AND DATE '{end}'")


def is_in_dates(days: Days, column: str = "measurement_date") -> Column:
    """Check whether the date is in ``days``; never null. Includes a range predicate for Parquet data skipping."""
    matches_null = isnull(column) if None in days else lit(False)
    if not (sorted_days := sorted(filter(None, days))):
        return matches_null
    start = (
        date.min
        if _GREGORIAN_CUTOVER_GAP[0] <= sorted_days[0] <= _GREGORIAN_CUTOVER_GAP[1]
        else sorted_days[0]
    )
    end = (
        date.max
        if _GREGORIAN_CUTOVER_GAP[0] <= sorted_days[-1] <= _GREGORIAN_CUTOVER_GAP[1]
        else sorted_days[-1]
    )
    epoch_days_sql = ", ".join(str((day - _EPOCH).days) for day in sorted_days)
    in_range = isnotnull(column) & is_between(start, end, column)
    return matches_null | (
        in_range & expr(f"unix_date({column}) IN ({epoch_days_sql})")
    )


def collect_distinct_dates(
    df: DataFrame, column: str = "measurement_date"
) -> list[date | None]:
    """Collect sorted distinct dates to the driver. Date cardinality is bounded regardless of row count."""
    return sorted(
        (day for (day,) in df.select(column).distinct().collect()),
        key=lambda day: day or date.min,
    )


def days_between(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    return list(map(date.fromordinal, range(start.toordinal(), end.toordinal() + 1)))


def year_date_range(year: int) -> DateRange:
    """Return the first and last dates of ``year``."""
    return date(year, 1, 1), date(year, 12, 31)


def with_month(df: DataFrame) -> DataFrame:
    """Add ``measurement_year`` and ``measurement_month`` from ``measurement_date``."""
    return df.withColumns(
        {
            "measurement_year": F.year("measurement_date"),
            "measurement_month": month("measurement_date"),
        }
    )


def delivery_date() -> Column:
    """Return the UTC date of ``received_at``, regardless of the session time zone."""
    return col("received_at").cast("date")
