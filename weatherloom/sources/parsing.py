"""Parse numbered text lines into typed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, substring, when, year

from weatherloom.functions.countries import country_code
from weatherloom.functions.dates import with_measurement_date
from weatherloom.functions.text import is_blank, matches, to_sql_literals, strip
from weatherloom.schemas import OBSERVATION, RAW_OBSERVATIONS, RAW_STATIONS

# Start and end position (1-based, inclusive) of each field in the fixed-width station list.
STATION_FIELDS = {
    "station_id": (1, 11),
    "latitude": (13, 20),
    "longitude": (22, 30),
    "elevation_m": (32, 37),
    "station_name": (42, 71),
}
STATION_NUMERIC_FIELDS = ("latitude", "longitude", "elevation_m")

# Tokens that represent a missing value in the yearly files.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN")

# Stricter than Spark's casts, which also accept values such as '1.0d', '0x1p3' or ' 12'.
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
INTEGER_PATTERN = r"[+-]?[0-9]{1,18}"
NAN_PATTERN = r"(?i)nan"

FIELD_COUNT = len(OBSERVATION)


def read_station_fields(lines_df: DataFrame) -> DataFrame:
    """Parse each line of the station list into a typed row, with an ``accepted`` flag marking valid lines.

    A line is valid if latitude, longitude and elevation are each a decimal number or NaN, which
    is converted to null. Lines too short to contain these fields are invalid.
    """
    fields_df = lines_df.select(
        *(
            strip(substring("line", start, end - start + 1)).alias(name)
            for name, (start, end) in STATION_FIELDS.items()
        )
    )
    latitude_valid, longitude_valid, elevation_valid = (
        matches(name, f"{DECIMAL_PATTERN}|{NAN_PATTERN}")
        for name in STATION_NUMERIC_FIELDS
    )
    numeric_columns = (
        expr(f"nanvl(try_cast({name} AS double), NULL) AS {name}")
        for name in STATION_NUMERIC_FIELDS
    )
    is_valid = latitude_valid & longitude_valid & elevation_valid
    return fields_df.select(
        "station_id",
        country_code(),
        *numeric_columns,
        "station_name",
        is_valid.alias("accepted"),
    )


def parse_stations(lines_df: DataFrame) -> DataFrame:
    """Parse valid station lines into raw stations, without further filtering or deduplication."""
    return (
        read_station_fields(lines_df).filter("accepted").selectExpr(*RAW_STATIONS.names)
    )


def parse_observations(lines_df: DataFrame, header: bool = True) -> DataFrame:
    """Parse each data line of the yearly files into a row. Only rejected rows retain their raw text in ``line``.

    Blank lines are dropped. If ``header`` is set, so is each file's first line, regardless of content.
    A line is rejected if it has too many fields or a non-integer value. Other fields pass through
    without trimming or date validation.
    """
    flagged_df = _split_fields(lines_df, header).withColumn(
        "rejected", _has_too_many_fields() | _has_invalid_value()
    )
    cast_exprs = {
        "data_value": "if(rejected, NULL, try_cast(data_value AS bigint)) AS data_value"
    }
    select_exprs = (cast_exprs.get(name, name) for name in RAW_OBSERVATIONS.names)
    return flagged_df.selectExpr(
        *select_exprs, "line_no", "if(rejected, line, NULL) AS line"
    )


def accepted_observations(lines_df: DataFrame, header: bool = True) -> DataFrame:
    """Parse data lines into raw observations, dropping rejected lines."""
    # Exploding a one-element array prevents Catalyst from re-splitting each line for every predicate.
    parsed_df = parse_observations(lines_df, header).selectExpr(
        "inline(array(struct(*)))"
    )
    return parsed_df.filter("line IS NULL").drop("line_no", "line")


def find_malformed_lines(lines_df: DataFrame, header: bool = True) -> DataFrame:
    """Return malformed lines, each with its first failed check as ``reason``.

    Ingestion rejects lines only for the first two reasons. The rest would reach the lake and be dropped downstream.
    """
    reason = (
        when(_has_too_many_fields(), "too_many_fields")
        .when(_has_invalid_value(), "bad_value")
        .when(col("field_count") < FIELD_COUNT, "too_few_fields")
        .when(~matches("station_id", "[A-Z0-9]{11}"), "bad_station_id")
        .when(isnull("measurement_date"), "bad_date")
        .when(year("measurement_date") != col("file_year"), "wrong_year")
        .when(~matches("element", "[A-Z0-9]{4}"), "bad_element")
    )
    flagged_df = with_measurement_date(_split_fields(lines_df, header)).select(
        "file_year", "line_no", "line", reason.alias("reason")
    )
    return flagged_df.filter("reason IS NOT NULL")


def _split_fields(lines_df: DataFrame, header: bool) -> DataFrame:
    """Split data lines on commas into string fields. Quotes are treated as literal characters."""
    data_df = lines_df.filter(~is_blank("line"))
    if header:
        data_df = data_df.filter("line_no != 1")
    field_exprs = (
        f"if(get(fields, {index}) IN ({to_sql_literals(NULL_TOKENS)}), NULL, get(fields, {index})) AS {name}"
        for index, name in enumerate(OBSERVATION.names)
    )
    split_df = data_df.selectExpr("*", f"split(line, ',', {FIELD_COUNT + 1}) AS fields")
    return split_df.selectExpr(
        "file_year", "line_no", "line", *field_exprs, "size(fields) AS field_count"
    )


def _has_too_many_fields() -> Column:
    return col("field_count") > FIELD_COUNT


def _has_invalid_value() -> Column:
    return isnotnull("data_value") & ~matches("data_value", INTEGER_PATTERN)
