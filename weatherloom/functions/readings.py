"""Weather elements, units and order-independent arithmetic on readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from weatherloom.functions.text import blank_sql, is_blank, to_sql_literals

# The main elements and their standard units.
UNITS = {"TMAX": "celsius", "TMIN": "celsius", "PRCP": "mm", "SNOW": "mm", "SNWD": "mm"}
# Elements that stations report in tenths of their unit.
REPORTED_IN_TENTHS = ("TMAX", "TMIN", "PRCP")
# Sentinel values for a missing reading and an unknown station elevation.
MISSING_VALUE = -9999
UNKNOWN_ELEVATION = -999.9

MAIN_ELEMENTS = tuple(UNITS)
TEMPERATURES = ("TMAX", "TMIN")

HAS_VALUE_SQL = f"data_value IS NOT NULL AND data_value != {MISSING_VALUE}"
# Matches readings of a main element that have a value and passed the quality checks.
IS_CLEAN_SQL = f"element IN ({to_sql_literals(MAIN_ELEMENTS)}) AND {HAS_VALUE_SQL} AND {blank_sql('q_flag')}"
# The value converted to degrees Celsius or millimetres, and its unit. The unit is null outside ``MAIN_ELEMENTS``.
STANDARD_VALUE_SQL = (
    f"data_value / if(element IN ({to_sql_literals(REPORTED_IN_TENTHS)}), 10, 1)"
)
UNIT_SQL = (
    "CASE element "
    + " ".join(f"WHEN '{element}' THEN '{unit}'" for element, unit in UNITS.items())
    + " END"
)


def is_element(*elements: str) -> Column:
    """Check whether ``element`` exactly matches one of ``elements``; null if ``element`` is null."""
    return expr(f"element IN ({to_sql_literals(elements)})")


def is_flagged() -> Column:
    """Check whether a reading is flagged as failing a quality check."""
    return ~is_blank("q_flag")


def has_value() -> Column:
    """Check whether ``data_value`` is neither null nor the missing-value sentinel."""
    return expr(HAS_VALUE_SQL)


def to_tenths(value: str) -> Column:
    """Convert a value in standard units to a whole number of tenths.

    Integer-valued doubles sum exactly in any order, up to 2**53. Unlike a long, the sum
    cannot overflow, and unlike a decimal, it stays a primitive in generated code.
    """
    return expr(_to_tenths_sql(value))


def exact_sum(value: str, weight: str = "1") -> Column:
    """Return the weighted sum of values in standard units, exact to one decimal place."""
    return expr(f"sum({_to_tenths_sql(value)} * {weight}) / 10")


def exact_mean(value: str) -> Column:
    """Return the mean of values in standard units, rounding only once so that equal means compare equal."""
    return expr(f"try_divide(sum({_to_tenths_sql(value)}), count({value}) * 10)")


def exact_difference(value: str, other: str) -> Column:
    """Return ``value`` minus ``other``, exact to one decimal place."""
    return expr(f"({_to_tenths_sql(value)} - {_to_tenths_sql(other)}) / 10")


def severity(value: str = "measurement_value") -> Column:
    """Negate TMIN values and leave the rest unchanged, so that higher always means more extreme."""
    return expr(f"if(element = 'TMIN', 0 - {value}, {value})")


def _to_tenths_sql(value: str) -> str:
    return f"rint({value} * 10)"
