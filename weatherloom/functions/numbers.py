"""Numeric helpers with no built-in Spark equivalent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def clamp(expression: str, limit: float) -> str:
    """Build SQL that clamps ``expression`` to ``[-limit, limit]`` as a double, preserving nulls."""
    return f"sign({expression}) * least(abs(double({expression})), {limit})"


def sorted_array_median(values: str) -> Column:
    """Return the median of a small sorted array, or null if it is empty."""
    return expr(
        f"(get({values}, int((size({values}) - 1) / 2)) + get({values}, int(size({values}) / 2))) / 2"
    )
