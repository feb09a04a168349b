"""Helpers for whitespace, blank strings and SQL literals."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import btrim, expr, lit

# Space, tab, CR, LF, FF and VT. Spark's trim() only removes spaces.
WHITE_SPACE = " \t\r\n\f\v"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace from ``text``."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(column: str) -> Column:
    """Return true for null, empty or whitespace-only strings. The result is never null."""
    return expr(blank_sql(column))


def blank_sql(column: str) -> str:
    """Return the ``is_blank`` predicate as a SQL expression."""
    # All whitespace sorts before '!', so one comparison skips the trim for most non-blank values.
    return f"({column} IS NULL OR ({column} < '!' AND btrim({column}, '{WHITE_SPACE}') = ''))"


def matches(column: str, pattern: str) -> Column:
    """Return true if the entire string matches the regex ``pattern``, and false for null."""
    return expr(rf"{column} IS NOT NULL AND {column} RLIKE r'\A(?:{pattern})\z'")


def rank_sql(column: str, constants: Sequence[str], min_rank: int = 0) -> str:
    """Build a SQL binary search that ranks ``column`` against the sorted ``constants``.

    Ranks are non-decreasing in string order: odd for exact matches and even for values between constants.
    """
    if not constants:
        return str(min_rank)
    mid = len(constants) // 2
    pivot = f"'{constants[mid]}'"
    rank = min_rank + 2 * mid + 1
    upper_sql = rank_sql(column, constants[mid + 1 :], rank + 1)
    lower_sql = rank_sql(column, constants[:mid], min_rank)
    return f"if({column} = {pivot}, {rank}, if({column} > {pivot}, {upper_sql}, {lower_sql}))"


def to_sql_literals(constants: Iterable[str]) -> str:
    """Format constants as comma-separated SQL literals. Values are not escaped, so never pass untrusted input."""
    return ", ".join(f"'{constant}'" for constant in constants)
