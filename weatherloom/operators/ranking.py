"""Top-N rows and exact order statistics, without shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def top_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their 1-based row number in ``place``.

    Spark also applies the limit before the shuffle, so each task emits at most ``count`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= count)


def first_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_rows(df, keys, order_by, 1).drop("place")


def ranked_histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's distinct values with ``frequency``, cumulative count (``last_rank``) and ``group_size``.

    Map-side aggregation reduces low-cardinality values, such as days or tenths, to a small table.
    """
    window = Window.partitionBy(*keys)
    return (
        df.groupBy(*keys, value_col)
        .agg(F.count("*").alias("frequency"))
        .withColumns(
            {
                "last_rank": F.sum("frequency").over(window.orderBy(value_col)),
                "group_size": F.sum("frequency").over(window),
            }
        )
    )


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Return an aggregate for the value at 1-based ``rank`` in a ranked histogram. Fractional ranks round up."""
    return F.min(when(col("last_rank") >= rank, col(value_col)))
