"""Physical table layout: partitioning, clustering and sort order."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from weatherloom.functions.dates import days_between
from weatherloom.functions.text import rank_sql
from weatherloom.session import small_tasks
from weatherloom.sizes import input_bytes

# Partition column of date-partitioned tables, holding the period's start date.
PERIOD = "period"
# Partition column that separates rejected rows from valid rows.
REJECTED = "rejected"

# For every this many input bytes, a write splits each period into one extra hash bucket per day in the period.
BYTES_PER_DAILY_SLICE = 4 * 2**30

# Number of sort key bits below the period, and how many of those encode the day offset within the period.
_KEY_BITS, _DAY_BITS = 41, 9


class Grain(StrEnum):
    """The partition granularity of a date-partitioned table."""

    DAY = "day"
    MONTH = "month"
    YEAR = "year"

    def start_of(self, day: date) -> date:
        """Return the first day of the period containing ``day``."""
        if self is Grain.DAY:
            return day
        return date(day.year, day.month if self is Grain.MONTH else 1, 1)

    def days_from(self, start: date) -> list[date]:
        """Return all days in the period that begins on ``start``."""
        return [
            day
            for day in days_between(start, date(start.year, 12, 31))
            if self.start_of(day) == start
        ]


@dataclass(frozen=True)
class Layout:
    """A table's schema, partitioning and sort order.

    Attributes:
        columns: The declared schema.
        partition_by: Column to partition by, with one directory per value.
        dated_by: Date column to partition by instead of ``partition_by``, with one directory per period.
        grain: Granularity of the date partitions.
        cluster_by: Sort columns within a partition. Enables Parquet data skipping for filters on these columns.
        split_by: Column hashed to distribute a large period across multiple files.
        usual: Common values of each column before ``split_by`` in ``cluster_by``. Rows with these sort fastest.
        optional: Columns filled with null when missing from the input.
        rejected_text: Extra column marking rejected rows. Rows where it is non-null are quarantined in the same
            write and excluded from normal reads.
    """

    columns: StructType
    partition_by: str | None = None
    dated_by: str | None = None
    grain: Grain | None = None
    cluster_by: tuple[str, ...] = ()
    split_by: str | None = None
    usual: tuple[Collection[str], ...] = ()
    optional: tuple[str, ...] = ()
    rejected_text: str | None = None

    @property
    def partition(self) -> str | None:
        """The primary partition column, if any."""
        return PERIOD if self.dated_by else self.partition_by

    @property
    def levels(self) -> list[str]:
        """All partition columns, outermost first."""
        return [
            name for name in (self.partition, self.rejected_text and REJECTED) if name
        ]

    def period_sql(self, grain: Grain) -> str:
        """Return a SQL expression for the start date of a row's period."""
        return (
            self.dated_by
            if grain is Grain.DAY
            else f"trunc({self.dated_by}, '{grain}')"
        )

    def conform(self, df: DataFrame, grain: Grain | None) -> DataFrame:
        """Cast ``df`` to the declared schema and append the derived partition columns."""
        input_columns = set(df.columns)

        def build_cast_sql(name: str, data_type: str, optional: bool) -> str:
            return f"cast({'NULL' if optional and name not in input_columns else name} AS {data_type})"

        column_exprs = {
            field.name: build_cast_sql(
                field.name, field.dataType.simpleString(), field.name in self.optional
            )
            for field in self.columns
        }
        if self.dated_by:
            column_exprs[PERIOD] = self.period_sql(grain)
        if self.rejected_text:
            column_exprs[self.rejected_text] = build_cast_sql(
                self.rejected_text, "string", optional=True
            )
            column_exprs[REJECTED] = f"{column_exprs[self.rejected_text]} IS NOT NULL"
        return df.selectExpr(
            *(f"{expr} AS {name}" for name, expr in column_exprs.items())
        )

    def gather(self, df: DataFrame, grain: Grain | None) -> DataFrame:
        """Rebalance conformed rows to colocate those of each output file, evaluating the input only once.

        Large writes hash-bucket each period by ``split_by``, keeping its per-file cardinality low enough to
        compress well. Adaptive query execution then splits any shuffle partition still too large for one task.
        """
        if self.split_by and grain:
            num_buckets = (
                1
                + input_bytes(df)
                * len(grain.days_from(date.min))
                // BYTES_PER_DAILY_SLICE
            )
            bucketed_df = df.withColumn(
                "_slice", pmod(xxhash64(self.split_by), lit(num_buckets))
            )
            return bucketed_df.hint("rebalance", PERIOD, "_slice").drop("_slice")
        return (
            df.hint("rebalance", self.partition)
            if self.partition
            else df.hint("rebalance")
        )

    def recluster(self, df: DataFrame, grain: Grain | None) -> DataFrame:
        """Like ``gather``, but range-partition so that file key ranges don't overlap. Scans the input twice."""
        return (
            df.repartitionByRange(*self.levels, *self.cluster_by)
            if self.cluster_by
            else self.gather(df, grain)
        )

    def sort(self, df: DataFrame, grain: Grain | None) -> DataFrame:
        """Sort conformed rows within each Spark partition into output file order.

        Spark's prefix comparison checks the first sort column without fetching rows, but most rows in a task share
        a period. A bit-packed key is therefore prepended to resolve nearly every comparison. It orders ``split_by``
        values by hash, unless the grain is daily or a preceding column has a value not listed in ``usual``.
        """
        sort_columns = [*self.levels, *self.cluster_by]
        if not self.usual:
            return df.sortWithinPartitions(*sort_columns) if self.cluster_by else df
        key_sql = f"shiftleft(bigint(unix_date({PERIOD})), {_KEY_BITS})"
        free_bits = _KEY_BITS
        rank_columns = {}
        # Uncommon values share even ranks, so the key stops at the first one and the sort columns break ties.
        is_common_sql = "1L"
        for name, common_values in zip(self.cluster_by, self.usual):
            rank_columns[f"_{name}_rank"] = F.expr(
                rank_sql(name, sorted(common_values))
            )
            free_bits -= (2 * len(common_values)).bit_length()
            key_sql += f" | shiftleft(({is_common_sql}) * _{name}_rank, {free_bits})"
            is_common_sql += f" & _{name}_rank"
        if grain is not Grain.DAY:
            series_key_sql = f"xxhash64({self.split_by}, 0) & {2**free_bits - 2**_DAY_BITS} | datediff({self.dated_by}, {PERIOD})"
            key_sql += f" | ({is_common_sql}) * ({series_key_sql})"
        keyed_df = df.withColumns(rank_columns).selectExpr(
            *df.columns, f"{key_sql} AS _key"
        )
        return keyed_df.sortWithinPartitions("_key", *sort_columns).drop("_key")

    def write(self, df: DataFrame, path: str) -> None:
        """Write conformed rows as Parquet in their current order. ``path`` must not already exist."""
        with small_tasks(df.sparkSession):
            df.write.parquet(path, partitionBy=self.levels, compression="zstd")
