"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes before it writes, so a failed job leaves a table missing or partially
written. Instead, every write here goes to a new directory and is then committed by a small manifest
that lists the table's partition directories::

    <table>/write=v42-<id>/period=2024-07-01/part-*.parquet
    <table>/_versions/0000000042.json

A failed job therefore leaves the table unchanged, and readers keep the snapshot they opened.
"""

from __future__ import annotations

import copy
import threading
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr
from pyspark.sql.types import StructType

from weatherloom.functions.dates import (
    Days,
    collect_distinct_dates,
    is_between,
    is_in_dates,
)
from weatherloom.schemas import DATE, STRING, schema
from weatherloom.sources.layout import PERIOD, REJECTED, Grain, Layout
from weatherloom.sources.manifests import Manifest
from weatherloom.sources.storage import Folder

Properties = Mapping[str, object]

# Target maximum file size for compaction.
TARGET_FILE_BYTES = 256 * 2**20

# Prefix of the properties that record the version in which each partition last changed.
_CHANGED_PREFIX = "changed "
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class RejectedRowsError(ValueError):
    """Raised when a write to a strict table contains rejected rows."""


class Table:
    """A table snapshot, pinned to the version that this instance opened or last committed.

    A date-partitioned table uses its layout's grain unless ``grain`` overrides it on a full overwrite;
    later writes preserve it. A ``strict`` table fails any write that contains rejected rows.
    ``on_commit`` is called after every commit.

    By default, writes shuffle rows by partition (``gather``) to limit the file count. Disable this for
    input that is already partitioned, and also disable ``sort`` if it arrives in long sorted runs.
    """

    def __init__(
        self,
        folder: Folder,
        layout: Layout,
        grain: Grain | None = None,
        strict: bool = False,
        on_commit: Callable[[], object] | None = None,
    ):
        self.spark = folder.spark
        self.path = folder.path
        self.layout = layout
        self._folder = folder
        self._versions = folder / "_versions"
        self._given_grain = grain
        self._strict = strict
        self._on_commit = on_commit
        self._committing = threading.Lock()
        self._manifest = Manifest.load(self._versions)

    def reopened(self) -> Table:
        """Return the latest snapshot. Unlike constructing a new ``Table``, this doesn't list the version history."""
        snapshot = copy.copy(self)
        snapshot._manifest = self._manifest.newest(self._versions)
        return snapshot

    def at(self, version: int) -> Table:
        """Return the snapshot at an earlier version, for time travel reads."""
        snapshot = copy.copy(self)
        snapshot._manifest = (
            Manifest.load(self._versions, version) if version else Manifest()
        )
        return snapshot

    @property
    def version(self) -> int:
        """The snapshot version, equal to the number of commits so far."""
        return self._manifest.version

    @property
    def marks(self) -> Properties:
        """The table properties, committed atomically with the data."""
        return self._manifest.marks

    @property
    def grain(self) -> Grain | None:
        """The partition granularity of a date-partitioned table."""
        return (
            Grain(self._manifest.grain)
            if self._manifest.grain
            else self._given_grain or self.layout.grain
        )

    @property
    def folders(self) -> list[str]:
        """This snapshot's data directories, relative to ``path``."""
        return self._manifest.folders

    def partitions(self) -> Counter[str]:
        """Return the number of writes that make up each non-empty partition."""
        return Counter(
            _parse_partition_value(name)
            for name in self.folders
            if not _is_rejected(name)
        )

    def partition_versions(self) -> dict[str, int]:
        """Map each current or former partition value to the version in which its rows last changed."""
        return {
            key.removeprefix(_CHANGED_PREFIX): value
            for key, value in self.marks.items()
            if key.startswith(_CHANGED_PREFIX)
        }

    def days_changed_since(self, version: int) -> set[date | None] | None:
        """Return the dates whose rows may have changed since ``version``, or None if any row may have changed."""
        changed_days = set()
        for later_version in range(version + 1, self.version + 1):
            days = Manifest.load(self._versions, later_version).changed_days
            if days is None:
                return None
            changed_days.update(day and date.fromisoformat(day) for day in days)
        return changed_days

    def unused_folders(self) -> list[str]:
        """List directories not referenced by this snapshot, for the storage retention policy to expire."""
        referenced_dirs = set(self.folders)
        return [
            f"{self.path}/{name}"
            for name in self._find("write=*")
            if name not in referenced_dirs
        ]

    def read(self) -> DataFrame:
        """Read the table. Returns an empty DataFrame if it has never been written."""
        return self._read(self.folders)

    def read_partitions(self, partition_values: Iterable[object]) -> DataFrame:
        """Read the partitions listed in ``partition_values``."""
        return self._read(self._folders_of(partition_values))

    def read_days(self, days: Days) -> DataFrame:
        """Read the rows for the given dates. Other partitions are pruned before file listing."""
        return self._read(self._folders_on(days)).filter(
            is_in_dates(days, self.layout.dated_by)
        )

    def read_between(self, start: date, end: date) -> DataFrame:
        """Read the rows in an inclusive date range."""
        return self._read(self._folders_between(start, end)).filter(
            is_between(start, end, self.layout.dated_by)
        )

    def select_statement(self) -> str:
        """Build a SQL query for this snapshot. It references directories by path, so it runs in any session."""
        data_dirs = [name for name in self.folders if not _is_rejected(name)]
        if not data_dirs:
            return _build_empty_query(self.layout.columns)
        root = self._folder.resolve()
        partition_column = self.layout.partition_by
        if not partition_column:
            return build_parquet_query(
                f"{root}/{{{','.join(data_dirs)}}}", self.layout.columns
            )
        return " UNION ALL ".join(
            build_parquet_query(
                f"{root}/{{{','.join(name for name in data_dirs if _parse_partition_value(name) == value)}}}",
                self.layout.columns,
                {partition_column: f"'{value}'"},
            )
            for value in self.partitions()
        )

    def read_rejected(self) -> DataFrame:
        """Read the rejected rows, including the raw text that caused the rejection."""
        return self._read(self.folders, rejected=True)

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort ``df`` so that, like data read from the table, it can be written as is."""
        layout, grain = self.layout, self.grain
        return layout.sort(
            layout.gather(layout.conform(df, grain), grain), grain
        ).select(*layout.columns.names)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort ``df`` as ``replace`` does for a date-partitioned table. Requires only the sort columns.

        A broadcast join can then add the remaining columns, keeping them out of the shuffle and the sort.
        """
        layout = self.layout
        grain = self._given_grain or self.grain
        with_period_df = df.withColumn(PERIOD, expr(layout.period_sql(grain)))
        sorted_df = layout.sort(layout.gather(with_period_df, grain), grain).drop(
            PERIOD
        )
        # Exploding a one-element array prevents Catalyst from eliminating a sort that precedes a join.
        return sorted_df.withColumn(layout.dated_by, explode(array(layout.dated_by)))

    def replace(
        self,
        df: DataFrame,
        *,
        marks: Properties | None = None,
        gather: bool = True,
        sort: bool = True,
    ) -> None:
        """Overwrite the entire table with ``df``."""
        grain = self._given_grain or self.grain
        self._commit(self._write(df, grain, gather, sort), self.folders, grain, marks)

    def replace_partitions(
        self,
        partition_values: Collection[object],
        df: DataFrame,
        *,
        marks: Callable[[], Properties] = dict,
        gather: bool = True,
    ) -> None:
        """Overwrite the given partitions with ``df``. Every row must belong to one of them.

        ``marks`` is called after the data is written, so it can report metrics observed during the write.
        """
        written_dirs = self._write(df, None, gather)
        if unexpected_partitions := set(
            map(_parse_partition_value, written_dirs)
        ).difference(map(str, partition_values)):
            raise ValueError(
                f"Some rows for {self.path} lie in other partitions: {sorted(unexpected_partitions)}."
            )
        self._commit(
            written_dirs,
            self._folders_of(partition_values),
            None,
            {**marks(), **self._changed(partition_values)},
        )

    def replace_days(
        self,
        days: Days,
        df: DataFrame,
        *,
        marks: Properties | None = None,
        gather: bool = True,
        sort: bool = True,
    ) -> None:
        """Overwrite the rows for ``days`` with ``df``. Partitions containing none of those dates are not rewritten."""
        replaced_dirs = self._folders_on(days)
        partially_replaced_dirs = self._with_other_days(replaced_dirs, days)
        written_dirs = (
            self._rewrite(
                partially_replaced_dirs,
                is_in_dates(days, self.layout.dated_by),
                df,
                gather,
                sort,
            )
            if days
            else []
        )
        self._commit(written_dirs, replaced_dirs, self.grain, marks, days)

    def replace_between(
        self, start: date, end: date, df: DataFrame, *, marks: Properties | None = None
    ) -> None:
        """Overwrite an inclusive date range with ``df``. Partitions outside the range are not rewritten."""
        replaced_dirs = self._folders_between(start, end)
        written_dirs = self._rewrite(
            replaced_dirs, is_between(start, end, self.layout.dated_by), df
        )
        self._commit(written_dirs, replaced_dirs, self.grain, marks)

    def append(
        self, df: DataFrame, *, marks: Properties | None = None, gather: bool = True
    ) -> DataFrame:
        """Append ``df`` and return the appended rows, read back from storage."""
        written_dirs = self._write(df, self.grain, gather)
        appended_df = self._read(written_dirs)
        if self.layout.partition_by:
            marks = {
                **(marks or {}),
                **self._changed(map(_parse_partition_value, written_dirs)),
            }
        self._commit(
            written_dirs,
            [],
            self.grain,
            marks,
            self._days_in(written_dirs, appended_df),
        )
        return appended_df

    def compact(
        self,
        min_writes: int = 2,
        target_bytes: int = TARGET_FILE_BYTES,
        days: Days = (),
    ) -> list[str]:
        """Compact partitions with at least ``min_writes`` small writes or any of ``days``, and return their values.

        A partition's small directories are merged into one file unless their total size exceeds ``target_bytes``.
        Directories that already reach that size are skipped, so the cost doesn't grow with the table.
        """
        write_counts = Counter(map(_strip_write_dir, self.folders))
        requested_dirs = set(self._folders_on(days))
        small_dir_sizes: dict[str, dict[str, int]] = defaultdict(dict)
        for name in self.folders:
            is_candidate = (
                name in requested_dirs
                or write_counts[_strip_write_dir(name)] >= min_writes
            )
            if is_candidate and (size := self._folder.size(name)) < target_bytes:
                small_dir_sizes[_strip_write_dir(name)][name] = size
        compaction_groups = [
            group
            for group in small_dir_sizes.values()
            if len(group) >= min_writes
            or (
                requested_dirs & group.keys()
                and sum(map(self._folder.count_files, group)) > 1
            )
        ]
        if not compaction_groups:
            return []
        dirs_to_merge = [
            name
            for group in compaction_groups
            if sum(group.values()) <= target_bytes
            for name in group
        ]
        dirs_to_recluster = [
            name
            for group in compaction_groups
            if sum(group.values()) > target_bytes
            for name in group
        ]
        written_dirs = []
        if dirs_to_recluster:
            df = self.layout.conform(self._read_all(dirs_to_recluster), self.grain)
            written_dirs += self._save(
                self.layout.recluster(df, self.grain), self.grain
            )
        if dirs_to_merge:
            df = self.layout.conform(self._read_all(dirs_to_merge), self.grain)
            written_dirs += self._save(
                df.repartition(*self.layout.levels or [1]), self.grain
            )
        self._commit(
            written_dirs, dirs_to_merge + dirs_to_recluster, self.grain, changed_days=()
        )
        return sorted(
            set(map(_parse_partition_value, dirs_to_merge + dirs_to_recluster))
        )

    def _changed(self, partition_values: Iterable[object]) -> Properties:
        return {
            f"{_CHANGED_PREFIX}{value}": self.version + 1 for value in partition_values
        }

    def _days_in(self, dirs: list[str], df: DataFrame) -> Days | None:
        """Return the distinct dates of ``df``, stored in ``dirs``. At daily grain, use partition values to avoid a scan."""
        if self.grain is not Grain.DAY:
            return self.grain and collect_distinct_dates(df, self.layout.dated_by)
        return {
            None if day == _NULL_PARTITION else date.fromisoformat(day)
            for day in map(_parse_partition_value, dirs)
        }

    def _folders_of(self, partition_values: Iterable[object]) -> list[str]:
        requested_values = set(map(str, partition_values))
        return [
            name
            for name in self.folders
            if _parse_partition_value(name) in requested_values
        ]

    def _folders_on(self, days: Days) -> list[str]:
        return self._folders_of(
            self.grain.start_of(day) if day else _NULL_PARTITION for day in days
        )

    def _with_other_days(self, dirs: list[str], days: Days) -> list[str]:
        """Return the directories in ``dirs`` whose period is not fully covered by ``days``."""
        covered_days = set(days)
        period_starts = set(map(_parse_partition_value, dirs)) - {_NULL_PARTITION}
        partial_periods = {
            start
            for start in period_starts
            if not covered_days.issuperset(
                self.grain.days_from(date.fromisoformat(start))
            )
        }
        return [
            name for name in dirs if _parse_partition_value(name) in partial_periods
        ]

    def _folders_between(self, start: date, end: date) -> list[str]:
        return [
            name
            for name in self.folders
            if str(self.grain.start_of(start))
            <= _parse_partition_value(name)
            <= str(end)
        ]

    def _find(self, write_dir_pattern: str) -> list[str]:
        return self._folder.find(
            "/".join([write_dir_pattern, *(f"{name}=*" for name in self.layout.levels)])
        )

    def _read(self, dirs: Iterable[str], rejected: bool = False) -> DataFrame:
        layout = self.layout
        read_schema = (
            schema(layout.columns, **{layout.rejected_text: STRING})
            if rejected
            else layout.columns
        )
        paths = [
            f"{self.path}/{name}" for name in dirs if _is_rejected(name) == rejected
        ]
        if not paths:
            return create_empty_df(self.spark, read_schema)
        reader = self.spark.read
        if layout.partition_by:
            return (
                reader.schema(read_schema)
                .option("basePath", self.path)
                .parquet(*paths)
                .selectExpr(*read_schema.names)
            )
        if self.grain is Grain.DAY:
            # Derive the date from the partition column so that any filter on it triggers partition pruning.
            df = (
                reader.schema(schema(read_schema, **{PERIOD: DATE}))
                .option("basePath", self.path)
                .parquet(*paths)
            )
            return df.withColumn(layout.dated_by, df[PERIOD]).selectExpr(
                *read_schema.names
            )
        return reader.schema(read_schema).parquet(*paths)

    def _read_all(self, dirs: list[str]) -> DataFrame:
        """Read both valid and rejected rows from ``dirs``."""
        valid_df = self._read(dirs)
        if not self.layout.rejected_text:
            return valid_df
        return valid_df.unionByName(
            self._read(dirs, rejected=True), allowMissingColumns=True
        )

    def _rewrite(
        self,
        dirs: list[str],
        predicate: Column,
        df: DataFrame,
        gather: bool = True,
        sort: bool = True,
    ) -> list[str]:
        """Write the rows of ``df`` that match ``predicate``, plus the existing rows in ``dirs`` that don't."""
        df = df.filter(predicate)
        if dirs and self.grain is not Grain.DAY:
            df = df.unionByName(
                self._read(dirs).filter(~predicate), allowMissingColumns=True
            )
        return self._write(df, self.grain, gather, sort)

    def _write(
        self, df: DataFrame, grain: Grain | None, gather: bool = True, sort: bool = True
    ) -> list[str]:
        df = self.layout.conform(df, grain)
        return self._save(self.layout.gather(df, grain) if gather else df, grain, sort)

    def _save(
        self, conformed_df: DataFrame, grain: Grain | None, sort: bool = True
    ) -> list[str]:
        """Write to a new directory and return its partition directories."""
        write_dir = f"write=v{self.version + 1}-{uuid.uuid4().hex}"
        self.layout.write(
            self.layout.sort(conformed_df, grain) if sort else conformed_df,
            f"{self.path}/{write_dir}",
        )
        written_dirs = self._find(write_dir)
        if self._strict and any(map(_is_rejected, written_dirs)):
            raise RejectedRowsError(
                f"Nothing was changed, because of the rejected rows in {self.path}/{write_dir}."
            )
        return written_dirs

    def _commit(
        self,
        added_dirs: Iterable[str],
        removed_dirs: Iterable[str],
        grain: Grain | None,
        marks: Properties | None = None,
        changed_days: Days | None = None,
    ) -> None:
        with self._committing:
            serialized_days = (
                None
                if changed_days is None
                else sorted((day and str(day) for day in changed_days), key=str)
            )
            manifest = Manifest(
                version=self.version + 1,
                grain=grain,
                folders=sorted(
                    set(self.folders).difference(removed_dirs).union(added_dirs)
                ),
                marks={**self.marks, **(marks or {})},
                changed_days=serialized_days,
            )
            manifest.save(self._versions)
            self._manifest = manifest
            if self._on_commit:
                self._on_commit()


def create_empty_df(spark: SparkSession, table_schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as an empty relation."""
    return spark.sql(_build_empty_query(table_schema))


def build_parquet_query(
    path: str, table_schema: StructType, overrides: Mapping[str, str] | None = None
) -> str:
    """Build a query that casts a Parquet path or glob to ``table_schema``. ``overrides`` maps columns to SQL expressions."""
    cast_exprs = (
        f"cast({(overrides or {}).get(f.name, f.name)} AS {f.dataType.simpleString()}) AS {f.name}"
        for f in table_schema
    )
    return f"SELECT {', '.join(cast_exprs)} FROM parquet.`{path.replace('`', '``')}`"


def _build_empty_query(table_schema: StructType) -> str:
    null_columns_sql = ", ".join(
        f"cast(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in table_schema
    )
    return f"SELECT {null_columns_sql} LIMIT 0"


def _strip_write_dir(folder: str) -> str:
    return folder.partition("/")[2]


def _parse_partition_value(folder: str) -> str:
    return _strip_write_dir(folder).partition("/")[0].partition("=")[2]


def _is_rejected(folder: str) -> bool:
    return folder.endswith(f"/{REJECTED}=true")
