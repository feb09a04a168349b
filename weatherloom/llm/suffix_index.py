"""Exact substring deduplication using a log-structured index of sparse suffix arrays.

A window is a substring of ``min_length`` bytes. Each window selects one suffix starting inside it, based
only on its content (a minimizer), so identical windows select suffixes with the same prefix. Only selected
suffixes are indexed, about one in forty, and no duplicates are missed.

The index grows by Bentley and Saxe's logarithmic method. Each new batch gets a suffix array, which is
merge-scanned against each level for suffixes with a common prefix. Levels with the same batch count are
then merged, so an entry is rewritten only O(log n) times. All levels use the same sharding by prefix and
are stored in buckets, so adding a batch shuffles only that batch, and a task holds one shard at a time.
A level keeps one entry per prefix, so a passage that appears in every document does not skew the shards.

Finally, the windows of the matched suffixes are compared byte for byte to find their first occurrences.

An index can be saved and reopened by a later job to add batches without reindexing the existing ones.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    inline,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
)

from weatherloom.llm.arrays import (
    GOLDEN_RATIO_64,
    slice_by_bytes,
    chain_hash,
    concat_bytes,
    concat_ranges,
    run_start_mask,
)
from weatherloom.llm.frames import (
    freeing_shuffles,
    salted_join,
    get_shuffle_partitions,
    store,
    materialize_at,
    join_findings,
)
from weatherloom.session import scratch_folder
from weatherloom.sources.storage import Folder

# Target sizes: bytes of text per shard, shards per bucket, and windows per comparison group.
SHARD_TEXT_BYTES = 4 * 2**20
SHARDS_PER_BUCKET = 8
WINDOWS_PER_GROUP = 2**18

_BLOCK_BYTES = 2**21
_BLOCK_WINDOWS = 2**17

# ``kind`` values for runs that are not part of a level. A level's runs use its batch count as their ``kind``.
_NEW, _MATCHED = 0, -1
_RUNS_SCHEMA = "shard int, kind int, entries binary"
_MATCHES_SCHEMA = "anchor bigint, doc_id bigint, first int, windows int"
_SHARD_SCHEMA = f"shard int, entries binary, matches array<struct<{_MATCHES_SCHEMA}>>"
_WINDOW_RANGES_SCHEMA = "doc_id bigint, first int, windows int"
_POSITION_DTYPE = np.dtype([("doc_id", "<i8"), ("first", "<i4")])


class IndexLevel(NamedTuple):
    """A suffix array covering a number of ``batches``, with its ``shards`` stored in the index subfolder ``name``."""

    batches: int
    shards: DataFrame
    name: str


class SuffixIndex:
    """An incremental suffix index, stored in ``folder`` or by default in the shared scratch folder.

    Choose ``shards`` for the corpus's final size, one per ``SHARD_TEXT_BYTES``. A prefix with more than ``crowd``
    matches is a hot key that would overload one task, so its windows are partitioned by their content instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        shards: int,
        min_length: int = 100,
        crowd: int = 2000,
        folder: str | None = None,
    ):
        if min_length < 8:
            raise ValueError("Repeats must be at least 8 bytes long.")
        self.spark = spark
        self.shards = shards
        self.min_length = min_length
        self.crowd = crowd
        self.buckets = max(
            math.ceil(shards / SHARDS_PER_BUCKET),
            min(shards, get_shuffle_partitions(spark)),
        )
        self.folder = Folder(spark, folder or scratch_folder(spark, "suffix-index"))
        self.levels: list[IndexLevel] = []
        self._matches: list[str] = []
        # Paths of levels written by this instance and not referenced by any saved state. Only these are ever deleted.
        self._unsaved: dict[str, str] = {}

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> SuffixIndex:
        """Load the latest saved state of the index in ``folder``. Batches added since then must be added again."""
        states_folder = Folder(spark, folder) / "_states"
        if not (latest_file := states_folder.find_last("*.json")):
            raise FileNotFoundError(f"No index was saved in {folder}.")
        state = json.loads(states_folder.read_text(latest_file))
        index = cls(spark, **state["settings"], folder=folder)
        index.buckets, index._matches = state["buckets"], state["matches"]
        index.levels = [index._read(batches, name) for batches, name in state["levels"]]
        return index

    @property
    def batches(self) -> int:
        """The number of batches that have been added."""
        return len(self._matches)

    def save(self) -> None:
        """Save the current state for later jobs to ``open``. Saved levels stay on disk even after they are merged.

        No data is copied. Raises ``FileExistsError`` if a state with the same batch count already exists.
        """
        self._require_levels()
        state = {
            "settings": {
                "shards": self.shards,
                "min_length": self.min_length,
                "crowd": self.crowd,
            },
            "buckets": self.buckets,
            "levels": [(level.batches, level.name) for level in self.levels],
            "matches": self._matches,
        }
        self._unsaved.clear()
        (self.folder / "_states").create_text(
            f"{self.batches:010d}.json", json.dumps(state, indent=1)
        )

    def add(self, batch: DataFrame) -> None:
        """Index ``batch`` and record its matches. Each ``doc_id`` must be new and map to a single ``text``."""
        self._require_levels()
        size, length, shards = 1, self.min_length, self.shards
        for level in reversed(self.levels):
            size += level.batches if level.batches == size else 0
        # A retried task must produce the same blocks, as some shards may have read its first attempt's output.
        texts = _as_bytes(batch).sortWithinPartitions("doc_id")
        runs = texts.mapInArrow(
            lambda batches: _build_sorted_runs(batches, length, shards), _RUNS_SCHEMA
        )
        level_runs = [
            level.shards.select("shard", lit(level.batches), "entries")
            for level in self.levels
        ]
        all_runs = reduce(
            DataFrame.union, level_runs, runs.repartition(self.buckets, "shard")
        )
        level = self._write(
            size,
            all_runs.groupBy("shard").applyInArrow(
                lambda x: _scan_and_merge_shard(x, length, size), _SHARD_SCHEMA
            ),
        )
        matches_name = f"matches-{uuid.uuid4().hex}"
        materialize_at(
            level.shards.select(inline("matches")), (self.folder / matches_name).path
        )
        self._matches.append(matches_name)
        self._drop([old for old in self.levels if old.batches < size])
        self.levels.append(level)

    def close(self) -> None:
        """Delete unsaved levels. No more batches can be added afterwards, but ``repeated_spans`` still works."""
        self._drop(list(self.levels))

    def repeated_spans(self, docs: DataFrame) -> DataFrame:
        """Return the duplicate ``spans`` for each matched ``doc_id``. ``docs`` must be all the indexed documents."""
        length = self.min_length
        matched = store(self._matches_by_document(), "matched-documents").hint("merge")
        contexts = store(
            _earliest_contexts(_as_bytes(docs), matched, length), "first-contexts"
        )
        num_windows = contexts.agg(F.sum("windows")).first()[0] or 0
        num_groups = max(
            math.ceil(num_windows / WINDOWS_PER_GROUP),
            get_shuffle_partitions(self.spark),
        )
        by_prefix = (
            contexts.filter("NOT crowded")
            .withColumn("shard", pmod("anchor", lit(num_groups)))
            .groupBy("shard")
            .applyInArrow(
                lambda group: _first_occurrence_spans(group, length),
                _WINDOW_RANGES_SCHEMA,
            )
        )
        by_window = (
            contexts.filter("crowded")
            .mapInArrow(
                lambda batches: _partition_windows(batches, length, num_groups),
                _RUNS_SCHEMA,
            )
            .groupBy("shard")
            .applyInArrow(
                lambda runs: _partition_first_occurrences(runs, length, num_groups),
                _RUNS_SCHEMA,
            )
            .groupBy("shard")
            .applyInArrow(
                lambda runs: _merge_positions_into_spans(runs), _WINDOW_RANGES_SCHEMA
            )
        )
        return store(
            _spans(matched, by_prefix.union(by_window), length), "repeated-spans"
        )

    def _matches_by_document(self) -> DataFrame:
        """Collect each document's ``matches``, flagging those with a hot prefix as ``crowded``."""
        matches = self.spark.read.schema(_MATCHES_SCHEMA).parquet(
            *((self.folder / name).path for name in self._matches)
        )
        counts = matches.groupBy("anchor").count()
        hot_keys = counts.filter(col("count") > self.crowd).select(
            "anchor", lit(True).alias("crowded")
        )
        return (
            salted_join(matches, hot_keys, "anchor", "doc_id", "left")
            .groupBy("doc_id")
            .agg(
                expr(
                    "collect_list(struct(first, windows, anchor, crowded IS NOT NULL AS crowded)) AS matches"
                )
            )
            .withColumn("matches", sort_array("matches"))
        )

    def _require_levels(self) -> None:
        if self.batches and not self.levels:
            raise ValueError("The index has been closed.")

    def _write(self, batches: int, shards: DataFrame) -> IndexLevel:
        name = f"level-{uuid.uuid4().hex}"
        path = self._unsaved[name] = (self.folder / name).path
        writer = shards.write.bucketBy(self.buckets, "shard").option(
            "parquet.enable.dictionary", "false"
        )
        with freeing_shuffles(self.spark):
            bucketed_df = self._bucketed(
                lambda table: writer.saveAsTable(
                    table, "parquet", path=path, compression="zstd"
                )
            )
        return IndexLevel(batches, bucketed_df, name)

    def _read(self, batches: int, name: str) -> IndexLevel:
        path = (self.folder / name).resolve().replace("\\", "\\\\").replace("'", "\\'")
        ddl = f"({_SHARD_SCHEMA}) USING parquet CLUSTERED BY (shard) INTO {self.buckets} BUCKETS LOCATION '{path}'"
        return IndexLevel(
            batches,
            self._bucketed(lambda table: self.spark.sql(f"CREATE TABLE {table} {ddl}")),
            name,
        )

    def _bucketed(self, create_table: Callable[[str], object]) -> DataFrame:
        """Return a bucketed DataFrame. Spark needs a catalog table for this, but the bucketing survives its drop."""
        table = f"suffix_level_{uuid.uuid4().hex}"
        try:
            create_table(table)
            return self.spark.table(table)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")

    def _drop(self, levels: list[IndexLevel]) -> None:
        """Remove levels from the index, deleting the files of any that this instance wrote and has not saved."""
        for level in levels:
            self.levels.remove(level)
            if level.name in self._unsaved:
                path = self.spark._jvm.org.apache.hadoop.fs.Path(
                    self._unsaved.pop(level.name)
                )
                path.getFileSystem(
                    self.spark._jsparkSession.sessionState().newHadoopConf()
                ).delete(path, True)


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = 100, batches: int = 4, crowd: int = 2000
) -> DataFrame:
    """Return ``docs`` with ``removed_spans`` (``start`` and ``end`` byte offsets) and the remaining ``kept_bytes``.

    A byte is removed if it is in a substring of ``min_length`` bytes that also occurs earlier: in a document
    with a smaller id, or at a lower offset in the same one. Substrings may overlap and are matched against the
    original input. A removal can split a multi-byte character, so the output is binary. Documents are indexed
    in about ``batches`` id ranges; the number of batches does not affect the result.

    Nothing is removed from null, empty or short texts. Duplicate rows count as one document and each get the
    same result. Rows whose id is null or maps to conflicting texts cannot be ordered, so they are neither
    indexed nor modified. Texts may be of any length, other columns pass through unless their names collide
    with an added column, and empty input produces empty output.
    """
    doc_stats = docs.groupBy("doc_id").agg(
        F.max(octet_length("text")).alias("size"),
        expr("min(xxhash64(text)) != max(xxhash64(text)) AS unclear"),
    )
    doc_stats = store(doc_stats.filter("doc_id IS NOT NULL"), "document-sizes")
    percentiles = array(*(lit(i / batches) for i in range(batches)))
    total_bytes, batch_starts = doc_stats.agg(
        F.sum("size"), approx_percentile("doc_id", percentiles, accuracy=200)
    ).first()
    conflicting_ids = store(doc_stats.filter("unclear").select("doc_id"), "unclear-ids")
    valid_docs = (
        docs.select("doc_id", "text")
        .filter("doc_id IS NOT NULL")
        .join(conflicting_ids, "doc_id", "left_anti")
    )

    spark = docs.sparkSession
    shards = max(
        math.ceil((total_bytes or 0) / SHARD_TEXT_BYTES), get_shuffle_partitions(spark)
    )
    index = SuffixIndex(spark, shards, min_length, crowd)
    lower_bound_filters = [
        lit(True),
        *(col("doc_id") >= start for start in sorted(set(batch_starts or ()))[1:]),
        lit(False),
    ]
    for current_filter, next_filter in pairwise(lower_bound_filters):
        index.add(valid_docs.filter(current_filter & ~next_filter))
    index.close()
    spans = index.repeated_spans(valid_docs).withColumnRenamed("doc_id", "key")
    return join_findings(docs, spans.hint("merge"), col("doc_id"), _split_by_spans())


def _as_bytes(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "binary(coalesce(text, '')) AS bytes"
    )


def _earliest_contexts(texts: DataFrame, matched: DataFrame, length: int) -> DataFrame:
    """Extract each matched suffix's context (the bytes its windows cover), keeping the earliest of any duplicates."""
    contexts = (
        texts.join(matched, "doc_id")
        .selectExpr("doc_id", "bytes", "inline(matches)")
        .withColumn(
            "context", expr(f"substring(bytes, first + 1, windows + {length - 1})")
        )
        .drop("bytes")
    )
    # Adjacent contexts overlap, so the stored table is small. Storing it frees the text shuffle before the next shuffle.
    return (
        store(contexts, "contexts")
        .groupBy("anchor", "crowded", "windows", "context")
        .agg(F.min(struct("doc_id", "first")).alias("place"))
        .select("anchor", "crowded", "windows", "context", "place.*")
    )


def _symmetric_difference(left: Column, right: Column) -> Column:
    return concat(array_except(left, right), array_except(right, left))


def _span_boundaries(ranges_col: str) -> Column:
    """Return the start and end offsets of the union of non-overlapping window ranges."""
    return _symmetric_difference(
        col(f"{ranges_col}.first"),
        expr(f"transform({ranges_col}, s -> s.first + s.windows)"),
    )


def _spans(matched: DataFrame, first_seen: DataFrame, length: int) -> DataFrame:
    """Return each document's maximal byte spans covered by ``matched`` windows that are not in ``first_seen``."""
    first_ranges = first_seen.groupBy("doc_id").agg(
        collect_list(struct("first", "windows")).alias("firsts")
    )
    # Boundaries shared by both sets of windows cancel out. The rest alternately start and end a duplicate range.
    boundaries = _symmetric_difference(
        _span_boundaries("matches"), coalesce(_span_boundaries("firsts"), array())
    )
    boundaries_df = matched.join(first_ranges, "doc_id", "left").select(
        "doc_id", sort_array(boundaries).alias("edges")
    )
    tail_bytes = length - 1
    starts = f"filter(edges, (at, i) -> i % 2 = 0 AND (at <= get(edges, i - 1) + {tail_bytes}) IS NOT TRUE)"
    ends = f"filter(edges, (at, i) -> i % 2 = 1 AND (get(edges, i + 1) <= at + {tail_bytes}) IS NOT TRUE)"
    span = f"(start, stop) -> named_struct('start', start, 'end', stop + {tail_bytes})"
    return boundaries_df.selectExpr(
        "doc_id", f"zip_with({starts}, {ends}, {span}) AS spans"
    )


def _split_by_spans() -> Column:
    """Build a struct of a document's removed ``spans`` and the bytes outside them."""
    return expr(
        """transform(array(binary(coalesce(doc.text, ''))), bytes -> named_struct(
            'removed_spans', coalesce(spans, array()),
            'kept_bytes', if(spans IS NULL, bytes, binary(array_join(zip_with(
                array_prepend(spans.end, 0),
                array_append(spans.start, length(bytes)),
                (start, stop) -> string(substring(bytes, start + 1, stop - start))
            ), '')))
        ))[0]"""
    )


def _prefix_length(length: int) -> int:
    """Return the suffix sort key length in bytes. Longer keys give fewer false matches but more indexed suffixes."""
    return max(8, length // 4)


def _entry_dtype(prefix_length: int) -> np.dtype:
    """Return the entry dtype: a suffix's prefix, its document id, and the range of windows that selected it."""
    return np.dtype(
        [
            ("prefix", f"S{prefix_length}"),
            ("doc_id", "<i8"),
            ("first", "<i4"),
            ("windows", "<i4"),
        ]
    )


def _build_entries(
    data: np.ndarray, starts: np.ndarray, prefix_length: int, doc_id, first, windows
) -> np.ndarray:
    entries = np.empty(len(starts), _entry_dtype(prefix_length))
    if len(starts):
        entries["prefix"] = (
            sliding_window_view(data, prefix_length)[starts]
            .view(f"S{prefix_length}")
            .ravel()
        )
    entries["doc_id"], entries["first"], entries["windows"] = doc_id, first, windows
    return entries


def _unpack_entries(runs: pa.ChunkedArray, prefix_length: int) -> np.ndarray:
    return concat_bytes(runs)[0].view(_entry_dtype(prefix_length))


def _prefix_hashes(entries: np.ndarray) -> np.ndarray:
    num_words = math.ceil(entries.dtype["prefix"].itemsize / 8)
    columns = (
        entries["prefix"]
        .astype(f"S{8 * num_words}")
        .view(np.uint64)
        .reshape(-1, num_words)
        .T
    )
    return (reduce(chain_hash, columns, GOLDEN_RATIO_64) >> np.uint64(8)).astype(
        np.int64
    )


def _partition_entries(
    entries: np.ndarray, shard: np.ndarray, kind: int
) -> pa.RecordBatch:
    """Pack entries into one run per shard, preserving input order within each run."""
    order = np.argsort(shard, kind="stable")
    starts = np.flatnonzero(run_start_mask(shard[order]))
    offsets = (np.append(starts, len(order)) * entries.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(entries.take(order).view(np.uint8)),
    ]
    runs = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    columns = [
        shard[order[starts]].astype(np.int32),
        np.full(len(starts), kind, np.int32),
        runs,
    ]
    return pa.record_batch(columns, ["shard", "kind", "entries"])


def _minimizer_positions(data: np.ndarray, length: int) -> np.ndarray:
    """Return the offset of each window's minimizer: the eight bytes with the lowest hash, leftmost on ties."""
    num_candidates = length - _prefix_length(length) + 1
    positions = [np.empty(0, np.uint32)]
    for start in range(0, len(data) - length + 1, _BLOCK_WINDOWS):
        count = min(_BLOCK_WINDOWS, len(data) - length + 1 - start) + num_candidates - 1
        hashes = chain_hash(
            np.ndarray(count, "<u8", data, start, (1,)), GOLDEN_RATIO_64
        )
        minima = hashes >> np.uint64(32) << np.uint64(32) | np.arange(
            start, start + count, dtype=np.uint64
        )
        width = 1
        while step := min(width, num_candidates - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        positions.append(minima.astype(np.uint32))
    return np.concatenate(positions)


def _build_suffix_array(ids: np.ndarray, texts: pa.Array, length: int) -> np.ndarray:
    """Build a sparse suffix array from the documents' minimizers, sorted in byte order."""
    data, offsets = concat_bytes(texts)
    minimizers = _minimizer_positions(data, length)
    # Split off the windows that would cross into the next document, then filter them out.
    limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    boundaries = np.unique(
        np.concatenate([np.flatnonzero(run_start_mask(minimizers)), offsets, limits])
    )
    row = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < limits[row]
    first = boundaries[:-1][in_bounds]
    windows = np.diff(boundaries)[in_bounds]
    row = row[in_bounds]
    entries = _build_entries(
        data,
        minimizers[first],
        _prefix_length(length),
        ids[row],
        first - offsets[row],
        windows,
    )
    return _merge_sorted_runs(entries)


def _merge_sorted_runs(entries: np.ndarray) -> np.ndarray:
    """Sort entries by prefix bytes. The stable sort detects presorted runs and only needs to merge them."""
    return entries.take(np.argsort(entries["prefix"], kind="stable"))


def _find_prefix_matches(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given sorted entries, return one entry per distinct prefix and all entries with a duplicate prefix."""
    is_run_start = run_start_mask(entries["prefix"])
    return entries.compress(is_run_start), entries.compress(
        ~(is_run_start & np.roll(is_run_start, -1))
    )


def _build_sorted_runs(
    batches: Iterator[pa.RecordBatch], length: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Sort suffixes block by block. Matches within a block are partitioned by document instead of by prefix."""
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        texts = batch["bytes"]
        for block in slice_by_bytes(texts, _BLOCK_BYTES):
            distinct, matched = _find_prefix_matches(
                _build_suffix_array(ids[block], texts[block], length)
            )
            yield _partition_entries(distinct, _prefix_hashes(distinct) % shards, _NEW)
            doc_id_hashes = chain_hash(
                matched["doc_id"].astype(np.uint64), GOLDEN_RATIO_64
            ) >> np.uint64(32)
            yield _partition_entries(matched, doc_id_hashes % shards, _MATCHED)


def _scan_and_merge_shard(shard: pa.Table, length: int, size: int) -> pa.Table:
    """Scan one shard of the new batch against each level, and merge it with the levels smaller than ``size``."""
    kinds = shard["kind"].to_numpy()

    def get_entries(kind: int) -> np.ndarray:
        return _unpack_entries(
            shard["entries"].filter(kinds == kind), _prefix_length(length)
        )

    new_entries, batch_matches = _find_prefix_matches(
        _merge_sorted_runs(get_entries(_NEW))
    )
    merged = new_entries
    matched = [get_entries(_MATCHED), batch_matches]
    for batches in np.unique(kinds[kinds > _NEW]):
        level = get_entries(batches)
        combined, level_matches = _find_prefix_matches(
            _merge_sorted_runs(np.concatenate([level, new_entries]))
        )
        matched.append(level_matches)
        if batches < size:
            merged = (
                combined
                if merged is new_entries
                else _find_prefix_matches(
                    _merge_sorted_runs(np.concatenate([level, merged]))
                )[0]
            )

    all_matches = np.concatenate(matched)
    fields = {
        "anchor": _prefix_hashes(all_matches),
        **{name: all_matches[name].copy() for name in all_matches.dtype.names[1:]},
    }
    matches = pa.ListArray.from_arrays(
        [0, len(all_matches)], pa.record_batch(fields).to_struct_array()
    )
    return pa.table(
        {"shard": shard["shard"][:1], "entries": [merged.tobytes()], "matches": matches}
    )


def _expand_windows(contexts: pa.Table | pa.RecordBatch, length: int) -> np.ndarray:
    """Expand contexts into one entry per window, using the full window as the prefix."""
    data, offsets = concat_bytes(contexts["context"])
    ids, first, counts = (
        contexts[name].to_numpy() for name in ("doc_id", "first", "windows")
    )
    return _build_entries(
        data,
        concat_ranges(offsets[:-1], counts),
        length,
        np.repeat(ids, counts),
        concat_ranges(first, counts),
        1,
    )


def _deduplicate_windows(windows: np.ndarray) -> np.ndarray:
    """Return the first occurrence of each distinct window, in corpus order."""
    order = np.lexsort((windows["first"], windows["doc_id"]))
    window_bytes = windows["prefix"][order]
    strings = pa.Array.from_buffers(
        pa.binary(window_bytes.itemsize), len(order), [None, pa.py_buffer(window_bytes)]
    )
    # Dictionary codes are assigned in order of first appearance, so the running maximum rises at each new string.
    codes = strings.dictionary_encode().indices.to_numpy()
    return windows.take(order[run_start_mask(np.maximum.accumulate(codes))])


def _windows_to_spans(windows: np.ndarray) -> pa.Table:
    """Merge consecutive windows into ranges. The input must be in corpus order."""
    starts = np.flatnonzero(
        run_start_mask(windows["doc_id"])
        | run_start_mask(windows["first"] - np.arange(len(windows)))
    )
    counts = np.diff(starts, append=len(windows)).astype(np.int32)
    return pa.table(
        {
            "doc_id": windows["doc_id"][starts],
            "first": windows["first"][starts],
            "windows": counts,
        }
    )


def _first_occurrence_spans(contexts: pa.Table, length: int) -> pa.Table:
    """Return the ranges of first-occurrence windows. A context with a unique prefix contains only such windows."""
    _, anchor_indices, counts = np.unique(
        contexts["anchor"].to_numpy(), return_inverse=True, return_counts=True
    )
    is_unique = counts[anchor_indices] == 1
    deduplicated = _windows_to_spans(
        _deduplicate_windows(_expand_windows(contexts.filter(~is_unique), length))
    )
    return pa.concat_tables(
        [
            deduplicated,
            contexts.select(deduplicated.column_names)
            .filter(is_unique)
            .cast(deduplicated.schema),
        ]
    )


def _partition_windows(
    batches: Iterator[pa.RecordBatch], length: int, num_groups: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition the contexts' windows by content, deduplicating within each block."""
    for batch in batches:
        for block in slice_by_bytes(batch["context"], 2 * _BLOCK_WINDOWS):
            windows = _deduplicate_windows(_expand_windows(batch[block], length))
            yield _partition_entries(
                windows, _prefix_hashes(windows) % num_groups, _NEW
            )


def _partition_first_occurrences(
    runs: pa.Table, length: int, num_groups: int
) -> pa.Table:
    """Return each distinct window's first position, partitioned by document to co-locate adjacent windows."""
    windows = _deduplicate_windows(_unpack_entries(runs["entries"], length))
    positions = np.empty(len(windows), _POSITION_DTYPE)
    positions["doc_id"], positions["first"] = windows["doc_id"], windows["first"]
    doc_id_hashes = chain_hash(
        positions["doc_id"].astype(np.uint64), GOLDEN_RATIO_64
    ) >> np.uint64(32)
    return pa.Table.from_batches(
        [_partition_entries(positions, doc_id_hashes % num_groups, _NEW)]
    )


def _merge_positions_into_spans(runs: pa.Table) -> pa.Table:
    """Merge window positions into ranges, producing one row per new passage instead of one per byte."""
    positions = concat_bytes(runs["entries"])[0].view(_POSITION_DTYPE)
    return _windows_to_spans(
        positions.take(np.lexsort((positions["first"], positions["doc_id"])))
    )
