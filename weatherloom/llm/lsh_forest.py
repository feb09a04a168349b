"""Jaccard similarity self-join on word n-grams using a MinHash LSH forest (Bawa, Condie and Ganesan, WWW 2005).

Each tree labels a document with a sequence of MinHash values, and the sorted labels form a prefix trie in
which similar documents share long prefixes. A document is first compared with those that match a full label,
then with those that match progressively shorter prefixes, until it reaches its recall target. Candidate
pairs are verified against their exact n-gram sets, so no link falls below the threshold.

Spark partitions the tries into subtrees at the shortest prefix a search may need. Subtrees are grouped by
their minimum document id (the leader), so near-duplicates are shuffled once instead of once per tree. Large
groups are split into tiles of bounded size. Exact duplicates are collapsed first and add no comparisons.

Jaccard distance satisfies the triangle inequality, so all texts within half the maximum distance of a leader
(its core) are linked to each other. Each is verified against the leader only, and links within the core are
counted without pairwise comparisons. Only texts outside the core are compared with the whole group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    expr,
    greatest,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
)

from weatherloom.llm.arrays import (
    slice_by_bytes,
    chain_hash,
    concat_ranges,
    matrix_to_lists,
    run_start_mask,
    split_words,
)
from weatherloom.llm.frames import salted_join, store, sanitized_text
from weatherloom.llm.links import (
    TILE_SUMMARY_SCHEMA,
    assign_clusters,
    summarize_tile_links,
)

# Approximate number of values per vectorised operation, sized to fit in the CPU cache.
_CHUNK_SIZE = 2**18
# Prevents floating-point error from admitting a text to a core.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LSHForestConfig:
    """Similarity criteria and LSH forest parameters.

    If ``link_blank`` is set, all texts without words are treated as duplicates of each other. ``recall`` is the
    target probability of finding all of a document's links. Each side of a tile holds about ``block_docs``
    documents or ``block_bytes`` of text, whichever limit is reached first.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    link_blank: bool = False
    recall: float = 0.99999
    trees: int = 40
    depth: int = 8
    block_docs: int = 256
    block_bytes: int = 2**21

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or not 0 < self.trees < 64:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and the trees from 1 to 63."
            )
        if self.miss_chance(self.threshold, 1) > 1 - self.recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.recall} at this threshold."
            )

    def miss_chance(self, similarity, prefix: int):
        """Return the probability that a pair does not share a prefix of this length in any tree."""
        return (1 - similarity**prefix) ** self.trees

    @property
    def shortest_prefix(self) -> int:
        """The prefix length needed for one link at the threshold, minus one to allow for documents with many links."""
        lengths = range(1, self.depth + 1)
        return max(
            1,
            max(
                n
                for n in lengths
                if self.miss_chance(self.threshold, n) <= 1 - self.recall
            )
            - 1,
        )


def cluster_by_jaccard(
    docs: DataFrame, config: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id``, ``class_id``, ``n_links`` and ``kept`` for each id.

    Two documents are linked if the Jaccard similarity of their shingles is greater than or equal to the
    threshold. ``n_links`` counts directly linked documents, ``class_id`` is the minimum id in the connected
    component, and ``kept`` is true for the document with that id.

    Texts are lower-cased, split on whitespace and never truncated. A text shorter than one shingle becomes a
    single shingle. By default, null, empty and blank texts have no links. Rows are deduplicated by id, keeping
    the text with the largest hash. Null ids are dropped, other columns are ignored, and empty input gives
    empty output.
    """
    texts = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("bigint").alias("id"),
        xxhash64("text").alias("version"),
        sanitized_text().alias("text"),
    )
    sketch_udf = arrow_udf(
        lambda batch: _compute_sketches(batch, config),
        "digest binary, subtrees array<bigint>",
    )
    sketches = texts.select(
        "id",
        "version",
        octet_length("text").alias("size"),
        sketch_udf("text").alias("sketch"),
    )
    doc_sketches = store(
        sketches.groupBy("id")
        .agg(
            F.max(struct("version", "size", "sketch.digest", "sketch.subtrees")).alias(
                "row"
            )
        )
        .select("id", "row.*"),
        "sketches",
    )
    unique_docs = store(
        doc_sketches.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("id").alias("id"), count("*").alias("copies")),
        "originals",
    )
    memberships = store(
        _assign_leaders(doc_sketches.join(unique_docs.drop("digest"), "id"), config),
        "followers",
    )
    cores = store(_find_cores(texts, memberships, config), "cores")
    block_assignments = store(
        _assign_blocks(memberships.join(cores.drop("copies"), "id", "left")), "seats"
    )
    summaries = (
        texts.join(block_assignments.hint("merge"), ["id", "version"])
        .dropDuplicates(["id", "version"])
        .selectExpr("id", "copies", "core", "text", "inline(seats)")
        .selectExpr("*", "explode(sequence(0, partners - 1)) AS partner")
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .groupBy("leader", "low", "high")
        .applyInArrow(lambda tile: _find_tile_links(tile, config), TILE_SUMMARY_SCHEMA)
    )
    clusters = assign_clusters(
        doc_sketches.select("id", "digest"),
        unique_docs,
        summaries.union(_summarize_core_links(cores)),
    )
    return clusters.selectExpr(
        "id AS doc_id", "class_id", "n_links", "id = class_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Keep one row, with the minimum id, per ``cluster_by_jaccard`` cluster. All rows with a null id are kept."""
    duplicate_ids = store(
        cluster_by_jaccard(docs, config).filter("NOT kept").select("doc_id"), "surplus"
    )
    keyed_docs = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", struct("*").alias("doc")
    )
    row_num = row_number().over(
        Window.partitionBy("doc_id").orderBy(xxhash64("doc.text").desc())
    )
    deduped = (
        keyed_docs.join(duplicate_ids.hint("merge"), "doc_id", "left_anti")
        .withColumn("place", row_num)
        .filter("place = 1")
    )
    return deduped.select("doc.*").union(docs.filter("doc_id IS NULL"))


def _assign_leaders(unique_docs: DataFrame, config: LSHForestConfig) -> DataFrame:
    """Return one row per text and ``leader`` of a subtree that it shares with other texts.

    ``trees`` is a bitmask of the trees in which it has that leader, and ``share`` is the fraction of a block it fills.
    """
    leaves = unique_docs.select("id", posexplode("subtrees").alias("tree", "subtree"))
    leaders = (
        leaves.groupBy("subtree")
        .agg(F.min("id").alias("leader"), count("*").alias("members"))
        .filter("members > 1")
        .select("subtree", "leader")
    )
    block_fraction = greatest(
        col("size") / config.block_bytes, lit(1 / config.block_docs)
    )
    return (
        salted_join(leaves, leaders, "subtree", "id")
        .groupBy("leader", "id")
        .agg(expr("bit_or(shiftleft(1L, tree)) AS trees"))
        .join(
            unique_docs.select(
                "id",
                "version",
                "copies",
                block_fraction.cast("decimal(18, 6)").alias("share"),
            ),
            "id",
        )
    )


def _find_cores(
    texts: DataFrame, memberships: DataFrame, config: LSHForestConfig
) -> DataFrame:
    """Return the texts in the ``core`` of their lowest-id leader among groups that span multiple blocks."""
    large_groups = (
        memberships.groupBy("leader")
        .agg(expr("bigint(ceil(sum(share))) AS blocks"))
        .filter("blocks > 1")
    )
    candidates = (
        salted_join(memberships, large_groups, "leader", "id")
        .groupBy("id", "version", "copies")
        .agg(
            F.min("leader").alias("leader"), min_by("blocks", "leader").alias("blocks")
        )
    )
    centres = (
        memberships.filter("id = leader")
        .join(large_groups, "leader")
        .select(*candidates.columns)
    )
    candidates_and_centres = candidates.selectExpr("*", "false AS is_centre").union(
        centres.selectExpr("*", "true")
    )
    return (
        texts.join(store(candidates_and_centres, "crowds"), ["id", "version"])
        .dropDuplicates(["id", "is_centre"])
        .withColumn(
            "block",
            expr(
                "explode(if(is_centre, sequence(0, blocks - 1), array(pmod(hash(id), blocks))))"
            ),
        )
        .groupBy("leader", "block")
        .applyInArrow(
            lambda block: _filter_near_centre(block, config),
            "id bigint, copies bigint, leader bigint",
        )
        .withColumnRenamed("leader", "core")
    )


def _summarize_core_links(cores: DataFrame) -> DataFrame:
    """Summarise the links within each core using the tile summary schema."""
    core_sizes = cores.groupBy("core").agg(F.sum("copies").alias("size"))
    return salted_join(cores, core_sizes, "core", "id").selectExpr(
        "id", "size - copies AS links", "core AS root"
    )


def _assign_blocks(memberships: DataFrame) -> DataFrame:
    """Assign each text that needs comparing to blocks, listed in ``seats`` as (leader, trees, block, partners).

    A block is compared with the first ``partners`` blocks of its group. Blocks of the group's largest core are
    numbered last and compared only with the blocks outside that core.
    """
    block_counts = (
        memberships.groupBy("leader", "core")
        .agg(F.sum("share").alias("share"))
        .groupBy("leader")
        .agg(
            F.sum("share").alias("total"),
            expr("max(nvl2(core, struct(share, core), NULL)) AS largest"),
        )
        .selectExpr(
            "leader",
            "largest.core AS largest_core",
            "bigint(ceil(total)) AS blocks",
            "bigint(ceil(total - coalesce(largest.share, 0))) AS other_blocks",
        )
    )
    # The core never adds a block. It uses those the other texts don't need, each under twice the target size.
    other_blocks = col("other_blocks")
    core_blocks = col("blocks") - col("other_blocks")
    in_core = (col("core") == col("largest_core")) & (core_blocks > 0)
    row_hash = xxhash64("leader", "id")
    return (
        salted_join(memberships, block_counts, "leader", "id")
        .withColumn(
            "block",
            when(in_core, other_blocks + pmod(row_hash, core_blocks)).otherwise(
                pmod(row_hash, other_blocks)
            ),
        )
        .withColumn(
            "partners",
            when(in_core, other_blocks).otherwise(other_blocks + core_blocks),
        )
        .filter("partners > 0")
        .groupBy("id", "version", "copies", "core")
        .agg(
            collect_list(struct("leader", "trees", "block", "partners")).alias("seats")
        )
    )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit shingle hashes in order and each text's offsets. A blank text has a single hash of 0."""
    words = split_words(texts)
    word_counts = np.bincount(words.row, minlength=len(texts))
    # Zero-pad each text so that shingles never span two texts and a short text still yields one full shingle.
    padded = np.zeros(len(words.row) + width * len(texts), np.uint64)
    padded[np.arange(len(words.row)) + width * words.row] = words.hashes()[words.index]
    shingle_counts = np.maximum(word_counts - width + 1, 1)
    starts = concat_ranges(
        np.cumsum(word_counts + width) - word_counts - width, shingle_counts
    )
    hashes = np.zeros(len(starts), np.uint64)
    for position in range(width):
        hashes = chain_hash(hashes, padded[starts + position])
    return hashes, np.concatenate([[0], np.cumsum(shingle_counts)])


def _compute_minhash_labels(
    shingles: np.ndarray, offsets: np.ndarray, config: LSHForestConfig, length: int
) -> np.ndarray:
    """Return the first ``length`` MinHash values of each label, with shape (length, trees, texts)."""
    seeds = chain_hash(
        np.arange(length * config.trees, dtype=np.uint64), np.uint64(2**63)
    )
    multipliers = (seeds >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    step = max(1, _CHUNK_SIZE // len(values))
    minhashes = [
        np.minimum.reduceat(
            multipliers[start : start + step] * values, offsets[:-1], axis=1
        )
        for start in range(0, len(multipliers), step)
    ]
    return np.concatenate(minhashes).reshape(length, config.trees, -1)


def _compute_sketches(texts: pa.Array, config: LSHForestConfig) -> pa.Array:
    """Compute each text's ``digest`` (null if it cannot be linked) and its subtree key in every tree."""
    digests, subtrees = [], []
    for chunk in slice_by_bytes(texts):
        shingles, offsets = _hash_shingles(texts[chunk], config.shingle_words)
        digests += [
            (
                xxhash.xxh3_128_digest(shingles[start:stop])
                if shingles[start] or config.link_blank
                else None
            )
            for start, stop in pairwise(offsets)
        ]
        keys = np.arange(config.trees, dtype=np.uint64)[:, None] << np.uint64(32)
        for minhashes in _compute_minhash_labels(
            shingles, offsets, config, config.shortest_prefix
        ):
            keys = chain_hash(keys, minhashes)
        subtrees.append(keys.view(np.int64).T)
    columns = [
        pa.array(digests, pa.binary()),
        matrix_to_lists(np.concatenate(subtrees)),
    ]
    return pa.StructArray.from_arrays(columns, ["digest", "subtrees"])


class _Tries:
    """One prefix trie per tree, stored as the labels' sort ranks and a longest common prefix (LCP) array."""

    def __init__(self, labels: np.ndarray):
        order = np.lexsort(labels[::-1])
        sorted_labels = np.take_along_axis(labels, order[None], axis=2)
        self.shared = np.zeros(order.shape, np.int64)
        self.shared[:, 1:] = np.logical_and.accumulate(
            sorted_labels[:, :, 1:] == sorted_labels[:, :, :-1]
        ).sum(axis=0)
        self.ranks = np.argsort(order)

    def ascend(
        self, pair_mask: np.ndarray, prefixes: range
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the pairs in ``pair_mask`` that first collide at each prefix length.

        Each item holds the prefix length, the left and right row indices, and the first tree each pair collides in.
        """
        left, right = np.nonzero(pair_mask)
        for prefix in prefixes:
            if not len(left):
                return
            nodes = np.take_along_axis(
                np.cumsum(self.shared < prefix, axis=1, dtype=np.int32),
                self.ranks,
                axis=1,
            )
            same_node = nodes[:, left] == nodes[:, right]
            collided = same_node.any(axis=0)
            yield prefix, left[collided], right[collided], same_node[
                :, collided
            ].argmax(axis=0)
            left, right = left[~collided], right[~collided]


class _ShingleSets:
    """A tile's texts, encoded as bitsets over the shingles that occur in more than one text."""

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray):
        num_texts = len(offsets) - 1
        order = np.argsort(shingles, kind="stable")
        rows = np.repeat(np.arange(num_texts), np.diff(offsets))[order]
        is_new_shingle = run_start_mask(shingles[order])
        is_distinct = is_new_shingle | run_start_mask(rows)
        rows = rows[is_distinct]
        shingle_ids = np.cumsum(is_new_shingle)[is_distinct]
        self.sizes = np.bincount(rows, minlength=num_texts)
        is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
        bit_positions = np.cumsum(run_start_mask(shingle_ids[is_shared]))
        self.bits = np.zeros(
            (num_texts, bit_positions.max(initial=0) // 64 + 1), np.uint64
        )
        flat_indices = rows[is_shared] * self.bits.shape[1] + bit_positions // 64
        np.add.at(
            self.bits.reshape(-1),
            flat_indices,
            np.uint64(1) << (bit_positions % 64).astype(np.uint64),
        )

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact Jaccard similarity of each pair of rows."""
        intersection = np.zeros(len(left), np.int64)
        step = max(1, _CHUNK_SIZE // self.bits.shape[1])
        for chunk in (
            slice(start, start + step) for start in range(0, len(left), step)
        ):
            intersection[chunk] = np.bitwise_count(
                self.bits[left[chunk]] & self.bits[right[chunk]]
            ).sum(axis=1)
        return intersection / (self.sizes[left] + self.sizes[right] - intersection)


def _filter_near_centre(block: pa.Table, config: LSHForestConfig) -> pa.Table:
    """Return the rows within half the maximum Jaccard distance of the block's centre."""
    is_centre = block["is_centre"].to_numpy()
    rows = np.flatnonzero(~is_centre)
    shingle_sets = _ShingleSets(
        *_hash_shingles(block["text"].combine_chunks(), config.shingle_words)
    )
    in_core = (
        shingle_sets.jaccard(rows, np.full(len(rows), is_centre.argmax()))
        > (1 + config.threshold) / 2 + _TOLERANCE
    )
    return block.select(["id", "copies", "leader"]).take(rows[in_core])


def _same_core_mask(cores: pa.ChunkedArray) -> np.ndarray:
    """Return a pairwise mask of rows that have the same non-null core."""
    core_codes = (
        cores.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy()
    )
    return (core_codes[:, None] == core_codes) & (core_codes >= 0)


def _find_tile_links(tile: pa.Table, config: LSHForestConfig) -> pa.Table:
    """Find links between a tile's two blocks, or within its single block, skipping pairs in the same core."""
    ids, copies, tree_masks, block = (
        tile[name].to_numpy() for name in ("id", "copies", "trees", "block")
    )
    shingles, offsets = _hash_shingles(
        tile["text"].combine_chunks(), config.shingle_words
    )
    tries = _Tries(_compute_minhash_labels(shingles, offsets, config, config.depth))
    shingle_sets = _ShingleSets(shingles, offsets)
    order_key = ids if tile["low"][0] == tile["high"][0] else block
    prefixes = range(config.depth, config.shortest_prefix - 1, -1)

    is_active = np.ones(len(ids), bool)
    links = np.empty((2, 0), np.int64)
    link_similarities = np.empty(0)
    for prefix, left, right, tree in tries.ascend(
        (order_key[:, None] < order_key) & ~_same_core_mask(tile["core"]), prefixes
    ):
        # A pair can appear under several leaders. Count it only under the leader of the subtree it first collides in.
        is_candidate = (tree_masks[left] >> tree & 1 == 1) & (
            is_active[left] | is_active[right]
        )
        pairs = np.stack([left[is_candidate], right[is_candidate]])
        similarity = shingle_sets.jaccard(*pairs)
        links = np.hstack([links, pairs[:, similarity >= config.threshold]])
        link_similarities = np.append(
            link_similarities, similarity[similarity >= config.threshold]
        )
        # Estimate the missed links from those found so far, and allow for one more exactly at the threshold.
        miss_prob = config.miss_chance(link_similarities, prefix)
        expected_misses = np.bincount(
            links.ravel(), np.tile(miss_prob / (1 - miss_prob), 2), len(ids)
        )
        is_active &= (
            expected_misses + config.miss_chance(config.threshold, prefix)
            > 1 - config.recall
        )
    return summarize_tile_links(ids, copies, *links)
