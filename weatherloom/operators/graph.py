"""Connected components by randomised contraction.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE
2020). Each iteration merges every node into its lowest-hash neighbour, which removes a constant
fraction of the nodes regardless of graph topology. Even a path graph therefore takes only
O(log n) iterations, and no task needs to hold a whole component.

This implementation also follows edges transitively within each partition, so it converges in one
more iteration once the graph fits in a single partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherloom.session import materialize

# Number of Arrow batches of edges a task processes at a time, which bounds its memory usage.
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every connected ``node`` with a ``component``, which is the id of one of its members.

    ``edges`` has the bigint columns ``node`` and ``other``; direction and duplicates are ignored.
    Nodes without an edge to another node are excluded.
    """
    edges, mappings = edges.filter("node != other"), []
    while not mappings or not edges.isEmpty():
        roots = materialize(
            _roots_within_partitions(edges, seed=len(mappings)), "roots"
        )
        mappings.append(
            roots.filter("at_home")
            .groupBy("node")
            .agg(F.min("root").alias("component"))
        )
        # A node has one row per partition it appears in, so even high-degree nodes don't skew this join.
        conflicts = roots.join(mappings[-1], "node").filter("root != component")
        edges = conflicts.selectExpr(
            "least(root, component) AS node", "greatest(root, component) AS other"
        ).distinct()

    # Propagate labels back from the last, smallest graph, so each join is bounded by its own iteration's size.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        labels = mapping.join(final_labels, "component", "left").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels


def _roots_within_partitions(edges: DataFrame, seed: int) -> DataFrame:
    """Map each partition's nodes to the lowest-hash ``root`` reachable through that partition's edges.

    A node's edges are shuffled to one partition, or several if skewed; ``at_home`` is true for the node there.
    """

    # Nested so that they are pickled by value and executors don't need this package installed.
    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(find_chunk_roots, batched(batches, _BATCHES_PER_CHUNK))

    def find_chunk_roots(chunk: tuple[pa.RecordBatch, ...]) -> pa.RecordBatch:
        src, dst, src_hash, dst_hash = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        _, first_indices, endpoints = np.unique(
            [src_hash, dst_hash], return_index=True, return_inverse=True
        )
        nodes = np.concatenate([src, dst])[first_indices]
        roots = np.arange(len(nodes))
        while (roots[endpoints[0]] != roots[endpoints[1]]).any():
            # Union-find: attach each edge's higher root to its lower root, then compress paths.
            np.minimum.at(
                roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
            )
            while (roots[roots] != roots).any():
                roots = roots[roots]
        return pa.record_batch(
            {"node": nodes, "root": nodes[roots], "at_home": np.isin(nodes, src)}
        )

    return (
        edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")
        .hint("rebalance", "node")
        .selectExpr(
            "*",
            f"xxhash64({seed}, node) AS node_hash",
            f"xxhash64({seed}, other) AS other_hash",
        )
        .mapInArrow(find_roots, "node bigint, root bigint, at_home boolean")
    )
