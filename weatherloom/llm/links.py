"""Clustering of tiled similarity join results without materialising the full edge list.

Each tile emits one row per linked member, with its link count and the root of its connected component
within that tile. Output per tile is therefore linear in the size of a near-duplicate cluster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherloom.llm.frames import salted_join, store
from weatherloom.operators.graph import connected_components

TILE_SUMMARY_SCHEMA = "id bigint, links bigint, root bigint"


def summarize_tile_links(
    ids: np.ndarray, copy_counts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Compute link counts, weighted by ``copy_counts``, and component roots from the edges ``(left[i], right[i])``."""
    link_counts = np.zeros(len(ids), np.int64)
    np.add.at(link_counts, left, copy_counts[right])
    np.add.at(link_counts, right, copy_counts[left])
    roots = np.arange(len(ids))
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return pa.table({"id": ids, "links": link_counts, "root": ids[roots]}).filter(
        link_counts > 0
    )


def assign_clusters(
    members: DataFrame, representatives: DataFrame, tile_summaries: DataFrame
) -> DataFrame:
    """Return each member's ``id``, ``n_links`` and ``class_id``, the smallest id in its connected component.

    ``members`` has ``id`` and ``digest``. Members with the same digest are exact duplicates. ``representatives``
    has one row per ``digest``, with its smallest ``id`` and number of ``copies``; members without a representative
    have no links. ``tile_summaries`` holds the per-tile rows for the representatives, and each link must be
    counted in exactly one tile.
    """
    tile_summaries = store(tile_summaries, "tiles")
    components = store(
        connected_components(tile_summaries.selectExpr("id AS node", "root AS other")),
        "components",
    )
    min_ids = components.groupBy("component").agg(F.min("node").alias("class_id"))
    clusters = salted_join(components, min_ids, "component", "node").selectExpr(
        "node AS id", "class_id"
    )
    link_counts = tile_summaries.groupBy("id").agg(F.sum("links").alias("links"))
    linked_digests = (
        representatives.join(link_counts, "id", "left")
        .join(clusters, "id", "left")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(class_id, id) AS class_id",
        )
        .filter("n_links > 0")
    )
    return salted_join(members, linked_digests, "digest", "id", "left").selectExpr(
        "id", "coalesce(n_links, 0) AS n_links", "coalesce(class_id, id) AS class_id"
    )
