"""Single-linkage clustering of stations by distance.

Stations are bucketed into grid cells small enough that all stations in a cell are linked, so a dense
site becomes a single node and its station pairs are never enumerated. Two cells are linked if any
pair of their stations is. Most cell pairs are resolved from their bounding boxes and one sample
point each; the rest are subdivided into finer boxes until they are resolved.
"""

from __future__ import annotations

import itertools
import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    struct,
    when,
)

from weatherloom.functions.geo import AXES, cartesian, chord_threshold, squared_length
from weatherloom.operators.graph import connected_components
from weatherloom.operators.joins import join_lookup
from weatherloom.session import materialize

MIN_DISTANCE_M = 20

# Each refinement splits a box into this many parts along each axis.
_SPLIT_FACTOR = 4
# Maximum cell offset along an axis at which two stations can still be linked.
_CELL_REACH = 2
# Cells are joined on blocks of this many cells per side, so a cell's neighbourhood spans two blocks per axis.
_BLOCK_SIZE = 2 * _CELL_REACH
# A cell's three indices are packed into one long, with this many bits for each.
_INDEX_BITS = 21


def colocated_groups(positions: DataFrame, distance_m: int = 500) -> DataFrame:
    """Return each station with its group's id (the lowest station id) and size.

    Stations are linked if their distance, in whole metres, is at most ``distance_m``.
    """
    if distance_m < MIN_DISTANCE_M:
        raise ValueError(
            f"Distances below {MIN_DISTANCE_M} m are finer than the station list's coordinates."
        )
    threshold = chord_threshold(distance_m)
    # Keep the cell diagonal just below the distance threshold.
    cell_size = 0.999 * threshold / math.sqrt(len(AXES))

    points = positions.withColumns(cartesian()).select("station_id", *AXES)
    stations = materialize(
        points.withColumn("node", _pack_box_indices(_box_indices(cell_size, 0))),
        "stations",
    )
    components = connected_components(_linked_cells(stations, cell_size, threshold))

    # Both joins can be skewed: dense cells and large groups are hot keys.
    labelled = join_lookup(
        stations, components, ["node"], ["station_id"], "left"
    ).selectExpr("station_id", "coalesce(component, node) AS component")
    groups = labelled.groupBy("component").agg(
        F.min("station_id").alias("group_id"), count("*").alias("group_size")
    )
    return join_lookup(labelled, groups, ["component"], ["station_id"]).drop(
        "component"
    )


def _linked_cells(stations: DataFrame, cell_size: float, threshold: float) -> DataFrame:
    """Return the cell pairs (``node``, ``other``) that have a pair of stations closer than ``threshold``."""
    candidate_pairs = _nearby_cells(_build_boxes(stations, cell_size, 0))
    edge_dfs = []
    for depth in itertools.count(1):
        pruned_pairs = materialize(
            _prune_box_pairs(candidate_pairs, threshold), "cell-pairs"
        )
        edges = pruned_pairs.filter("linked").select("node", "other")
        edge_dfs.append(edges)
        unresolved_pairs = pruned_pairs.filter(~col("linked")).join(
            edges, ["node", "other"], "left_anti"
        )
        if unresolved_pairs.isEmpty():
            return reduce(DataFrame.union, edge_dfs)
        candidate_pairs = _subdivide_box_pairs(
            unresolved_pairs, _build_boxes(stations, cell_size, depth)
        )


def _box_indices(cell_size: float, depth: int) -> Column:
    """Return a point's box indices at ``depth``. Scaling by a power of two is exact, so boxes nest exactly."""
    return struct(
        *(
            floor(col(axis) / cell_size * float(_SPLIT_FACTOR**depth)).alias(axis)
            for axis in AXES
        )
    )


def _pack_box_indices(indices: Column) -> Column:
    return reduce(
        lambda acc, axis: acc * 2**_INDEX_BITS + indices[axis],
        AXES,
        lit(0).cast("bigint"),
    )


def _build_boxes(stations: DataFrame, cell_size: float, depth: int) -> DataFrame:
    """Return each non-empty box as its ``parent`` indices and a ``box`` struct (indices, cell, bounds, sample point)."""
    return (
        stations.groupBy(
            "node",
            _box_indices(cell_size, depth).alias("index"),
            _box_indices(cell_size, max(depth - 1, 0)).alias("parent"),
        )
        .agg(
            struct(*(F.min(axis).alias(axis) for axis in AXES)).alias("low"),
            struct(*(F.max(axis).alias(axis) for axis in AXES)).alias("high"),
            F.min(struct(*AXES)).alias("sample"),
        )
        .select("parent", struct("index", "node", "low", "high", "sample").alias("box"))
    )


def _nearby_cells(cells: DataFrame) -> DataFrame:
    """Return unique candidate pairs of cells (``a``, ``b``) that may be within the distance threshold."""
    probes = cells.select(col("box").alias("a"))
    for axis in AXES:
        blocks = (
            floor((col(f"a.index.{axis}") + offset) / _BLOCK_SIZE)
            for offset in (-_CELL_REACH, _CELL_REACH)
        )
        probes = probes.withColumn(axis, explode(array(*blocks)))
    block_keys = (
        floor(col(f"box.index.{axis}") / _BLOCK_SIZE).alias(axis) for axis in AXES
    )
    cells_by_block = cells.select(col("box").alias("b"), *block_keys)
    return probes.join(cells_by_block, list(AXES)).filter(col("a.node") < col("b.node"))


def _prune_box_pairs(pairs: DataFrame, threshold: float) -> DataFrame:
    """Drop box pairs whose bounds are too far apart, flag linked pairs, and keep the indices of unresolved ones."""
    gaps = [
        expr(f"greatest(a.low.{axis} - b.high.{axis}, b.low.{axis} - a.high.{axis}, 0)")
        for axis in AXES
    ]
    is_linked = (
        squared_length(
            [col(f"a.sample.{axis}") - col(f"b.sample.{axis}") for axis in AXES]
        )
        < threshold**2
    )
    return (
        pairs.filter(squared_length(gaps) < threshold**2)
        .select(
            col("a.node").alias("node"),
            col("b.node").alias("other"),
            is_linked.alias("linked"),
            when(~is_linked, col("a.index")).alias("a_parent"),
            when(~is_linked, col("b.index")).alias("b_parent"),
        )
        .distinct()
    )


def _subdivide_box_pairs(
    unresolved_pairs: DataFrame, child_boxes: DataFrame
) -> DataFrame:
    """Expand both sides of each unresolved pair into their child boxes."""
    for side in ("a", "b"):
        unresolved_pairs = unresolved_pairs.join(
            child_boxes.toDF(f"{side}_parent", side), f"{side}_parent"
        )
    return unresolved_pairs
