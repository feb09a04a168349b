"""Tests for nearest neighbours, colocated groups and connected components.

Results are compared with brute-force references on both dense and sparse station clusters.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.support import POSITIONS_SCHEMA, count_occurrences, make_df
from weatherloom.operators.colocation import colocated_groups
from weatherloom.operators.graph import connected_components
from weatherloom.operators.neighbours import nearest_stations
from weatherloom.schemas import BIGINT, schema

EDGES_SCHEMA = schema(node=BIGINT, other=BIGINT)


@pytest.fixture(scope="module")
def stations() -> list[tuple[str, float, float]]:
    """Generate station clusters zero to hundreds of kilometres wide, including at both poles and the antimeridian."""
    rng = np.random.default_rng(3)
    centres = [(48.0, 11.0), (0.0, 0.0), (-17.0, 180.0), (90.0, 0.0), (-89.99, 50.0)]
    coordinates = np.vstack(
        [
            rng.normal(centre, std_dev, (40, 2))
            for centre in centres
            for std_dev in (0, 2e-5, 0.004, 0.015, 0.3, 3)
        ]
    )
    rng.shuffle(coordinates)
    return [
        (
            f"S{i:04d}",
            float(np.clip(latitude, -90, 90)),
            float((longitude + 180) % 360 - 180),
        )
        for i, (latitude, longitude) in enumerate(coordinates)
    ]


@pytest.fixture(scope="module")
def metres(stations) -> np.ndarray:
    """Return the pairwise haversine distance matrix, rounded to whole metres."""
    latitude, longitude = np.radians([station[1:] for station in stations]).T
    longitude_term = (
        np.cos(latitude[:, None])
        * np.cos(latitude)
        * np.sin((longitude[:, None] - longitude) / 2) ** 2
    )
    haversine = np.sin((latitude[:, None] - latitude) / 2) ** 2 + longitude_term
    return np.floor(
        2 * 6_371_000 * np.arcsin(np.sqrt(haversine.clip(0, 1))) + 0.5
    ).astype(int)


def expected_component_ids(num_nodes: int, edges) -> list[int]:
    """Return the smallest node ID in each node's connected component, using union-find."""
    parents = list(range(num_nodes))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return list(map(find_root, range(num_nodes)))


@pytest.mark.parametrize(
    ("every", "count", "radius_m"), [(1, 5, 100_000), (7, 2, 3_000)]
)
def test_nearest_stations_match_brute_force(
    spark, stations, metres, every, count, radius_m
):
    expected = Counter()
    for i, (station_id, *_) in enumerate(stations):
        neighbours = [
            (metres[i, j], stations[j][0])
            for j in range(0, len(stations), every)
            if j != i
        ]
        for rank, (distance, neighbour_id) in enumerate(
            sorted(neighbours)[:count], start=1
        ):
            if distance <= radius_m:
                expected[station_id, rank, neighbour_id, distance] += 1
    positions_df = make_df(spark, POSITIONS_SCHEMA, stations)
    candidates_df = make_df(spark, POSITIONS_SCHEMA, stations[::every])
    assert (
        count_occurrences(
            nearest_stations(positions_df, candidates_df, count, radius_m)
        )
        == expected
    )


def test_colocated_groups_match_brute_force(spark, stations, metres):
    component_ids = expected_component_ids(
        len(stations), np.argwhere(metres <= 500).tolist()
    )
    sizes = Counter(component_ids)
    expected = Counter(
        (station[0], stations[group][0], sizes[group])
        for station, group in zip(stations, component_ids)
    )
    assert (
        count_occurrences(colocated_groups(make_df(spark, POSITIONS_SCHEMA, stations)))
        == expected
    )


def test_dense_station_cluster_avoids_all_pairs_join(spark):
    """Half the stations share one location and the rest are close by. A cross join would exceed a billion rows."""
    dense_df = spark.range(40_000).selectExpr(
        "format_string('S%05d', id) AS station_id",
        "50 + id % 2 * (id div 200) / 20000 AS latitude",
        "8 + id % 2 * (id % 200) / 20000 AS longitude",
    )
    assert nearest_stations(dense_df).selectExpr(
        "count(*)", "max(distance_m) < 20"
    ).first() == (200_000, True)
    assert count_occurrences(colocated_groups(dense_df), "group_id", "group_size") == {
        ("S00000", 40_000): 40_000
    }


@pytest.mark.parametrize("session", ["spark", "cluster"])
def test_connected_components_on_chain_star_and_random_edges(request, session):
    spark = request.getfixturevalue(session)
    chain_edges = [(node, node + 1) for node in range(999)]
    star_edges = [(1_000, node) for node in range(2_000, 20_000)]
    random_edges = np.random.default_rng(5).integers(1_500, 2_000, (300, 2)).tolist()
    edges = [*chain_edges, *star_edges, *star_edges, *random_edges]
    component_ids = expected_component_ids(20_000, edges)

    labels = dict(connected_components(make_df(spark, EDGES_SCHEMA, edges)).collect())
    assert set(labels) == {
        node for edge in edges if edge[0] != edge[1] for node in edge
    }
    assert all(
        component_ids[node] == component_ids[label] for node, label in labels.items()
    )
    assert len(set(labels.values())) == len({component_ids[node] for node in labels})
