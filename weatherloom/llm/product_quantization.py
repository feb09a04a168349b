"""Near-duplicate embedding search using an IVF-PQ index (Jégou, Douze and Schmid, TPAMI 2011).

Each vector is assigned to the inverted list of its nearest centroid, and its residual is product-quantized
to one byte per subspace. Each vector also queries its nearest lists, using lookup tables to approximate the
distance to their members. A member is pruned only if it misses the threshold even after allowing for its
quantization error, so links are missed only by probing too few lists. The remaining candidates are reranked
by exact cosine similarity.

Each list and its queries are split into tiles of bounded size. Counting links within a dense cluster of
distinct vectors takes quadratic time. Exact duplicates are collapsed first and add no comparisons.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import reduce
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    expr,
    first,
    size,
)
from pyspark.sql.types import StructType

from weatherloom.llm.arrays import lists_to_matrix, matrix_to_lists
from weatherloom.llm.frames import bounded_sample, store
from weatherloom.llm.links import (
    TILE_SUMMARY_SCHEMA,
    assign_clusters,
    summarize_tile_links,
)
from weatherloom.sources.table import create_empty_df

NUM_CODEWORDS = 256
_KMEANS_ITERATIONS = 8
# Base sample size for training codebooks and calibrating the probe count, plus extra vectors per inverted list.
_BASE_SAMPLE, _SAMPLE_PER_LIST = 30_000, 16
# Distance matrices are computed in chunks of about this many cells.
_MAX_MATRIX_CELLS = 2**20
# Allows for rounding error when summing lookup table entries in single precision.
_TOLERANCE = 1e-4
_INDEX_ENTRY_SCHEMA = "probes array<int>, codes array<tinyint>, error float"


@dataclass(frozen=True)
class Quantizer:
    """An IVF-PQ quantizer: coarse ``centroids``, a residual codebook per subspace, and the number of lists to probe."""

    centroids: np.ndarray
    codebooks: list[np.ndarray]
    probes: int = 1

    def nearest_lists(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the inverted lists each vector probes, ordered by distance so that its own list comes first."""
        lists = []
        for chunk in _split_into_chunks(unit_vectors, self.centroids):
            sq_distances = _squared_distances(chunk, self.centroids)
            nearest = np.argpartition(sq_distances, self.probes - 1)[:, : self.probes]
            order = np.argsort(np.take_along_axis(sq_distances, nearest, axis=1))
            lists.append(np.take_along_axis(nearest, order, axis=1))
        return np.concatenate(lists)

    def encode(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each residual's PQ codes and L2 reconstruction error."""
        subvectors = np.array_split(residuals, len(self.codebooks), axis=1)
        codes = [
            _find_nearest_centroids(sub, codebook)
            for sub, codebook in zip(subvectors, self.codebooks)
        ]
        reconstructed = np.hstack(
            [codebook[code] for codebook, code in zip(self.codebooks, codes)]
        )
        return np.stack(codes, axis=1).astype(np.uint8), np.linalg.norm(
            residuals - reconstructed, axis=1
        )

    def table_squares(self, codes: np.ndarray, residuals: np.ndarray) -> np.ndarray:
        """Return squared distances from each encoded vector to each exact residual, using one lookup per subspace."""
        subvectors = np.array_split(residuals, len(self.codebooks), axis=1)
        return sum(
            _squared_distances(codebook, sub)[code]
            for codebook, sub, code in zip(self.codebooks, subvectors, codes.T)
        )


def fit_quantizer(
    sample: np.ndarray, lists: int, subspaces: int, threshold: float, recall: float
) -> Quantizer:
    """Fit centroids and codebooks, and calibrate the probe count to reach ``recall`` for pairs at the threshold."""
    rng = np.random.default_rng(0)
    unit_vectors = _l2_normalize(sample)
    centroids = _k_means(unit_vectors, lists, rng)
    residuals = (
        unit_vectors - centroids[_find_nearest_centroids(unit_vectors, centroids)]
    )
    subvectors = np.array_split(
        residuals[: 32 * NUM_CODEWORDS], min(subspaces, unit_vectors.shape[1]), axis=1
    )
    quantizer = Quantizer(
        centroids, [_k_means(sub, NUM_CODEWORDS, rng) for sub in subvectors]
    )

    # Rotate each vector towards another by the threshold angle. This is the worst case for finding a true link.
    tangents = rng.permutation(unit_vectors) + 1e-3 * rng.standard_normal(
        unit_vectors.shape, np.float32
    )
    tangents -= (tangents * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    tangents /= np.maximum(np.linalg.norm(tangents, axis=1, keepdims=True), 1e-12)
    rotated = threshold * unit_vectors + math.sqrt(1 - threshold**2) * tangents
    probe_counts = np.minimum(
        _count_required_probes(unit_vectors, rotated, centroids),
        _count_required_probes(rotated, unit_vectors, centroids),
    )
    return replace(
        quantizer, probes=int(np.quantile(probe_counts, recall, method="higher"))
    )


def find_embedding_components(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.9995,
    subspaces: int = 8,
    max_sample: int = 2**20,
    block_rows: int = 1024,
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each id.

    Two rows are linked if the double-precision cosine similarity of their ``embedding`` is greater than or
    equal to ``threshold``. ``n_links`` counts directly linked rows, ``component_id`` is the minimum id in the
    connected component, and ``kept`` is true for the row with that id. Each vector dimension gets its own
    quantizer, whose list count grows with the square root of the vector count. It is fitted on at most
    ``max_sample`` vectors, which also caps the list count at ``max_sample / 16``. All vectors are still indexed.

    Null vectors, zero vectors and vectors with null or non-finite elements have no links, and vectors of
    different dimensions are never linked. Rows are deduplicated by id, keeping the maximum vector. Null ids
    are dropped, other columns are ignored, and empty input gives empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    vectors_by_id = (
        vectors.filter("vec_id IS NOT NULL")
        .groupBy(col("vec_id").cast("bigint").alias("id"))
        .agg(F.max("embedding").alias("vector"))
        .withColumn("digest", expr("unhex(md5(cast(vector AS string)))"))
    )
    vectors_by_id = store(vectors_by_id, "vectors")
    unique_vectors = store(
        vectors_by_id.filter(
            "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
        )
        .groupBy("digest")
        .agg(
            F.min("id").alias("id"),
            count("*").alias("copies"),
            first("vector").alias("vector"),
        ),
        "originals",
    )

    def find_links_for_dim(dim: int, num_vectors: int) -> DataFrame:
        dim_vectors = unique_vectors.filter(size("vector") == dim)
        sample_size = min(
            max_sample, _BASE_SAMPLE + _SAMPLE_PER_LIST * math.isqrt(num_vectors)
        )
        sample = lists_to_matrix(
            bounded_sample(dim_vectors, "digest", sample_size)
            .select("vector")
            .toArrow()["vector"]
        )
        num_lists = max(
            1, min(math.isqrt(num_vectors), len(sample) // _SAMPLE_PER_LIST)
        )
        quantizer = fit_quantizer(sample, num_lists, subspaces, threshold, recall)
        encode_udf = arrow_udf(
            lambda batch: _encode_vectors(batch, quantizer), _INDEX_ENTRY_SCHEMA
        )
        index = dim_vectors.withColumn("entry", encode_udf("vector")).select(
            "id", "copies", "vector", "entry.*"
        )
        tiles = _build_tiles(store(index, "inverted-lists"), block_rows).groupBy(
            "list", "member_block", "visitor_block"
        )
        return tiles.applyInArrow(
            lambda tile: _find_tile_links(tile, quantizer, threshold),
            TILE_SUMMARY_SCHEMA,
        )

    dim_counts = (
        unique_vectors.groupBy(size("vector")).count().filter("count > 1").collect()
    )
    empty_df = create_empty_df(
        vectors.sparkSession, StructType.fromDDL(TILE_SUMMARY_SCHEMA)
    )
    summaries = reduce(
        DataFrame.union, starmap(find_links_for_dim, dim_counts), empty_df
    )
    clusters = assign_clusters(
        vectors_by_id.select("id", "digest"), unique_vectors.drop("vector"), summaries
    )
    return clusters.selectExpr(
        "id AS vec_id", "n_links", "class_id AS component_id", "id = class_id AS kept"
    )


def _build_tiles(index: DataFrame, block_rows: int) -> DataFrame:
    """Pair every block of an inverted list's members with every block of the query vectors that probe it."""
    members = index.selectExpr("*", "true AS is_member", "probes[0] AS list")
    assignments = members.union(index.selectExpr("*", "false", "explode(probes)"))
    # Safe to broadcast: one row per list, and the sample size bounds the number of lists.
    block_counts = assignments.groupBy("list").agg(
        ceil(count_if("is_member") / block_rows).alias("member_blocks"),
        ceil(count_if(~col("is_member")) / block_rows).alias("visitor_blocks"),
    )
    return (
        assignments.join(broadcast(block_counts.filter("member_blocks > 0")), "list")
        .withColumn(
            "own",
            expr("pmod(xxhash64(id), if(is_member, member_blocks, visitor_blocks))"),
        )
        .withColumn(
            "other",
            expr(
                "explode(sequence(0, if(is_member, visitor_blocks, member_blocks) - 1))"
            ),
        )
        .selectExpr(
            *assignments.columns,
            "if(is_member, own, other) AS member_block",
            "if(is_member, other, own) AS visitor_block",
        )
    )


def _encode_vectors(vectors: pa.Array, quantizer: Quantizer) -> pa.Array:
    unit_vectors = _l2_normalize(lists_to_matrix(vectors))
    probes = quantizer.nearest_lists(unit_vectors)
    codes, error = quantizer.encode(unit_vectors - quantizer.centroids[probes[:, 0]])
    columns = [
        matrix_to_lists(probes.astype(np.int32)),
        matrix_to_lists(codes.view(np.int8)),
        pa.array(error),
    ]
    return pa.StructArray.from_arrays(columns, ["probes", "codes", "error"])


def _find_tile_links(
    tile: pa.Table, quantizer: Quantizer, threshold: float
) -> pa.Table:
    """Find the links between a tile's list members and its query vectors."""
    ids, copies, error, is_member = (
        tile[name].to_numpy() for name in ("id", "copies", "error", "is_member")
    )
    vectors = _rescale(lists_to_matrix(tile["vector"]))
    probes = lists_to_matrix(tile["probes"])
    codes = lists_to_matrix(tile["codes"])
    members = np.flatnonzero(is_member)
    queries = np.flatnonzero(~is_member)

    residuals = (
        _l2_normalize(vectors[queries]) - quantizer.centroids[tile["list"][0].as_py()]
    )
    max_sq_distance = (math.sqrt(2 - 2 * threshold) + error[members]) ** 2 + _TOLERANCE
    is_candidate = (
        quantizer.table_squares(codes[members].view(np.uint8), residuals)
        <= max_sq_distance[:, None]
    )
    # Two vectors that probe each other's lists are paired twice. Keep the pair whose query has the smaller id.
    probed = np.zeros((len(members), len(quantizer.centroids)), bool)
    np.put_along_axis(probed, probes[members], True, axis=1)
    is_candidate &= (ids[queries] < ids[members, None]) | ~probed[:, probes[queries, 0]]

    member_mask = is_candidate.any(axis=1)
    query_mask = is_candidate.any(axis=0)
    members = members[member_mask]
    queries = queries[query_mask]
    norms = np.linalg.norm(vectors, axis=1)
    cosines = (
        vectors[members] @ vectors[queries].T / np.outer(norms[members], norms[queries])
    )
    left, right = np.nonzero(
        is_candidate[np.ix_(member_mask, query_mask)] & (cosines >= threshold)
    )
    return summarize_tile_links(ids, copies, members[left], queries[right])


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by powers of two, which is exact, to avoid overflow or underflow when squaring."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale(vectors)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the pairwise squared Euclidean distances between ``points`` and ``others``."""
    sq_distances = (-2 * points) @ others.T
    sq_distances += (points**2).sum(axis=1)[:, None]
    sq_distances += (others**2).sum(axis=1)
    return sq_distances


def _split_into_chunks(points: np.ndarray, centroids: np.ndarray) -> list[np.ndarray]:
    return np.array_split(
        points, math.ceil(len(points) * len(centroids) / _MAX_MATRIX_CELLS)
    )


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            _squared_distances(chunk, centroids).argmin(axis=1)
            for chunk in _split_into_chunks(points, centroids)
        ]
    )


def _k_means(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.permutation(len(points))[:num_clusters]]
    for _ in range(_KMEANS_ITERATIONS):
        nearest = _find_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(nearest, minlength=len(centroids))
        np.add.at(sums, nearest, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _count_required_probes(
    queries: np.ndarray, targets: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Count the lists each query must probe to reach the list of the target vector in the same row."""
    probe_counts = []
    for chunk, target_lists in zip(
        _split_into_chunks(queries, centroids),
        _split_into_chunks(_find_nearest_centroids(targets, centroids), centroids),
    ):
        sq_distances = _squared_distances(chunk, centroids)
        probe_counts.append(
            (
                sq_distances
                <= np.take_along_axis(sq_distances, target_lists[:, None], axis=1)
            ).sum(axis=1)
        )
    return np.concatenate(probe_counts)
