"""Document quality classifier: a factorisation machine (Rendle, ICDM 2010) over words, structure and metadata.

Each feature has a linear weight and a latent factor vector, and two features interact through the dot product
of their factors. The sum of all pairwise interactions is half the difference between the squared sum and the
sum of squares, so scoring is linear in the number of features. It runs map-side, without a shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, broadcast, lit, xxhash64

from weatherloom.llm.arrays import (
    Words,
    slice_by_bytes,
    concat_bytes,
    lists_to_matrix,
    concat_ranges,
    split_words,
)
from weatherloom.llm.frames import bounded_sample, store, sanitized_text

# The fraction of a text's bytes in each class is a structural feature. All other bytes count as letters.
BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t\r",
    "\n",
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
WORD_STATISTICS = (
    "number",
    "length",
    "distinct words",
    "distinct pairs",
    "commonest word",
    "doubled words",
)
NUM_STATISTICS = 1 + len(BYTE_CLASSES) + len(WORD_STATISTICS)

_STEPS, _BATCH, _LEARNING_RATE = 400, 96, 0.03
_WEIGHT_PENALTY, _FACTOR_PENALTY = 2e-3, 1e-2
_PARAMETERS = ("centres", "scales", "bias", "weights", "factors")


class Features(NamedTuple):
    """A sparse feature matrix, stored as row ``sizes``, ``columns`` and ``values``.

    The first ``NUM_STATISTICS`` entries of each row are the text statistics.
    """

    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each row."""
        return np.cumsum(self.sizes) - self.sizes

    def take(self, rows: np.ndarray) -> Features:
        """Return the rows at the given indices."""
        indices = concat_ranges(self.starts[rows], self.sizes[rows])
        return Features(self.sizes[rows], self.columns[indices], self.values[indices])


@dataclass(frozen=True)
class QualityModel:
    """A factorisation machine, with the ``centres`` and ``scales`` that standardise its features."""

    metadata: tuple[str, ...]
    centres: np.ndarray
    scales: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def forward(self, features: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's probability of label 1, the standardised values, and each row's sum of scaled factors."""
        columns = features.columns
        starts = features.starts
        values = np.clip(
            (features.values - self.centres[columns]) * self.scales[columns], -6, 6
        )
        scaled_factors = self.factors[columns] * values[:, None]
        factor_sums = np.add.reduceat(scaled_factors, starts)
        feature_terms = (
            self.weights[columns] * values
            - np.einsum("ij,ij->i", scaled_factors, scaled_factors) / 2
        )
        logits = (
            self.bias
            + np.add.reduceat(feature_terms, starts)
            + (factor_sums**2).sum(axis=1) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, values, factor_sums


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_examples: int = 10_000,
    buckets: int = 2**14,
    rank: int = 8,
) -> QualityModel:
    """Train a quality model from ``labels``, which maps ``doc_id`` to a ``label`` of 1 (good) or 0.

    ``metadata`` holds SQL expressions over the document columns. Their values, including null, become
    categorical features. The model is fitted on the ``max_examples`` labelled documents with the lowest id
    hashes, with words and metadata hashed into ``buckets`` features. Other label values are ignored, an id with
    conflicting labels counts as 0, and documents are deduplicated by id. With no training examples, the model
    scores every text 0.5.

    Training runs on this bounded sample on one executor, and only the model is collected to the driver.
    """
    valid_labels = labels.filter("label IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.min("label").cast("int").alias("label")
    )
    sampled_labels = bounded_sample(
        store(valid_labels, "labels"), "doc_id", max_examples
    )
    features_udf = arrow_udf(
        lambda texts, tags: _extract_feature_lists(texts, tags, buckets),
        "columns array<int>, values array<float>",
    )
    examples = (
        docs.select(
            "doc_id",
            sanitized_text().alias("text"),
            _hash_metadata(metadata).alias("tags"),
        )
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", features_udf("text", "tags").alias("features"))
        .groupBy("doc_id", "label")
        .agg(F.max("features").alias("features"))
        .select("doc_id", "label", "features.*")
    )
    num_features = NUM_STATISTICS + buckets
    params_schema = ", ".join(f"{name} binary" for name in _PARAMETERS)
    fitted_params = examples.groupBy().applyInArrow(
        lambda sample: _fit_sample(sample, num_features, rank), params_schema
    )
    model = _init_model(tuple(metadata), num_features, rank)
    for row in fitted_params.collect():
        for name in _PARAMETERS:
            getattr(model, name).flat = np.frombuffer(row[name])
    return model


def quality_score(model: QualityModel) -> Column:
    """Return a column with the predicted probability that each document is good.

    The score is deterministic and depends only on the full, untruncated text and the model's metadata.
    Other columns have no effect, whatever their names. Null and empty texts are scored as having no words.
    """
    buckets = len(model.weights) - NUM_STATISTICS

    def score(texts: pa.Array, tags: pa.Array) -> pa.Array:
        scores = [
            model.forward(_extract_features(texts[chunk], tags[chunk], buckets))[0]
            for chunk in slice_by_bytes(texts)
        ]
        return pa.array(np.concatenate(scores))

    return arrow_udf(score, "double")(sanitized_text(), _hash_metadata(model.metadata))


def _hash_metadata(metadata: Sequence[str]) -> Column:
    hashes = (xxhash64(lit(expr), F.expr(expr).cast("string")) for expr in metadata)
    return array(*hashes).cast("array<bigint>")


def _init_model(
    metadata: tuple[str, ...], num_features: int, rank: int
) -> QualityModel:
    bias = np.zeros(1)
    weights = np.zeros(num_features)
    factors = np.zeros((num_features, rank))
    return QualityModel(
        metadata, np.zeros(num_features), np.ones(num_features), bias, weights, factors
    )


def _fit_sample(sample: pa.Table, num_features: int, rank: int) -> pa.Table:
    """Fit the model and return one row of serialised ``_PARAMETERS``. The result is independent of input order."""
    examples = sample.sort_by("doc_id")
    sizes = pc.list_value_length(examples["columns"]).to_numpy()
    features = Features(
        sizes,
        *(pc.list_flatten(examples[name]).to_numpy() for name in ("columns", "values")),
    )
    model = _train(features, examples["label"].to_numpy(), (), num_features, rank)
    return pa.table({name: [getattr(model, name).tobytes()] for name in _PARAMETERS})


def _train(
    features: Features,
    labels: np.ndarray,
    metadata: tuple[str, ...],
    num_features: int,
    rank: int,
) -> QualityModel:
    """Minimise the L2-regularised logistic loss with Adam, sampling mini-batches with a fixed seed."""
    model = _init_model(metadata, num_features, rank)
    bias, weights, factors = model.bias, model.weights, model.factors
    rng = np.random.default_rng(0)
    statistics = features.values[features.starts[:, None] + np.arange(NUM_STATISTICS)]
    model.centres[:NUM_STATISTICS] = statistics.mean(axis=0)
    model.scales[:NUM_STATISTICS] = 1 / np.maximum(statistics.std(axis=0), 0.05)
    factors += 0.01 * rng.standard_normal(factors.shape)

    moments = [
        (np.zeros_like(param), np.zeros_like(param))
        for param in (bias, weights, factors)
    ]
    for step in range(1, _STEPS + 1):
        batch_rows = rng.integers(len(labels), size=min(_BATCH, len(labels)))
        gradients = _compute_gradients(
            model, features.take(batch_rows), labels[batch_rows]
        )
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / _STEPS)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            (bias, weights, factors), gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-4)
    return model


def _compute_gradients(
    model: QualityModel, batch: Features, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the gradients of the regularised mean loss with respect to the bias, weights and factors."""
    probabilities, values, factor_sums = model.forward(batch)
    errors = (probabilities - labels) / len(labels)
    num_features = len(model.weights)
    grad_terms = np.repeat(errors, batch.sizes) * values
    factor_grads = np.stack(
        [
            np.bincount(
                batch.columns, grad_terms * np.repeat(s, batch.sizes), num_features
            )
            for s in factor_sums.T
        ],
        axis=1,
    )
    factor_grads += (
        model.factors
        * (
            _FACTOR_PENALTY
            - np.bincount(batch.columns, grad_terms * values, num_features)
        )[:, None]
    )
    weight_grads = (
        np.bincount(batch.columns, grad_terms, num_features)
        + _WEIGHT_PENALTY * model.weights
    )
    return errors.sum(keepdims=True), weight_grads, factor_grads


def _extract_feature_lists(texts: pa.Array, tags: pa.Array, buckets: int) -> pa.Array:
    feature_chunks = [
        _extract_features(texts[chunk], tags[chunk], buckets)
        for chunk in slice_by_bytes(texts)
    ]
    sizes, columns, values = (np.concatenate(arrays) for arrays in zip(*feature_chunks))
    offsets = np.append(0, np.cumsum(sizes))
    list_arrays = [
        pa.ListArray.from_arrays(offsets, flat_array)
        for flat_array in (columns, values)
    ]
    return pa.StructArray.from_arrays(list_arrays, ["columns", "values"])


def _extract_features(texts: pa.Array, tags: pa.Array, buckets: int) -> Features:
    """Extract each text's statistics, hashed metadata features, and the square roots of its hashed term frequencies."""
    words, num_texts = split_words(texts), len(texts)
    word_counts = np.bincount(words.row, minlength=num_texts)
    word_buckets = (words.hashes() % np.uint64(buckets)).astype(np.int64)
    flat_indices, term_counts = np.unique(
        words.row * buckets + word_buckets[words.index], return_counts=True
    )
    rows = flat_indices // buckets

    tag_columns = NUM_STATISTICS + lists_to_matrix(tags) % buckets
    fixed_columns = np.hstack(
        [np.tile(np.arange(NUM_STATISTICS), (num_texts, 1)), tag_columns]
    )
    fixed_values = np.hstack(
        [
            _compute_statistics(texts, words, word_counts, rows, term_counts),
            np.ones(tag_columns.shape),
        ]
    )
    all_rows = np.append(np.repeat(np.arange(num_texts), fixed_columns.shape[1]), rows)
    order = np.argsort(all_rows, kind="stable")
    return Features(
        np.bincount(all_rows),
        np.append(fixed_columns, NUM_STATISTICS + flat_indices % buckets)[order].astype(
            np.int32
        ),
        np.append(fixed_values, np.sqrt(term_counts / word_counts[rows]))[order].astype(
            np.float32
        ),
    )


def _compute_statistics(
    texts: pa.Array,
    words: Words,
    word_counts: np.ndarray,
    rows: np.ndarray,
    term_counts: np.ndarray,
) -> np.ndarray:
    """Compute the ``NUM_STATISTICS`` byte and word statistics of each text.

    ``word_counts`` holds the number of words per text. ``rows`` and ``term_counts`` hold the row index and
    occurrence count of each text's distinct hashed words.
    """
    num_texts = len(texts)
    data, offsets = concat_bytes(texts)
    class_matrix = np.zeros((256, 1 + len(BYTE_CLASSES)))
    for class_index, chars in enumerate(BYTE_CLASSES, 1):
        class_matrix[list(chars.encode()), class_index] = 1
    class_matrix[:, 0] = 1 - class_matrix.sum(axis=1)
    histograms = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    byte_counts = np.maximum(np.diff(offsets), 1)
    inv_word_counts = 1 / np.maximum(word_counts, 1)

    same_text = words.row[1:] == words.row[:-1]
    bigram_rows = words.row[1:][same_text]
    left = words.index[:-1][same_text]
    right = words.index[1:][same_text]
    vocab_size = max(len(words.vocabulary), 1)
    distinct_bigrams, _ = np.unique(
        (bigram_rows * vocab_size + left) * vocab_size + right, return_counts=True
    )
    max_term_counts = np.ones(num_texts, np.int64)
    np.maximum.at(max_term_counts, rows, term_counts)
    return np.column_stack(
        [
            np.sqrt(histograms @ class_matrix / byte_counts[:, None]),
            np.log1p(word_counts),
            np.log(byte_counts * inv_word_counts),
            np.bincount(rows, minlength=num_texts) * inv_word_counts,
            (1 + np.bincount(distinct_bigrams // vocab_size**2, minlength=num_texts))
            * inv_word_counts,
            (max_term_counts - 1) * inv_word_counts,
            np.bincount(bigram_rows[left == right], minlength=num_texts)
            * inv_word_counts,
        ]
    )
