"""Tests for the factorisation machine's scoring and its accuracy on held-out documents."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.llm import corpus
from weatherloom.llm.quality import Features, QualityModel, fit_quality, quality_score


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, label int")


def collect_scores(docs, model):
    return dict(docs.select("doc_id", quality_score(model)).collect())


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(7)
    weights = rng.normal(size=9)
    factors = rng.normal(size=(9, 3))
    values = rng.uniform(size=5)
    model = QualityModel((), np.zeros(9), np.ones(9), np.array([0.3]), weights, factors)
    feature_indices = np.array([0, 2, 3, 7, 8])
    interaction_sum = sum(
        factors[i] @ factors[j] * x * y
        for (i, x), (j, y) in combinations(zip(feature_indices, values), 2)
    )
    expected = 1 / (
        1 + np.exp(-(0.3 + weights[feature_indices] @ values + interaction_sum))
    )
    assert model.forward(Features(np.array([5]), feature_indices, values))[
        0
    ] == pytest.approx([expected])


def test_rejects_held_out_junk_and_scores_edge_case_texts(spark):
    rng = random.Random(8)
    # Generate synthetic low-quality documents by corrupting clean text.
    corruptions = (
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text.replace(" ", " | "),
    )
    corruptions += (lambda text: f"{text.split()[0]} " * 60,)
    texts = {
        doc_id: corpus.random_text(rng, rng.randint(20, 200)) for doc_id in range(400)
    }
    texts |= {
        doc_id: rng.choice(corruptions)(texts[doc_id]) for doc_id in range(0, 400, 4)
    }
    train_labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(300)] + [
        (0, 1),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 0),
    ]
    text_with_trailing_spam = corpus.random_text(rng, 2_000) + " | spam" * 60_000
    edge_cases = [
        (400, None),
        (401, ""),
        (402, text_with_trailing_spam),
        (None, texts[5]),
        (5, texts[5]),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, [*texts.items(), *edge_cases]), "label", "tags"
    )

    scores = collect_scores(
        docs, fit_quality(docs, labels(spark, train_labels), max_examples=250)
    )
    assert [
        doc_id
        for doc_id in range(300, 400)
        if (scores[doc_id] >= 0.5) != (doc_id % 4 > 0)
    ] == []
    assert (
        0 <= scores[400] == scores[401] <= 1
        and scores[402] < 0.5
        and scores[None] == scores[5]
    )


def test_learns_interaction_between_words_and_metadata(spark):
    """Each word has opposite labels on the two sites (XOR), which a linear model cannot learn."""
    docs = corpus.make_documents_df(
        spark, [(doc_id, ("sale", "study")[doc_id % 2]) for doc_id in range(80)]
    )
    docs = docs.withColumn("site", expr("if(doc_id % 4 < 2, 'shop', NULL)"))
    true_labels = {doc_id: int(doc_id % 4 in (0, 3)) for doc_id in range(80)}
    scores = collect_scores(
        docs,
        fit_quality(
            docs, labels(spark, list(true_labels.items())[:60]), ["site"], buckets=64
        ),
    )
    assert {doc_id: round(score) for doc_id, score in scores.items()} == true_labels


def test_scores_are_one_half_without_training_examples(spark):
    model = fit_quality(corpus.make_documents_df(spark, []), labels(spark, []))
    assert collect_scores(
        corpus.make_documents_df(spark, [(1, "any text"), (2, None)]), model
    ) == {1: 0.5, 2: 0.5}
    assert collect_scores(corpus.make_documents_df(spark, []), model) == {}


def test_fit_collects_only_the_model_and_is_independent_of_partitioning(
    spark, monkeypatch
):
    docs = corpus.make_documents_df(
        spark,
        [
            (doc_id, corpus.random_text(random.Random(doc_id), 30))
            for doc_id in range(60)
        ],
    )
    labels_df = labels(spark, [(doc_id, doc_id % 2) for doc_id in range(60)])
    collected_row_counts = []

    def track_row_counts(action):
        return (
            lambda df: collected_row_counts.append(len(result := action(df))) or result
        )

    for name in ("collect", "toArrow", "toPandas"):
        monkeypatch.setattr(
            type(docs), name, track_row_counts(getattr(type(docs), name))
        )
    first, second = (
        fit_quality(docs.repartition(num_partitions), labels_df, buckets=64)
        for num_partitions in (1, 5)
    )
    assert collected_row_counts == [1, 1]
    assert (
        first.weights.any()
        and (first.weights == second.weights).all()
        and (first.factors == second.factors).all()
    )
