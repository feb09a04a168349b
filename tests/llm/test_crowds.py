"""Test that large near-duplicate clusters get exact link counts without pairwise comparisons within their cores."""

from __future__ import annotations

import random

from tests.llm import corpus
from weatherloom.llm import lsh_forest
from weatherloom.llm.frames import store
from weatherloom.llm.lsh_forest import LSHForestConfig, cluster_by_jaccard


def make_shingles(text):
    words = text.split()
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def is_link(one, other):
    return 5 * len(one & other) >= 4 * len(one | other)


def spy_on_stored_tables(monkeypatch):
    tables = {}
    monkeypatch.setattr(
        lsh_forest,
        "store",
        lambda df, label: tables.setdefault(label, store(df, label)),
    )
    return tables


def test_overlapping_clusters_match_brute_force(spark_without_broadcast, monkeypatch):
    rng = random.Random(30)
    tables = spy_on_stored_tables(monkeypatch)
    first_base = corpus.random_words(rng, 300)
    bases = [
        first_base,
        corpus.replace_words(first_base, range(20, 300, 50)).split(),
        corpus.random_words(rng, 300),
    ]
    edit_counts = (0, 1, 1, 1, 2, 3, 4, 6, 9)
    texts = [
        corpus.replace_words(base, rng.sample(range(300), count))
        for base in bases
        for count in edit_counts * 8
    ]
    rng.shuffle(texts)
    rows = list(enumerate([*map(" ".join, bases), *texts, *texts[:20]], -1))

    clusters_df = cluster_by_jaccard(
        corpus.make_documents_df(spark_without_broadcast, rows + rows[:9]),
        LSHForestConfig(block_docs=16),
    )
    expected = corpus.brute_force_components(
        {doc_id: make_shingles(text) for doc_id, text in rows}, is_link
    )
    assert sorted(
        map(
            tuple, clusters_df.select("doc_id", "n_links", "class_id", "kept").collect()
        )
    ) == sorted(expected)
    assert len({row.core for row in tables["cores"].collect()}) > 1


def test_dense_cluster_skips_pairwise_comparison(spark, monkeypatch):
    base_text = corpus.random_text(random.Random(31), 200)
    tables = spy_on_stored_tables(monkeypatch)
    docs = corpus.make_documents_df(
        spark, [(doc_id, f"{base_text} visitor {doc_id}") for doc_id in range(5000)]
    )
    actual = cluster_by_jaccard(docs).collect()
    assert sorted(map(tuple, actual)) == [
        (doc_id, 0, 4999, doc_id == 0) for doc_id in range(5000)
    ]
    assert tables["seats"].isEmpty()
