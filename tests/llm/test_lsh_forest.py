"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random

import pytest

from tests.llm import corpus
from tests.support import count_occurrences
from weatherloom.llm.lsh_forest import (
    LSHForestConfig,
    drop_near_duplicates,
    cluster_by_jaccard,
)

COLUMNS = ("doc_id", "n_links", "class_id", "kept")


def expected_clusters(texts, config=LSHForestConfig()):
    def make_shingles(text):
        words = (text or "").lower().split()
        shingle_size = config.shingle_words
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingle_sets = {doc_id: make_shingles(text) for doc_id, text in texts.items()}
    return corpus.brute_force_components(
        shingle_sets,
        lambda a, b: bool(a) and len(a & b) / len(a | b) >= config.threshold,
    )


@pytest.fixture(scope="module")
def texts():
    """Build a near-duplicate cluster, a transitive chain, exact duplicates, threshold boundary pairs and edge cases."""
    rng = random.Random(1)
    cluster_words, chain_words, long_doc_words, boundary_words = (
        corpus.random_words(rng, count) for count in (120, 200, 60_000, 104)
    )
    shared_prefix = corpus.random_text(rng, 60)
    doc_texts = [
        corpus.replace_words(cluster_words, rng.sample(range(120), rng.randint(0, 3)))
        for _ in range(150)
    ]
    doc_texts += [
        " ".join(chain_words[start : start + 100]) for start in range(0, 100, 8)
    ]
    doc_texts += [f"{shared_prefix} {corpus.random_text(rng, 25)}" for _ in range(40)]
    doc_texts += [" ".join(boundary_words[:count]) for count in (104, 84, 83)]
    doc_texts += [
        " ".join(long_doc_words),
        corpus.replace_words(long_doc_words, [7]),
        corpus.replace_words(long_doc_words, range(40_000, 60_000)),
    ]
    doc_texts += [
        None,
        "",
        " \n",
        "",
        "two words",
        "Two\tWORDS ",
        "two",
        "la la la la la",
        "la " * 50,
        "\0",
        "🌍 é",
    ]
    return dict(zip(rng.sample(range(-500, 500), len(doc_texts)), doc_texts))


@pytest.mark.parametrize(
    "forest",
    [LSHForestConfig(), LSHForestConfig(0.6, shingle_words=3, block_docs=25)],
    ids=["usual", "tiled"],
)
def test_clusters_and_link_counts_match_brute_force(
    spark_without_broadcast, texts, forest
):
    docs = corpus.with_conflicting_columns(
        corpus.make_documents_df(spark_without_broadcast, texts.items()), "kept"
    )
    assert sorted(
        count_occurrences(cluster_by_jaccard(docs, forest), *COLUMNS).elements()
    ) == sorted(expected_clusters(texts, forest))


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = corpus.random_text(random.Random(2), 80)
    rows = [
        (3, text),
        (3, text),
        (5, text + " more"),
        (None, text),
        (None, text),
        (7, None),
        (8, None),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, [*rows, (9, "one"), (9, "other")])
    )
    deduplicated_df = drop_near_duplicates(docs)
    actual = deduplicated_df.collect()
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in actual) == [0, 0, 3, 7, 8, 9]
    corpus.assert_conflicting_columns_preserved(actual)


def test_higher_recall_target_requires_shorter_prefixes():
    assert (
        LSHForestConfig(recall=0.9).shortest_prefix
        > LSHForestConfig().shortest_prefix
        > LSHForestConfig(recall=1 - 1e-10).shortest_prefix
    )
    with pytest.raises(ValueError, match="recall"):
        LSHForestConfig(threshold=0.1, trees=4)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_jaccard(corpus.make_documents_df(spark, [])).collect() == []
