"""Test language identification on held-out texts in synthetic languages."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm import corpus
from tests.support import count_occurrences
from weatherloom.llm.language import fit_languages, identify_language

LETTERS = "abcdefghiklmnoprstuéñßжя"


def make_labelled_df(spark, rows):
    return spark.createDataFrame(list(rows), "lang string, text string").coalesce(2)


@pytest.fixture(scope="module")
def syllables():
    """Generate syllables for ten languages, so each Bloom filter slot needs more than one byte."""
    rng = random.Random(9)
    return {
        f"l{index}": ["".join(rng.choices(LETTERS, k=2)) for _ in range(12)]
        for index in range(10)
    }


@pytest.fixture(scope="module")
def teaching(spark, syllables):
    rng = random.Random(10)
    rows = [
        (lang, corpus.random_text(rng, 200, lang_syllables))
        for lang, lang_syllables in syllables.items()
        for _ in range(5)
    ]
    edge_case_rows = [
        ("l3", corpus.random_text(rng, 3_000, syllables["l3"])),
        (None, "zzz"),
        ("l0", None),
        ("digits", "12 34"),
    ]
    return make_labelled_df(spark, rows + edge_case_rows)


@pytest.fixture(scope="module")
def filters(teaching):
    return fit_languages(teaching)


def test_identifies_language_of_held_out_texts(spark, syllables, filters):
    rng = random.Random(11)
    rows = [
        (lang, corpus.random_text(rng, 8, lang_syllables).title())
        for lang, lang_syllables in syllables.items()
        for _ in range(10)
    ]
    rows.append(
        (
            "l2",
            corpus.random_text(rng, 5_000, syllables["l1"])
            + corpus.random_text(rng, 80_000, syllables["l2"]),
        )
    )
    actual = identify_language(
        corpus.with_conflicting_columns(make_labelled_df(spark, rows), "Score"), filters
    ).collect()
    assert [row.lang_pred for row in actual] == [row.lang for row in actual] and len(
        actual
    ) == len(rows)
    assert all(0.5 < row.score <= 1 for row in actual)
    corpus.assert_conflicting_columns_preserved(actual)


def test_texts_without_letters_are_undetermined_and_ties_use_most_common_language(
    spark, filters
):
    rows = [(1, None), (2, ""), (3, "12 ½ \0 🌍 Ⅷ"), (3, "12 ½ \0 🌍 Ⅷ"), (None, "字")]
    actual = count_occurrences(
        identify_language(corpus.make_documents_df(spark, rows), filters),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert actual == {
        (1, "und", 0.0): 1,
        (2, "und", 0.0): 1,
        (3, "und", 0.0): 2,
        (None, "l3", 0.0): 1,
    }


def test_score_corrects_for_bloom_filter_false_positives(spark, teaching):
    saturated_filters = fit_languages(teaching, bits_per_gram=1)
    unseen_hashes = np.random.default_rng(12).integers(
        2**64, size=50_000, dtype=np.uint64
    )
    assert saturated_filters.false_rates.max() > 0.3
    assert saturated_filters.masks(unseen_hashes).mean(axis=0) == pytest.approx(
        saturated_filters.false_rates, abs=0.02
    )
    unknown_lang_text = corpus.random_text(
        random.Random(13), 3_000, [chr(0x4E00 + offset) for offset in range(2_000)]
    )
    assert (
        identify_language(
            corpus.make_documents_df(spark, [(1, unknown_lang_text)]), saturated_filters
        )
        .first()
        .score
        < 0.1
    )


def test_empty_training_set_predicts_undetermined(spark):
    filters = fit_languages(make_labelled_df(spark, []))
    assert count_occurrences(
        identify_language(corpus.make_documents_df(spark, [(1, "word")]), filters),
        "lang_pred",
    ) == {"und": 1}
    assert (
        identify_language(corpus.make_documents_df(spark, []), filters).collect() == []
    )
