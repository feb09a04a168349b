"""Test line-level deduplication on hand-written cases."""

from __future__ import annotations

from collections import Counter

from tests.llm import corpus
from tests.support import count_occurrences
from weatherloom.llm.line_dedup import drop_common_lines


def test_drops_common_lines_and_preserves_line_order(spark_without_broadcast):
    unique_lines = [f"line {index}" for index in range(20_000)]
    cases = [
        (1, "Menu\nfirst\n\n menu\t\r\nÉté\ntwice", "first\n\nÉté\ntwice", 6, 2),
        (
            2,
            "second\nMENU\n\nété\ntwice\ntwice\n",
            "second\n\nété\ntwice\ntwice\n",
            7,
            1,
        ),
        (
            2,
            "second\nMENU\n\nété\ntwice\ntwice\n",
            "second\n\nété\ntwice\ntwice\n",
            7,
            1,
        ),
        (3, "\v\fmenu", "", 1, 1),
        (
            4,
            "menu\N{NO-BREAK SPACE}\n\nété\n ",
            "menu\N{NO-BREAK SPACE}\n\nété\n ",
            4,
            0,
        ),
        (5, None, None, 1, 0),
        (6, "", "", 1, 0),
        (7, "\nmenu\n".join(unique_lines), "\n".join(unique_lines), 39_999, 19_999),
        (None, "menu\nno id", "no id", 2, 1),
        (1, "same id\nother text", "same id\nother text", 2, 0),
    ]
    docs = corpus.make_documents_df(
        spark_without_broadcast, [case[:2] for case in cases]
    )
    actual = drop_common_lines(
        corpus.with_conflicting_columns(docs, "N_LINES", "lines"), min_documents=3
    ).collect()
    assert Counter(
        (row.doc_id, row.text, row.n_lines, row.n_dropped) for row in actual
    ) == Counter((doc_id, *expected) for doc_id, _, *expected in cases)
    corpus.assert_conflicting_columns_preserved(actual)


def test_thresholds_are_inclusive(spark):
    docs = corpus.make_documents_df(
        spark, [(doc_id, "éé\né" + "\nnine" * (doc_id > 0)) for doc_id in range(10)]
    )
    assert count_occurrences(drop_common_lines(docs, min_length=2), "text") == {
        "é\nnine": 9,
        "é": 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(corpus.make_documents_df(spark, [])).collect() == []
