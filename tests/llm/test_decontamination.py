"""Test benchmark decontamination against a brute-force sliding-window comparison."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql.readwriter import DataFrameWriter

from tests.llm import corpus
from tests.support import count_occurrences, get_physical_plan
from weatherloom.llm.decontamination import (
    SeedConfig,
    drop_contaminated,
    flag_contamination,
)


def items(spark, rows):
    return corpus.make_documents_df(spark, rows, "item_id")


def overlap_words(text, benchmark):
    def build_windows(text):
        return sliding_window_view(
            np.array([hash(word) for word in re.findall(r"\w+", text.lower())]), 13
        )

    mismatch_counts = (
        build_windows(text)[:, None]
        != np.vstack([build_windows(item) for item in benchmark])
    ).sum(axis=2)
    return len(
        {
            start + offset
            for start in np.flatnonzero((mismatch_counts <= 2).any(axis=1))
            for offset in range(13)
        }
    )


@pytest.mark.parametrize(
    "block_seeds", [10_000, 50], ids=["one block", "several blocks"]
)
def test_flags_exactly_the_windows_within_two_substitutions(
    spark_without_broadcast, block_seeds
):
    rng = random.Random(14)
    short_item = corpus.random_words(rng, 13)
    long_item = corpus.random_words(rng, 50)
    passages = [
        corpus.replace_words(short_item, positions)
        for count in range(4)
        for positions in combinations(range(13), count)
    ]
    passages += [
        corpus.replace_words(long_item, rng.sample(range(50), rng.randint(0, 16)))
        for _ in range(60)
    ]
    texts = [
        f"{corpus.random_text(rng, rng.randrange(9))} {passage} {corpus.random_text(rng, index % 3)}"
        for index, passage in enumerate(passages)
    ]
    benchmark = [" ".join(short_item), " ".join(long_item)]

    session = spark_without_broadcast
    flagged_df = flag_contamination(
        corpus.make_documents_df(session, enumerate(texts)),
        items(session, enumerate(benchmark)),
        block_seeds=block_seeds,
    )
    expected = [overlap_words(text, benchmark) for text in texts]
    assert count_occurrences(
        flagged_df, "doc_id", "contaminated", "overlap_words"
    ) == Counter((doc_id, count > 0, count) for doc_id, count in enumerate(expected))


def test_handles_edge_case_documents_and_benchmark_items(spark):
    rng = random.Random(15)
    item = corpus.random_words(rng, 20)
    short_item = corpus.random_words(rng, 8)
    null_id_text = corpus.random_text(rng, 15)
    cjk_text = "".join(chr(0x4E00 + offset) for offset in range(20))
    benchmark = [(5, " ".join(item))] * 2 + [
        (9, " ".join(item)),
        (6, " ".join(short_item)),
        (None, null_id_text),
        (7, cjk_text),
    ]
    benchmark += [(1, None), (2, ""), (3, "too short")]
    cases = [
        (1, ", ".join(item).upper(), 20, [5]),
        (1, ", ".join(item).upper(), 20, [5]),
        (1, "same id, clean and too short", 0, []),
        (None, " ".join(item + short_item), 28, [5, 6]),
        (2, corpus.replace_words(short_item, [2]), 0, []),
        (3, corpus.random_text(rng, 60_000) + "\n" + null_id_text, 15, []),
        (4, None, 0, []),
        (5, "", 0, []),
        (6, f"口{cjk_text[3:]}口", 17, [7]),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, [case[:2] for case in cases]),
        "item_ids",
        "seed",
    )
    actual = flag_contamination(
        docs, items(spark, benchmark), SeedConfig(substitutions=0)
    ).collect()
    assert Counter(
        (row.doc_id, row.text, row.overlap_words, *row.item_ids) for row in actual
    ) == Counter((*case[:3], *case[3]) for case in cases)
    corpus.assert_conflicting_columns_preserved(actual)
    clean_df = drop_contaminated(docs, items(spark, benchmark))
    assert clean_df.columns == docs.columns and count_occurrences(
        clean_df, "doc_id"
    ) == Counter([1, 2, 4, 5])


def test_handles_empty_inputs_and_avoids_python_udfs_and_cross_joins(
    spark, monkeypatch
):
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    rows = [(1, corpus.random_text(random.Random(16), 30))]
    assert count_occurrences(
        flag_contamination(corpus.make_documents_df(spark, rows), items(spark, [])),
        "contaminated",
    ) == {False: 1}
    assert (
        flag_contamination(
            corpus.make_documents_df(spark, []), items(spark, rows)
        ).collect()
        == []
    )
    assert plans and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans)
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask"):
        SeedConfig(masks=("111111",))
