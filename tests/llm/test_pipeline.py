"""Tests for the corpus pipeline, using a synthetic corpus that exercises every stage."""

from __future__ import annotations

import hashlib
import random

import pandas as pd
import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from tests.llm import corpus
from weatherloom.llm.frames import store
from weatherloom.llm.queries import read_table

BANNER = "we use cookies and biscuits on all of these pages"
CLEAN, JUNK = range(60), range(100, 130)


@pytest.fixture(scope="module")
def bodies():
    rng = random.Random(20)
    return {
        doc_id: corpus.random_words(rng, rng.randint(80, 120))
        for doc_id in (*CLEAN, *JUNK, 200)
    }


@pytest.fixture(scope="module")
def corpus_folder(tmp_path_factory, bodies):
    folder = tmp_path_factory.mktemp("corpus")
    leaked_words = bodies[200][:25]
    rows = [
        (doc_id, f"{BANNER}\n" * (doc_id < 10) + " ".join(bodies[doc_id]))
        for doc_id in CLEAN
    ]
    rows += [(doc_id, "!! ".join(bodies[doc_id]).upper()) for doc_id in JUNK]
    rows += [
        (200, corpus.replace_words(bodies[200], [9])),
        (201, rows[20][1]),
        (202, corpus.replace_words(bodies[21], [0])),
    ]
    docs = pd.DataFrame([*rows, rows[30]], columns=["doc_id", "text"])
    docs.assign(lang="xx", source="web", n_chars=docs.text.str.len()).to_parquet(
        folder / "documents.parquet"
    )
    labels = pd.DataFrame(
        [(doc_id, int(doc_id in CLEAN)) for doc_id in (*CLEAN, *JUNK)],
        columns=["doc_id", "quality"],
    )
    labels.to_parquet(folder / "labels.parquet")
    pd.DataFrame({"item_id": [1], "text": [" ".join(leaked_words)]}).to_parquet(
        folder / "benchmark.parquet"
    )
    return str(folder)


def test_removes_junk_boilerplate_duplicates_and_contamination_then_tokenizes(
    spark, corpus_folder, bodies
):
    actual = corpus_pipeline.run(spark, corpus_folder).collect()
    expected = [
        (doc_id, hashlib.sha256(" ".join(bodies[doc_id]).encode()).hexdigest())
        for doc_id in CLEAN
    ]
    assert sorted((row.doc_id, row.decoded_sha256) for row in actual) == expected
    assert all(len(row.token_ids) == 4 * row.n_tokens > 0 for row in actual)


def test_failed_run_resumes_after_last_completed_stage(
    spark, corpus_folder, tmp_path, monkeypatch, capsys
):
    stage_calls = []

    def make_filter_stage(condition):
        def stage(spark, docs, folder):
            stage_calls.append(condition)
            return docs.where(condition)

        return stage

    first_filter = "doc_id < 10"
    failing_filter = "1 / (doc_id - 9) < 0"
    second_filter = "doc_id < 4"
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [
            ("first", make_filter_stage(first_filter)),
            ("second", make_filter_stage(failing_filter)),
        ],
    )
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        corpus_pipeline.run(spark, corpus_folder, str(tmp_path))

    corpus_pipeline.STAGES[1] = ("second", make_filter_stage(second_filter))
    corpus_pipeline.main([corpus_folder, str(tmp_path)])
    assert [line.split()[:2] for line in capsys.readouterr().out.splitlines()] == [
        ["first", "10"],
        ["second", "4"],
    ]
    assert corpus_pipeline.run(spark, f"{corpus_folder}/", str(tmp_path)).count() == 4
    assert stage_calls == [first_filter, failing_filter, second_filter]
    with pytest.raises(FileExistsError, match="holds the results for"):
        corpus_pipeline.run(spark, str(tmp_path.parent), str(tmp_path))


def test_stages_preserve_edge_case_rows_and_extra_columns(spark, corpus_folder):
    long_text = corpus.random_text(random.Random(21), 40_000)
    rows = [(None, "no id"), (300, None), (302, long_text), (302, long_text), (301, "")]
    rows += [(doc_id, f"{BANNER}\n{doc_id}") for doc_id in range(310, 320)]
    null_columns = (
        "string(NULL) AS lang",
        "string(NULL) AS source",
        "bigint(NULL) AS n_chars",
    )
    docs = input_df = corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, rows).selectExpr("*", *null_columns), "n_lines"
    )
    filtered_df = corpus_pipeline.keep_good_documents(spark, docs, corpus_folder)
    assert (
        filtered_df.dtypes == input_df.dtypes
        and [row.doc_id for row in filtered_df.collect()].count(302) == 2
    )
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        docs = store(stage(spark, docs, corpus_folder), name)
        assert docs.dtypes == input_df.dtypes
    actual = docs.collect()
    corpus.assert_conflicting_columns_preserved(actual)
    expected = {(*row, None) for row in rows[:3]} | {
        (doc_id, str(doc_id), 3) for doc_id in range(310, 320)
    }
    assert {(row.doc_id, row.text, row.n_chars) for row in actual} == expected
    assert len(corpus_pipeline.tokenize(spark, docs, corpus_folder).collect()) == len(
        expected
    )


def test_every_stage_handles_empty_input(spark, corpus_folder):
    docs = read_table(spark, corpus_folder, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, corpus_folder).collect() == []
