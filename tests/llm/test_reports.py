"""Tests for the built-in reports, using the sample corpus."""

from __future__ import annotations

import hashlib
import re
import zlib

import duckdb
import pandas as pd
import pytest

from tests.support import assert_same_rows
from weatherloom.llm import queries

COLUMNS = {
    queries.similar_documents: "doc_id:bigint,class_id:bigint,n_links:bigint,kept:boolean",
    queries.similar_embeddings: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    queries.repeated_passages: "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string",
    queries.document_licenses: "doc_id:bigint,n_licenses:bigint,licenses:string,matches:string",
    queries.benchmark_overlaps: "doc_id:bigint,contaminated:boolean,overlap_words:bigint,items:string",
    queries.token_counts: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
}


@pytest.fixture(scope="module")
def sample(sample_folder):
    docs = pd.read_parquet(f"{sample_folder}/documents.parquet")
    return docs.assign(
        is_test=docs.doc_id.map(
            lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1
        )
    )


@pytest.mark.parametrize("report", COLUMNS, ids=lambda report: report.__name__)
def test_reports_have_expected_schema_and_one_row_per_id(spark, sample_folder, report):
    report_df = report(spark, sample_folder)
    id_column = report_df.columns[0]
    input_table = pd.read_parquet(
        f"{sample_folder}/{'documents' if id_column == 'doc_id' else 'embeddings'}.parquet"
    )
    assert report_df.schema.simpleString() == f"struct<{COLUMNS[report]}>"
    assert sorted(report_df.toArrow().drop_null()[id_column].to_pylist()) == sorted(
        input_table[id_column]
    )


def test_common_lines_match_reference_sql(spark, sample_folder):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_folder}/documents.parquet'"
        )
        expected = connection.sql(queries.COMMON_LINES_SQL).to_arrow_table()
    assert_same_rows(queries.common_lines(spark, sample_folder), expected)


@pytest.mark.parametrize(
    ("report", "predicted", "truth"),
    [
        (queries.quality_scores, "predicted", "quality"),
        (queries.document_languages, "lang_pred", "lang"),
    ],
)
def test_models_are_accurate_on_held_out_rows_without_label_leakage(
    spark, sample_folder, sample, tmp_path, report, predicted, truth
):
    labels = pd.read_parquet(f"{sample_folder}/labels.parquet")
    is_held_out = labels.doc_id.isin(sample.doc_id[sample.is_test])
    labels.assign(
        quality=labels.quality.mask(is_held_out, 1 - labels.quality)
    ).to_parquet(tmp_path / "labels.parquet")
    sample.assign(lang=sample.lang.mask(sample.is_test, "xx")).to_parquet(
        tmp_path / "documents.parquet"
    )

    predictions = report(spark, str(tmp_path)).toPandas().merge(sample)
    assert (
        len(predictions) == len(sample)
        and predictions.held_out.equals(predictions.is_test)
        and predictions.score.between(0, 1).all()
    )
    test_set = predictions[predictions.held_out].merge(labels)
    assert (test_set[predicted] == test_set[truth]).mean() > 0.97
    assert test_set.score[test_set.quality == 1].median() > 0.9


def test_secret_digests_include_only_known_pattern_matches(spark, sample_folder):
    rows = queries.document_secrets(spark, sample_folder).collect()
    assert any(row.n_assign and row.n_entropy for row in rows)
    for row in rows:
        pattern_spans = re.findall(r"\b(?:assign|access|hex):\d+:\d+", row.spans)
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        )
        assert len(pattern_spans) == row.n_assign + row.n_access + row.n_hex
