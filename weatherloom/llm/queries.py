"""Predefined reports that run each operator on a full corpus with its default settings.

Each report takes a session and a folder containing its input tables as ``<table>.parquet``. Text and id
outputs are reported as digests, so that two runs can be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    sha2,
    size,
    transform,
)

from weatherloom.llm import bpe
from weatherloom.llm.decontamination import flag_contamination
from weatherloom.llm.language import fit_languages, identify_language
from weatherloom.llm.license_scan import scan_licenses
from weatherloom.llm.license_texts import known_digests, known_licenses
from weatherloom.llm.line_dedup import drop_common_lines
from weatherloom.llm.lsh_forest import cluster_by_jaccard
from weatherloom.llm.product_quantization import find_embedding_components
from weatherloom.llm.quality import QualityModel, fit_quality, quality_score
from weatherloom.llm.secret_scan import SECRET_PATTERNS, find_secrets
from weatherloom.llm.suffix_index import remove_duplicate_substrings

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
}
TOKENIZER_FILE = "byte_bpe_50k.json"
QUALITY_THRESHOLD = 0.5

# Metadata features for the quality model: the document's length bucket and whether it is ASCII-only.
# Source and language are excluded to avoid biasing the model for or against an entire site or language.
QUALITY_METADATA = (
    "floor(log2(1 + coalesce(length(text), 0)))",
    "coalesce(length(text) = octet_length(text), true)",
)

# DuckDB SQL equivalent of ``common_lines``.
COMMON_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, key != '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet, using its schema from ``SCHEMAS`` if defined."""
    reader = spark.read.schema(SCHEMAS[table]) if table in SCHEMAS else spark.read
    return reader.parquet(f"{folder}/{table}.parquet")


def held_out() -> Column:
    """Flag the third of documents held out from all model training. Documents with a null id are held out."""
    return expr("coalesce(crc32(binary(string(doc_id))) % 3 = 1, true) AS held_out")


def fit_corpus_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train the quality classifier on the folder's ``labels``, excluding held-out documents."""
    labels = read_table(spark, folder, "labels").select(
        "doc_id", col("quality").alias("label"), held_out()
    )
    return fit_quality(
        read_table(spark, folder, "documents"),
        labels.filter("NOT held_out"),
        QUALITY_METADATA,
    )


def tokenize_documents(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each row's packed ``token_ids``, their count and digest, and the digest of the decoded text.

    The tokenizer is loaded from ``tokenizer_folder``, falling back to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer = bpe.load_tokenizer(
        os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return bpe.encode(docs.select("doc_id", "text"), tokenizer, round_trip=True).select(
        "doc_id",
        expr(f"length(token_ids) DIV {bpe.ID_BYTES} AS n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count (Jaccard threshold 0.8, five-word shingles)."""
    return cluster_by_jaccard(read_table(spark, folder, "documents"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's near-duplicate component and edge count (cosine similarity threshold 0.95)."""
    return find_embedding_components(read_table(spark, folder, "embeddings"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes covered by previously seen 100-byte substrings, and hash the remaining bytes."""
    return remove_duplicate_substrings(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Count the lines each document shares with at least nine others, and hash the remaining text."""
    cleaned = drop_common_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    docs = read_table(spark, folder, "documents")
    scored = docs.select(
        "doc_id",
        held_out(),
        quality_score(fit_corpus_quality_model(spark, folder)).alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the known licenses found in each document and their line ranges, as comma-separated strings."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return scan_licenses(
        docs, known_licenses(spark), digested=known_digests(spark)
    ).selectExpr(
        "doc_id",
        "bigint(size(licenses)) AS n_licenses",
        "array_join(licenses, ',') AS licenses",
        "array_join(transform(matches, m -> concat_ws(':', m.license, m.first_line, m.last_line)), ',') AS matches",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents that are not held out."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", held_out(), "text", "lang"
    )
    predictions = identify_language(docs, fit_languages(docs.filter("NOT held_out")))
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that share a 13-word n-gram (up to two substitutions) with benchmark items, and list the items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return flag_contamination(docs, read_table(spark, folder, "benchmark")).selectExpr(
        "doc_id", "contaminated", "overlap_words", "array_join(item_ids, ',') AS items"
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    return tokenize_documents(
        read_table(spark, folder, "documents"), tokenizer_folder
    ).drop("token_ids")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's pattern and entropy match counts and spans, with a digest of the pattern spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    pattern_spans = filter_by_kind(*(rule.kind for rule in SECRET_PATTERNS))
    return (
        read_table(spark, folder, "documents")
        .select("doc_id", find_secrets().alias("found"))
        .select(
            "doc_id",
            *(
                size(filter_by_kind(rule.kind)).cast("bigint").alias(f"n_{rule.kind}")
                for rule in SECRET_PATTERNS
            ),
            sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
            format_spans(col("found")).alias("spans"),
            (size("found") - size(pattern_spans)).cast("bigint").alias("n_entropy"),
        )
    )
