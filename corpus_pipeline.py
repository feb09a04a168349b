"""Corpus preparation pipeline: quality filtering, line and document deduplication, decontamination, tokenization.

Each stage takes a session, the previous stage's output, and the corpus directory. All but the last preserve
their input columns, including any extra ones. Each stage's output is checkpointed to shared storage before
the next stage reads it, so losing an executor only requires recomputing the current stage.
Every stage supports empty input.

    spark-submit --py-files weatherloom.zip corpus_pipeline.py /data/corpus /data/corpus-prepared
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from weatherloom.llm.decontamination import drop_contaminated
from weatherloom.llm.frames import row_struct_without_text
from weatherloom.llm.line_dedup import drop_common_lines
from weatherloom.llm.lsh_forest import LSHForestConfig, drop_near_duplicates
from weatherloom.llm.progress import StageCheckpoints
from weatherloom.llm.quality import quality_score
from weatherloom.llm.queries import (
    QUALITY_THRESHOLD,
    fit_corpus_quality_model,
    read_table,
    tokenize_documents,
)
from weatherloom.session import build_session, scratch_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a quality score below 0.5, using a model trained on the corpus's labelled documents.

    Null and empty texts are scored like any other. If the corpus has no labels, all rows are kept.
    """
    return docs.filter(
        quality_score(fit_corpus_quality_model(spark, sf_dir)) >= QUALITY_THRESHOLD
    )


def cut_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in at least ten documents and update ``n_chars`` for changed rows. Empty rows are kept."""
    cleaned_df = drop_common_lines(
        docs.select("doc_id", "text", row_struct_without_text().alias("row"))
    )
    n_chars = when(col("n_dropped") > 0, length("text")).otherwise(col("row.n_chars"))
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return cleaned_df.select(row.alias("row")).select("row.*")


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id per cluster and all rows with a null id.

    Null and blank texts, which are common after line deduplication, are treated as duplicates of each other.
    """
    return drop_near_duplicates(docs, LSHForestConfig(link_blank=True))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that overlap an item in the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, packed ``token_ids``, and digests of the ids and decoded text. Null text has no tokens."""
    return tokenize_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", cut_common_lines),
    ("ngram_jaccard_join", keep_one_per_class),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run every stage on the ``documents`` table and return the token ids of the remaining documents.

    If ``output`` is given, checkpoints are written there and stages that already have one are skipped.
    """
    checkpoints = StageCheckpoints(
        spark, output or scratch_folder(spark, "corpus"), sf_dir
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoints.result(name, partial(stage, spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and print each stage's row count and output path."""
    parser = ArgumentParser(
        description="Filter, deduplicate, decontaminate and tokenize a corpus."
    )
    parser.add_argument(
        "corpus",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output",
        help="the folder for the results; give it again to resume a stopped run",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    run(spark, args.corpus, args.output)
    checkpoints = StageCheckpoints(spark, args.output, args.corpus)
    for name, _ in STAGES:
        path = checkpoints.path(name)
        print(name, spark.read.parquet(path).count(), path, sep="\t")


if __name__ == "__main__":
    main()
