"""Tests for substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import random
import re
from pathlib import Path

import pytest
from pyspark import TaskContext

from tests.llm import corpus
from tests.support import get_physical_plan
from weatherloom.llm import suffix_index
from weatherloom.llm.suffix_index import SuffixIndex, remove_duplicate_substrings


def expected_removals(texts, min_length):
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
            seen.add(window)
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = [
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        ], kept_bytes
    return results


def extract_removals(rows):
    return {
        row.doc_id: ([tuple(span) for span in row.removed_spans], bytes(row.kept_bytes))
        for row in rows
    }


def list_level_folders(index):
    return {path.name for path in Path(index.folder.path).glob("level-*")}


@pytest.fixture(scope="module")
def texts():
    """Return texts with ~100-byte overlaps, duplicates, character runs, and matches that split UTF-8 characters."""
    rng = random.Random(4)
    passage = corpus.random_text(rng, 60)
    long_text = corpus.random_text(rng, 50_000)
    multibyte_text = corpus.random_text(rng, 50, "éè🌍\0")
    samples = [f"<{size}{passage[:size]}{size}>" for size in (98, 99, 100, 101)]
    samples += [
        corpus.random_text(rng, 9)
        + passage[rng.randrange(99) :]
        + corpus.random_text(rng, 9)
        for _ in range(40)
    ]
    samples += [passage] * 5 + [
        passage[:60],
        passage[60:120],
        passage[:150] + "|" + passage[150:],
        passage[:100],
    ]
    samples += [
        long_text,
        long_text[-300:] + long_text[:100],
        "a" * 100,
        "a" * 101,
        "ab" * 400,
        multibyte_text + "é",
        multibyte_text + "è",
    ]
    samples += [None, "", "short", "\0" * 250]
    return dict(zip(rng.sample(range(-99, 10**12), len(samples)), samples))


@pytest.mark.parametrize(
    ("batches", "crowd"),
    [(1, 2000), (4, 5)],
    ids=["one batch", "merged levels and crowds"],
)
def test_removes_all_but_first_occurrence(
    spark_without_broadcast, texts, batches, crowd
):
    docs = corpus.make_documents_df(spark_without_broadcast, texts.items())
    assert extract_removals(
        remove_duplicate_substrings(docs, 100, batches, crowd).collect()
    ) == expected_removals(texts, 100)


def test_near_duplicates_produce_rows_per_new_passage_not_per_byte(
    cluster, monkeypatch
):
    passage = corpus.random_text(random.Random(7), 100)
    original_spans = suffix_index._spans
    row_counts = []
    texts = {
        doc_id: f"{passage[: 150 + doc_id]}<{doc_id}>{passage[150 + doc_id :]}"
        for doc_id in range(60)
    }

    def record_first_seen_count(matched, first_seen, length):
        row_counts.append(first_seen.count())
        return original_spans(matched, first_seen, length)

    monkeypatch.setattr(suffix_index, "_spans", record_first_seen_count)
    result_df = remove_duplicate_substrings(
        corpus.make_documents_df(cluster, texts.items()), batches=1, crowd=1
    )
    assert extract_removals(result_df.collect()) == expected_removals(texts, 100)
    assert row_counts[0] <= 3 * len(texts)


def test_equal_size_levels_merge_and_results_are_independent_of_batch_order(spark):
    rng = random.Random(5)
    texts = {
        doc_id: "".join(rng.choices("ab", k=rng.randrange(120)))
        for doc_id in rng.sample(range(60), 60)
    }
    index = SuffixIndex(spark, shards=3, min_length=13, crowd=12)
    level_sizes = []
    for batch in range(6):
        index.add(corpus.make_documents_df(spark, list(texts.items())[batch::6]))
        level_sizes.append([level.batches for level in index.levels])
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1], [4, 2]]
    assert list_level_folders(index) == {level.name for level in index.levels}
    actual = index.repeated_spans(
        corpus.make_documents_df(spark, texts.items())
    ).collect()
    expected = {
        doc_id: spans
        for doc_id, (spans, _) in expected_removals(texts, 13).items()
        if spans
    }
    assert {
        row.doc_id: [tuple(span) for span in row.spans] for row in actual if row.spans
    } == expected


def test_saved_index_can_be_extended_after_interrupted_job(
    spark, cluster, texts, tmp_path
):
    folder = str(tmp_path / "the corpus's index")
    rows = list(texts.items())
    with pytest.raises(FileNotFoundError):
        SuffixIndex.open(spark, folder)
    original_index = SuffixIndex(spark, shards=12, folder=folder)
    original_index.add(corpus.make_documents_df(spark, rows[::2]))
    original_index.save()
    saved_levels = list_level_folders(original_index)

    original_index.add(corpus.make_documents_df(spark, [(-100, "a" * 200)]))
    original_index.close()
    assert list_level_folders(original_index) == saved_levels
    with pytest.raises(ValueError, match="closed"):
        original_index.save()

    reopened_index = SuffixIndex.open(cluster, folder)
    assert (reopened_index.batches, reopened_index.buckets) == (
        1,
        original_index.buckets,
    )
    assert "Exchange" not in get_physical_plan(
        reopened_index.levels[0].shards.groupBy("shard").count()
    )
    reopened_index.add(corpus.make_documents_df(cluster, rows[1::2]))
    reopened_index.save()
    assert [level.batches for level in reopened_index.levels] == [2]
    assert list_level_folders(reopened_index) > saved_levels

    actual = (
        SuffixIndex.open(spark, folder)
        .repeated_spans(corpus.make_documents_df(spark, rows))
        .collect()
    )
    expected = {
        doc_id: spans
        for doc_id, (spans, _) in expected_removals(texts, 100).items()
        if spans
    }
    assert {
        row.doc_id: [tuple(span) for span in row.spans] for row in actual if row.spans
    } == expected


def test_duplicate_rows_count_once_and_rows_with_null_or_conflicting_ids_are_unchanged(
    spark,
):
    text = corpus.random_text(random.Random(6), 40)
    rows = [
        (None, text),
        (1, text),
        (1, text + "!"),
        (2, text),
        (2, text),
        (3, text),
        (3, text),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, rows), "kept_bytes"
    )
    actual = remove_duplicate_substrings(docs, batches=2).collect()
    assert sorted(
        row.doc_id for row in actual if row.kept_bytes != row.text.encode()
    ) == [3, 3]
    assert len(actual) == len(rows)
    corpus.assert_conflicting_columns_preserved(actual)


def test_task_retries_do_not_change_results(spark, texts):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    docs = corpus.make_documents_df(spark, texts.items()).repartition(2)
    flaky_df = docs.mapInArrow(fail_first_attempt, docs.schema)
    assert extract_removals(
        remove_duplicate_substrings(flaky_df, batches=1).collect()
    ) == expected_removals(texts, 100)


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_duplicate_substrings(corpus.make_documents_df(spark, [])).collect() == []
    )
