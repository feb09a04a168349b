"""Tests for the shared helpers: salted joins, intermediate table storage and text processing."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql.functions import spark_partition_id

from weatherloom.llm.arrays import slice_by_bytes, concat_bytes, split_words
from weatherloom.llm.frames import salted_join, store, sanitized_text
from weatherloom.session import shared_folder


def test_salted_join_distributes_skewed_key_without_aqe(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    skewed_df = session.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    joined_df = salted_join(
        skewed_df,
        session.range(2).selectExpr("id AS key", "true AS known"),
        "key",
        "id",
        "left",
    )
    actual = joined_df.select(spark_partition_id().alias("task"), "known").toArrow()
    assert Counter(actual["known"].to_pylist()) == {True: 10_001, None: 19_999}
    assert max(Counter(actual["task"].to_pylist()).values()) < 3_000


def test_store_writes_to_shared_folder_and_preserves_session_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(config_key)
    assert all(
        shared_folder(spark) in file
        for file in store(spark.range(3), "numbers").inputFiles()
    )
    assert spark.conf.get(config_key) == original_value


def test_sanitized_text_replaces_invalid_utf8(spark):
    # The 0xFF byte is deliberately invalid UTF-8.
    assert (
        spark.sql("SELECT string(X'61FF62') AS text")
        .select(sanitized_text())
        .first()[0]
        == "a�b"
    )


def test_slice_by_bytes_covers_each_text_once_without_splitting():
    texts = pa.array(["a" * 500, "", "b", "c" * 90, "d" * 90, "é"])
    assert [texts[block].to_pylist() for block in slice_by_bytes(texts, 200)] == [
        ["a" * 500],
        [""],
        ["b", "c" * 90],
        ["d" * 90],
        ["é"],
    ]
    data, offsets = concat_bytes(texts[4:])
    assert (data.tobytes(), offsets.tolist()) == (b"d" * 90 + "é".encode(), [0, 90, 92])


def test_split_words_splits_on_unicode_whitespace():
    words = split_words(
        pa.array(["skipped", "  Él\tva\n", "", "va\N{NO-BREAK SPACE}ÉL."])[1:]
    )
    assert words.vocabulary.take(words.index).to_pylist() == ["él", "va", "va", "él."]
    assert words.row.tolist() == [0, 0, 2, 2]
