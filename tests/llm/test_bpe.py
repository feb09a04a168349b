"""Test the BPE automaton against a naive merge implementation and the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import pickle
import random
from itertools import product
from pathlib import Path

import numpy as np
import pytest
import tokenizers

from tests.llm import corpus
from weatherloom.llm import bpe
from weatherloom.llm.queries import TOKENIZER_FILE

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def path():
    return Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE


@pytest.fixture(scope="module")
def tokenizer(path):
    return bpe.load_tokenizer(path)


def unpack_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def apply_merges(word, merges):
    tokens = [bytes([byte]) for byte in word]
    for pair in merges:
        index = 0
        while index < len(tokens) - 1:
            if (tokens[index], tokens[index + 1]) == pair:
                tokens[index : index + 2] = [b"".join(pair)]
            index += 1
    return tokens


@pytest.mark.parametrize("seed", range(30))
def test_automaton_matches_naive_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(
            tokens, [1 / len(token) ** 2 for token in tokens], k=2
        )
        if left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    vocabulary = BYTE_VOCABULARY | {
        token: token_id for token_id, token in enumerate(tokens[2:], 256)
    }
    automaton = bpe.compile_merges(vocabulary, merges)
    for word in (
        bytes(letters)
        for length in range(10)
        for letters in product(b"ab", repeat=length)
    ):
        assert unpack_ids(automaton.encode(word)) == [
            vocabulary[token] for token in apply_merges(word, merges)
        ]


def test_encode_matches_reference_tokenizer_and_round_trips(spark, path, tokenizer):
    rng = random.Random(17)
    fragments = [
        *"aA1 \t\n\r\0\x1c\x85\xa0 'é字🌍½_-",
        "'s",
        "'LL",
        " the",
        "<|endoftext|>",
        "<|end",
        "́",
    ]
    chars = [
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        None,
        "",
        "<|endoftext|>" * 2,
        "a" * 20_001,
        " " * 500 + "x",
        "=" * 999,
        corpus.random_text(rng, 30_000),
    ]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    texts += [
        "".join(f"a{char}'s 1{char}" for char in rng.sample(chars, 500))
        for _ in range(20)
    ]
    rows = [*enumerate(texts), (None, "no id"), (1, "")]
    docs = corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, rows), "token_ids"
    ).selectExpr("*", "text AS original")
    actual = bpe.encode(docs, tokenizer, round_trip=True).collect()

    reference = tokenizers.Tokenizer.from_file(str(path))
    assert len(actual) == len(rows)
    for row in actual:
        assert (
            unpack_ids(row.token_ids)
            == reference.encode(row.original or "", add_special_tokens=False).ids
        )
        assert row.decoded == (row.original or "")
    corpus.assert_conflicting_columns_preserved(actual)


def test_decode_matches_reference_tokenizer_for_random_ids(spark, path, tokenizer):
    rng = np.random.default_rng(18)
    sequences = [
        rng.integers(limit, size=30).astype("<u4")
        for limit in (256, 60_000)
        for _ in range(50)
    ]
    ids_df = spark.createDataFrame(
        [*((ids.tobytes(),) for ids in sequences), (None,)], "ids binary"
    ).coalesce(1)
    reference = tokenizers.Tokenizer.from_file(str(path))
    expected = [
        reference.decode(ids.tolist(), skip_special_tokens=False) for ids in sequences
    ]
    assert [
        text for (text,) in ids_df.select(bpe.decode(tokenizer, "ids")).collect()
    ] == [*expected, ""]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        bpe.encode(corpus.make_documents_df(spark, []), tokenizer)
        .select(bpe.decode(tokenizer, "token_ids"))
        .collect()
        == []
    )


def test_encodes_input_with_only_text_column(spark, path, tokenizer):
    (row,) = bpe.encode(
        corpus.make_documents_df(spark, [(1, "no other column")]).select("text"),
        tokenizer,
    ).collect()
    assert list(row.asDict()) == ["token_ids"]
    assert (
        unpack_ids(row.token_ids)
        == tokenizers.Tokenizer.from_file(str(path)).encode("no other column").ids
    )


def test_rejects_unsupported_tokenizer_and_out_of_order_merges(path):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_tokenizer(path.with_name("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="earlier"):
        bpe.compile_merges(BYTE_VOCABULARY, [(b"ab", b"c"), (b"a", b"b")])


def test_driver_does_not_compile_or_serialize_automaton(spark, path, monkeypatch):
    monkeypatch.delattr(bpe, "compile_merges")
    tokenizer = bpe.load_tokenizer(path)
    assert len(pickle.dumps(tokenizer)) < path.stat().st_size
    (row,) = bpe.encode(
        corpus.make_documents_df(spark, [(1, "some words")]), tokenizer, round_trip=True
    ).collect()
    assert row.decoded == "some words"


def test_rejects_invalid_merges_at_load_time(path, tmp_path):
    config = json.loads(path.read_bytes())
    # Deliberately corrupt the merge order.
    config["model"]["merges"].reverse()
    (tmp_path / "faulty.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="earlier"):
        bpe.load_tokenizer(tmp_path / "faulty.json")
