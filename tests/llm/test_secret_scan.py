"""Tests for secret scanning. All credentials in this file are fake."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from tests.llm import corpus
from weatherloom.llm.secret_scan import find_secrets, window_entropies

HEX = "3f9a1c7e5b2d8046e1b7a93c"
KEY = "q7Zp2Lx9Vb4Nc8Rt1Yw6Km3J"
FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2


def spans(spark, texts, **options):
    docs = corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, [(None, text) for text in texts])
    )
    return [
        [span[:3] for span in matches]
        for (matches,) in docs.select(find_secrets(**options)).collect()
    ]


def test_incremental_entropy_matches_per_window_calculation():
    text = "".join(random.Random(19).choices("aaabcdefg", k=5_000))
    window_counts = (
        Counter(text[start : start + 24]).values() for start in range(len(text) - 23)
    )
    expected = [
        -sum(count / 24 * math.log2(count / 24) for count in counts)
        for counts in window_counts
    ]
    assert list(window_entropies(text, 24)) == pytest.approx(expected)
    assert list(window_entropies("short", 24)) == []


def test_known_patterns_use_code_point_offsets_and_skip_short_values(spark):
    cases = {
        None: [],
        "": [],
        "🌍 PassWord' : 'abc.12' token=abcde": [("assign", 2, 21)],
        "to\N{KELVIN SIGN}en=abcdefg token\t=abcdefg": [],
        "token=secret=abcdef": [("assign", 0, 19)],
        f"ApiKey={FAKE_ACCESS_KEY} {FAKE_ACCESS_KEY[:-1]}": [
            ("assign", 0, 27),
            ("access", 7, 27),
        ],
        f"{'a' * 23} {'a' * 24}": [("hex", 24, 48)],
        f"{'word ' * 100_000}secret:{HEX}": [
            ("assign", 500_000, 500_031),
            ("hex", 500_007, 500_031),
            ("entropy_hex", 500_007, 500_031),
        ],
    }
    assert spans(spark, [*cases, *cases]) == [*cases.values()] * 2


def test_spans_include_value_start_offset(spark):
    text = f"é token = '{KEY}'"
    (matches,) = (
        corpus.make_documents_df(spark, [(1, text)]).select(find_secrets()).first()
    )
    assert [text[span.value_start : span.end] for span in matches] == [KEY, KEY]


def test_detects_high_entropy_substrings_in_low_entropy_text(spark):
    [[(kind, start, end)]] = spans(spark, ["x" * 100 + KEY + "x" * 100])
    assert kind == "entropy_base64" and 90 < start <= 100 and 124 <= end < 134


def test_allowlist_suppresses_entropy_matches_but_not_pattern_matches(spark):
    non_secrets = [
        "123e4567-e89b-12d3-a456-426614174000",
        "TheQuickBrownFoxJumpsOverLazyDogs",
        f"sha256-{KEY}",
    ]
    assert spans(spark, [*non_secrets, f"{KEY}EXAMPLE"]) == [[]] * 4
    assert spans(spark, ["9081726354091827364550918273"]) == [[("hex", 0, 28)]]
    assert spans(spark, [non_secrets[1]], allowed=()) != [[]]
    assert spans(spark, [f"{KEY} {HEX}"], allowed=[".*"]) == [[("hex", 25, 49)]]


def test_empty_input_returns_no_rows(spark):
    assert spans(spark, []) == []
