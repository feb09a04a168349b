"""Detect credentials in text, using regexes for known formats and Shannon entropy for unknown ones.

A sliding window scans every long run of a character class. Each step adds one character and removes
another, so only two counts change and the entropy is updated in constant time. Windows above the class's
threshold are merged into spans, which detects a key even inside a long, low-entropy string. An allowlist
suppresses false positives. The scan runs map-side, without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from weatherloom.llm.frames import sanitized_text


class SecretPattern(NamedTuple):
    """A known secret format. The value (the last group of ``pattern``) needs at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int


class CharacterClass(NamedTuple):
    """An entropy rule that flags ``window`` consecutive ``characters`` with at least ``bits`` per character."""

    kind: str
    characters: str
    window: int
    bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]+", 20),
    SecretPattern("hex", r"[0-9a-f]{24,}", 24),
)

CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", 24, 3.0),
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", 24, 4.0),
)

# An entropy candidate is ignored if it fully matches one of these patterns.
ALLOWLIST_PATTERNS = (
    r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",  # a UUID
    r"[0-9]+",  # a number
    r"([A-Z]?[a-z]{2,}+|[/_-][0-9]*+)++|[A-Z/_-]+",  # words, names and paths
    r"sha(1|256|384|512)-.*",  # an integrity digest
    r"(?i).*(example|placeholder|abcdefgh|01234567).*",  # sample values and alphabets
)

_SPAN_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("value_start", pa.int32()),
    ]
)


def find_secrets(
    secret_patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
) -> Column:
    """Return the secrets in ``text`` as spans of ``kind``, ``start`` and ``end`` (code point offsets, end exclusive).

    The span of an assignment includes the variable name; ``value_start`` is the offset of the value to redact.
    Spans of the same kind never overlap, but spans of different kinds may. They are sorted by start, then by
    kind in the order given, with ``secret_patterns`` first. ``allowed`` suppresses only entropy matches.
    Patterns and character classes must also be valid in RE2, which is used to skip texts with no candidates.

    The result depends only on the full text, whatever its length, so duplicate rows get the same result and
    other columns have no effect. Null or empty text produces no spans.
    """
    secret_regexes = [
        (rule, re.compile(rule.pattern, re.ASCII)) for rule in secret_patterns
    ]
    run_regexes = [
        (char_class, re.compile(f"[{char_class.characters}]{{{char_class.window},}}"))
        for char_class in char_classes
    ]
    allowlist = [re.compile(pattern) for pattern in allowed]
    prefilter_pattern = "|".join(
        f"(?:{pattern.pattern})" for _, pattern in secret_regexes + run_regexes
    )

    def find_spans(text: str) -> Iterator[tuple[str, int, int, int]]:
        for rule, pattern in secret_regexes:
            for match in pattern.finditer(text):
                if len(match[pattern.groups]) >= rule.min_length:
                    yield rule.kind, *match.span(), match.start(pattern.groups)
        for char_class, pattern in run_regexes:
            for run in pattern.finditer(text):
                if not any(regex.fullmatch(run[0]) for regex in allowlist):
                    for start, end in _find_high_entropy_spans(run[0], char_class):
                        yield char_class.kind, run.start() + start, run.start() + end, run.start() + start

    def scan(texts: pa.Array) -> pa.Array:
        candidates = pc.if_else(
            pc.match_substring_regex(texts, prefilter_pattern), texts, ""
        )
        return pa.array(
            [
                sorted(find_spans(text.as_py()), key=lambda span: span[1])
                for text in candidates
            ],
            pa.list_(_SPAN_TYPE),
        )

    return arrow_udf(
        scan, "array<struct<kind: string, start: int, end: int, value_start: int>>"
    )(sanitized_text())


def window_entropies(text: str, window_size: int) -> Iterator[float]:
    """Yield the entropy, in bits per character, of each sliding window of ``window_size`` characters."""
    # entropy = log2(window_size) - sum(count * log2(count)) / window_size
    terms = [0.0, *(count * math.log2(count) for count in range(1, window_size + 1))]
    counts = Counter(text[: window_size - 1])
    total = sum(terms[count] for count in counts.values())
    for outgoing, incoming in zip(text, text[window_size - 1 :]):
        counts[incoming] += 1
        total += terms[counts[incoming]] - terms[counts[incoming] - 1]
        yield math.log2(window_size) - total / window_size
        total -= terms[counts[outgoing]] - terms[counts[outgoing] - 1]
        counts[outgoing] -= 1


def _find_high_entropy_spans(run: str, char_class: CharacterClass) -> list[list[int]]:
    spans: list[list[int]] = []
    for start, entropy in enumerate(window_entropies(run, char_class.window)):
        if entropy < char_class.bits - 1e-9:
            continue
        if spans and start <= spans[-1][1]:
            spans[-1][1] = start + char_class.window
        else:
            spans.append([start, start + char_class.window])
    return spans
