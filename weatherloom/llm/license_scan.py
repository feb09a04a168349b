"""Licence detection by matching digests of normalised text.

Normalisation removes differences in case, punctuation, whitespace, list markers, copyright lines and
spelling, roughly following the SPDX matching guidelines. The result must match a known licence exactly, so
a licence with modified terms is never mistaken for the original. Each document is looked up in full and
by paragraph and line, which detects notices embedded in other text. Any span of paragraphs with the same
length as a known licence is also looked up, which detects licences in source file headers or alongside
other licences. Only digests are joined.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, desc, expr, inline_outer, struct

from weatherloom.llm.frames import (
    row_key,
    salted_join,
    store,
    sanitized_text,
    join_findings,
)

# Maps words that are equivalent in licence text to their canonical spelling.
SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "behaviour": "behavior",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "licencing": "licensing",
    "merchantibility": "merchantability",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "programme": "program",
    "recognised": "recognized",
    "whilst": "while",
    "wilful": "willful",
    "noncommercial": "non commercial",
    "noninfringement": "non infringement",
    "sublicence": "sub license",
    "sublicense": "sub license",
}

# Broadcasting this many digests uses about 50 MB per executor.
MAX_BROADCAST_DIGESTS = 250_000

_WORD = re.compile(r"[^\W_]+")
_LIST_MARKER = re.compile(r"\W*+(\d{1,2}|[a-z]|[ivx]{2,4})[.)]\s")
_COPYRIGHT = re.compile(r"[^\w©(]*+(copyright\s*+(\(c\)|©|\d|[<\[{])|©|\(c\)\s*+\d)")
_RIGHTS_RESERVED = "all rights reserved"
_FINGERPRINT_TYPE = pa.struct([("digest", pa.binary()), ("length", pa.int32())])
_SEGMENT_TYPE = pa.struct(
    [("first_line", pa.int32()), ("last_line", pa.int32()), ("digest", pa.binary())]
)


def scan_licenses(
    docs: DataFrame,
    license_texts: DataFrame,
    max_broadcast: int = MAX_BROADCAST_DIGESTS,
    digested: DataFrame | None = None,
) -> DataFrame:
    """Add a sorted array of detected ``licenses`` and their locations (``matches``) to ``docs``.

    ``license_texts`` has a ``license`` name and ``text`` for each variant. ``digested`` supplies additional
    variants as a ``license`` with the ``digest`` and ``length`` precomputed by ``fingerprint``. Variants with a
    null field or no words are ignored, and the rest are deduplicated.

    Each match has a 1-based ``first_line`` and ``last_line`` and a ``license``. A variant listed under several
    names matches all of them. Matches nested in another match of the same licence are dropped. Null or empty
    documents have no matches. Each row, including duplicates, is evaluated on its own full text regardless of its
    id. Other columns are preserved unless an added column has the same name. Empty input produces empty output.
    """
    fingerprint_udf = arrow_udf(
        lambda texts: pa.array(map(fingerprint, texts.to_pylist()), _FINGERPRINT_TYPE),
        "digest binary, length int",
    )
    fingerprints = license_texts.select(
        "license", fingerprint_udf(sanitized_text()).alias("wording")
    ).select("license", "wording.*")
    if digested is not None:
        fingerprints = fingerprints.union(digested.select(*fingerprints.columns))
    fingerprints = store(
        fingerprints.dropna().filter("length > 0").distinct(), "licenses"
    )
    # Safe to collect: the number of distinct lengths is bounded by the length of the longest licence.
    lengths = sorted(
        row.length for row in fingerprints.select("length").distinct().collect()
    )
    digests = fingerprints.drop("length")
    segment_udf = arrow_udf(
        lambda texts: pa.array(
            [list(_iter_segments(text.as_py(), lengths)) for text in texts],
            pa.list_(_SEGMENT_TYPE),
        ),
        "array<struct<first_line: int, last_line: int, digest: binary>>",
    )
    segments = docs.select(
        row_key().alias("key"), inline_outer(segment_udf(sanitized_text()))
    )
    if digests.count() <= max_broadcast:
        matches = segments.join(broadcast(digests), "digest")
    else:
        matches = salted_join(
            store(segments, "license-units"), digests, "digest", "key"
        )
    matches_by_doc = (
        _drop_nested_matches(matches)
        .groupBy("key")
        .agg(expr("array_agg(struct(first_line, last_line, license)) AS found"))
    )
    new_columns = struct(
        expr(
            "coalesce(sort_array(array_distinct(found.license)), array()) AS licenses"
        ),
        expr("coalesce(sort_array(found), array()) AS matches"),
    )
    return join_findings(
        docs, store(matches_by_doc, "license-matches"), row_key(), new_columns
    )


def normalize_lines(text: str) -> list[str]:
    """Normalise each line, blanking copyright notices and any "all rights reserved" line directly after one."""
    lines, after_notice = [], False
    for line in (
        unicodedata.normalize("NFKC", text).casefold().replace("&", " and ").split("\n")
    ):
        is_notice = bool(_COPYRIGHT.match(line))
        marker = _LIST_MARKER.match(line)
        words = [] if is_notice else _WORD.findall(line, marker.end() if marker else 0)
        canonical = " ".join(map(SPELLING_VARIANTS.get, words, words))
        lines.append(
            "" if after_notice and canonical == _RIGHTS_RESERVED else canonical
        )
        after_notice = is_notice
    return lines


def fingerprint(text: str) -> tuple[bytes, int]:
    """Return the SHA-256 digest and length of the normalised text. The length counts a space after each word."""
    lines = normalize_lines(text)
    return _hash_lines(lines), _normalized_length(lines)


def _drop_nested_matches(matches: DataFrame) -> DataFrame:
    """Deduplicate matches and drop those contained in another match for the same document and licence."""
    preceding_window = (
        Window.partitionBy("key", "license")
        .orderBy("first_line", desc("last_line"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_running_max = (
        matches.drop("digest")
        .distinct()
        .withColumn("reached", F.max("last_line").over(preceding_window))
    )
    return with_running_max.filter("last_line > coalesce(reached, 0)")


def _hash_lines(lines: list[str]) -> bytes:
    return hashlib.sha256(" ".join(filter(None, lines)).encode()).digest()


def _normalized_length(lines: list[str]) -> int:
    return sum(len(line) + 1 for line in lines if line)


def _iter_segments(text: str, lengths: list[int]) -> Iterator[tuple[int, int, bytes]]:
    """Yield ``(first_line, last_line, digest)`` for the full text and each paragraph, line and candidate paragraph span."""
    lines = normalize_lines(text)
    if not (
        nonblank_linenos := [lineno for lineno, line in enumerate(lines, 1) if line]
    ):
        return
    line_groups = (
        [n for _, n in run]
        for _, run in groupby(
            enumerate(nonblank_linenos), lambda pair: pair[1] - pair[0]
        )
    )
    paragraphs = [(group[0], group[-1]) for group in line_groups]
    for first, last in {
        (nonblank_linenos[0], nonblank_linenos[-1]),
        *paragraphs,
        *zip(nonblank_linenos, nonblank_linenos),
        *_iter_paragraph_spans(lines, paragraphs, lengths),
    }:
        yield first, last, _hash_lines(lines[first - 1 : last])


def _iter_paragraph_spans(
    lines: list[str], paragraphs: list[tuple[int, int]], lengths: list[int]
) -> Iterator[tuple[int, int]]:
    """Yield the first and last line of each paragraph span whose length is in ``lengths`` (sorted ascending)."""
    offsets = list(
        accumulate(
            (_normalized_length(lines[first - 1 : last]) for first, last in paragraphs),
            initial=0,
        )
    )
    last_line_by_offset = {end: last for end, (_, last) in zip(offsets[1:], paragraphs)}
    for start, (first, _) in zip(offsets, paragraphs[:-1]):
        for length in lengths[: bisect_right(lengths, offsets[-1] - start)]:
            if last := last_line_by_offset.get(start + length):
                yield first, last
