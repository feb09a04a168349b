"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its frequent n-grams. The filters share the same size and hash
functions and are stored with one bit per language in every slot, so a few lookups test an n-gram
against all languages. A text's hits are counted per language and corrected for each filter's
false positive rate, and the highest-scoring language is predicted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, collect_list, desc

from weatherloom.llm.arrays import (
    GOLDEN_RATIO_64,
    slice_by_bytes,
    chain_hash,
    split_words,
)
from weatherloom.llm.frames import store, sanitized_text, with_struct_fields

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 5
MAX_LANGUAGES = 1024

_NUM_HASHES = 3
_BLOCK_BYTES = 2**21


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Bit-sliced Bloom filters (``slots``) and their false positive rates for ``languages``, most frequent first."""

    languages: list[str]
    slots: np.ndarray
    false_rates: np.ndarray

    def masks(self, ngrams: np.ndarray) -> np.ndarray:
        """Return an n-gram by language membership matrix, with 1 where the language's filter contains the n-gram."""
        packed_bits = np.bitwise_and.reduce(
            [
                self.slots.take(indices, axis=0)
                for indices in _bloom_indices(ngrams, len(self.slots))
            ]
        )
        return np.unpackbits(packed_bits, bitorder="little").reshape(
            -1, 8 * self.slots.shape[1]
        )[:, : len(self.languages)]


def fit_languages(
    docs: DataFrame,
    min_frequency: float = 1e-6,
    min_ratio: float = 0.2,
    bits_per_gram: float = 12,
) -> LanguageBloomFilters:
    """Fit Bloom filters on documents with a non-null ``lang``. Duplicates count; texts without letters are ignored.

    An n-gram is added to a language's filter if its relative frequency is at least ``min_frequency``, which
    caps the filter at ``1 / min_frequency`` entries, and at least ``min_ratio`` times its relative frequency
    in any other language, which excludes quotations and boilerplate.
    """
    labelled = docs.filter("lang IS NOT NULL").select(
        "lang", sanitized_text().alias("text")
    )
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, gram bigint, count bigint"
    )
    counts = store(
        partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count")),
        "gram-counts",
    )
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    languages = [
        row.lang
        for row in totals.orderBy(desc("total"), "lang").take(MAX_LANGUAGES + 1)
    ]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The documents name more than {MAX_LANGUAGES} languages.")

    frequent_ngrams = (
        counts.join(broadcast(totals), "lang")
        .withColumn("share", col("count") / col("total"))
        .filter(col("share") >= min_frequency)
        .withColumn("highest", F.max("share").over(Window.partitionBy("gram")))
        .filter(col("share") >= min_ratio * col("highest"))
        .groupBy("lang")
        .agg(collect_list("gram").alias("grams"))
        .toArrow()
    )
    ngrams_by_lang = {
        lang.as_py(): ngrams.values.to_numpy().view(np.uint64)
        for lang, ngrams in zip(*frequent_ngrams.columns)
    }
    num_slots = 2 ** math.ceil(
        math.log2(
            max(
                [
                    64,
                    *(
                        bits_per_gram * len(ngrams)
                        for ngrams in ngrams_by_lang.values()
                    ),
                ]
            )
        )
    )
    slots = np.zeros((num_slots, len(languages) // 8 + 1), np.uint8)
    false_positive_rates = np.zeros(len(languages))
    for language, ngrams in ngrams_by_lang.items():
        lang_index = languages.index(language)
        slot_indices = np.unique(_bloom_indices(ngrams, num_slots))
        slots[slot_indices, lang_index // 8] |= 1 << lang_index % 8
        false_positive_rates[lang_index] = (
            len(slot_indices) / (num_slots + 1)
        ) ** _NUM_HASHES
    return LanguageBloomFilters(languages, slots, false_positive_rates)


def identify_language(docs: DataFrame, filters: LanguageBloomFilters) -> DataFrame:
    """Add the predicted language (``lang_pred``) and its n-gram hit rate corrected for false positives (``score``).

    Texts that are null or have no letters get ``und`` and a score of 0, as do all texts if ``filters`` has no
    languages. Ties, such as for an unknown script, resolve to the more frequent language. The prediction
    depends only on the full, untruncated text, so duplicate rows get the same result. Other columns are
    preserved unless an added column has the same name. Empty input produces empty output.
    """

    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _predict_languages(texts[block], filters)
                for block in slice_by_bytes(texts, _BLOCK_BYTES)
            ]
        )

    return with_struct_fields(
        docs,
        arrow_udf(predict_batch, "lang_pred string, score double")(sanitized_text()),
    )


def _bloom_indices(ngrams: np.ndarray, num_slots: int) -> list[np.ndarray]:
    """Compute each n-gram's slot indices by double hashing. ``num_slots`` must be a power of two."""
    base = (ngrams >> np.uint64(36)).view(np.int64)
    step = (ngrams >> np.uint64(8)).view(np.int64) | 1
    return [(base + i * step) & (num_slots - 1) for i in range(_NUM_HASHES)]


def _hash_ngrams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the hashes and word indices of the n-grams that contain a letter.

    Each word is padded with a space on both sides, and non-letter characters are treated as spaces.
    """
    padded_text = (
        " " + "  ".join(vocabulary.to_numpy(zero_copy_only=False)) + " "
        if len(vocabulary)
        else ""
    )
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    code_points = np.where(is_letter, code_points, ord(" ")).astype(np.uint64)
    word_indices = np.repeat(
        np.arange(len(vocabulary)), pc.utf8_length(vocabulary).to_numpy() + 2
    )
    hashes = np.full(len(code_points) + 1, GOLDEN_RATIO_64)
    has_letter = np.zeros(len(code_points) + 1, bool)
    for offset in range(min(MAX_NGRAM_LENGTH, len(code_points))):
        hashes = chain_hash(hashes[:-1], code_points[offset:])
        has_letter = has_letter[:-1] | is_letter[offset:]
        is_valid = has_letter & (word_indices[: len(hashes)] == word_indices[offset:])
        yield hashes[is_valid], word_indices[offset:][is_valid]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts per language and block, hashing each distinct word only once per block."""
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for block in slice_by_bytes(texts, 2 * _BLOCK_BYTES):
                words = split_words(texts[block])
                word_counts = np.bincount(words.index, minlength=len(words.vocabulary))
                for ngrams, word_indices in _hash_ngrams(words.vocabulary):
                    encoded = pa.array(ngrams.view(np.int64)).dictionary_encode()
                    counts = np.bincount(
                        encoded.indices.to_numpy(), word_counts[word_indices]
                    ).astype(np.int64)
                    columns = [
                        pa.repeat(language, len(counts)),
                        encoded.dictionary,
                        counts,
                    ]
                    yield pa.record_batch(columns, ["lang", "gram", "count"])


def _predict_languages(texts: pa.Array, filters: LanguageBloomFilters) -> pa.Array:
    words = split_words(texts)
    # One column per distinct word: row 0 holds its n-gram count, and the remaining rows its hits per language.
    per_word = np.zeros((1 + len(filters.languages), len(words.vocabulary)), np.float32)
    for ngrams, word_indices in _hash_ngrams(words.vocabulary):
        for counts, weights in zip(per_word, [None, *filters.masks(ngrams).T]):
            counts += np.bincount(word_indices, weights, len(counts))
    per_text = np.array(
        [np.bincount(words.row, counts[words.index], len(texts)) for counts in per_word]
    )

    ngrams = per_text[0]
    false_positive_rates = filters.false_rates[:, None]
    scores = np.clip(
        (per_text[1:] / np.maximum(ngrams, 1) - false_positive_rates)
        / (1 - false_positive_rates),
        0,
        1,
    )
    scores = np.vstack([scores, np.zeros(len(texts))])
    best_indices = np.where(ngrams > 0, scores.argmax(axis=0), len(filters.languages))
    predictions = pa.array([*filters.languages, UNDETERMINED]).take(best_indices)
    return pa.StructArray.from_arrays(
        [predictions, pa.array(scores.max(axis=0))], ["lang_pred", "score"]
    )
