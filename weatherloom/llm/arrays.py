"""Executor-side NumPy and Arrow helpers shared by the corpus operators."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded words in text order, each with its ``index`` in ``vocabulary`` and its source ``row``."""

    vocabulary: pa.Array
    index: np.ndarray
    row: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word in the vocabulary."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )


def split_words(texts: pa.Array) -> Words:
    """Lowercase the texts and split them on whitespace."""
    token_lists = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    tokens = token_lists.flatten()
    is_word = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_word).dictionary_encode()
    row_indices = pc.list_parent_indices(token_lists).filter(is_word)
    return Words(encoded.dictionary, encoded.indices.to_numpy(), row_indices.to_numpy())


def slice_by_bytes(values: pa.Array, chunk_bytes: int = 2**20) -> list[slice]:
    """Return slices of about ``chunk_bytes`` each to bound task memory. Individual strings are never split."""
    sizes = pc.binary_length(values).to_numpy() + 64
    starts = np.flatnonzero(run_start_mask((np.cumsum(sizes) - sizes) // chunk_bytes))
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(values)])
    ]


def concat_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values, and their start offsets followed by the final end offset."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i``."""
    counts = counts.astype(np.int64)
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def chain_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine each sequence's 64-bit hash with its next value and return the updated hashes."""
    mixed = (hashes ^ values) * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    return mixed * GOLDEN_RATIO_64
