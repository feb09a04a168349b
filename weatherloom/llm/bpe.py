"""Byte-level BPE using a tokenization automaton (Berglund, Martens and van der Merwe, CIAA 2024).

The automaton is a DFA with token-labeled transitions that accepts exactly the token sequences BPE can
produce. It starts as a single state that allows every byte. Each merge of ``u`` and ``v`` then adds
a transition ``uv`` alongside every path ``u``, ``v``, and a new state after ``u`` with no transition
on ``v``. Every word corresponds to exactly one path, so encoding follows transitions without ranking or
merging pairs, and decoding concatenates the labels along a path.

Both are narrow transformations and need no shuffle. The size of the lookup tables depends only on the
vocabulary, and they are compiled on the executors, once per Python worker.
"""

from __future__ import annotations

import json
import sys
import unicodedata
import zlib
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType
from tokenizers.pre_tokenizers import ByteLevel

from weatherloom.llm.arrays import slice_by_bytes, concat_bytes
from weatherloom.llm.frames import (
    flatten_structs,
    row_struct_without_text,
    sanitized_text,
)

# The pre-tokenization regex that byte-level tokenizers use to split text into words.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ID_BYTES = 4

# Limits of the per-task encoding cache: maximum number of entries and maximum word length.
_REMEMBERED_WORDS = 300_000
_REMEMBERED_LENGTH = 64

# The tokenizer format stores printable bytes as is and maps the rest to code points starting at U+0100.
_CODE_POINT_TO_BYTE = dict(
    enumerate(
        (
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ),
        256,
    )
)


@dataclass(frozen=True)
class Automaton:
    """Lookup tables of a tokenization automaton.

    Almost any token can follow any other, so each state stores only its excluded transitions, as sorted
    ``gaps`` that alternate between the start and end of a token range. The target state depends only on the
    token, and is the slice of ``gaps`` from ``states[token]`` to ``states[token + 1]``. Tokens are
    reindexed to keep the number of ranges small; ``ids`` maps each index to its packed vocabulary id.

    ``steps`` maps ``node + byte`` to a child node in the token trie, ``longest`` maps a node to the longest
    token matched on the path to it, and ``shorter`` maps a token to its longest proper prefix token, or -1.
    """

    gaps: array = field(default_factory=lambda: array("i"))
    states: array = field(default_factory=lambda: array("q", [0]))
    ids: list[bytes] = field(default_factory=list)
    lengths: list[int] = field(default_factory=list)
    steps: dict[int, int] = field(default_factory=dict)
    longest: dict[int, int] = field(default_factory=dict)
    shorter: list[int] = field(default_factory=list)

    def encode(self, word: bytes) -> bytes:
        """Return the packed token ids along the unique path for ``word``.

        Uses longest-match search with backtracking. Each prefix also has a unique path, so no position is reached twice.
        """
        gaps = self.gaps
        states = self.states
        lengths = self.lengths
        get_child = self.steps.get
        path = []
        pos = 0
        size = len(word)
        low = 0
        high = 0
        while pos < size:
            node, end = 0, pos
            while end < size and (child := get_child(node + word[end])):
                node, end = child, end + 1
            token = self.longest[node]
            while bisect_right(gaps, token, low, high) & 1:
                while (token := self.shorter[token]) < 0:
                    token = path.pop()
                    pos -= lengths[token]
                    low, high = states[path[-1] : path[-1] + 2] if path else (0, 0)
            path.append(token)
            pos = pos + lengths[token]
            low = states[token]
            high = states[token + 1]
        return b"".join([self.ids[token] for token in path])


def compile_merges(
    vocabulary: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
) -> Automaton:
    """Compile ``merges`` into an automaton. Each merge must create a new token from single bytes or earlier tokens."""
    _validate_merges(vocabulary, merges)
    alphabet = [bytes([byte]) for byte in range(256)]
    extensions: dict[bytes, list[bytes]] = {token: [] for token in alphabet}
    for left, right in merges:
        extensions[left].append(left + right)
        extensions[left + right] = []

    # A state that excludes a token also excludes its right extensions from later merges. In preorder
    # these directly follow the token, latest merge first, forming a contiguous range up to its range end.
    preorder, stack = [], alphabet[::-1]
    while stack:
        preorder.append(stack.pop())
        stack += extensions[preorder[-1]]
    indices = {token: index for index, token in enumerate(preorder)}
    range_ends = {}
    for token in reversed(preorder):
        range_ends[token] = (
            range_ends[extensions[token][0]]
            if extensions[token]
            else indices[token] + 1
        )

    state_after = dict.fromkeys(alphabet, array("i"))
    transitions = {token: indices[token] for token in alphabet}
    for left, right in merges:
        # Earlier merges can make this merge unreachable, in which case its token gets no transition.
        if (
            left in transitions
            and right in transitions
            and not bisect_right(state_after[left], indices[right]) & 1
        ):
            transitions[left + right] = indices[left + right]
        state_after[left + right] = state_after[right]
        state_after[left] = _exclude_transitions(
            state_after[left], indices[right], range_ends[right]
        )
        range_ends[left] = indices[left + right]

    automaton = Automaton()
    for token in preorder:
        automaton.gaps.extend(state_after[token])
        automaton.states.append(len(automaton.gaps))
        automaton.ids.append(vocabulary[token].to_bytes(ID_BYTES, "little"))
        automaton.lengths.append(len(token))
        node = 0
        for end, byte in enumerate(token, 1):
            longest_prefix = automaton.longest.get(node, -1)
            node = automaton.steps.setdefault(
                node + byte, 256 * (len(automaton.steps) + 1)
            )
            automaton.longest[node] = transitions.get(token[:end], longest_prefix)
        automaton.shorter.append(longest_prefix)
    return automaton


def _validate_merges(
    vocabulary: Iterable[bytes], merges: Iterable[tuple[bytes, bytes]]
) -> None:
    tokens = {bytes([byte]) for byte in range(256)}
    for left, right in merges:
        if left not in tokens or right not in tokens or left + right in tokens:
            raise ValueError(
                f"The merge of {left!r} and {right!r} doesn't make a new token of earlier ones."
            )
        tokens.add(left + right)
    tokens.difference_update(vocabulary)
    if tokens:
        raise ValueError(f"The vocabulary lacks {min(tokens)!r}.")


def _exclude_transitions(gaps: array, start: int, stop: int) -> array:
    """Return a copy of a state that also excludes the transitions in ``[start, stop)``."""
    low = bisect_left(gaps, start)
    high = bisect_right(gaps, stop)
    return (
        gaps[:low]
        + array("i", [start] * (low % 2 == 0) + [stop] * (high % 2 == 0))
        + gaps[high:]
    )


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer's compressed JSON ``source`` and its ``special`` tokens, which are matched before pre-tokenization.

    ``unassigned`` holds recently added Unicode letters and digits that the reference pre-tokenizer treats as symbols.
    The lookup tables need far more memory than the source, so they are compiled lazily in each process that uses them.
    """

    source: bytes = field(repr=False)
    special: dict[str, int]
    unassigned: frozenset[str]

    @property
    def automaton(self) -> Automaton:
        """The automaton compiled from the merge rules."""
        return _load_tokenizer_tables(self.source)[0]

    @property
    def labels(self) -> pa.Array:
        """Token bytes indexed by id, with a trailing empty entry for unknown ids."""
        return _load_tokenizer_tables(self.source)[1]


def load_tokenizer(path: str) -> Tokenizer:
    """Load and validate a plain byte-level BPE ``tokenizer.json``. Truncation, padding and templates are ignored."""
    with open(path, "rb") as file:
        source = file.read()
    config = json.loads(source)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("BPE", "ByteLevel", True)
        or any(
            [
                config["normalizer"],
                pre_tokenizer["add_prefix_space"],
                *map(model.get, unsupported_options),
            ]
        )
        or any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    _validate_merges(map(_token_to_bytes, model["vocab"]), _parse_merges(model))
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    del config, model
    return Tokenizer(zlib.compress(source), special_tokens, _find_unassigned_chars())


def encode(
    docs_df: DataFrame, tokenizer: Tokenizer, round_trip: bool = False
) -> DataFrame:
    """Tokenize documents, replacing ``text`` with ``token_ids`` packed as little-endian unsigned 32-bit integers.

    If ``round_trip`` is set, the ids are also decoded into a ``decoded`` column. Null or empty text yields no ids.
    Each row is encoded independently and without truncation, regardless of its id or any duplicates. Other columns
    pass through unless a result column of the same name overwrites them. Empty input produces an empty DataFrame.
    """
    input_df = docs_df.select(
        row_struct_without_text().alias("doc"), sanitized_text().alias("text")
    )
    added_schema = StructType.fromDDL(
        "token_ids binary, decoded string" if round_trip else "token_ids binary"
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(tokenizer)
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                ids = pa.array(
                    [encoder.encode(text) for text in batch["text"][chunk].to_pylist()],
                    pa.binary(),
                )
                fields = (
                    [ids, _decode_packed_ids(ids, tokenizer.labels)]
                    if round_trip
                    else [ids]
                )
                columns = [
                    batch["doc"][chunk],
                    pa.StructArray.from_arrays(fields, added_schema.names),
                ]
                yield pa.record_batch(columns, ["doc", "added"])

    return flatten_structs(
        input_df.mapInArrow(
            encode_batches,
            StructType([input_df.schema["doc"]]).add("added", added_schema),
        )
    ).drop("text")


def decode(tokenizer: Tokenizer, ids: Column | str) -> Column:
    """Decode packed ``ids`` to text. Nulls and unknown ids decode to an empty string, and invalid UTF-8 to U+FFFD."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labels = tokenizer.labels
        for packed_ids in batches:
            packed_ids = packed_ids.fill_null(b"")
            yield pa.concat_arrays(
                [
                    _decode_packed_ids(packed_ids[chunk], labels)
                    for chunk in slice_by_bytes(packed_ids)
                ]
            )

    return arrow_udf(decode_batches, "string")(ids)


@lru_cache(maxsize=2)
def _load_tokenizer_tables(source: bytes) -> tuple[Automaton, pa.Array]:
    config = json.loads(zlib.decompress(source))
    vocabulary = {
        _token_to_bytes(token): token_id
        for token, token_id in config["model"]["vocab"].items()
    }
    automaton = compile_merges(vocabulary, list(_parse_merges(config.pop("model"))))
    id_to_token = {token_id: token for token, token_id in vocabulary.items()}
    id_to_token |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return automaton, pa.array(
        [id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 2)],
        pa.binary(),
    )


def _parse_merges(model: Mapping) -> Iterator[tuple[bytes, bytes]]:
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return ((_token_to_bytes(left), _token_to_bytes(right)) for left, right in pairs)


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


def _decode_packed_ids(packed_ids: pa.Array, labels: pa.Array) -> pa.Array:
    data, offsets = concat_bytes(packed_ids)
    if (offsets % ID_BYTES).any():
        raise ValueError(f"Packed ids take {ID_BYTES} bytes each.")
    token_bytes = labels.take(np.minimum(data.view("<u4"), len(labels) - 1))
    texts = pc.binary_join(
        pa.ListArray.from_arrays(offsets // ID_BYTES, token_bytes), b""
    )
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )


def _find_unassigned_chars() -> frozenset[str]:
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    alphanumerics = (match[0] for match in regex.finditer(r"[\p{L}\p{N}]", all_chars))
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return frozenset(
        char
        for char in alphanumerics
        if unicodedata.category(char) == "Cn" and len(pre_tokenize("!" + char)) == 1
    )


class _Encoder(dict):
    """Splits text into words and encodes them as packed token ids, caching the result for each word."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.automaton = tokenizer.automaton
        self.word = regex.compile(PRETOKENIZER_PATTERN)
        longest_first = sorted(tokenizer.special, key=len, reverse=True)
        self.special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

    def __missing__(self, word: str) -> bytes:
        ids = self.automaton.encode(word.encode())
        if len(self) >= _REMEMBERED_WORDS:
            self.clear()
        if len(word) <= _REMEMBERED_LENGTH:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        parts = self.special.split(text)
        parts[::2] = [
            b"".join(map(self.__getitem__, self._words(part))) for part in parts[::2]
        ]
        parts[1::2] = [
            self.tokenizer.special[token].to_bytes(ID_BYTES, "little")
            for token in parts[1::2]
        ]
        return b"".join(parts)

    def _words(self, text: str) -> list[str]:
        unassigned = self.tokenizer.unassigned
        if text.isascii() or unassigned.isdisjoint(text):
            return self.word.findall(text, concurrent=False)
        masked_text = "".join("!" if char in unassigned else char for char in text)
        return [
            text[match.start() : match.end()]
            for match in self.word.finditer(masked_text)
        ]
