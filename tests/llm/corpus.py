"""Synthetic corpus builders and reference implementations shared by the operator tests."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ka lo mi nu pe ra si to vu we ba de fi go hu".split()

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "id",
    "key",
    "doc",
    "added",
    "row",
    "salt",
    "place",
    "digest",
    "spans",
    "dropped",
    "words",
    "a.b",
    "c`d",
)


def random_words(
    rng: random.Random, count: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    """Generate ``count`` random words of one to three syllables."""
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def random_text(
    rng: random.Random, count: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate a line of ``count`` random words."""
    return " ".join(random_words(rng, count, syllables))


def replace_words(words: Sequence[str], positions: Iterable[int]) -> str:
    """Join ``words`` into a string, replacing those at ``positions`` with placeholders."""
    positions = set(positions)
    return " ".join(
        f"other{position}" if position in positions else word
        for position, word in enumerate(words)
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], id_column: str = "doc_id"
) -> DataFrame:
    """Build a DataFrame with at most three partitions from ``(id, text)`` pairs."""
    schema = pa.schema([(id_column, pa.int64()), ("text", pa.string())])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(3)


def with_conflicting_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and ``extra_columns`` to ``docs``, each with its own name as its value."""
    return docs.select(
        "*", *(lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def assert_conflicting_columns_preserved(rows: Iterable) -> None:
    """Assert that the ``CONFLICTING_COLUMNS`` added by ``with_conflicting_columns`` are present and unchanged."""
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def brute_force_components(
    items: Mapping[int, object], is_link: Callable[[object, object], bool]
) -> set[tuple]:
    """Return each node's id, its degree, the minimum id in its connected component, and whether it has that id."""
    neighbours = {node: set() for node in items}
    for left, right in combinations(items, 2):
        if is_link(items[left], items[right]):
            neighbours[left].add(right)
            neighbours[right].add(left)
    component_ids = {}
    for node in sorted(items):
        stack = [node]
        while stack:
            if (current := stack.pop()) not in component_ids:
                component_ids[current] = node
                stack += neighbours[current]
    return {
        (node, len(neighbours[node]), component_ids[node], component_ids[node] == node)
        for node in items
    }
