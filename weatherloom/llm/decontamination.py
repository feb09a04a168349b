"""Finding benchmark passages in a corpus by spaced seeds (Ma, Tromp and Li, 2002), with built-in functions only.

A mask such as ``1101111`` hashes the words at its ones and ignores those at its zeros, so a passage
still gives a hit when some of its words were replaced. The masks are checked to be lossless: wherever
the allowed substitutions fall in a window, some mask fits between them. Each hit is then verified word
by word, on every window that holds it.

The corpus is filtered where it is read, against the benchmark's seeds in blocks of bounded size. Only
the few words around each hit are shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    expr,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    struct,
)

from weatherloom.llm.frames import row_key, salted_join, store, join_findings

# Words are runs of letters, marks and digits. Scripts that are written without spaces count by character.
WORD_PATTERN = r"[\x{3040}-\x{30FF}\x{3400}-\x{9FFF}]|[\p{L}\p{M}\p{N}&&[^\x{3040}-\x{30FF}\x{3400}-\x{9FFF}]]+"


@dataclass(frozen=True)
class SeedConfig:
    """An overlap is ``window`` consecutive words of which at most ``substitutions`` differ; ``masks`` find them."""

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1101111", "110010111")

    def __post_init__(self):
        placed = [
            {shift + place for place, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(hashed.isdisjoint(replaced) for hashed in placed):
                raise ValueError(
                    f"No mask finds a window in which the words {replaced} are replaced."
                )

    @property
    def shortest(self) -> int:
        """The fewest words that any mask spans."""
        return min(map(len, self.masks))


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SeedConfig = SeedConfig(),
    block_seeds: int = 4_000_000,
) -> DataFrame:
    """``docs`` with ``contaminated``, the number of ``overlap_words``, and the ``item_ids`` that they overlap.

    ``benchmark`` has ``item_id`` and ``text``. Case and punctuation are ignored. An item shorter than the
    window must occur whole and unchanged; one that is null or shorter than every mask matches nothing. Of
    items that share a passage the smallest id is named, and an item without an id counts but isn't named.
    A null or empty text is clean, as is every text if the benchmark is empty. Every row, repeated or not, is
    judged on its own whole text, whatever its id. Other columns pass through unless they have the name of an
    added one, and a table without rows gives none.

    The corpus is read once for every ``block_seeds`` distinct seeds of the benchmark, which are broadcast.
    """
    overlaps = find_overlaps(
        docs.select(row_key().alias("key"), "text"), benchmark, seeds, block_seeds
    )
    columns = struct(
        col("overlap_words").isNotNull().alias("contaminated"),
        expr("coalesce(overlap_words, 0) AS overlap_words"),
        expr("coalesce(item_ids, array()) AS item_ids"),
    )
    return join_findings(docs, overlaps, row_key(), columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SeedConfig = SeedConfig()
) -> DataFrame:
    """The rows of ``docs`` that ``flag_contamination`` finds clean, as they are."""
    overlaps = find_overlaps(
        docs.select(row_key().alias("key"), "text"), benchmark, seeds
    )
    rows = docs.select(row_key().alias("key"), struct("*").alias("doc"))
    return rows.join(overlaps, "key", "left_anti").select("doc.*")


def find_overlaps(
    texts: DataFrame,
    benchmark: DataFrame,
    seeds: SeedConfig,
    block_seeds: int = 4_000_000,
) -> DataFrame:
    """Each ``key`` of ``texts`` whose ``text`` overlaps the benchmark, with ``overlap_words`` and ``item_ids``."""
    passages = store(
        _with_seed_context(
            _explode_seeds(benchmark.select("item_id", "text"), seeds), seeds
        )
        .selectExpr(
            "seed", "item_id", "around AS passage", "lead AS passage_lead", "needed"
        )
        .groupBy("seed", "passage", "passage_lead", "needed")
        .agg(F.min("item_id").alias("item_id")),
        "benchmark-seeds",
    )
    known = passages.select("seed").distinct()
    blocks = max(1, math.ceil(known.count() / block_seeds))
    seeded, found = _explode_seeds(texts, seeds), []
    for block in range(blocks):
        wanted = broadcast(known.filter(pmod("seed", lit(blocks)) == block))
        hits = _with_seed_context(seeded.join(wanted, "seed", "left_semi"), seeds)
        site = expr("unhex(md5(concat_ws(' ', string(seed), string(lead), around)))")
        found.append(
            store(
                hits.select(
                    "key", "place", "seed", "around", "lead", site.alias("site")
                ),
                "seed-hits",
            )
        )
    hits = reduce(DataFrame.union, found)

    # A passage that is in very many documents is verified once.
    sites = hits.select("site", "seed", "around", "lead").distinct()
    confirmed = _verify_candidates(salted_join(sites, passages, "seed", "site"), seeds)
    covered = (
        salted_join(hits.select("site", "key", "place"), confirmed, "site", "key")
        .selectExpr("key", "item_id", "place + start AS first", "needed")
        .distinct()
        .selectExpr(
            "key", "item_id", "explode(sequence(first, first + needed - 1)) AS word"
        )
    )
    overlaps = covered.groupBy("key").agg(
        size(collect_set("word")).cast("bigint").alias("overlap_words"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    return store(overlaps, "overlaps")


def _explode_seeds(texts: DataFrame, seeds: SeedConfig) -> DataFrame:
    """A row for each ``place`` in a text's ``words`` and each mask that fits there, with its hash as ``seed``."""
    hashes = []
    for number, mask in enumerate(seeds.masks):
        chosen = ", ".join(
            f"get(words, place + {at})" for at, bit in enumerate(mask) if bit == "1"
        )
        hashes.append(
            f"if(place + {len(mask)} <= size(words), xxhash64({number}, {chosen}), NULL)"
        )
    return (
        texts.withColumn(
            "words", regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0)
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, greatest(size(words) - {seeds.shortest}, 0))) AS place",
        )
        .selectExpr("*", f"explode(array({', '.join(hashes)})) AS seed")
        .filter("seed IS NOT NULL")
    )


def _with_seed_context(seeded: DataFrame, seeds: SeedConfig) -> DataFrame:
    """Add the words ``around`` a seed that a window can reach, ``lead`` of them before it, and a window's length."""
    return seeded.withColumn(
        "lead", least("place", lit(seeds.window - seeds.shortest))
    ).selectExpr(
        "*",
        f"slice(words, place - lead + 1, lead + {seeds.window}) AS around",
        f"least(size(words), {seeds.window}) AS needed",
    )


def _verify_candidates(meetings: DataFrame, seeds: SeedConfig) -> DataFrame:
    """The windows in which a site agrees with a passage, each by its ``start`` relative to the seed."""
    ours = "slice(around, lead + start + 1, needed)"
    theirs = "slice(passage, passage_lead + start + 1, needed)"
    differing = f"size(filter(zip_with({ours}, {theirs}, (a, b) -> a != b), differs -> differs))"
    return (
        meetings.selectExpr(
            "*", "explode(sequence(-least(lead, passage_lead), 0)) AS start"
        )
        .filter(
            "start + needed <= least(size(around) - lead, size(passage) - passage_lead)"
        )
        .filter(f"{differing} <= if(needed < {seeds.window}, 0, {seeds.substitutions})")
        .groupBy("site", "start", "needed")
        .agg(F.min("item_id").alias("item_id"))
    )
