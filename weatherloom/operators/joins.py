"""Join helpers that keep tasks balanced under key skew or high fan-out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence

from weatherloom.sizes import estimated_bytes, fits_broadcast

# Maximum estimated lookup size per partition for a shuffle hash join.
_MAX_HASH_JOIN_BYTES = 16 * 2**20


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    df_bytes: int | None = None,
) -> DataFrame:
    """Inner or left join ``df`` to a smaller ``lookup``, handling skewed join keys.

    The lookup is broadcast if it is small enough. Otherwise the join key is salted with a hash of the
    ``spread_by`` columns, which is deterministic across task retries and allows filter pushdown. There
    is one salt per shuffle partition, capped so that the replicated lookup stays within half the size of
    ``df`` and fits in task memory. No downstream step can reuse the salted partitioning, so adaptive query
    execution (AQE) can always split a partition that is still skewed, such as one full of duplicate rows.

    A shuffle hash join builds on the lookup side and streams ``df``, so task memory doesn't grow with
    ``df``. A sort-merge join, which can spill, is used only if the lookup partitions are too large. Pass
    ``df_bytes`` if ``df`` comes from a join, as Spark estimates a join's size as the product of both sides.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(on), how)
    num_partitions = _shuffle_partitions(df)
    lookup_bytes = estimated_bytes(lookup)
    budget_bytes = min(
        (df_bytes or estimated_bytes(df)) // 2, _MAX_HASH_JOIN_BYTES * num_partitions
    )
    num_salts = min(num_partitions, max(2, budget_bytes // (lookup_bytes + 1)))
    salted = df.withColumn("_salt", pmod(F.hash(*spread_by), lit(num_salts)))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    if lookup_bytes * num_salts <= _MAX_HASH_JOIN_BYTES * num_partitions:
        replicated_lookup = replicated_lookup.hint("shuffle_hash")
    return salted.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def repartition_for_fanout(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition ``df`` by ``keys`` ahead of a fan-out join.

    AQE sizes tasks by their input, so it would coalesce these rows into far too few partitions. An
    explicit partition count prevents that.
    """
    return df.repartition(_shuffle_partitions(df), *keys)


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
