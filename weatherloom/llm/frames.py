"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from weatherloom.session import scratch_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8("text"), lit(""))


def row_struct_without_text() -> Column:
    """Pack all columns into a struct, setting ``text`` to null and preserving the field order."""
    return struct("*").withField("text", lit(None).cast("string"))


def row_key() -> Column:
    """Build a null-safe join key from ``doc_id`` and a hash of ``text``."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager shuffle cleanup, so each job's shuffle files are deleted as soon as it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` in the shared scratch folder, where it survives executor loss, and read it back."""
    return materialize_at(df, scratch_folder(df.sparkSession, label))


def materialize_at(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path``, which must not already exist, and read it back."""
    spark = df.sparkSession
    with freeing_shuffles(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by lowest hash of the unique ``key``, pre-filtering map-side to about twice that."""
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(xxhash64(key) / 2.0**64 + 0.5 <= fraction)
        .orderBy(xxhash64(key), key)
        .limit(max_rows)
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, join_key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` with ``lookup``, salting the join key to spread skewed keys across all shuffle partitions.

    Each lookup row is replicated only for the salts that its key has in ``df``, so a rare key needs just one copy.
    """
    salted = df.withColumn(
        "salt", pmod(xxhash64(salt_by), lit(get_shuffle_partitions(df.sparkSession)))
    )
    salted_lookup = salted.select(join_key, "salt").distinct().join(lookup, join_key)
    return salted.join(salted_lookup, [join_key, "salt"], how).drop("salt")


def join_findings(
    docs: DataFrame, findings: DataFrame, join_key: Column, new_columns: Column
) -> DataFrame:
    """Left join ``docs`` with ``findings`` and add the fields of the struct ``new_columns`` as columns.

    ``findings`` must have a unique ``key`` column to match against ``join_key``. ``new_columns`` may reference
    columns of ``findings``, which are null for unmatched documents, and document columns as ``doc.<name>``.
    """
    joined = docs.select(struct("*").alias("doc"), join_key.alias("key")).join(
        findings, "key", "left"
    )
    return flatten_structs(joined.select("doc", new_columns.alias("added")))


def with_struct_fields(docs: DataFrame, new_columns: Column) -> DataFrame:
    """Add the fields of the struct ``new_columns`` to ``docs`` as top-level columns."""
    return flatten_structs(
        docs.select(struct("*").alias("doc"), new_columns.alias("added"))
    )


def flatten_structs(df: DataFrame) -> DataFrame:
    """Flatten the ``doc`` and ``added`` structs into columns. On a name collision, ``added`` takes precedence."""
    added_names = {name.lower() for name in df.schema["added"].dataType.names}
    passthrough_names = [
        name
        for name in df.schema["doc"].dataType.names
        if name.lower() not in added_names
    ]
    return df.select(
        *(col("doc")[name].alias(name) for name in passthrough_names), "added.*"
    )
