"""Line-level deduplication to remove boilerplate shared by many documents."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    collect_set,
    expr,
    length,
    lit,
    md5,
    posexplode,
    translate,
    unhex,
)

from weatherloom.llm.frames import row_key, salted_join, store, join_findings

TRIM_CHARS = " \t\n\v\f\r"

_SPLIT_LINES_SQL = r"split(coalesce({}, ''), '\n', -1)"


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Remove common lines from ``text``, adding the original line count (``n_lines``) and ``n_dropped``.

    Lines are compared after trimming ASCII whitespace and lowercasing A to Z. If a normalised line has
    at least ``min_length`` characters and appears in at least ``min_documents`` documents, every
    occurrence is removed, including the first. The remaining lines keep their content and order.

    A null or empty text counts as one empty line and is left unchanged; a text with all lines removed
    becomes empty. Rows with the same id and text count as one document and get the same result, even if
    the id is null. Texts may be of any length. Other columns are preserved unless an added column has
    the same name. Empty input produces empty output.

    Counting shuffles only line hashes, and the full texts are shuffled once.
    """
    normalized_line = translate(
        btrim("line", lit(TRIM_CHARS)), ascii_uppercase, ascii_lowercase
    )
    line_hashes = store(
        docs.select(
            row_key().alias("key"),
            posexplode(expr(_SPLIT_LINES_SQL.format("text"))).alias("place", "line"),
        )
        .filter(length(btrim("line", lit(TRIM_CHARS))) >= min_length)
        .select("key", "place", unhex(md5(normalized_line)).alias("hash")),
        "line-hashes",
    )
    doc_counts = line_hashes.select("hash", "key").distinct().groupBy("hash").count()
    common_hashes = doc_counts.filter(col("count") >= min_documents).select("hash")
    dropped_positions = (
        salted_join(line_hashes, common_hashes, "hash", "key")
        .groupBy("key")
        .agg(collect_set("place").alias("dropped"))
    )
    remaining_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), dropped), place -> lines[place])"
    new_columns_sql = f"""transform(array({_SPLIT_LINES_SQL.format("doc.text")}), lines -> named_struct(
        'text', if(dropped IS NULL, doc.text, array_join({remaining_lines_sql}, '\\n')),
        'n_lines', bigint(size(lines)),
        'n_dropped', bigint(coalesce(array_size(dropped), 0))
    ))[0]"""
    return join_findings(
        docs,
        store(dropped_positions, "dropped-lines").hint("merge"),
        row_key(),
        expr(new_columns_sql),
    )
