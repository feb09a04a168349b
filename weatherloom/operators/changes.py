"""Change detection, deduplication and upserts against existing data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc,
    expr,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from weatherloom.functions.countries import country_code
from weatherloom.functions.readings import is_flagged
from weatherloom.operators.joins import join_lookup
from weatherloom.operators.ranking import first_row
from weatherloom.operators.staging import count_listings
from weatherloom.schemas import READING_KEY
from weatherloom.session import materialize
from weatherloom.sizes import input_bytes

# A key is hot if its row count, estimated from a sample, reaches this threshold and it is among the most frequent.
HOT_KEY_ROWS = 10_000
_SAMPLED_SHARE, _COMMONEST = 0.001, 1_000

# Maximum number of 64-bit words in the ``split_join_candidates`` Bloom filter, in total and per day.
_FILTER_WORDS, _WORDS_PER_DAY = 2**20, 2**9

_STATION_NUMERIC_COLUMNS = ("latitude", "longitude", "elevation_m")
_STATION_ATTRIBUTES = (*_STATION_NUMERIC_COLUMNS, "station_name")


def latest_first() -> list[Column]:
    """Return the sort order that ranks a key's deliveries newest first. Rows without delivery metadata sort last."""
    return [desc("received_at"), desc("update_id")]


def latest_deliveries(updates: DataFrame) -> DataFrame:
    """Return the latest delivery for each station, day and element."""
    return first_row(updates, READING_KEY, latest_first())


def exclude_loaded_keys(
    batch: DataFrame, loaded: DataFrame, handle_skew: bool = True
) -> DataFrame:
    """Return the batch rows whose station, day and element are not in ``loaded``. Element matching is null-safe.

    Each side is shuffled at most once, and loaded keys are deduplicated map-side first. Hot keys are detected
    by sampling, and their batch rows use a broadcast anti join to avoid the shuffle. Sampling affects only
    the join strategy, never the result. ``handle_skew`` can be disabled for a batch with one row per key.
    """
    key_hash = xxhash64(*READING_KEY)
    hot_keys = (
        _find_hot_keys(batch.select(key_hash.alias("key"))) if handle_skew else []
    )
    if not hot_keys:
        return _anti_join(batch, _distinct_keys(loaded))
    non_skewed_rows = _anti_join(
        batch.filter(~key_hash.isin(hot_keys)), _distinct_keys(loaded)
    )
    loaded_hot_keys = broadcast(_distinct_keys(loaded.filter(key_hash.isin(hot_keys))))
    return non_skewed_rows.union(
        _anti_join(batch.filter(key_hash.isin(hot_keys)), loaded_hot_keys)
    )


def split_join_candidates(
    df: DataFrame, readings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches and definite non-matches for the keys in ``readings``.

    Only possible matches need an exact join. The split uses a broadcast Bloom filter of bounded size. The filter
    is bucketed by day, so recent days, which receive most updates, don't saturate the words used by other days.
    """
    key_hash = f"xxhash64({', '.join(READING_KEY)})"
    word_offset = f"bigint(unix_date(measurement_date)) * {_WORDS_PER_DAY} + pmod({key_hash}, {_WORDS_PER_DAY})"
    word_index = expr(f"pmod({word_offset}, {_FILTER_WORDS})")
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (32, 40, 48)
    )
    bloom_filter = readings.groupBy(word_index.alias("_word")).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    joined = df.join(
        broadcast(materialize(bloom_filter, "reading-filter")),
        word_index == col("_word"),
        "left",
    )
    might_match = expr(f"_bits IS NOT NULL AND (({bitmask}) & ~_bits) = 0")
    return joined.filter(might_match).select(*df.columns), joined.filter(
        ~might_match
    ).select(*df.columns)


def upsert_latest(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates``, which must have one row per key, replacing all ``existing`` rows with the same key.

    An existing row from a later delivery takes precedence, so the upsert is idempotent and independent
    of how deliveries are batched or ordered.
    """
    existing = existing.selectExpr(*updates.columns)
    latest_updates = latest_deliveries(
        updates.union(existing.filter("update_id IS NOT NULL"))
    )
    return exclude_readings(existing.filter("update_id IS NULL"), updates).unionByName(
        latest_updates
    )


def exclude_readings(df: DataFrame, readings: DataFrame) -> DataFrame:
    """Drop rows of ``df`` whose key is in the much smaller ``readings``. Hot keys are spread across many tasks."""
    keys = readings.select(*READING_KEY, lit(True).alias("is_replaced"))
    return (
        look_up_readings(df, keys).filter("is_replaced IS NULL").selectExpr(*df.columns)
    )


def look_up_readings(df: DataFrame, readings: DataFrame) -> DataFrame:
    """Left join ``df`` to the much smaller ``readings`` on the reading key."""
    return join_lookup(
        df, readings, READING_KEY, ["data_value", "obs_time"], "left", input_bytes(df)
    )


def merge_stations(old: DataFrame, new: DataFrame) -> DataFrame:
    """Merge two station lists into one row per station, with a ``status``: added, retired, changed or unchanged.

    Retired stations keep their old attributes, so that their historical readings still join to a station.
    """
    joined = _deduplicate_stations(old, "before").join(
        _deduplicate_stations(new, "after"), "station_id", "full"
    )
    status = (
        when(isnull("before"), "added")
        .when(isnull("after"), "retired")
        .when(col("before") == col("after"), "unchanged")
        .otherwise("changed")
    )
    attributes = (
        expr(f"coalesce(after, before).{name} AS {name}")
        for name in _STATION_ATTRIBUTES
    )
    return joined.select(
        "station_id", country_code(), *attributes, status.alias("status")
    )


def relisted_stations(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each ``station_id`` whose row count or column values differ between two station lists."""
    signed = before.withColumn("sign", lit(-1)).union(after.withColumn("sign", lit(1)))
    count_deltas = signed.groupBy(*before.columns).agg(F.sum("sign").alias("balance"))
    return count_deltas.filter("balance != 0").select("station_id").distinct()


def find_affected_stations(
    staged_measurements: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Find stations whose fact rows change when the staged list ``before`` is replaced by the merged list ``after``.

    Each row has a ``change_type`` ('entered', 'left' or 'restated'), the fact row counts before and
    after, and the station's new attributes. NaN and null are treated as equal.
    """
    nan_to_null = {
        name: expr(f"nanvl({name}, NULL)") for name in _STATION_NUMERIC_COLUMNS
    }
    reading_counts = staged_measurements.groupBy("station_id").agg(
        count("*").alias("readings")
    )
    return (
        relisted_stations(
            before.withColumns(nan_to_null), after.withColumns(nan_to_null)
        )
        .join(reading_counts, "station_id")
        .join(count_listings(before), "station_id", "left")
        .join(after, "station_id", "left")
        .selectExpr(
            "station_id",
            "CASE WHEN listings IS NULL THEN 'entered' WHEN station_name IS NULL THEN 'left' ELSE 'restated' END"
            " AS change_type",
            "readings * coalesce(listings, 0) AS rows_before",
            "if(station_name IS NULL, 0, readings) AS rows_after",
            "station_name",
            *_STATION_NUMERIC_COLUMNS,
        )
    )


def republication_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the readings that a republished yearly file adds, removes or changes.

    A reading has changed if its set of (value, quality flag) pairs differs, ignoring duplicates and order.
    Both sides are counted per pair, which avoids joining a key's rows or collecting them into a list.
    """
    key_columns = ["file_year", "station_id", "date", "element"]

    def prepare_side(df: DataFrame, is_new: bool) -> DataFrame:
        flag = when(is_flagged(), col("q_flag")).alias("flag")
        return df.dropna(subset=key_columns).select(
            *key_columns, "data_value", flag, lit(is_new).alias("is_new")
        )

    pair_counts = (
        prepare_side(old, False)
        .union(prepare_side(new, True))
        .groupBy(*key_columns, "data_value", "flag")
        .agg(
            expr("count_if(NOT is_new) AS old_rows"),
            expr("count_if(is_new) AS new_rows"),
        )
    )
    change_type = "CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END"
    return (
        pair_counts.groupBy(*key_columns)
        .agg(
            F.sum("old_rows").alias("old_rows"),
            F.sum("new_rows").alias("new_rows"),
            expr("bool_or(least(old_rows, new_rows) = 0) AS differs"),
        )
        .filter("differs")
        .selectExpr(
            *key_columns, f"{change_type} AS change_type", "old_rows", "new_rows"
        )
    )


def _find_hot_keys(keys: DataFrame) -> list[int]:
    sample_counts = keys.sample(_SAMPLED_SHARE, seed=0).groupBy("key").count()
    hot_keys = sample_counts.filter(
        col("count") >= HOT_KEY_ROWS * _SAMPLED_SHARE
    ).orderBy(desc("count"))
    return [row.key for row in hot_keys.take(_COMMONEST)]


def _element_key() -> Column:
    """Encode ``element`` as a non-null join key, so that the join can reuse the partitioning from ``distinct``."""
    return expr("coalesce(concat('=', element), '')")


def _distinct_keys(loaded: DataFrame) -> DataFrame:
    keys = loaded.select("station_id", "measurement_date", _element_key())
    return keys.toDF("loaded_station", "loaded_date", "loaded_element").distinct()


def _anti_join(batch: DataFrame, keys: DataFrame) -> DataFrame:
    same_station_and_date = expr(
        "station_id = loaded_station AND measurement_date = loaded_date"
    )
    return batch.join(
        keys,
        same_station_and_date & (_element_key() == col("loaded_element")),
        "left_anti",
    )


def _deduplicate_stations(stations: DataFrame, name: str) -> DataFrame:
    nan_to_null = (
        f"nanvl({column}, NULL) AS {column}" for column in _STATION_NUMERIC_COLUMNS
    )
    sort_order = [asc_nulls_last(column) for column in _STATION_ATTRIBUTES]
    deduplicated = first_row(
        stations.selectExpr("station_id", *nan_to_null, "station_name"),
        ["station_id"],
        sort_order,
    )
    return deduplicated.select("station_id", struct(*_STATION_ATTRIBUTES).alias(name))
