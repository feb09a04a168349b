"""Data profiling for the lake and deliveries: volumes, quality metrics and rows dropped by cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    desc,
    lit,
    min_by,
    rint,
    struct,
    when,
    year,
)

from weatherloom.functions import countries
from weatherloom.functions.dates import delivery_date, with_measurement_date
from weatherloom.functions.readings import (
    MAIN_ELEMENTS,
    MISSING_VALUE,
    is_element,
    is_flagged,
)
from weatherloom.functions.text import is_blank, strip
from weatherloom.operators.ranking import ranked_histogram, top_rows, value_at_rank
from weatherloom.operators.staging import count_listings, usable_updates
from weatherloom.schemas import READING_KEY

# A reading that takes more days than this to arrive is late.
LATE_AFTER_DAYS = 7


def yearly_quality(observations: DataFrame) -> DataFrame:
    """Summarize missing values, failed quality checks and missing sources per yearly file."""
    counts = observations.groupBy("file_year").agg(
        *quality_counts(), count_if(is_blank("s_flag")).alias("blank_source_rows")
    )

    def percentage(col_name: str) -> Column:
        # rint rounds half to even, and the halfway values are exactly representable as doubles.
        return rint(col(col_name) * 10_000.0 / col("total_rows")) / 100

    return counts.select(
        "file_year",
        "total_rows",
        "missing_values",
        percentage("missing_values").alias("missing_pct"),
        "sentinel_values",
        "q_flagged_rows",
        percentage("q_flagged_rows").alias("q_flagged_pct"),
        "blank_source_rows",
    )


def delivery_quality(updates: DataFrame) -> DataFrame:
    """Compute quality metrics per delivery date over all delivered rows. Also supports streaming input."""
    return (
        with_measurement_date(updates)
        .withColumn("delivery_date", delivery_date())
        .groupBy("delivery_date")
        .agg(
            *quality_counts(),
            count_if(col("measurement_date").isNull()).alias("bad_date_rows"),
            count_if(
                datediff("delivery_date", "measurement_date") > LATE_AFTER_DAYS
            ).alias("late_rows"),
        )
    )


def top_elements(observations: DataFrame, count: int = 5) -> DataFrame:
    """Return the most frequent elements per yearly file, breaking ties by name."""
    non_null = observations.filter("element IS NOT NULL")
    frequencies = non_null.groupBy("file_year", "element").agg(
        F.count("*").alias("row_count")
    )
    ranked = top_rows(frequencies, ["file_year"], [desc("row_count"), "element"], count)
    return ranked.select("file_year", "place", "element", "row_count")


def element_profile(observations: DataFrame) -> DataFrame:
    """Compute the row count, station count and mean raw value per yearly file and element, before cleaning."""
    return observations.groupBy("file_year", "element").agg(
        F.count("*").alias("row_count"),
        count_distinct("station_id").alias("station_count"),
        avg("data_value").alias("mean_value"),
    )


def lake_inventory(observations: DataFrame) -> DataFrame:
    """Summarize each yearly file's row count, station count, date coverage, and undated and misfiled rows.

    Stations and dates are counted in separate single-column scans, and only distinct dates are parsed.
    """
    day = col("measurement_date")

    def count_rows_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    station_stats = observations.groupBy("file_year").agg(
        F.count("*").alias("row_count"),
        count_distinct("station_id").alias("station_count"),
    )
    date_stats = (
        with_measurement_date(observations.groupBy("file_year", "date").count())
        .groupBy("file_year")
        .agg(
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
            F.count(day).alias("day_count"),
            count_rows_if(col("date").isNull()).alias("undated_rows"),
            count_rows_if(col("date").isNotNull() & day.isNull()).alias(
                "malformed_rows"
            ),
            count_rows_if(year(day) != col("file_year")).alias("misfiled_rows"),
        )
    )
    return station_stats.join(date_stats, "file_year")


def station_list_profile(station_fields: DataFrame) -> DataFrame:
    """Summarize a station list in one row: line counts, and the distinct stations and countries accepted."""
    accepted = col("accepted")
    return station_fields.agg(
        F.count("*").alias("line_count"),
        count_if(accepted).alias("parsed_count"),
        count_if(~accepted).alias("skipped_count"),
        count_distinct(when(accepted, col("station_id"))).alias("station_count"),
        count_distinct(when(accepted, col("country_code"))).alias("country_count"),
    )


def cleaning_funnel(observations: DataFrame, staged_stations: DataFrame) -> DataFrame:
    """Count lake rows by file year and ``fate``: the first rule that excludes them from the fact table, or 'kept'.

    Rows are pre-aggregated by station before joining the station list, so no station can skew the join.
    """
    value = col("data_value")
    drop_reason = (
        when(~countries.is_supported_country().eqNullSafe(True), "other_country")
        .when(
            col("date").isNotNull() & col("measurement_date").isNull(), "malformed_date"
        )
        .when(is_flagged(), "flagged")
        .when(~is_element(*MAIN_ELEMENTS).eqNullSafe(True), "other_element")
        .when(value.isNull(), "null_value")
        .when(value == MISSING_VALUE, "sentinel")
    )
    parsed = with_measurement_date(observations.select("*", countries.country_code()))
    counts = parsed.groupBy(
        "file_year", "station_id", drop_reason.alias("dropped_by")
    ).count()
    outcome = coalesce(
        "dropped_by", when(col("listings").isNull(), "no_station"), lit("kept")
    )
    return (
        counts.join(count_listings(staged_stations), "station_id", "left")
        .withColumn("fate", outcome)
        .groupBy("file_year", "fate")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(
                when(col("fate") == "kept", col("count") * col("listings")).otherwise(0)
            ).alias("fact_rows"),
        )
    )


def orphan_stations(
    staged_measurements: DataFrame, staged_stations: DataFrame, raw_stations: DataFrame
) -> DataFrame:
    """Find stations whose clean readings are dropped because the station is unlisted or filtered out in staging."""
    station_totals = staged_measurements.groupBy("station_id").agg(
        F.count("*").alias("lost_rows"),
        F.min("measurement_date").alias("first_date"),
        F.max("measurement_date").alias("last_date"),
    )
    listed_ids = raw_stations.select(
        "station_id", lit("filtered_out").alias("reason")
    ).distinct()
    staged_ids = staged_stations.select(
        "station_id", lit(True).alias("is_usable")
    ).distinct()
    # Spark would push an anti join below the aggregation, joining every reading instead of one row per station.
    return (
        station_totals.join(staged_ids, "station_id", "left")
        .filter("is_usable IS NULL")
        .join(listed_ids, "station_id", "left")
        .select(
            "station_id",
            countries.country_code(),
            coalesce("reason", lit("not_listed")).alias("reason"),
            "lost_rows",
            "first_date",
            "last_date",
        )
    )


def flag_rates(measurements: DataFrame) -> DataFrame:
    """Compute the fraction of flagged rows and the most frequent flag per country, source and main element."""
    keys = ["country_code", "source", "element"]
    flag_counts = (
        measurements.filter(is_element(*MAIN_ELEMENTS))
        .groupBy("country_code", "element", "s_flag", "q_flag")
        .count()
        .withColumn("source", coalesce(strip("s_flag"), lit("")))
        .withColumn("flag", when(is_flagged(), strip("q_flag")))
        .groupBy(*keys, "flag")
        .agg(F.sum("count").alias("rows"))
    )
    has_flag = col("flag").isNotNull()
    flagged_rows = F.sum(when(has_flag, col("rows")).otherwise(0))
    return flag_counts.groupBy(*keys).agg(
        F.sum("rows").alias("row_count"),
        flagged_rows.alias("flagged_rows"),
        (flagged_rows / F.sum("rows")).alias("flagged_share"),
        min_by("flag", when(has_flag, struct(-col("rows"), "flag"))).alias("top_flag"),
    )


def delivery_latency(updates: DataFrame) -> DataFrame:
    """Summarize first-arrival latency in days by country, including the exact median and 95th percentile."""
    first_arrivals = (
        usable_updates(updates)
        .groupBy(*READING_KEY)
        .agg(F.min("received_at").alias("received_at"))
    )
    lags = first_arrivals.select(
        countries.country_code(),
        datediff(delivery_date(), "measurement_date").alias("lag"),
    )

    def count_keys_if(condition: Column) -> Column:
        return F.sum(when(condition, col("frequency")).otherwise(0))

    return (
        ranked_histogram(lags, ["country_code"], "lag")
        .groupBy("country_code")
        .agg(
            F.sum("frequency").alias("key_count"),
            value_at_rank("lag", col("group_size") / 2).alias("median_lag"),
            value_at_rank("lag", col("group_size") * 95 / 100).alias("p95_lag"),
            F.max("lag").alias("max_lag"),
            count_keys_if(col("lag") > LATE_AFTER_DAYS).alias("late_keys"),
            count_keys_if(col("lag") < 0).alias("future_keys"),
        )
    )


def load_balance(existing: DataFrame, appended: DataFrame) -> DataFrame:
    """Count a load's existing and appended measurements, and distinct stations across both, by country and year."""
    is_appended = col("added")
    combined = existing.withColumn("added", lit(False)).unionByName(
        appended.withColumn("added", lit(True))
    )
    return combined.groupBy(
        "country_code", year("measurement_date").alias("measurement_year")
    ).agg(
        count_if(~is_appended).alias("rows_before"),
        count_if(is_appended).alias("rows_appended"),
        count_distinct("station_id").alias("station_count"),
    )


def quality_counts() -> list[Column]:
    """Return aggregates that count all observations, null values, missing-value sentinels and flagged rows."""
    return [
        F.count("*").alias("total_rows"),
        count_if(col("data_value").isNull()).alias("missing_values"),
        count_if(col("data_value") == MISSING_VALUE).alias("sentinel_values"),
        count_if(is_flagged()).alias("q_flagged_rows"),
    ]
