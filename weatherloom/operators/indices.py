"""Climate indices: yearly temperature and rainfall metrics, snow seasons and precipitation statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    expr,
    lit,
    make_date,
    when,
)

from weatherloom.functions.countries import country_code
from weatherloom.functions.dates import with_month
from weatherloom.functions.readings import exact_sum, to_tenths
from weatherloom.operators.ranking import ranked_histogram, value_at_rank
from weatherloom.operators.series import COMPLETE_TOTAL_DAYS, station_date_window

# Standard climate index thresholds, in degrees Celsius and millimetres.
FREEZING = 0
SUMMER_DAY = 25
TROPICAL_NIGHT = 20
DEGREE_DAY_BASE = 18
WET_DAY = 1


def temperature_indices(daily_df: DataFrame) -> DataFrame:
    """Compute frost days, ice days, summer days, tropical nights and degree days per station and year.

    Only days with both temperatures are included. Incomplete years are not extrapolated.
    """
    tmax, tmin = col("tmax"), col("tmin")
    # Daily mean minus the base, in twentieths of a degree: a whole number, so its sum is exact.
    deviation = to_tenths("tmax") + to_tenths("tmin") - 20 * DEGREE_DAY_BASE
    return (
        with_month(daily_df.filter(tmax.isNotNull() & tmin.isNotNull()))
        .groupBy("station_id", "measurement_year")
        .agg(
            count("*").cast("int").alias("day_count"),
            _count_days(tmin < FREEZING).alias("frost_days"),
            _count_days(tmax < FREEZING).alias("ice_days"),
            _count_days(tmax > SUMMER_DAY).alias("summer_days"),
            _count_days(tmin > TROPICAL_NIGHT).alias("tropical_nights"),
            (F.sum(when(deviation < 0, -deviation).otherwise(0)) / 20).alias(
                "heating_degree_days"
            ),
            (F.sum(when(deviation > 0, deviation).otherwise(0)) / 20).alias(
                "cooling_degree_days"
            ),
        )
    )


def precipitation_indices(daily_df: DataFrame) -> DataFrame:
    """Compute each station's yearly total, wet days, one-day and five-day maxima, and longest dry spell.

    Five-day sums and dry spells never span a missing reading or a year boundary.
    """
    year_window = station_date_window("measurement_year")
    date_col = col("measurement_date")
    is_wet = col("prcp") >= WET_DAY

    def is_consecutive(lag_days: int) -> Column:
        return datediff(
            date_col, F.lag(date_col, lag_days).over(year_window)
        ).eqNullSafe(lag_days)

    five_day_sum = (
        sum(
            (F.lag(to_tenths("prcp"), lag).over(year_window) for lag in range(1, 5)),
            to_tenths("prcp"),
        )
        / 10
    )
    prcp_df = with_month(daily_df.filter(col("prcp").isNotNull())).withColumns(
        {
            "five_days": when(is_consecutive(4), five_day_sum),
            "spell_break": when(is_wet, date_col).when(
                ~is_consecutive(1), date_sub(date_col, 1)
            ),
        }
    )
    last_break_date = F.max("spell_break").over(
        year_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        prcp_df.withColumn("dry_spell", datediff(date_col, last_break_date))
        .groupBy("station_id", "measurement_year")
        .agg(
            count("*").cast("int").alias("day_count"),
            exact_sum("prcp").alias("total_prcp"),
            _count_days(is_wet).alias("wet_days"),
            F.max("prcp").alias("max_one_day"),
            F.max("five_days").alias("max_five_days"),
            F.max("dry_spell").alias("longest_dry_spell"),
        )
    )


def snow_seasons(daily_df: DataFrame, positions: DataFrame) -> DataFrame:
    """Summarise snowfall and snow cover per station and season, excluding seasons without snow.

    A northern season runs from July to June and is labelled by its start year; a southern one is
    the calendar year. Daily rows are pre-aggregated by half-year to shrink the join to the station list.
    """
    date_col = col("measurement_date")
    has_snow_cover = col("snwd") > 0
    half_year_stats = _group_by_half_year(daily_df).agg(
        exact_sum("snow").alias("total_snow"),
        F.max("snow").alias("max_snow"),
        F.max("snwd").alias("max_depth"),
        count_if(has_snow_cover).alias("cover_days"),
        F.min(when(has_snow_cover, date_col)).alias("first_cover"),
        F.max(when(has_snow_cover, date_col)).alias("last_cover"),
    )
    return (
        half_year_stats.join(positions, "station_id")
        .groupBy("station_id", _season_year(from_july=col("latitude") >= 0))
        .agg(
            exact_sum("total_snow").alias("total_snow"),
            F.max("max_depth").alias("max_depth"),
            F.sum("cover_days").cast("int").alias("cover_days"),
            F.min("first_cover").alias("first_cover"),
            F.max("last_cover").alias("last_cover"),
            F.max("max_snow").alias("max_snow"),
        )
        .filter((col("max_snow") > 0) | (col("max_depth") > 0))
        .drop("max_snow")
    )


def growing_seasons(
    daily_df: DataFrame, positions: DataFrame, min_days: int = 300
) -> DataFrame:
    """Count the days between the last spring frost and the first autumn frost, per station and season.

    If half of a season had no frost, its frost date is null and the count extends to the season boundary.
    A northern season is the calendar year; a southern one runs from July to June and is labelled by
    its start year. Seasons with fewer than ``min_days`` readings are excluded, as a frost may have been missed.
    """
    frost_date = when(col("tmin") < FREEZING, col("measurement_date"))
    half_year_stats = _group_by_half_year(daily_df).agg(
        count("tmin").alias("days"),
        F.min(frost_date).alias("first_frost"),
        F.max(frost_date).alias("last_frost"),
    )
    is_southern = col("latitude") < 0
    is_spring = col("first_half") != is_southern
    season_start = make_date("season_year", "first_month", lit(1))
    frost_free_start = coalesce(date_add("last_spring_frost", 1), season_start)
    frost_free_end = coalesce("first_autumn_frost", add_months(season_start, 12))
    return (
        half_year_stats.join(positions, "station_id")
        .groupBy("station_id", _season_year(from_july=is_southern))
        .agg(
            F.max(when(is_spring, col("last_frost"))).alias("last_spring_frost"),
            F.min(when(~is_spring, col("first_frost"))).alias("first_autumn_frost"),
            F.sum("days").alias("days"),
            F.max(when(is_southern, 7).otherwise(1)).alias("first_month"),
        )
        .filter(col("days") >= min_days)
        .withColumn("frost_free_days", datediff(frost_free_end, frost_free_start))
        .drop("days", "first_month")
    )


def country_precipitation(
    monthly_df: DataFrame, staged_stations: DataFrame
) -> DataFrame:
    """Compute each country's mean, exact median and max monthly total over listed stations with a near-complete month."""
    group_cols = ["country_code", "measurement_year", "measurement_month"]
    totals = (
        monthly_df.filter(col("prcp_days") >= COMPLETE_TOTAL_DAYS)
        .join(
            staged_stations.select("station_id").distinct(), "station_id", "left_semi"
        )
        .withColumn("country_code", country_code())
    )
    group_size = col("group_size")
    middle_values_sum = value_at_rank("total_prcp", group_size / 2) + value_at_rank(
        "total_prcp", (group_size + 1) / 2
    )
    return (
        ranked_histogram(totals, group_cols, "total_prcp")
        .groupBy(*group_cols)
        .agg(
            F.sum("frequency").alias("station_count"),
            (
                F.sum(to_tenths("total_prcp") * col("frequency"))
                / (F.sum("frequency") * 10)
            ).alias("mean_total"),
            (middle_values_sum / 2).alias("median_total"),
            F.max("total_prcp").alias("max_total"),
        )
    )


def _group_by_half_year(daily_df: DataFrame) -> GroupedData:
    return daily_df.groupBy(
        "station_id",
        expr("year(measurement_date) AS year"),
        expr("month(measurement_date) <= 6 AS first_half"),
    )


def _season_year(from_july: Column) -> Column:
    """Return the start year of a half-year's season, which begins in July if ``from_july`` and otherwise in January."""
    return (col("year") - (col("first_half") & from_july).cast("int")).alias(
        "season_year"
    )


def _count_days(condition: Column) -> Column:
    return count_if(condition).cast("int")
