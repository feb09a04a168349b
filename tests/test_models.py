"""Tests for models, using brute-force references, held-out years and injected level shifts."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.support import (
    POSITIONS_SCHEMA,
    assert_same_rows,
    connect_duckdb,
    make_df,
    run_reference_sql_as_pandas,
)
from weatherloom.models import homogenization, network, zones
from weatherloom.models.regression import fit_least_squares, fit_logistic
from weatherloom.operators.series import STATION_MONTH
from weatherloom.plans import learning
from weatherloom.schemas import DOUBLE, MONTH, STRING, schema

MONTHLY_SCHEMA = schema(schema(station_id=STRING), MONTH, mean_tmax=DOUBLE)


def rms_error(predicted, actual: pd.Series) -> float:
    return float(np.sqrt(np.square(predicted - actual).to_numpy().mean()))


def within_cluster_sse(profiles: pd.DataFrame, labels) -> float:
    return float(
        np.square(profiles - profiles.groupby(labels).transform("mean"))
        .to_numpy()
        .sum()
    )


def write_modified_lake(source_dir: str, target_dir, replace_expr: str) -> str:
    """Copy the lake to ``target_dir``, applying ``replace_expr`` to the observations as a SQL REPLACE clause."""
    with connect_duckdb(source_dir) as connection:
        modified = connection.sql(
            f"SELECT * REPLACE ({replace_expr}) FROM raw_observations"
        )
        modified.to_parquet(f"{target_dir}/raw_observations.parquet")
        connection.sql("FROM raw_stations").to_parquet(
            f"{target_dir}/raw_stations.parquet"
        )
    return str(target_dir)


def test_regressions_recover_known_weights(spark):
    df = spark.range(4_000).selectExpr("id % 2 AS x", "id div 2 % 4 AS draw")
    assert fit_least_squares(
        df, ["1", "x"], "3 - 2 * x", ridge=1e-9
    ).weights == pytest.approx([3, -2])
    logistic_model = fit_logistic(df, ["1", "x"], "draw < 1 + 2 * x", ridge=1e-9)
    assert logistic_model.weights == pytest.approx(np.log([1 / 3, 9]))


def test_year_effects_match_full_regression(spark, folder):
    months = run_reference_sql_as_pandas("station_months", folder).query(
        "tmax_days >= 20 and 2020 <= measurement_year <= 2024"
    )
    continents = (
        run_reference_sql_as_pandas("kept_countries", folder)
        .set_index("country_code")
        .continent
    )
    expected = {}
    for continent, group in months.groupby(months.station_id.str[:2].map(continents)):
        year_dummies = pd.get_dummies(group.measurement_year, dtype=float)
        series_dummies = pd.get_dummies(
            group.station_id + group.measurement_month.astype(str), dtype=float
        )
        effects = np.linalg.lstsq(
            np.hstack([year_dummies, series_dummies]), group.mean_tmax
        )[0][: year_dummies.shape[1]]
        for (year, means), effect in zip(
            group.groupby("measurement_year").mean_tmax, effects - effects.mean()
        ):
            expected[continent, year] = pytest.approx(
                (len(means), means.mean(), effect), abs=1e-6
            )
    assert {
        row[:2]: row[2:]
        for row in learning.network_adjusted_trend(spark, folder).collect()
    } == expected


def test_years_without_shared_stations_are_centred_separately(spark):
    readings = [
        ("US1", 2020, 10.0),
        ("US1", 2021, 12.0),
        ("US2", 2022, 30.0),
        ("US2", 2023, 26.0),
        ("US3", 2024, 5.0),
    ]
    effects_df = network.year_effects(
        make_df(
            spark,
            MONTHLY_SCHEMA,
            [(station, year, 1, mean) for station, year, mean in readings],
        )
    )
    assert [row.year_effect for row in sorted(effects_df.collect())] == pytest.approx(
        [-1, 1, 2, -2, 0]
    )


def test_climate_zones_converge_and_beat_annual_mean_baseline(
    spark, spark_without_broadcast, sample_folder
):
    days = run_reference_sql_as_pandas("station_days", sample_folder).dropna(
        subset="tmax"
    )
    by_month = days.groupby(
        ["station_id", days.measurement_date.map(lambda day: day.month)]
    ).tmax
    profiles = by_month.mean()[by_month.size() >= 20].unstack().dropna()
    zones_df = learning.climate_zones(spark, sample_folder)
    actual = zones_df.toPandas().set_index("station_id").sort_index()
    assert list(actual.index) == list(profiles.index) and set(actual.zone) == set(
        range(1, 7)
    )

    centroids = profiles.groupby(actual.zone).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert np.allclose(
        actual.distance, distances[np.arange(len(actual)), actual.zone - 1]
    )
    assert np.allclose(actual.annual_mean, profiles.mean(axis=1))
    assert np.mean(distances.argmin(axis=1) + 1 == actual.zone) >= 0.98
    baseline_labels = (actual.annual_mean.rank(method="first") - 1) * 6 // len(actual)
    assert within_cluster_sse(profiles, actual.zone) <= 0.7 * within_cluster_sse(
        profiles, baseline_labels
    )
    assert_same_rows(
        learning.climate_zones(spark_without_broadcast, sample_folder), zones_df
    )


def test_climate_zones_converge_on_near_identical_profiles(spark):
    points = np.random.default_rng(2).normal(0, 0.1, size=(300, 2)).repeat(6, axis=1)
    profiles_df = spark.createDataFrame(
        pa.table({"station_id": range(300), "profile": points.tolist()})
    )
    actual = (
        zones.climate_zones(profiles_df, count=3).toPandas().sort_values("station_id")
    )
    assert set(actual.zone) == {1, 2, 3}
    centroids = pd.DataFrame(points).groupby(actual.zone.to_numpy()).mean().to_numpy()
    assert (
        np.mean(
            np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) + 1
            == actual.zone
        )
        >= 0.98
    )


def test_zone_count_does_not_exceed_distinct_profiles(spark):
    profiles_df = spark.range(30).selectExpr(
        "id AS station_id", "array_repeat(double(id % 2), 12) AS profile"
    )
    assert {row[1:] for row in zones.climate_zones(profiles_df).collect()} == {
        (0.0, 1, 0.0),
        (1.0, 2, 0.0),
    }


def test_location_model_halves_rmse_of_mean_baseline(spark, sample_folder):
    months = run_reference_sql_as_pandas("station_months", sample_folder).query(
        "tmax_days >= 20"
    )
    months = months.merge(
        run_reference_sql_as_pandas("station_positions", sample_folder)
    )
    predictions = learning.tmax_from_location(spark, sample_folder).toPandas()
    assert (
        len(predictions)
        == len(predictions.merge(months, on=STATION_MONTH))
        == (months.measurement_year >= 2024).sum()
    )
    overall_mean = months.query("measurement_year < 2024").mean_tmax.mean()
    assert (
        rms_error(predictions.predicted_tmax, predictions.mean_tmax)
        <= rms_error(overall_mean, predictions.mean_tmax) / 2
    )


def test_location_model_returns_no_predictions_without_training_years(
    spark, awkward_folder
):
    assert learning.tmax_from_location(
        spark, awkward_folder, first_test_year=2020
    ).isEmpty()


def test_forecasts_beat_persistence_baseline_without_lookahead(
    spark, sample_folder, tmp_path
):
    forecasts_df = learning.next_day_tmax(spark, sample_folder)
    forecasts = forecasts_df.toPandas()
    days = run_reference_sql_as_pandas("station_days", sample_folder).dropna(
        subset="tmax"
    )
    observed_keys = set(zip(days.station_id, days.measurement_date))
    expected_keys = {
        (station, day)
        for station, day in observed_keys
        if day.year >= 2024 and (station, day - pd.Timedelta(days=1)) in observed_keys
    }
    assert sorted(zip(forecasts.station_id, forecasts.measurement_date)) == sorted(
        expected_keys
    )
    assert rms_error(forecasts.predicted_tmax, forecasts.tmax) <= 0.98 * rms_error(
        forecasts.previous_tmax, forecasts.tmax
    )

    warming_expr = "if(date >= '20240701' AND data_value != -9999, data_value + 100, data_value) AS data_value"
    modified_df = learning.next_day_tmax(
        spark, write_modified_lake(sample_folder, tmp_path, warming_expr)
    )
    assert_same_rows(
        *(
            df.where("measurement_date <= '2024-07-01'").drop("tmax")
            for df in (forecasts_df, modified_df)
        )
    )


def test_scores_rank_flagged_readings_higher_without_label_leakage(
    spark, sample_folder, tmp_path
):
    scores_df = learning.quality_flag_scores(spark, sample_folder)
    scores = scores_df.toPandas()
    num_flagged = scores.flagged.sum()
    num_unflagged = (~scores.flagged).sum()
    roc_auc = (
        scores.score.rank()[scores.flagged].mean() - (num_flagged + 1) / 2
    ) / num_unflagged
    assert scores.score.between(0, 1).all() and roc_auc >= 0.85

    unflagged_dir = write_modified_lake(
        sample_folder, tmp_path, "if(date >= '2024', NULL, q_flag) AS q_flag"
    )
    assert_same_rows(
        learning.quality_flag_scores(spark, unflagged_dir).drop("flagged"),
        scores_df.drop("flagged"),
    )


def test_every_distinct_temperature_reading_is_scored_once(spark, awkward_folder):
    readings = run_reference_sql_as_pandas(
        "rebuild_measurements", awkward_folder
    ).dropna(subset=["measurement_date", "data_value"])
    readings = readings[readings.measurement_date.map(lambda day: day.year >= 2024)]
    readings = readings.query("element in ('TMAX', 'TMIN') and data_value != -9999")
    labelled = readings.assign(
        flagged=readings.q_flag.fillna("").str.strip(" \t\r\n\f\v") != ""
    )
    expected = labelled.groupby(
        ["station_id", "measurement_date", "element", "data_value"]
    ).flagged.any()
    actual = learning.quality_flag_scores(spark, awkward_folder).collect()
    assert sorted((row[:4], row.flagged) for row in actual) == list(expected.items())
    assert all(0 <= row.score <= 1 for row in actual)


def test_logistic_regression_raises_if_not_converged(spark, monkeypatch):
    monkeypatch.setattr("weatherloom.models.regression._NEWTON_STEPS", 1)
    with pytest.raises(ArithmeticError):
        fit_logistic(spark.range(10), ["1", "id"], "id > 6", ridge=0.1)


def make_network_with_shifts(spark, injected_shifts, years):
    """Return monthly series with ``injected_shifts`` applied, and their neighbour differences.

    The network has eight neighbouring stations, one remote station and one new station.
    """
    positions = [
        *((f"S{i}", 50 + i / 10, 8.0) for i in range(8)),
        ("REMOTE", -40.0, 170.0),
    ]
    rng = np.random.default_rng(11)
    regional_signal = {
        (year, month): month + rng.normal(0, 2)
        for year in years
        for month in range(1, 13)
    }

    def cumulative_shift(station, year_month):
        return sum(
            shift
            for (shifted_station, *start), shift in injected_shifts.items()
            if shifted_station == station and tuple(start) <= year_month
        )

    monthly_rows = [
        (
            station,
            *year_month,
            signal
            + latitude
            + cumulative_shift(station, year_month)
            + rng.normal(0, 0.1),
        )
        for station, latitude, _ in positions
        for year_month, signal in regional_signal.items()
        if (station, year_month[1]) != ("S2", 5)
    ]
    series_df = homogenization.monthly_series(
        make_df(spark, MONTHLY_SCHEMA, [*monthly_rows, ("NEW", 2024, 1, 5.0)])
    )
    return series_df, homogenization.neighbour_differences(
        series_df, make_df(spark, POSITIONS_SCHEMA, [*positions, ("NEW", 50.0, 8.1)])
    )


def test_injected_shifts_are_detected_and_corrected_without_flagging_neighbours(spark):
    injected_shifts = {
        ("S0", 2022, 7): 1.5,
        ("S1", 2021, 4): -2.0,
        ("S1", 2023, 10): 1.0,
        ("REMOTE", 2022, 1): 3.0,
    }
    series_df, differences_df = make_network_with_shifts(
        spark, injected_shifts, range(2020, 2025)
    )
    detected_shifts = homogenization.detect_level_shifts(differences_df).collect()
    expected_shifts = {
        key: shift for key, shift in injected_shifts.items() if key[0] != "REMOTE"
    }
    assert {row[:3]: row.shift for row in detected_shifts} == pytest.approx(
        expected_shifts, abs=0.15
    )

    adjusted_df = spark.createDataFrame(
        homogenization.homogenize(series_df, differences_df).toArrow()
    )
    assert adjusted_df.count() == series_df.count()
    statuses = {
        row.station_id: (row.status, row.neighbour_count)
        for row in adjusted_df.collect()
    }
    assert [statuses[station] for station in ("S1", "S2", "REMOTE", "NEW")] == [
        ("adjusted", 7),
        ("homogeneous", 7),
        ("few_neighbours", 0),
        ("short_record", 0),
    ]
    trends = (
        homogenization.compare_trends(adjusted_df)
        .toPandas()
        .set_index("station_id")
        .drop("REMOTE")
    )
    assert np.ptp(trends.adjusted_slope) < 0.06 and np.ptp(trends.measured_slope) > 0.5


@pytest.mark.parametrize(("months", "count"), [(60, 4), (264, 10)])
def test_alternating_shifts_are_detected_at_full_magnitude(spark, months, count):
    interval_years = months // 12 // (count + 1)
    injected_shifts = {
        ("S3", 2000 + interval_years * i, 1): 2.0 * (-1) ** i
        for i in range(1, count + 1)
    }
    _, differences_df = make_network_with_shifts(
        spark, injected_shifts, range(2000, 2000 + months // 12)
    )
    detected_shifts = homogenization.detect_level_shifts(differences_df).collect()
    assert {row[:3]: row.shift for row in detected_shifts} == pytest.approx(
        injected_shifts, abs=0.15
    )
