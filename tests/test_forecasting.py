"""Test forecasts against NumPy least squares, held-out data and their batch equivalents."""

import json
from datetime import timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from civitally.plans import forecasts
from civitally.plans.forecasts_sql import FORECAST_LAG_FEATURES
from civitally.plans.inputs_sql import ARCHIVE_WINDOWS
from civitally.sources.scratch import materialize
from civitally.traffic.congestion import with_congestion_index
from civitally.traffic.messages import sensor_readings
from civitally.traffic.windows import WINDOW_KEY
from tests.support import (
    assert_same_rows,
    at,
    intersection,
    query_duckdb,
    make_reading,
    rows,
)

HORIZONS = (15, 30)
LEVEL_COLUMNS = ["congestion_index", "lag_5", "lag_10", "lag_15"]
SERIES_SCHEMA = "zone_id string, window_start timestamp, congestion_index double"
ARCHIVE_TABLES = [
    "sensor_readings",
    "intersections",
    "weather_reports",
    "incident_reports",
]


def get_train_cutoff(data_dir):
    max_received_at = query_duckdb(
        data_dir, "SELECT max(received_at) AS now FROM sensor_readings"
    )[0]["now"]
    return pd.Timestamp(max_received_at).tz_convert("UTC").floor("D") - timedelta(
        days=7
    )


def rmse(errors):
    return np.sqrt((errors.dropna() ** 2).mean())


def index_by_window(pdf):
    pdf = pdf.assign(window_start=pd.to_datetime(pdf.window_start, utc=True))
    return pdf.set_index(WINDOW_KEY, drop=False).sort_index()


@pytest.fixture(scope="module")
def series(sample_data):
    return index_by_window(
        pd.DataFrame(query_duckdb(sample_data, FORECAST_LAG_FEATURES))
    )


def predict_least_squares(series, cutoff, horizon):
    complete_pdf = series.dropna(subset=LEVEL_COLUMNS)
    design_matrix = np.column_stack(
        [-np.diff(complete_pdf[LEVEL_COLUMNS]), np.ones(len(complete_pdf))]
    )
    target_diff = complete_pdf[f"target_{horizon}"] - complete_pdf.congestion_index
    is_train = target_diff.notna() & (
        complete_pdf.window_start + timedelta(minutes=horizon) < cutoff
    )
    weights = np.linalg.lstsq(design_matrix[is_train], target_diff[is_train])[0]
    return (complete_pdf.congestion_index + design_matrix @ weights)[
        complete_pdf.window_start >= cutoff
    ]


def test_autoregression_matches_least_squares_solution(spark, sample_data, series):
    predictions_df = forecasts.congestion_forecast_autoregression(spark, sample_data)
    actual_pdf = index_by_window(predictions_df.toArrow().to_pandas())
    for horizon in HORIZONS:
        expected = predict_least_squares(series, get_train_cutoff(sample_data), horizon)
        assert list(actual_pdf.index) == list(expected.index)
        np.testing.assert_allclose(
            actual_pdf[f"next_{horizon}min"], expected, atol=1e-9
        )


@pytest.mark.parametrize(
    "job", [forecasts.congestion_forecast_forest, forecasts.congestion_forecast_hybrid]
)
def test_forecast_beats_persistence_and_mean_baselines(spark, sample_data, series, job):
    is_held_out = series.window_start >= get_train_cutoff(sample_data)
    held_out_pdf = series[is_held_out]
    actual_pdf = index_by_window(job(spark, sample_data).toArrow().to_pandas())
    assert list(actual_pdf.index) == list(held_out_pdf.index)
    for horizon in HORIZONS:
        target_col = f"target_{horizon}"
        forecast = actual_pdf[f"next_{horizon}min"]
        assert np.isfinite(forecast).all()
        for baseline in (
            held_out_pdf.congestion_index,
            series[~is_held_out][target_col].mean(),
        ):
            assert rmse(held_out_pdf[target_col] - forecast) < rmse(
                held_out_pdf[target_col] - baseline
            )


def test_backtest_scores_all_models_on_the_same_windows(spark, sample_data, series):
    backtest = rows(forecasts.congestion_forecast_backtest(spark, sample_data))
    scores = {row[:2]: row[2:] for row in backtest}
    assert len(scores) == 6
    for horizon in HORIZONS:
        ar_forecast = predict_least_squares(
            series, get_train_cutoff(sample_data), horizon
        )
        held_out_pdf = series.loc[ar_forecast.index]
        forecasts_by_model = {
            "persistence": held_out_pdf.congestion_index,
            "autoregression": ar_forecast,
        }
        for model, forecast in forecasts_by_model.items():
            errors = (forecast - held_out_pdf[f"target_{horizon}"]).dropna()
            expected = len(errors), rmse(errors), errors.abs().mean()
            assert scores[model, horizon] == pytest.approx(expected)
        assert scores["forest", horizon][0] == len(errors)
        assert scores["forest", horizon][1] < scores["persistence", horizon][1]


def test_exported_records_include_forecasts_from_train_cutoff(spark, tiny_data):
    has_forecast_cols = [
        F.isnotnull(f"predictions.next_{horizon}min") for horizon in HORIZONS
    ]
    exported_df = forecasts.zone_record_export(spark, tiny_data)
    expects_forecast = f"congestion_index IS NOT NULL AND window_start >= '{get_train_cutoff(tiny_data)}'::TIMESTAMPTZ"
    sql = f"""WITH {ARCHIVE_WINDOWS} SELECT zone_id, window_start, window_end, avg_speed,
        total_vehicles, congestion_index, {expects_forecast} AS due_15, {expects_forecast} AS due_30 FROM windows"""
    assert_same_rows(
        exported_df.select(
            "zone_id", "time_window.*", "statistics.*", *has_forecast_cols
        ),
        query_duckdb(tiny_data, sql),
    )


def reference_arima_forecast(levels, ar, ma, steps):
    last_diff = residual = 0.0
    for diff in np.diff(levels):
        last_diff, residual = diff, diff - ar * last_diff - ma * residual
    return levels[-1] + (ar * last_diff + ma * residual) * sum(
        ar**step for step in range(steps)
    )


@pytest.fixture
def quiet_city(folder):
    folder.add("intersections", [intersection("a")])
    folder.add("weather_reports", [])
    folder.add("incident_reports", [])
    folder.add(
        "sensor_readings",
        [make_reading("a", at(5 * step), 20.0 + step) for step in range(20)],
    )
    return folder.path


def test_non_finite_weather_values_are_treated_as_missing(spark, quiet_city, folder):
    folder.add(
        "weather_reports", [(1, at(), np.inf, np.nan), (2, at(50), None, -np.inf)]
    )
    folder.add("sensor_readings", [make_reading("a", at(days=9), 30.0)])
    (prediction,) = rows(forecasts.congestion_forecast_forest(spark, quiet_city))
    assert np.isfinite(prediction[2:]).all()


def test_autoregression_returns_null_for_constant_differences(
    spark, quiet_city, folder
):
    folder.add(
        "sensor_readings",
        [make_reading("a", at(5 * step, days=9), 30.0) for step in range(4)],
    )
    predictions_df = forecasts.congestion_forecast_autoregression(spark, quiet_city)
    assert rows(predictions_df) == [("Z", at(15, days=9), None, None)]
