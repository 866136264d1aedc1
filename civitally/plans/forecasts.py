"""Congestion forecasting jobs. Models are trained on the archive with its last week held out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.forecasting import features, reports
from civitally.forecasting.arima import ARIMA_FORECASTS
from civitally.forecasting.autoregression import fit_autoregression
from civitally.forecasting.features import (
    FORECASTS,
    LAGS,
    TARGETS,
    held_out,
    training_cut,
)
from civitally.forecasting.forest import Forests
from civitally.forecasting.hybrid import Hybrid
from civitally.forecasting.service import Forecaster, stored_features
from civitally.operators.sizing import estimate_sort_partitions
from civitally.sources.exports import export_json
from civitally.sources.scratch import materialize, resolve_output_folder
from civitally.traffic.city import City
from civitally.traffic.windows import WINDOW_KEY


def forecast_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's congestion index, lag features and 15- and 30-minute-ahead targets."""
    city = City(spark, data_dir)
    series_df = city.indexed_windows().filter(F.isnotnull("congestion_index"))
    partitioned_df = series_df.repartition(
        estimate_sort_partitions(city.archive), "zone_id"
    )
    lagged_df = features.with_series_features(partitioned_df)
    return lagged_df.select(*WINDOW_KEY, "congestion_index", *LAGS, *TARGETS.values())


def forecast_context_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build seasonal, same-hour baseline, weather and special event features for each window."""
    city = City(spark, data_dir)
    context = features.Surroundings.of(city.weather_reports, city.incident_reports)
    enriched_df = context.attach(
        city.indexed_windows(), estimate_sort_partitions(city.archive)
    )
    seasonal_cols = ["iso_weekday", "month_of_year", "hour_sin", "hour_cos"]
    return features.with_usual_levels(enriched_df).select(
        *WINDOW_KEY, *seasonal_cols, "usual_speed", "temp_c", "rain_mm", "special_event"
    )


def congestion_forecast_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the holdout week by autoregression on the index's last three differences."""
    cutoff = training_cut(City(spark, data_dir).now)
    complete_df = materialize(
        forecast_lag_features(spark, data_dir).dropna(subset=LAGS)
    )
    forecasts_df = held_out(complete_df, cutoff).withColumns(
        fit_autoregression(complete_df, cutoff)
    )
    return forecasts_df.select(*WINDOW_KEY, *FORECASTS.values())


def congestion_forecast_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save random forests, then forecast the holdout week.

    The models use historical, weather, event and seasonal features.
    """
    city = City(spark, data_dir)
    cutoff = training_cut(city.now)
    features_df = stored_features(city)
    forecaster = Forecaster.fit_forests(features_df, cutoff)
    forecaster.save(resolve_output_folder(spark, output_dir))
    holdout_df = held_out(features_df, cutoff).filter(F.isnotnull("congestion_index"))
    return forecaster.model.predict(holdout_df).select(*WINDOW_KEY, *FORECASTS.values())


def congestion_forecast_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the holdout week with an ARIMA model per zone, corrected by a random forest.

    Returns the ARIMA and corrected forecasts, the zone's coefficients, and the number of the
    zone's own differenced observations used to fit them (``changes``).
    """
    city = City(spark, data_dir)
    cutoff = training_cut(city.now)
    model, arima_df = Hybrid.fit(stored_features(city), cutoff)
    forecast_cols = [*ARIMA_FORECASTS.values(), *FORECASTS.values()]
    forecasts_df = model.predict(held_out(arima_df, cutoff))
    return forecasts_df.select(
        *WINDOW_KEY, "congestion_index", *forecast_cols, "ar", "ma", "changes"
    )


def congestion_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecasts on the holdout week against a naive persistence baseline."""
    city = City(spark, data_dir)
    cutoff = training_cut(city.now)
    features_df = stored_features(city)
    backtest_df = reports.tested_windows(features_df, cutoff).withColumns(
        fit_autoregression(features_df, cutoff)
    )
    backtest_df = backtest_df.withColumnsRenamed(reports.named_after("autoregression"))
    backtest_df = Forests.fit(features_df, cutoff).predict(backtest_df)
    backtest_df = backtest_df.withColumnsRenamed(reports.named_after("forest"))
    return reports.compare(backtest_df, ["autoregression", "forest"])


def zone_record_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    use_saved: bool = False,
) -> DataFrame:
    """Export a nested JSON record per zone and window, with forecasts for the holdout week.

    If ``use_saved`` is set, load the random forests from ``output_dir`` instead of training them.
    """
    city = City(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    cutoff = training_cut(city.now)
    features_df = stored_features(city)
    forests = (
        Forests.load(spark, folder) if use_saved else Forests.fit(features_df, cutoff)
    )
    holdout_forecasts = {
        name: F.when(F.col("window_start") >= cutoff, F.col(name))
        for name in FORECASTS.values()
    }
    records_df = reports.zone_records(
        forests.predict(features_df).withColumns(holdout_forecasts)
    )
    return export_json(records_df, f"{folder}/zone_records")
