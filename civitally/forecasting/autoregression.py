"""Least-squares autoregression on the differenced index, one model per horizon over all zones."""

from datetime import datetime
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from civitally.forecasting.features import FORECASTS, LAGS, TARGETS, is_training_pair

# Treat the covariance matrix as singular if its smallest eigenvalue is at most this fraction of
# the largest, or is within the floating-point noise of the index.
_RELATIVE_VARIANCE_FLOOR = 1e-12
_NOISE_VARIANCE = 1e-24


def fit_autoregression(features: DataFrame, cutoff: datetime) -> dict[str, Column]:
    """Fit one model per horizon and return the ``FORECASTS`` as column expressions.

    A forecast is null if any lag is missing or the fit has no unique solution. A single
    aggregation computes the means and covariances for both horizons' normal equations.
    """
    moments = features.dropna(subset=["congestion_index", *LAGS]).agg(
        *[
            _aggregate_moments(horizon, cutoff).alias(name)
            for horizon, name in FORECASTS.items()
        ]
    )
    return {
        name: _forecast_from_moments(stats)
        for name, stats in zip(moments.columns, moments.first())
    }


def _lag_differences() -> list[Column]:
    levels = map(F.col, ["congestion_index", *LAGS])
    return [later - earlier for later, earlier in pairwise(levels)]


def _aggregate_moments(horizon: int, cutoff: datetime) -> Column:
    is_train = is_training_pair(horizon, cutoff)
    target_diff = F.col(TARGETS[horizon]) - F.col("congestion_index")
    variables = [
        F.when(is_train, value) for value in [*_lag_differences(), target_diff]
    ]
    covariances = [
        F.array(*[F.covar_pop(a, b) for b in variables]) for a in variables[:-1]
    ]
    return F.struct(
        F.count_if(is_train).alias("pairs"),
        F.array(*[F.avg(value) for value in variables]).alias("means"),
        F.array(*covariances).alias("covariances"),
    )


def _forecast_from_moments(moments: Row) -> Column:
    null_forecast = F.lit(None).cast("double")
    if moments.pairs <= len(LAGS):
        return null_forecast
    means = np.array(moments.means)
    covariances = np.array(moments.covariances)
    cov_xx = covariances[:, :-1]
    cov_xy = covariances[:, -1]
    eigenvalues = np.linalg.eigvalsh(cov_xx)
    if eigenvalues[0] <= max(
        eigenvalues[-1] * _RELATIVE_VARIANCE_FLOOR, _NOISE_VARIANCE
    ):
        return null_forecast
    weights = np.linalg.solve(cov_xx, cov_xy)
    intercept = float(means[-1] - weights @ means[:-1])
    weighted_sum = sum(
        float(weight) * value for weight, value in zip(weights, _lag_differences())
    )
    return F.col("congestion_index") + intercept + weighted_sum
