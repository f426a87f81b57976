"""Forecast the next trading range, a short-term measure of risk.

The log daily range is regressed on its rolling means over the last 1, 5, 10 and 20 bars, following
Corsi, "A Simple Approximate Long-Memory Model of Realized Volatility" (2009). The log transform
reduces the impact of erroneous prices and forecasts the median, which minimizes absolute error.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide.models.bars import BAR_KEY, ticker_window
from macrotide.operators.sequences import before
from macrotide.storage.scratch import materialize

_LOOKBACK_WINDOWS = (1, 5, 10, 20)

# Ranges are offset and capped (both in percent) to keep their logarithms finite.
_LOG_OFFSET = 0.05
_MAX_RANGE_PCT = 1e6


def range_pct() -> Column:
    """Return the high-low range as a percentage of the open, or null if high/low are invalid."""
    high = F.col("high_price")
    low = F.col("low_price")
    return F.when((low > 0) & (high >= low), (high - low) / F.col("open_price") * 100)


def forecast_ranges(
    returns: DataFrame, test_start: date = date(2026, 1, 1)
) -> DataFrame:
    """Fit on the bars before ``test_start`` and return one-step-ahead forecasts for the rest.

    ``previous_range_pct`` is included as a naive baseline forecast.
    """
    features_df = materialize(_build_features(returns), "range-examples")
    feature_cols = [
        F.lit(1.0),
        *(F.col(f"mean_{lookback}") for lookback in _LOOKBACK_WINDOWS),
    ]
    # Fit the residual from the longest rolling mean, so zero weights fall back to that mean.
    baseline = feature_cols[-1]
    weights = _fit_least_squares(
        features_df.filter(F.col("price_date") < test_start),
        feature_cols,
        _log_range() - baseline,
    )
    log_prediction = baseline + sum(
        col * weight for col, weight in zip(feature_cols, weights)
    )
    capped_prediction = F.least(
        F.exp(log_prediction) - _LOG_OFFSET, F.lit(_MAX_RANGE_PCT)
    )
    return features_df.filter(F.col("price_date") >= test_start).select(
        *BAR_KEY,
        "range_pct",
        "previous_range_pct",
        F.greatest(capped_prediction, F.lit(0.0)).alias("predicted_range_pct"),
    )


def _log_range() -> Column:
    return F.log(F.least("range_pct", F.lit(_MAX_RANGE_PCT)) + _LOG_OFFSET)


def _build_features(returns: DataFrame) -> DataFrame:
    """Compute trailing means of the log range for bars with a full month of history."""
    window = ticker_window()
    preceding_sum = F.sum(_log_range()).over(before(window))
    rolling_means = {
        f"mean_{lookback}": (F.col("total") - F.lag("total", lookback).over(window))
        / lookback
        for lookback in _LOOKBACK_WINDOWS
    }
    return (
        returns.select(*BAR_KEY, range_pct().alias("range_pct"))
        .filter(F.col("range_pct").isNotNull())
        .withColumn("total", F.coalesce(preceding_sum, F.lit(0.0)))
        .withColumns(
            {"previous_range_pct": F.lag("range_pct").over(window), **rolling_means}
        )
        .filter(F.col(f"mean_{max(_LOOKBACK_WINDOWS)}").isNotNull())
        .drop("total")
    )


def _fit_least_squares(
    df: DataFrame, features: list[Column], target: Column
) -> list[float]:
    """Aggregate the normal equations in one pass and return the weights (zeros for empty input)."""
    sums = df.select(
        *(F.sum(left * right) for left in features for right in [*features, target])
    )
    equations = np.array([value or 0.0 for value in sums.first()]).reshape(
        len(features), -1
    )
    return np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=1e-10)[0].tolist()
