"""Covariance analysis of sector returns: risk parity weights and principal components.

Spark aggregates the bars to one return per sector and day. The linear algebra then runs in a task
on one array per sector, about 50 kB each regardless of the number of tickers. More than 1,000
sectors raises an error, since that would mean the column does not contain sectors.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrotide.operators.tasks import (
    GroupResult,
    apply_per_group,
    pack_series,
    series_matrix,
)
from macrotide.rules import TRADING_DAYS_PER_YEAR
from macrotide.schemas import BIGINT, DOUBLE, STRING, columns

_MOST_SECTORS = 1_000

# Eigenvalues this small relative to the scale of the matrix are treated as zero.
_ZERO_TOLERANCE = 1e-9
_NEWTON_TOLERANCE = 1e-12
_NEWTON_STEPS = 500

# On a nearly singular matrix, rounding error can keep the Newton decrement above the tolerance,
# but not above this looser threshold.
_ACCEPTED_DECREMENT = 1e-6


def risk_parity(regime_days: DataFrame, min_days: int = 60) -> DataFrame:
    """Compute per-regime sector weights that give every sector an equal risk contribution.

    A regime with a singular covariance matrix has no solution and produces no rows.
    """
    series = pack_series(
        regime_days, ["economic_regime", "sector"], "sector_return_pct"
    )
    return apply_per_group(
        _enforce_series_limit(
            series.filter(F.size("days") >= min_days), "economic_regime"
        ),
        ["economic_regime"],
        _solve_risk_parity,
        columns(sector=STRING, weight=DOUBLE, portfolio_volatility=DOUBLE),
    )


def principal_factors(sector_days: DataFrame, count: int = 3) -> DataFrame:
    """Compute the top principal components of daily sector returns.

    Each component's sign is normalized so that its largest-magnitude loading is positive.
    """

    def compute_pca(series: pa.Table) -> GroupResult:
        sectors, covariance = _covariance(series)
        if covariance is None:
            return None
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        total_variance = eigenvalues.sum()
        top_indices = [
            i
            for i in np.argsort(-eigenvalues)[:count]
            if eigenvalues[i] > _ZERO_TOLERANCE * total_variance
        ]
        loadings = eigenvectors.T[top_indices]
        dominant_loadings = np.take_along_axis(
            loadings, np.abs(loadings).argmax(axis=1)[:, None], axis=1
        )
        return {
            "component": np.repeat(np.arange(1, len(top_indices) + 1), len(sectors)),
            "sector": np.tile(sectors, len(top_indices)),
            "loading": (loadings * np.sign(dominant_loadings)).ravel(),
            "explained_share": np.repeat(
                eigenvalues[top_indices] / total_variance, len(sectors)
            ),
        }

    return apply_per_group(
        _enforce_series_limit(
            pack_series(sector_days, ["sector"], "sector_return_pct")
        ),
        [],
        compute_pca,
        columns(
            component=BIGINT, sector=STRING, loading=DOUBLE, explained_share=DOUBLE
        ),
    )


def _enforce_series_limit(series: DataFrame, *keys: str) -> DataFrame:
    """Return ``series``, asserting each group is within the sector limit before a task loads it."""
    with_counts = series.withColumn(
        "sectors", F.count("*").over(Window.partitionBy(*keys))
    )
    assertion = F.assert_true(
        F.col("sectors") <= _MOST_SECTORS, "too many sectors for one matrix"
    )
    return with_counts.filter(assertion.isNull()).drop("sectors")


def _covariance(series: pa.Table) -> tuple[np.ndarray, np.ndarray | None]:
    """Return the sectors and their sample covariance matrix, filling missing returns with zero."""
    sectors, returns = series_matrix(series, "sector")
    if returns.shape[1] < 2:
        return sectors, None
    covariance = np.atleast_2d(np.cov(np.where(np.isnan(returns), 0.0, returns)))
    return sectors, covariance if np.isfinite(covariance).all() else None


def _solve_risk_parity(series: pa.Table) -> GroupResult:
    sectors, covariance = _covariance(series)
    if covariance is None:
        return None
    eigenvalues = np.linalg.eigvalsh(covariance)
    if eigenvalues[0] <= _ZERO_TOLERANCE * eigenvalues[-1]:
        return None
    weights = _equal_risk_weights(covariance)
    volatility = np.sqrt(TRADING_DAYS_PER_YEAR * weights @ covariance @ weights)
    return {
        "sector": sectors,
        "weight": weights,
        "portfolio_volatility": np.full(len(sectors), volatility),
    }


def _equal_risk_weights(covariance: np.ndarray) -> np.ndarray:
    """Minimize ``x'Cx / 2 - sum(log x)`` for correlation matrix ``C`` using damped Newton steps.

    At the minimum all ``x[i] * (Cx)[i]`` are equal, and damping keeps every ``x[i]`` positive. See
    Spinu, "An Algorithm for Computing Risk Parity Weights" (2013).
    """
    std_devs = np.sqrt(np.diag(covariance))
    correlation = covariance / np.outer(std_devs, std_devs)
    x = np.ones(len(std_devs))
    for _ in range(_NEWTON_STEPS):
        gradient = correlation @ x - 1 / x
        step = np.linalg.solve(correlation + np.diag(x**-2), gradient)
        decrement = np.sqrt(abs(gradient @ step))
        x -= step / (1 + decrement)
        if decrement < _NEWTON_TOLERANCE:
            break
    if not decrement < _ACCEPTED_DECREMENT:
        raise ArithmeticError(
            f"the risk weights have not converged in {_NEWTON_STEPS} steps"
        )
    weights = x / std_devs
    return weights / weights.sum()
