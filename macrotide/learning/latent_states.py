"""Infer latent market states and compare them with the five rule-based regimes.

Spark aggregates the bars into three monthly market features. These and three macro features feed
a Gaussian hidden Markov model (HMM) whose prior favours self-transitions. Fitting finds only a
local optimum, so several random initializations run in parallel and the best fit is kept.
"""

import logging
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrotide.functions.dates import month_start
from macrotide.functions.numeric import annualize_return, annualize_volatility
from macrotide.operators.tasks import GroupResult, apply_per_group
from macrotide.schemas import BIGINT, DATE, DOUBLE, STRING, columns

_logger = logging.getLogger(__name__)

_MARKET_FEATURES = ("market_return", "market_volatility", "sector_dispersion")
_MACRO_FEATURES = ("fed_funds_rate", "inflation_rate_yoy", "unemployment_rate")
_PASSTHROUGH_COLUMNS = ("month", "economic_regime", *_MARKET_FEATURES)
_FIT_SCHEMA = columns(
    month=DATE,
    economic_regime=STRING,
    **dict.fromkeys(_MARKET_FEATURES, DOUBLE),
    latent_state=BIGINT,
    state_probability=DOUBLE,
    expected_months=DOUBLE,
    log_likelihood=DOUBLE,
)

_ITERATIONS = 100
_TOLERANCE = 1e-3

# Prior pseudo-counts per state, in months: self-transitions and unit-variance observations.
_SELF_TRANSITION_PRIOR = 10.0
_PRIOR_MONTHS = 1.0


def infer_latent_regimes(
    sector_days: DataFrame, regimes: DataFrame, states: int = 5, num_starts: int = 8
) -> DataFrame:
    """Infer each trading month's most probable ``latent_state``, numbered by ascending volatility.

    ``expected_months`` is the state's expected duration, ``closest_regime`` is its most frequent
    rule-based label, and ``agrees`` indicates whether the month has that label.
    """
    macro = F.broadcast(regimes.select("month", "economic_regime", *_MACRO_FEATURES))
    trials = (
        _monthly_market_features(sector_days)
        .join(macro, "month", "left")
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.lit(num_starts))))
        .repartition(num_starts, "start")
    )
    fits = apply_per_group(
        trials, ["start"], partial(_fit_hmm, states=states), _FIT_SCHEMA
    )
    likelihood_window = Window.orderBy(F.desc(F.round("log_likelihood", 6)), "start")
    closest_regime = F.mode("economic_regime", deterministic=True).over(
        Window.partitionBy("latent_state")
    )
    return (
        fits.withColumn("place", F.rank().over(likelihood_window))
        .where(F.col("place") == 1)
        .select(
            "month",
            "latent_state",
            "state_probability",
            "expected_months",
            *_MARKET_FEATURES,
            "economic_regime",
            closest_regime.alias("closest_regime"),
            (F.col("economic_regime") == closest_regime).alias("agrees"),
        )
    )


def _monthly_market_features(sector_days: DataFrame) -> DataFrame:
    daily_stats = sector_days.groupBy("price_date").agg(
        F.median("sector_return_pct").alias("market"),
        F.stddev("sector_return_pct").alias("spread"),
    )
    return daily_stats.groupBy(month_start("price_date").alias("month")).agg(
        annualize_return(F.avg("market")).alias("market_return"),
        annualize_volatility(F.stddev("market")).alias("market_volatility"),
        F.median("spread").alias("sector_dispersion"),
    )


def _fit_hmm(months: pa.Table, states: int) -> GroupResult:
    """Run one expectation-maximization fit, using ranks so that no outlier gets its own state."""
    months = months.sort_by("month")
    features = months.select([*_MARKET_FEATURES, *_MACRO_FEATURES]).to_pandas()
    scores = (features.rank(pct=True).to_numpy() - 0.5) * np.sqrt(12)
    observed = ~np.isnan(scores)
    values = np.nan_to_num(scores)

    rng = np.random.default_rng(months["start"][0].as_py())
    means = rng.choice(values, states, replace=len(values) < states)
    variances = np.ones_like(means)
    prior = np.eye(states) * _SELF_TRANSITION_PRIOR + 1 / states
    transition_counts = np.zeros_like(prior)
    prev_log_likelihood = -np.inf
    for _ in range(_ITERATIONS):
        transitions = (prior + transition_counts) / (prior + transition_counts).sum(
            axis=1, keepdims=True
        )
        deviance = (values[:, None] - means) ** 2 / variances + np.log(variances)
        densities = np.exp(-0.5 * (deviance * observed[:, None]).sum(axis=2))
        posterior, transition_counts, log_likelihood = _forward_backward(
            densities, transitions
        )
        if abs(log_likelihood - prev_log_likelihood) < _TOLERANCE:
            break
        prev_log_likelihood = log_likelihood
        weight = posterior.T @ observed + _PRIOR_MONTHS
        means = posterior.T @ values / weight
        variances = (posterior.T @ values**2 + _PRIOR_MONTHS) / weight - means**2
    else:
        _logger.warning(
            "a fit of the market's states has not settled in %d steps", _ITERATIONS
        )

    predicted_states = posterior.argmax(axis=1)
    volatility_rank = (
        means[:, _MARKET_FEATURES.index("market_volatility")].argsort().argsort()
    )
    return {
        **{name: months[name].to_pylist() for name in _PASSTHROUGH_COLUMNS},
        "latent_state": volatility_rank[predicted_states],
        "state_probability": posterior.max(axis=1),
        "expected_months": 1 / (1 - np.diag(transitions)[predicted_states]),
        "log_likelihood": np.full(len(months), log_likelihood),
    }


def _forward_backward(
    densities: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return monthly state posteriors, expected transition counts and the log-likelihood."""
    forward = np.empty_like(densities)
    backward = np.ones_like(densities)
    scales = np.empty(len(densities))
    predicted = np.full(len(transitions), 1 / len(transitions))
    for month, density in enumerate(densities):
        scales[month] = predicted @ density
        forward[month] = predicted * density / scales[month]
        predicted = forward[month] @ transitions
    scaled_densities = densities / scales[:, None]
    for month in reversed(range(len(densities) - 1)):
        backward[month] = transitions @ (
            scaled_densities[month + 1] * backward[month + 1]
        )
    transition_counts = transitions * (
        forward[:-1].T @ (scaled_densities * backward)[1:]
    )
    return np.minimum(forward * backward, 1), transition_counts, np.log(scales).sum()
