"""Statistical inference on sector returns: confidence intervals and macro sensitivities."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.functions.dates import month_start
from macrotide.functions.numeric import mean_return
from macrotide.operators.tasks import GroupResult, apply_per_group
from macrotide.rules import TRADING_DAYS_PER_YEAR
from macrotide.schemas import BIGINT, DOUBLE, columns

_CONFIDENCE_BOUNDS = (0.025, 0.975)
_RESAMPLE_BATCH_SIZE = 100

# Maps each output slope column to its regressor in the regime dimension.
_REGRESSORS = {
    "rate_slope": "fed_funds_rate",
    "inflation_slope": "inflation_rate_yoy",
    "unemployment_slope": "unemployment_rate",
}
_FIT_COLUMNS = ("intercept", *_REGRESSORS, "r_squared")
_COLLINEARITY_LIMIT = 1e-10


def bootstrap_intervals(
    regime_days: DataFrame, min_days: int = 30, resamples: int = 2_000, seed: int = 0
) -> DataFrame:
    """Compute a 95% percentile bootstrap interval for the return per sector and regime.

    Each group has one return per trading day and is sorted first to make sampling reproducible.
    """

    def compute_interval(group: pa.Table) -> GroupResult:
        if len(group) < min_days:
            return None
        returns = np.sort(group["sector_return_pct"].to_numpy()) * TRADING_DAYS_PER_YEAR
        rng = np.random.default_rng(seed)
        batch_sizes = np.diff([*range(0, resamples, _RESAMPLE_BATCH_SIZE), resamples])
        means = [
            rng.choice(returns, (size, len(returns))).mean(axis=1)
            for size in batch_sizes
        ]
        lower, upper = np.quantile(np.concatenate(means), _CONFIDENCE_BOUNDS)
        return {
            "days": [len(returns)],
            "annualized_return": [returns.mean()],
            "lower_bound": [lower],
            "upper_bound": [upper],
        }

    keys = ["economic_regime", "sector"]
    # Groups are small but compute-heavy, so AQE must not coalesce them into one partition.
    num_partitions = regime_days.sparkSession.sparkContext.defaultParallelism
    return apply_per_group(
        regime_days.select(*keys, "sector_return_pct").repartition(
            num_partitions, *keys
        ),
        keys,
        compute_interval,
        columns(
            days=BIGINT,
            annualized_return=DOUBLE,
            lower_bound=DOUBLE,
            upper_bound=DOUBLE,
        ),
    )


def macro_sensitivity(
    sector_returns: DataFrame, regimes: DataFrame, min_months: int = 12
) -> DataFrame:
    """Fit an OLS regression of daily returns on the three monthly macro indicators per sector.

    All bars in a month share the same regressors, so Spark reduces them to sufficient statistics:
    a monthly count, mean and variance. The fit is null if there is no unique solution.
    """

    def fit_sector(monthly_stats: pa.Table) -> GroupResult:
        if len(monthly_stats) < min_months:
            return None
        estimates = zip(_FIT_COLUMNS, _weighted_fit(monthly_stats.sort_by("month")))
        observations = monthly_stats["bars"].to_numpy().sum()
        return {
            "observations": [observations],
            **{name: [value] for name, value in estimates},
        }

    complete_months = regimes.select("month", *_REGRESSORS.values()).dropna()
    monthly_df = (
        sector_returns.filter(F.col("sector").isNotNull())
        .groupBy("sector", month_start("price_date").alias("month"))
        .agg(
            F.count("*").alias("bars"),
            mean_return().alias("mean"),
            F.var_pop("daily_return_pct").alias("variance"),
            F.min("daily_return_pct").alias("least"),
            F.max("daily_return_pct").alias("greatest"),
        )
        .join(F.broadcast(complete_months), "month")
    )
    result_schema = columns(observations=BIGINT, **dict.fromkeys(_FIT_COLUMNS, DOUBLE))
    return apply_per_group(monthly_df, ["sector"], fit_sector, result_schema)


def _weighted_fit(monthly_stats: pa.Table) -> np.ndarray:
    """Return the ``_FIT_COLUMNS`` values of a weighted least squares fit for one sector."""
    nan_result = np.full(len(_FIT_COLUMNS), np.nan)
    counts = monthly_stats["bars"].to_numpy()
    means = monthly_stats["mean"].to_numpy()
    features = np.column_stack(
        [monthly_stats[name].to_numpy() for name in _REGRESSORS.values()]
    )
    ranges = np.ptp(features, axis=0)
    if not (ranges.all() and np.isfinite(ranges).all() and np.isfinite(means).all()):
        return nan_result

    x_mean = np.average(features, axis=0, weights=counts)
    y_mean = np.average(means, weights=counts)
    design = np.sqrt(counts)[:, None] * (features - x_mean) / ranges
    target = np.sqrt(counts) * (means - y_mean)
    scaled_slopes, _, rank, _ = np.linalg.lstsq(
        design, target, rcond=_COLLINEARITY_LIMIT
    )
    if rank < len(_REGRESSORS):
        return nan_result

    slopes = scaled_slopes / ranges
    explained_ss = np.sum((design @ scaled_slopes) ** 2)
    total_ss = target @ target + counts @ monthly_stats["variance"].to_numpy()
    is_constant = (
        monthly_stats["least"].to_numpy().min()
        == monthly_stats["greatest"].to_numpy().max()
    )
    return np.r_[
        y_mean - x_mean @ slopes,
        slopes,
        np.nan if is_constant else explained_ss / total_ss,
    ]
