"""Nowcast the economic regime from market data, before the month's macro data is published.

Regimes differ in trading range and volume. Each bar is compared with its own symbol's history, so
that a change in the mix of symbols is not mistaken for a change in the market. Each day is
assigned the regime whose centroid in the training period is nearest to that day's features.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrotide.functions.dates import month_start
from macrotide.functions.numeric import finite_or_null
from macrotide.learning.ranges import range_pct
from macrotide.models.bars import ticker_window
from macrotide.models.regimes import join_regimes
from macrotide.operators.sequences import before, so_far, trailing
from macrotide.storage.scratch import materialize

_SIGNALS = ("range", "volume")
_FEATURES = tuple(
    f"{signal}_{span}" for signal in _SIGNALS for span in ("this_month", "recently")
)
_RECENT_DAYS = 21

# A bar's log deviation from its symbol's historical mean is clipped to this magnitude.
_MAX_DEVIATION = 2.0
_MIN_VARIANCE = 1e-9


def compute_market_activity(returns: DataFrame) -> DataFrame:
    """Compute smoothed daily deviations of range and volume from each symbol's historical mean.

    No feature looks ahead to a later bar. Each symbol is weighted by its number of prior bars.
    """
    history_window = before(ticker_window())
    bars = returns.select(
        "ticker",
        "price_date",
        finite_or_null(F.log(range_pct())).alias("range"),
        F.log("volume").alias("volume"),
    )
    deviations = bars.select(
        "price_date",
        F.count("*").over(history_window).alias("weight"),
        *(
            (F.col(name) - F.avg(name).over(history_window)).alias(name)
            for name in _SIGNALS
        ),
    )
    daily_activity = deviations.groupBy("price_date").agg(
        F.count("*").alias("tickers"),
        *(_weighted_mean_deviation(name).alias(name) for name in _SIGNALS),
    )
    windows = {
        "recently": trailing(Window.orderBy("price_date"), _RECENT_DAYS),
        "this_month": so_far(
            Window.partitionBy(month_start("price_date")).orderBy("price_date")
        ),
    }
    smoothed = (
        F.coalesce(F.avg(name).over(window), F.lit(0.0)).alias(f"{name}_{span}")
        for span, window in windows.items()
        for name in _SIGNALS
    )
    return daily_activity.select("price_date", "tickers", *smoothed)


def nowcast_regimes(
    returns: DataFrame, regimes: DataFrame, test_start: date = date(2023, 1, 1)
) -> DataFrame:
    """Train on labelled days before ``test_start`` and predict each day's regime from then on.

    The actual ``economic_regime`` is returned for comparison but is not used as a feature.
    """
    labelled = join_regimes(
        compute_market_activity(returns), regimes, "economic_regime"
    )
    daily_activity = materialize(labelled, "market-activity")
    is_training = (F.col("price_date") < test_start) & F.col(
        "economic_regime"
    ).isNotNull()
    return daily_activity.filter(F.col("price_date") >= test_start).select(
        "price_date",
        "tickers",
        "economic_regime",
        _fit_nearest_centroid(daily_activity.filter(is_training)).alias(
            "predicted_regime"
        ),
    )


def _weighted_mean_deviation(name: str) -> Column:
    deviation = F.col(name)
    clipped = F.signum(deviation) * F.least(F.abs(deviation), F.lit(_MAX_DEVIATION))
    weight = F.when(deviation.isNotNull(), F.col("weight"))
    return F.try_divide(F.sum(clipped * weight), F.sum(weight))


def _fit_nearest_centroid(training: DataFrame) -> Column:
    """Fit one centroid per regime (at most five) and return an expression for the nearest regime."""
    moment_exprs = (
        F.struct(F.avg(name).alias("mean"), F.var_pop(name).alias("variance")).alias(
            name
        )
        for name in _FEATURES
    )
    centroids = training.groupBy("economic_regime").agg(*moment_exprs).collect()
    if not centroids:
        return F.lit(None).cast("string")
    variances = {
        name: sum(centroid[name].variance for centroid in centroids) + _MIN_VARIANCE
        for name in _FEATURES
    }
    candidates = (
        F.struct(
            sum(
                (F.col(name) - centroid[name].mean) ** 2 / variances[name]
                for name in _FEATURES
            ),
            F.lit(centroid.economic_regime).alias("regime"),
        )
        for centroid in centroids
    )
    return F.array_min(F.array(*candidates)).regime
