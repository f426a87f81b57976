"""Cluster symbols by trading behaviour, as an alternative to official sectors."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.functions.numeric import finite_or_null, mean_return, has_multiple_values
from macrotide.storage.scratch import materialize

_logger = logging.getLogger(__name__)

_FEATURES = ("mean_return", "volatility", "liquidity")
_TICKERS_PER_PARTITION = 500_000
_MAX_ITERATIONS = 100


def trading_profiles(returns: DataFrame, min_days: int = 60) -> DataFrame:
    """Compute each symbol's mean return, volatility and liquidity (mean log dollar volume)."""
    dollar_volume = F.col("close_price") * F.greatest("volume", F.lit(0))
    return (
        returns.groupBy("ticker")
        .agg(
            F.count("*").alias("days"),
            mean_return().alias("mean_return"),
            F.stddev_samp("daily_return_pct").alias("volatility"),
            F.avg(F.log1p(dollar_volume)).alias("liquidity"),
        )
        .filter(F.col("days") >= min_days)
        .drop("days")
    )


def cluster_tickers(
    returns: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return ``trading_profiles`` with a ``cluster_id`` from k-means on standardized features."""
    profiles = materialize(trading_profiles(returns), "trading-profiles")
    moment_exprs = (
        F.struct(F.avg(name), F.when(has_multiple_values(name), F.stddev_pop(name)))
        for name in _FEATURES
    )
    num_tickers, *moments = profiles.select(F.count("*"), *moment_exprs).first()
    if not num_tickers:
        return profiles.withColumn("cluster_id", F.lit(0).cast("bigint"))

    z_scores = (
        F.coalesce(
            finite_or_null(F.try_divide(F.col(name) - mean, F.lit(stddev))), F.lit(0.0)
        )
        for name, (mean, stddev) in zip(_FEATURES, moments)
    )
    features = profiles.withColumn("features", array_to_vector(F.array(*z_scores)))
    # Initial centroids are sampled by row position, so partitioning and order must be deterministic.
    num_partitions = num_tickers // _TICKERS_PER_PARTITION + 1
    training = features.repartition(num_partitions, "ticker").sortWithinPartitions(
        "ticker"
    )
    model = KMeans(k=num_clusters, seed=seed, maxIter=_MAX_ITERATIONS).fit(training)
    if model.summary.numIter >= _MAX_ITERATIONS:
        _logger.warning(
            "the clusters have not settled in %d iterations", _MAX_ITERATIONS
        )
    return model.transform(features).select(
        "ticker", *_FEATURES, F.col("prediction").cast("bigint").alias("cluster_id")
    )
