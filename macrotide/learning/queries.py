"""Machine learning queries over the tables of an input directory or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from macrotide.learning.behaviour import cluster_tickers
from macrotide.learning.latent_states import infer_latent_regimes
from macrotide.learning.nowcast import nowcast_regimes
from macrotide.learning.ranges import forecast_ranges
from macrotide.learning.sectors import predict_sectors
from macrotide.models.market import Market
from macrotide.research.sectors import sector_days
from macrotide.sources.tables import Source


def ticker_behaviour_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster symbols into five groups by return, volatility and liquidity."""
    return cluster_tickers(Market.of(spark, source).bar_returns)


def predict_missing_sector(spark: SparkSession, source: Source) -> DataFrame:
    """Predict sectors from price movements for symbols missing from the constituent list."""
    return predict_sectors(Market.of(spark, source).sector_returns)


def regime_nowcast(spark: SparkSession, source: Source) -> DataFrame:
    """Nowcast each day's regime from 2023 on, using market behaviour alone."""
    market = Market.of(spark, source)
    return nowcast_regimes(market.bar_returns, market.dim_economic_regime)


def next_day_range_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast each bar's trading range from 2026 on, using the preceding bars."""
    return forecast_ranges(Market.of(spark, source).bar_returns)


def latent_market_regimes(spark: SparkSession, source: Source) -> DataFrame:
    """Infer persistent latent market states and compare them with the rule-based regimes."""
    market = Market.of(spark, source)
    return infer_latent_regimes(
        sector_days(market.sector_returns), market.dim_economic_regime
    )
