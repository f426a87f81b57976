"""Research queries that run against the tables in an input directory or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from macrotide.models.market import Market
from macrotide.models.membership import constituent_history
from macrotide.models.revisions import known_regimes
from macrotide.research import (
    indicators,
    inference,
    market_relative,
    peers,
    point_in_time,
    portfolio,
    sectors,
    tickers,
)
from macrotide.sources.tables import Source, read_table


def monthly_bars(spark: SparkSession, source: Source) -> DataFrame:
    """Resample daily bars to the monthly grain of the macro data."""
    return tickers.monthly_bars(Market.of(spark, source).latest_prices)


def rolling_ticker_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute moving averages, the 52-week high and rolling volatility for each ticker."""
    return tickers.rolling_stats(Market.of(spark, source).returns)


def ewma_volatility(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exponentially weighted volatility and flag 99% value-at-risk (VaR) breaches."""
    return tickers.ewma_volatility(Market.of(spark, source).returns)


def ticker_drawdowns(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each ticker's maximum drawdown and recovery date."""
    return tickers.max_drawdowns(Market.of(spark, source).returns)


def ticker_betas(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each ticker's market beta by regime."""
    market = Market.of(spark, source)
    return market_relative.ticker_betas(market.returns, market.dim_economic_regime)


def index_inclusion_effect(spark: SparkSession, source: Source) -> DataFrame:
    """Compute excess returns over the market in the weeks around a company's index inclusion."""
    market = Market.of(spark, source)
    return market_relative.index_inclusion_effect(
        market.returns, market.stage_constituents
    )


def peer_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily return correlations between companies in the same sub-industry."""
    market = Market.of(spark, source)
    return peers.peer_correlations(market.returns, market.stage_constituents)


def comovement_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Find clusters of companies connected by strongly correlated returns."""
    market = Market.of(spark, source)
    return peers.comovement_clusters(market.returns, market.stage_constituents)


def overnight_returns(spark: SparkSession, source: Source) -> DataFrame:
    """Split each sector's return by regime into intraday and overnight components."""
    market = Market.of(spark, source)
    return sectors.overnight_returns(
        market.returns, market.stage_constituents, market.dim_economic_regime
    )


def top_tickers_by_regime(spark: SparkSession, source: Source) -> DataFrame:
    """Return the five best-performing tickers for each sector and regime."""
    return sectors.top_tickers_by_regime(Market.of(spark, source).regime_returns)


def traded_value_weighted_returns(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each sector's yearly return weighted by traded value."""
    market = Market.of(spark, source)
    return sectors.traded_value_weighted_returns(
        market.with_sectors(market.bar_returns)
    )


def sector_index_levels(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each sector's daily equal-weighted index level and market breadth."""
    return sectors.index_levels(_sector_days(Market.of(spark, source)))


def sector_risk_by_regime(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each sector's volatility, worst daily return and Sharpe ratio by regime."""
    return sectors.risk_by_regime(_regime_days(Market.of(spark, source)))


def sector_correlations_by_regime(spark: SparkSession, source: Source) -> DataFrame:
    """Compute pairwise correlations of sector returns by regime."""
    return sectors.correlations_by_regime(_regime_days(Market.of(spark, source)))


def sector_risk_parity(spark: SparkSession, source: Source) -> DataFrame:
    """Compute per-regime weights that give every sector an equal risk contribution."""
    return portfolio.risk_parity(_regime_days(Market.of(spark, source)))


def sector_principal_factors(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the top three principal components of daily sector returns."""
    return portfolio.principal_factors(_sector_days(Market.of(spark, source)))


def regime_return_bootstrap(spark: SparkSession, source: Source) -> DataFrame:
    """Bootstrap a 95% confidence interval for each sector's return by regime."""
    return inference.bootstrap_intervals(_regime_days(Market.of(spark, source)))


def sector_macro_sensitivity(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each sector's return sensitivity to the policy rate, inflation and unemployment."""
    market = Market.of(spark, source)
    return inference.macro_sensitivity(
        market.sector_returns, market.dim_economic_regime
    )


def indicator_year_over_year(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the monthly value and year-over-year change of each macro series."""
    return indicators.year_over_year(Market.of(spark, source).stage_indicators)


def point_in_time_regime_returns(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sector returns by the regime known as of each trading day."""
    market = Market.of(spark, source)
    as_of_regimes = known_regimes(
        market.read_raw("economic_indicators"), end=market.calendar_end
    )
    return point_in_time.returns_by_known_regime(market.regime_returns, as_of_regimes)


def point_in_time_sector_returns(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate yearly sector returns using index membership and sector as of each day."""
    history = constituent_history(read_table(spark, source, "constituent_pages"))
    market = Market.of(spark, source)
    return point_in_time.returns_by_point_in_time_sector(
        market.sector_returns, history, market.calendar_end
    )


def _sector_days(market: Market) -> DataFrame:
    return sectors.sector_days(market.sector_returns)


def _regime_days(market: Market) -> DataFrame:
    return sectors.regime_sector_days(_sector_days(market), market.dim_economic_regime)
