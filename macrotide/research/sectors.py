"""Sector-level aggregations of daily returns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrotide.functions.numeric import (
    annualize_return,
    annualize_volatility,
    mean_return,
    percent_change,
)
from macrotide.models.bars import join_sectors, ticker_window
from macrotide.models.regimes import join_regimes
from macrotide.operators.correlation import Correlator
from macrotide.operators.ranking import top_per_group
from macrotide.operators.sequences import so_far
from macrotide.operators.tasks import pack_series
from macrotide.storage.scratch import materialize

_INDEX_BASE = 100
_MIN_VOLATILITY = 1e-9


def sector_days(sector_returns: DataFrame) -> DataFrame:
    """Compute each sector's daily equal-weighted return and market breadth.

    The result has one row per sector and trading day, regardless of the number of tickers.
    """
    daily_return = F.col("daily_return_pct")
    return (
        sector_returns.filter(F.col("sector").isNotNull())
        .groupBy("sector", "price_date")
        .agg(
            F.count("*").alias("tickers"),
            F.count_if(daily_return > 0).alias("advancers"),
            F.count_if(daily_return < 0).alias("decliners"),
            mean_return().alias("sector_return_pct"),
        )
    )


def regime_sector_days(daily_sector_stats: DataFrame, regimes: DataFrame) -> DataFrame:
    """Join the monthly regime and policy rate to ``sector_days``, dropping rows with no regime."""
    with_regimes = join_regimes(
        daily_sector_stats, regimes, "economic_regime", "fed_funds_rate"
    )
    return with_regimes.filter(F.col("economic_regime").isNotNull())


def index_levels(daily_sector_stats: DataFrame) -> DataFrame:
    """Add a base-100 index level to ``sector_days`` by compounding the daily returns."""
    cumulative_window = so_far(Window.partitionBy("sector").orderBy("price_date"))
    growth_factor = F.product(1 + F.col("sector_return_pct") / 100).over(
        cumulative_window
    )
    return daily_sector_stats.withColumn("index_level", _INDEX_BASE * growth_factor)


def risk_by_regime(regime_days: DataFrame) -> DataFrame:
    """Compute return, volatility, worst daily return and Sharpe ratio per regime and sector."""
    return_col = "sector_return_pct"
    volatility = F.col("annualized_volatility")
    excess_return = F.col("annualized_return") - F.col("risk_free_rate")
    return (
        regime_days.groupBy("economic_regime", "sector")
        .agg(
            F.count("*").alias("days"),
            annualize_return(F.avg(return_col)).alias("annualized_return"),
            annualize_volatility(F.stddev_samp(return_col)).alias(
                "annualized_volatility"
            ),
            F.min(return_col).alias("worst_day_pct"),
            F.avg("fed_funds_rate").alias("risk_free_rate"),
        )
        .withColumn(
            "sharpe_ratio",
            F.when(volatility >= _MIN_VOLATILITY, excess_return / volatility),
        )
    )


def correlations_by_regime(regime_days: DataFrame, min_days: int = 20) -> DataFrame:
    """Compute pairwise sector correlations by regime over each pair's common trading days."""
    keys = ["economic_regime", "sector"]
    series = materialize(
        pack_series(regime_days, keys, "sector_return_pct"), "sector-series"
    )
    return Correlator(*keys, min_days).pairs(series, roster=series)


def overnight_returns(
    returns: DataFrame, staged_constituents: DataFrame, regimes: DataFrame
) -> DataFrame:
    """Compute intraday, overnight and close-to-close returns per regime and sector."""
    previous_close = F.col("previous_close")
    bars = returns.withColumn(
        "previous_close", F.lag("close_price").over(ticker_window())
    )
    # Join sectors and regimes after the window to keep their columns out of its shuffle.
    enriched = join_regimes(
        join_sectors(bars, staged_constituents), regimes, "economic_regime"
    )
    overnight = percent_change(F.col("open_price"), previous_close)
    close_to_close = percent_change(F.col("close_price"), previous_close)
    return (
        enriched.filter(
            previous_close.isNotNull() & F.col("economic_regime").isNotNull()
        )
        .groupBy("economic_regime", "sector")
        .agg(
            F.count("*").alias("trading_days"),
            annualize_return(mean_return()).alias("session_return"),
            annualize_return(F.avg(overnight)).alias("overnight_return"),
            annualize_return(F.avg(close_to_close)).alias("close_to_close_return"),
        )
    )


def top_tickers_by_regime(
    daily_returns: DataFrame, top_n: int = 5, min_days: int = 20
) -> DataFrame:
    """Return the best-performing tickers per regime and sector, breaking ties by ticker."""
    keys = ["economic_regime", "sector"]
    candidates = (
        daily_returns.filter(
            F.col("economic_regime").isNotNull() & F.col("sector").isNotNull()
        )
        .groupBy(*keys, "ticker")
        .agg(
            annualize_return(mean_return()).alias("annualized_return"),
            F.count("*").alias("trading_days"),
        )
        .filter(F.col("trading_days") >= min_days)
    )
    top_tickers = top_per_group(
        candidates, keys, [F.desc("annualized_return"), "ticker"], top_n, "return_rank"
    )
    return top_tickers.select(
        *keys, "return_rank", "ticker", "annualized_return", "trading_days"
    )


def traded_value_weighted_returns(sector_returns: DataFrame) -> DataFrame:
    """Compute yearly sector returns weighted by traded value, and the largest ticker's weight."""
    traded_value = F.col("close_price") * F.col("volume")
    ticker_totals = (
        sector_returns.filter(F.col("sector").isNotNull() & (F.col("volume") > 0))
        .groupBy(F.year("price_date").cast("bigint").alias("year"), "sector", "ticker")
        .agg(
            F.sum(traded_value).alias("traded"),
            F.sum(traded_value * F.col("daily_return_pct")).alias("weighted"),
        )
    )
    return ticker_totals.groupBy("year", "sector").agg(
        F.count("*").alias("tickers"),
        F.sum("traded").alias("traded_value"),
        annualize_return(F.sum("weighted") / F.sum("traded")).alias("weighted_return"),
        (F.max("traded") / F.sum("traded") * 100).alias("largest_share_pct"),
    )
