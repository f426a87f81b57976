"""Ticker performance relative to the market, defined as the equal-weighted mean daily return."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrotide.functions.numeric import (
    annualize_return,
    mean_return,
    has_multiple_values,
)
from macrotide.models.bars import ticker_window
from macrotide.models.regimes import join_regimes
from macrotide.operators.sequences import so_far


def join_market_return(df: DataFrame, returns: DataFrame) -> DataFrame:
    """Add ``market_return``, the daily mean of ``returns``, by broadcasting one row per date."""
    market_returns = returns.groupBy("price_date").agg(
        mean_return().alias("market_return")
    )
    return df.join(F.broadcast(market_returns), "price_date")


def ticker_betas(
    returns: DataFrame, regimes: DataFrame, min_days: int = 30
) -> DataFrame:
    """Compute OLS beta, alpha and correlation against the market per ticker and regime."""
    stock_col = "daily_return_pct"
    market_col = "market_return"
    joined = join_regimes(
        join_market_return(returns, returns), regimes, "economic_regime"
    )
    covariance = F.covar_pop(stock_col, market_col)
    beta = F.when(
        has_multiple_values(market_col), F.try_divide(covariance, F.var_pop(market_col))
    )
    correlation = F.try_divide(
        covariance, F.sqrt(F.var_pop(market_col) * F.var_pop(stock_col))
    )
    return (
        joined.filter(F.col("economic_regime").isNotNull())
        .groupBy("ticker", "economic_regime")
        .agg(
            F.count("*").alias("trading_days"),
            beta.alias("beta"),
            annualize_return(mean_return() - beta * F.avg(market_col)).alias(
                "annualized_alpha"
            ),
            F.when(
                has_multiple_values(market_col) & has_multiple_values(stock_col),
                correlation,
            ).alias("correlation"),
        )
        .filter(F.col("trading_days") >= min_days)
    )


def index_inclusion_effect(
    returns: DataFrame, staged_constituents: DataFrame, max_offset: int = 20
) -> DataFrame:
    """Compute the mean excess return over the market per trading day around index inclusion.

    Day 0 is the first bar on or after the inclusion date. Only tickers with bars on both sides
    are included.
    """
    events = (
        staged_constituents.filter(F.col("date_added").isNotNull())
        .groupBy("ticker")
        .agg(F.min("date_added").alias("joined_on"))
    )
    window = ticker_window()
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bars_before = F.count_if(F.col("price_date") < F.col("joined_on")).over(full_window)
    event_returns = (
        returns.join(events, "ticker")
        .withColumns(
            {
                "day_offset": F.row_number().over(window) - 1 - bars_before,
                "straddles": (bars_before > 0)
                & (bars_before < F.count("*").over(full_window)),
            }
        )
        .filter(
            F.col("straddles") & F.col("day_offset").between(-max_offset, max_offset)
        )
    )
    excess_return = F.col("daily_return_pct") - F.col("market_return")
    cumulative_window = so_far(Window.orderBy("day_offset"))
    return (
        join_market_return(event_returns, returns)
        .groupBy("day_offset")
        .agg(
            F.count("*").alias("tickers"), F.avg(excess_return).alias("mean_excess_pct")
        )
        .withColumn(
            "cumulative_excess_pct", F.sum("mean_excess_pct").over(cumulative_window)
        )
    )
