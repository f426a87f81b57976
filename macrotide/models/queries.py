"""Entry points for querying models over the raw tables in an input folder or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from macrotide.models import dimensions, membership, regimes, revisions
from macrotide.models.market import Market
from macrotide.sources.constituent_feed import current_members
from macrotide.sources.tables import Source, read_table


def stage_indicators(spark: SparkSession, source: Source) -> DataFrame:
    """Return macro observations with a valid value, labelled with series name and frequency."""
    return Market.of(spark, source).stage_indicators


def stage_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily bars with a valid close, normalized tickers and rounded prices."""
    return Market.of(spark, source).stage_prices


def stage_constituents(spark: SparkSession, source: Source) -> DataFrame:
    """Return index constituents with normalized tickers."""
    return Market.of(spark, source).stage_constituents


def dim_tickers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the company dimension."""
    return Market.of(spark, source).dim_tickers


def trading_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Return the calendar dimension with bar counts that distinguish market days from holidays."""
    market = Market.of(spark, source)
    return dimensions.trading_calendar(market.dim_dates, market.stage_prices)


def monthly_indicators(spark: SparkSession, source: Source) -> DataFrame:
    """Return the policy rate, price index and unemployment rate, pivoted to one row per month."""
    return regimes.monthly_indicators(Market.of(spark, source).stage_indicators)


def dim_economic_regime(spark: SparkSession, source: Source) -> DataFrame:
    """Return each month's economic regime and its underlying indicators."""
    return Market.of(spark, source).dim_economic_regime


def fct_stock_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return every bar with its return measures and company, calendar and regime attributes."""
    return Market.of(spark, source).fct_stock_performance


def latest_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest loaded bar for each ticker and date."""
    return Market.of(spark, source).latest_prices


def daily_returns(spark: SparkSession, source: Source) -> DataFrame:
    """Return one valid bar per ticker and trading day with its return, sector and regime."""
    market = Market.of(spark, source)
    return market.with_regimes(market.with_sectors(market.bar_returns))


def constituent_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the companies that the next constituents load would add, remove or change."""
    return membership.constituent_changes(
        old=Market.of(spark, source).stage_constituents,
        new=current_members(read_table(spark, source, "constituent_pages")),
    )


def price_restatements(spark: SparkSession, source: Source) -> DataFrame:
    """Return every change that a later load made to a bar's close."""
    return revisions.price_restatements(Market.of(spark, source).clean_prices)


def price_adjustments(spark: SparkSession, source: Source) -> DataFrame:
    """Classify loads that restated a ticker's closes as split/dividend adjustments or corrections."""
    return revisions.price_adjustments(Market.of(spark, source).clean_prices)


def macro_release_lags(spark: SparkSession, source: Source) -> DataFrame:
    """Return the initial release lag and revision size for each macro series."""
    return revisions.release_lags(read_table(spark, source, "economic_indicators"))


def regime_label_revisions(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each month's regime across releases of the macro data."""
    return revisions.regime_label_revisions(
        read_table(spark, source, "economic_indicators")
    )
