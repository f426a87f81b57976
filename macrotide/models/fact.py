"""The fact table: every staged bar with its measures and dimension attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide.functions.labels import surrogate_key
from macrotide.functions.numeric import percent_change, round_price
from macrotide.models.regimes import join_regimes
from macrotide.operators.frames import force_column_evaluation
from macrotide.schemas import FCT_STOCK_PERFORMANCE

_CALENDAR_COLUMNS = ("date_id", "year", "month", "quarter", "is_weekday")
_REGIME_COLUMNS = ("regime_id", "economic_regime")


def with_session_return(prices: DataFrame) -> DataFrame:
    """Add each bar's open-to-close return in percent, which excludes the overnight move."""
    return_pct = percent_change(F.col("close_price"), F.col("open_price"))
    return _with_rounded_measures(prices, daily_return_pct=return_pct)


def with_daily_measures(prices: DataFrame) -> DataFrame:
    """Add each bar's return, per-share P&L and high-low range."""
    return _with_rounded_measures(
        with_session_return(prices),
        daily_pnl=F.col("close_price") - F.col("open_price"),
        daily_range=F.col("high_price") - F.col("low_price"),
    )


def join_tickers(prices: DataFrame, tickers: DataFrame) -> DataFrame:
    """Add company attributes. Unmatched tickers get nulls, and duplicate listings fan out.

    This dimension grows with the market, so it has no broadcast hint. Spark broadcasts it while
    it is under the session's broadcast threshold; above that it shuffles, and adaptive query
    execution splits partitions skewed by tickers with very many bars.
    """
    attributes = tickers.select("ticker", "ticker_id", "sector", "company_name")
    return force_column_evaluation(prices).join(attributes, "ticker", "left")


def join_calendar(prices: DataFrame, dates: DataFrame) -> DataFrame:
    """Set calendar attributes, null if out of range. The calendar (one row per day) is broadcast."""
    attributes = dates.select(
        F.col("full_date").alias("price_date"), *_CALENDAR_COLUMNS
    )
    return prices.drop(*_CALENDAR_COLUMNS).join(
        F.broadcast(attributes), "price_date", "left"
    )


def dated_facts(prices: DataFrame, dates: DataFrame) -> DataFrame:
    """Add the columns that depend only on the bar: surrogate key, measures and date attributes."""
    keyed = prices.withColumn("performance_id", surrogate_key("ticker", "price_date"))
    return join_calendar(with_daily_measures(keyed), dates)


def assign_regimes(facts: DataFrame, regimes: DataFrame) -> DataFrame:
    """Assign each fact row its month's regime, overwriting any existing value."""
    labelled = join_regimes(facts.drop(*_REGIME_COLUMNS), regimes, *_REGIME_COLUMNS)
    return labelled.select(*FCT_STOCK_PERFORMANCE.names)


def fct_stock_performance(
    prices: DataFrame, tickers: DataFrame, dates: DataFrame, regimes: DataFrame
) -> DataFrame:
    """Build the fact table from staged ``prices`` (batch or streaming), keeping duplicate bars."""
    return assign_regimes(dated_facts(join_tickers(prices, tickers), dates), regimes)


def _with_rounded_measures(prices: DataFrame, **measures: Column) -> DataFrame:
    return prices.withColumns(measures).withColumns(
        {name: round_price(name) for name in measures}
    )
