"""Deduplicate the append-only raw price table to the latest bar per ticker and date.

After ``latest_prices`` a ticker has at most one row per date, however often it was reloaded. This
bounds partition sizes, so downstream windows and aggregations by ticker are safe.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from macrotide.functions.dates import is_weekday
from macrotide.models.fact import with_session_return
from macrotide.rules import CALENDAR_END

BAR_KEY = ("ticker", "price_date")
BAR_VALUES = ("open_price", "high_price", "low_price", "close_price", "volume")

# The latest load takes precedence. The other columns only break ties within a load, so the first
# three are enough to determine a bar's open and close.
_SESSION_DEDUP_ORDER = ("ingested_at", "close_price", "open_price")
DEDUP_ORDER = (*_SESSION_DEDUP_ORDER, "high_price", "low_price", "volume")


def ticker_window() -> WindowSpec:
    """Return a per-ticker window ordered by date. Rows must be unique per ticker and date."""
    return Window.partitionBy("ticker").orderBy("price_date")


def latest_prices(cleaned_prices: DataFrame) -> DataFrame:
    """Return the latest version of each ``clean_prices`` bar, with its ``versions`` count.

    Partial aggregation drops duplicates before the shuffle, and including the date in the key
    avoids skew from frequently reloaded tickers.
    """
    latest = _deduplicate_bars(cleaned_prices, DEDUP_ORDER)
    return latest.select(*BAR_KEY, *BAR_VALUES, "ingested_at", "versions")


def latest_sessions(cleaned_prices: DataFrame) -> DataFrame:
    """Return the open and close of ``latest_prices`` without reading or shuffling other values."""
    latest = _deduplicate_bars(cleaned_prices, _SESSION_DEDUP_ORDER)
    return latest.select(*BAR_KEY, "open_price", "close_price")


def with_returns(latest: DataFrame, calendar_end: date = CALENDAR_END) -> DataFrame:
    """Add returns, keeping weekday rows before ``calendar_end`` with a positive open and close."""
    is_trading_day = is_weekday("price_date") & (F.col("price_date") < calendar_end)
    has_valid_prices = (F.col("open_price") > 0) & (F.col("close_price") > 0)
    return with_session_return(latest.filter(is_trading_day & has_valid_prices)).drop(
        "ingested_at", "versions"
    )


def ticker_sectors(staged_constituents: DataFrame) -> DataFrame:
    """Return one sector and sub-industry per ticker, taking the first by name with nulls last."""
    sort_key = F.struct(
        F.col("sector").isNull().alias("no_sector"),
        "sector",
        F.col("sub_industry").isNull().alias("no_sub_industry"),
        "sub_industry",
    )
    return (
        staged_constituents.groupBy("ticker")
        .agg(F.min(sort_key).alias("chosen"))
        .select("ticker", "chosen.sector", "chosen.sub_industry")
    )


def join_sectors(returns: DataFrame, staged_constituents: DataFrame) -> DataFrame:
    """Add ``sector`` and ``sub_industry`` without duplicating bars; null for unmatched tickers."""
    return returns.join(ticker_sectors(staged_constituents), "ticker", "left")


def _deduplicate_bars(
    cleaned_prices: DataFrame, order_columns: Sequence[str]
) -> DataFrame:
    return (
        cleaned_prices.filter(F.col("ticker").isNotNull())
        .groupBy(*BAR_KEY)
        .agg(
            F.max(F.struct(*order_columns)).alias("newest"),
            F.count("*").alias("versions"),
        )
        .select(*BAR_KEY, "newest.*", "versions")
    )
