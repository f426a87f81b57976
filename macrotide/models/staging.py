"""Staging models: row-level cleaning of the raw tables, without deduplication."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide.functions.labels import lookup
from macrotide.functions.numeric import is_finite, round_price
from macrotide.rules import HISTORY_START, SERIES_FREQUENCIES, SERIES_NAMES


def stage_indicators(raw_df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Stage macro observations with finite values. Unknown series are kept with null labels."""
    return raw_df.filter(is_finite(F.col("value"))).select(
        "series_id",
        F.col("date").alias("indicator_date"),
        F.col("value").alias("indicator_value"),
        lookup(F.col("series_id"), SERIES_NAMES).alias("indicator_name"),
        lookup(F.col("series_id"), SERIES_FREQUENCIES).alias("frequency"),
        _updated_at(as_of),
    )


def clean_prices(raw_df: DataFrame, start: date = HISTORY_START) -> DataFrame:
    """Filter to positive closes, uppercase tickers and round prices, keeping ``ingested_at``.

    The filter uses the raw columns to allow predicate pushdown. As a result, a very small close
    is kept even if it rounds to 0.
    """
    is_valid = (
        (F.col("close") > 0) & is_finite(F.col("close")) & (F.col("date") >= start)
    )
    prices = (
        round_price(name).alias(f"{name}_price")
        for name in ("open", "high", "low", "close")
    )
    return raw_df.filter(is_valid).select(
        F.upper("ticker").alias("ticker"),
        F.col("date").alias("price_date"),
        *prices,
        "volume",
        "ingested_at",
    )


def stage_prices(
    raw_df: DataFrame, start: date = HISTORY_START, as_of: datetime | None = None
) -> DataFrame:
    """Apply ``clean_prices`` and replace ``ingested_at`` with this run's ``updated_at``."""
    return (
        clean_prices(raw_df, start).drop("ingested_at").select("*", _updated_at(as_of))
    )


def stage_constituents(raw_df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Stage index constituents with a non-null ticker. Tickers are uppercased but not trimmed."""
    return raw_df.filter(F.col("ticker").isNotNull()).select(
        F.upper("ticker").alias("ticker"),
        "company_name",
        "sector",
        "sub_industry",
        "date_added",
        _updated_at(as_of),
    )


def _updated_at(as_of: datetime | None) -> Column:
    return (F.current_timestamp() if as_of is None else F.lit(as_of)).alias(
        "updated_at"
    )
