"""Sector performance reports.

A reported return is the annualized arithmetic mean of the daily returns of all bars in a group.
Bars are not deduplicated across loads, and only calendar weekdays are included.

Reports are built from the additive partial aggregates of ``bar_totals``, so the same code handles
the stored fact table, raw bars aggregated per ticker before the sector join, and micro-batches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.functions.numeric import (
    annualize_return,
    pooled_mean_return,
    partial_return_aggregates,
)

_REPORT_DECIMAL_PLACES = 2
_TOTAL_COLUMNS = ("trading_days", "return_units", "return_count")


def bar_totals(fact: DataFrame, *keys: str) -> DataFrame:
    """Aggregate weekday fact rows by ``keys`` into a ``trading_days`` count and return totals."""
    weekdays = fact.filter("is_weekday")
    return weekdays.groupBy(*keys).agg(
        F.count("*").alias("trading_days"), *partial_return_aggregates()
    )


def join_listings(ticker_totals: DataFrame, tickers: DataFrame) -> DataFrame:
    """Join sectors to ticker ``bar_totals``. Bars count once per listing, as in the fact table."""
    listings = tickers.groupBy("ticker", "sector").agg(F.count("*").alias("listings"))
    fanout = F.coalesce("listings", F.lit(1))
    joined = ticker_totals.join(listings, "ticker", "left")
    return joined.withColumns(
        {name: F.col(name) * fanout for name in _TOTAL_COLUMNS}
    ).drop("listings")


def roll_up(totals: DataFrame, *keys: str) -> DataFrame:
    """Sum ``bar_totals`` by ``keys`` and compute the rounded ``annualized_return``."""
    return totals.groupBy(*keys).agg(
        F.round(annualize_return(pooled_mean_return()), _REPORT_DECIMAL_PLACES).alias(
            "annualized_return"
        ),
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
    )


def regime_report(totals: DataFrame) -> DataFrame:
    """Report sector returns per regime, highest first. Null sectors form their own group."""
    return (
        roll_up(
            totals.filter(F.col("economic_regime").isNotNull()),
            "economic_regime",
            "sector",
        )
        .select("economic_regime", "sector", "annualized_return", "trading_days")
        .orderBy("economic_regime", F.desc_nulls_last("annualized_return"), "sector")
    )


def yearly_report(totals: DataFrame) -> DataFrame:
    """Report returns grouped and sorted by calendar year and sector, excluding null sectors."""
    return (
        roll_up(totals.filter(F.col("sector").isNotNull()), "year", "sector")
        .select("year", "sector", "annualized_return")
        .orderBy("year", "sector")
    )


def return_cube(ticker_totals: DataFrame) -> DataFrame:
    """Compute unrounded returns for every combination of regime, sector and year, with subtotals.

    The ``all_...`` flags distinguish subtotals from nulls in the data. The input is pre-aggregated
    to one row per ticker and cell, so the cube's 8x row expansion never applies to individual bars.
    """
    flags = {
        "economic_regime": "all_regimes",
        "sector": "all_sectors",
        "year": "all_years",
    }
    cube = ticker_totals.cube(*flags).agg(
        *((F.grouping(column) == 1).alias(flag) for column, flag in flags.items()),
        F.sum("trading_days").alias("trading_days"),
        F.count_distinct("ticker").alias("tickers"),
        annualize_return(pooled_mean_return()).alias("annualized_return"),
    )
    return cube.select(
        *flags.values(), *flags, "trading_days", "tickers", "annualized_return"
    )


def reload_distortion(totals: DataFrame, current_facts: DataFrame) -> DataFrame:
    """Compare unrounded regime report metrics with those from the latest bar per ticker and day.

    The report counts a bar once per load and per listing of its ticker. ``distortion`` is the
    annualized return these duplicates add, in percentage points. Both sides use only the report's
    own filters, so they are equal when there are no duplicates.
    """
    keys = ["economic_regime", "sector"]
    deduped = bar_totals(current_facts, *keys).withColumnRenamed(
        "trading_days", "current_days"
    )
    is_reported = F.col("trading_days").isNotNull()
    return (
        totals.unionByName(deduped, allowMissingColumns=True)
        .filter(F.col("economic_regime").isNotNull())
        .groupBy(*keys)
        .agg(
            F.sum("trading_days").alias("reported_days"),
            F.coalesce(F.sum("current_days"), F.lit(0)).alias("current_days"),
            annualize_return(pooled_mean_return(is_reported)).alias("reported_return"),
            annualize_return(pooled_mean_return(~is_reported)).alias("current_return"),
        )
        .withColumn("distortion", F.col("reported_return") - F.col("current_return"))
    )


def sector_returns_by_regime(fact: DataFrame) -> DataFrame:
    """Build the ``regime_report`` from a fact table."""
    return regime_report(bar_totals(fact, "economic_regime", "sector"))


def sector_returns_by_year(fact: DataFrame) -> DataFrame:
    """Build the ``yearly_report`` from a fact table."""
    return yearly_report(bar_totals(fact, "year", "sector"))
