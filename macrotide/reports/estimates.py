"""Approximate aggregates over the full fact table, using fixed-size, mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.functions.labels import distinct_sketch

_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def return_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute approximate quantiles of daily returns per regime and sector.

    The relative rank error of each estimate is at most ``1 / accuracy``.
    """
    estimates = F.percentile_approx(
        "daily_return_pct", list(_QUANTILES.values()), accuracy
    )
    return (
        fact.filter(F.col("is_weekday") & F.col("economic_regime").isNotNull())
        .groupBy("economic_regime", "sector")
        .agg(
            F.count("daily_return_pct").alias("observations"),
            estimates.alias("estimates"),
        )
        .filter(F.col("observations") > 0)
        .withColumns({name: F.get("estimates", i) for i, name in enumerate(_QUANTILES)})
        .drop("estimates")
    )


def monthly_ticker_sketches(ticker_totals: DataFrame) -> DataFrame:
    """Compute the bar count and an HLL sketch of distinct tickers per sector and month.

    Expects ``bar_totals`` grouped by ``sector``, ``month_start`` and ``ticker``.
    """
    return (
        ticker_totals.filter(F.col("sector").isNotNull())
        .groupBy("sector", "month_start")
        .agg(
            F.sum("trading_days").alias("trading_days"),
            distinct_sketch(F.col("ticker")).alias("ticker_sketch"),
        )
    )


def active_tickers(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct tickers per sector by month, year and overall."""
    periods = F.array(
        F.date_format("month_start", "yyyy-MM"),
        F.date_format("month_start", "yyyy"),
        F.lit("all"),
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("sector", "period")
        .agg(
            F.sum("trading_days").alias("trading_days"),
            F.hll_sketch_estimate(F.hll_union_agg("ticker_sketch")).alias(
                "active_tickers"
            ),
        )
    )
