"""Per-ticker time series metrics.

All inputs have one row per ticker and date, so the calendar bounds each window partition's size.
"""

import operator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrotide.functions.dates import month_index, month_start
from macrotide.functions.numeric import annualize_volatility, percent_change
from macrotide.models.bars import BAR_KEY, ticker_window
from macrotide.operators.sequences import (
    chained_spans,
    so_far,
    trailing,
    with_decayed_sum,
)

# The 1% quantile of the standard normal distribution.
_VAR_99_Z_SCORE = -2.326


def monthly_bars(latest_prices: DataFrame) -> DataFrame:
    """Resample ``latest_prices`` to monthly bars and add the month-over-month change in close."""
    open_date = F.when(F.col("open_price").isNotNull(), F.col("price_date"))
    previous_month_window = (
        Window.partitionBy("ticker")
        .orderBy(month_index("month_start"))
        .rangeBetween(-1, -1)
    )
    previous_close = F.max("close_price").over(previous_month_window)
    # Repartition by ticker so that the aggregation and the window share one shuffle.
    return (
        latest_prices.repartition("ticker")
        .groupBy("ticker", month_start("price_date").alias("month_start"))
        .agg(
            F.count("*").alias("bars"),
            F.min_by("open_price", open_date).alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", "price_date").alias("close_price"),
            F.try_sum("volume").alias("volume"),
        )
        .withColumn(
            "monthly_return_pct", percent_change(F.col("close_price"), previous_close)
        )
    )


def rolling_stats(returns: DataFrame) -> DataFrame:
    """Compute moving averages, the 52-week high and rolling volatility.

    Each metric is null until its window is full.
    """
    window = ticker_window()
    bar_no = F.col("bar_no")
    return (
        returns.select(
            *BAR_KEY,
            "close_price",
            F.row_number().over(window).alias("bar_no"),
            F.sum("close_price").over(trailing(window, 10)).alias("sum_10"),
            F.max("close_price").over(trailing(window, 21)).alias("high_21"),
            F.stddev_samp("daily_return_pct")
            .over(trailing(window, 21))
            .alias("deviation"),
        )
        .withColumns(
            {
                "sum_50": chained_spans("sum_10", 10, 5, window, operator.add),
                "high_84": chained_spans("high_21", 21, 4, window, F.greatest),
            }
        )
        .withColumns(
            {
                "sum_200": chained_spans("sum_50", 50, 4, window, operator.add),
                "high_252": chained_spans("high_84", 84, 3, window, F.greatest),
            }
        )
        .select(
            *BAR_KEY,
            "close_price",
            (F.when(bar_no >= 50, F.col("sum_50")) / 50).alias("average_50"),
            (F.when(bar_no >= 200, F.col("sum_200")) / 200).alias("average_200"),
            F.when(bar_no >= 252, F.col("high_252")).alias("high_252"),
            F.when(bar_no >= 21, annualize_volatility(F.col("deviation"))).alias(
                "volatility_21"
            ),
        )
    )


def ewma_volatility(returns: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute exponentially weighted volatility and flag losses exceeding the previous day's 99%
    value at risk (VaR). Each ticker's variance is initialized to its first squared return.
    """
    daily_return = F.col("daily_return_pct")
    weight = F.when(F.row_number().over(ticker_window()) == 1, 1.0).otherwise(1 - decay)
    with_variance = with_decayed_sum(
        returns,
        "variance",
        weight * daily_return * daily_return,
        key="ticker",
        order="price_date",
        decay=decay,
    )
    var_threshold = _VAR_99_Z_SCORE * F.sqrt("previous_variance")
    return with_variance.select(
        *BAR_KEY,
        annualize_volatility(F.sqrt("variance")).alias("volatility"),
        var_threshold.alias("loss_limit_pct"),
        (daily_return < var_threshold).alias("breached"),
    )


def max_drawdowns(returns: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown with its peak, trough and recovery dates.

    A ticker with no drawdown gets 0 and null dates.
    """
    close = F.col("close_price")
    day = F.col("price_date")
    drawdown = F.struct(
        percent_change(close, F.col("peak")).alias("pct"), day.alias("day"), "peak"
    )
    bars = returns.withColumn(
        "peak", F.max(close).over(so_far(ticker_window()))
    ).withColumn("worst", F.min(drawdown).over(Window.partitionBy("ticker")))
    has_drawdown = F.col("worst.pct") < 0
    is_at_peak = has_drawdown & (close >= F.col("worst.peak"))
    return bars.groupBy("ticker").agg(
        F.min("worst.pct").alias("max_drawdown_pct"),
        F.min(F.when(is_at_peak, day)).alias("peak_date"),
        F.min(F.when(has_drawdown, F.col("worst.day"))).alias("trough_date"),
        F.min(F.when(is_at_peak & (day > F.col("worst.day")), day)).alias(
            "recovery_date"
        ),
    )
