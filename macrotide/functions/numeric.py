"""Arithmetic on prices and returns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from macrotide.rules import PRICE_DECIMAL_PLACES, TRADING_DAYS_PER_YEAR

# Scale factor that converts staged prices and their measures to whole numbers.
_SCALE = 10.0**PRICE_DECIMAL_PLACES

# Bound on the relative error between a scaled double and its decimal representation. Values
# further than this from a tie round the same way in binary and in decimal.
_SCALING_ERROR = 1e-15


def is_finite(value: Column) -> Column:
    """Check that a double is neither NaN nor infinite. Supports Parquet predicate pushdown."""
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def round_price(column: str) -> Column:
    """Round the decimal representation to four places, half away from zero: 2.00005 gives 2.0001.

    NaN and infinite values become null. Otherwise the result equals ``F.round``, which converts
    every double to a string and back. Only ties need that; all other values are rounded in plain
    double arithmetic, which is several times faster. Nulls are coalesced to NaN to avoid a null
    check at every step of the generated code.
    """
    value = f"`{column}`"
    scaled = f"coalesce({value}, double('NaN')) * {_SCALE}D"
    return F.expr(f"""
        CASE
            WHEN abs({scaled} - rint({scaled})) + abs({scaled}) * {_SCALING_ERROR}D < 0.5D
                THEN rint({scaled}) / {_SCALE}D + 0D  -- adding zero turns -0 into 0
            WHEN abs({value}) < double('Infinity') THEN round({value}, {PRICE_DECIMAL_PLACES})
        END
    """)


def percent_change(value: Column, base: Column) -> Column:
    """Return the percent change from ``base`` to ``value``, or null for a null or zero base."""
    return F.try_divide(value - base, base) * 100


def annualize_return(daily_mean: Column) -> Column:
    """Annualize a mean daily return, without compounding."""
    return daily_mean * TRADING_DAYS_PER_YEAR


def annualize_volatility(daily_stddev: Column) -> Column:
    """Annualize the standard deviation of daily returns."""
    return daily_stddev * math.sqrt(TRADING_DAYS_PER_YEAR)


def sum_scaled_returns() -> Column:
    """Sum ``daily_return_pct`` in fixed-point units of its last decimal place.

    Doubles add whole numbers exactly up to 2**53, so the sum does not depend on partitioning
    and equal means compare equal. Unlike a decimal sum it is cheap and cannot overflow.
    """
    return F.sum(F.rint(F.col("daily_return_pct") * _SCALE))


def mean_from_scaled_sum(scaled_sum: Column, count: Column) -> Column:
    """Convert a ``sum_scaled_returns`` result to a mean in percent; null if the count is zero."""
    return F.try_divide(scaled_sum, count) / _SCALE


def mean_return() -> Column:
    """Compute the exact mean of the non-null ``daily_return_pct`` values."""
    return mean_from_scaled_sum(sum_scaled_returns(), F.count("daily_return_pct"))


def partial_return_aggregates() -> list[Column]:
    """Build the ``return_units`` and ``return_count`` aggregates for ``pooled_mean_return``."""
    return [
        sum_scaled_returns().alias("return_units"),
        F.count("daily_return_pct").alias("return_count"),
    ]


def pooled_mean_return(condition: Column | None = None) -> Column:
    """Roll up ``partial_return_aggregates`` to a mean, optionally filtered by ``condition``."""
    scaled_sum = F.col("return_units")
    count = F.col("return_count")
    if condition is not None:
        scaled_sum = F.when(condition, scaled_sum)
        count = F.when(condition, count)
    return mean_from_scaled_sum(F.sum(scaled_sum), F.sum(count))


def has_multiple_values(column: str) -> Column:
    """Check whether a group has multiple distinct values. A variance check would be inexact."""
    return F.min(column) < F.max(column)
