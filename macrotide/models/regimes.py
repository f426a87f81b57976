"""Monthly economic regime classification from the policy rate, YoY inflation and unemployment."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrotide import rules
from macrotide.functions.dates import month_index, month_start
from macrotide.functions.labels import surrogate_key
from macrotide.functions.numeric import percent_change

# Maps each ``monthly_indicators`` column to its source series ID.
INDICATOR_COLUMNS = {
    "fed_funds_rate": rules.POLICY_RATE,
    "cpi": rules.PRICE_INDEX,
    "unemployment_rate": rules.UNEMPLOYMENT,
}
_MONTHS_PER_YEAR = 12


@dataclass(frozen=True)
class RegimeThresholds:
    """Regime classification thresholds, in percent."""

    high_inflation: float = 4
    tight_rate: float = 3
    near_zero_rate: float = 1
    high_unemployment: float = 7


DEFAULT_THRESHOLDS = RegimeThresholds()


def monthly_indicators(staged_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pivot the regime inputs to one row per month, taking the max so reloads are idempotent.

    A month that only has values for other series still gets a row. ``by`` adds grouping columns
    to separate multiple versions of the history.
    """
    max_exprs = (
        F.max(F.when(F.col("series_id") == series_id, F.col("indicator_value"))).alias(
            name
        )
        for name, series_id in INDICATOR_COLUMNS.items()
    )
    return staged_df.groupBy(*by, month_start("indicator_date").alias("month")).agg(
        *max_exprs
    )


def regime_label(thresholds: RegimeThresholds = DEFAULT_THRESHOLDS) -> Column:
    """Return the label of the first matching regime rule. A rule with a null input never matches."""
    rate = F.col("fed_funds_rate")
    high_inflation = F.col("inflation_rate_yoy") > thresholds.high_inflation
    return (
        F.when(high_inflation & (rate > thresholds.tight_rate), rules.TIGHTENING)
        .when(high_inflation & (rate <= thresholds.tight_rate), rules.ACCOMMODATIVE)
        .when(rate < thresholds.near_zero_rate, rules.NEAR_ZERO_RATES)
        .when(
            F.col("unemployment_rate") > thresholds.high_unemployment,
            rules.HIGH_UNEMPLOYMENT,
        )
        .otherwise(rules.NORMAL)
    )


def label_months(
    monthly_df: DataFrame,
    by: Sequence[str] = (),
    thresholds: RegimeThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Build regime dimension rows from the output of ``monthly_indicators``.

    Inflation uses a 12-row lag, so a missing month extends the comparison beyond one year.
    The window holds one row per month regardless of the number of observations.
    """
    month_window = Window.partitionBy(*by).orderBy(F.asc_nulls_first("month"))
    inflation = percent_change(
        F.col("cpi"), F.lag("cpi", _MONTHS_PER_YEAR).over(month_window)
    )
    return monthly_df.withColumn("inflation_rate_yoy", inflation).select(
        *by,
        surrogate_key("month").alias("regime_id"),
        "month",
        "fed_funds_rate",
        "inflation_rate_yoy",
        "unemployment_rate",
        regime_label(thresholds).alias("economic_regime"),
    )


def dim_economic_regime(
    staged_df: DataFrame, thresholds: RegimeThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build the regime dimension, with one labelled row per month of staged observations."""
    return label_months(monthly_indicators(staged_df), thresholds=thresholds)


def join_regimes(df: DataFrame, regimes_df: DataFrame, *columns: str) -> DataFrame:
    """Left join regime columns on the month of ``price_date``. Unmatched rows get nulls.

    The dimension is broadcast because it has one row per month regardless of data volume.
    """
    lookup_df = F.broadcast(
        regimes_df.select(F.col("month").alias("_regime_month"), *columns)
    )
    join_condition = month_start("price_date") == F.col("_regime_month")
    return df.join(lookup_df, join_condition, "left").drop("_regime_month")


def add_adjacent_regimes(regimes_df: DataFrame) -> DataFrame:
    """Return each month's label with ``previous_regime`` and ``next_regime``, null across gaps."""
    month_window = Window.orderBy(month_index("month"))

    def get_regime_at(offset: int) -> Column:
        return F.max("economic_regime").over(month_window.rangeBetween(offset, offset))

    return regimes_df.filter(F.col("month").isNotNull()).select(
        "month",
        "economic_regime",
        get_regime_at(-1).alias("previous_regime"),
        get_regime_at(1).alias("next_regime"),
    )
