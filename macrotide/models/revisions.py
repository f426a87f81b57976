"""Revisions across loads to prices, macro indicators and the regime labels derived from them."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrotide.functions.dates import utc_date
from macrotide.functions.numeric import is_finite, percent_change, has_multiple_values
from macrotide.models.bars import BAR_KEY, ticker_window
from macrotide.models.regimes import INDICATOR_COLUMNS, label_months, monthly_indicators
from macrotide.operators.sequences import so_far
from macrotide.rules import CALENDAR_END, HISTORY_START, PRICE_DECIMAL_PLACES

_STAGING_COLUMN_NAMES = {"date": "indicator_date", "value": "indicator_value"}

# Minimum fraction of reloaded bars that must match the factor; the rest may include corrections.
_MIN_RESCALED_FRACTION = 0.9


def price_restatements(cleaned_df: DataFrame) -> DataFrame:
    """Return a row per bar and load in ``clean_prices`` whose close differs from the prior load."""
    close = F.col("close_price")
    prev_close = F.col("previous_close")
    change_pct = percent_change(close, prev_close).alias("change_pct")
    restated_df = _closes_with_previous(cleaned_df).filter(close != prev_close)
    return restated_df.select(*BAR_KEY, "ingested_at", prev_close, close, change_pct)


def price_adjustments(cleaned_df: DataFrame, min_bars: int = 5) -> DataFrame:
    """Return one row per ticker and load with restated closes, including the median ``factor``.

    A split or dividend rescales all prior history, whereas a correction affects only part of it.
    Each load is therefore evaluated on all bars it reloaded up to ``last_date``, restated or not.
    ``is_rescaling`` is true if most were restated and nearly all equal their previous close times
    the factor within a rounding tolerance: a cent if either close is in whole cents.

    ``is_rescaling`` is null if the bars match but the sample is too small: fewer than
    ``min_bars``, or fewer than half of the ticker's ``known_bars`` up to that date.
    """
    closes_df = _closes_with_previous(cleaned_df)
    close = F.col("close_price")
    prev_close = F.col("previous_close")
    day = F.col("price_date")
    bar_counts_df = closes_df.filter(prev_close.isNull()).select(
        "ticker",
        day.alias("last_date"),
        F.row_number().over(ticker_window()).cast("bigint").alias("known_bars"),
    )

    # A load has at most one close per ticker and day, which bounds the window partition size.
    load_window = Window.partitionBy("ticker", "ingested_at")
    is_restated = close != prev_close
    factors_df = closes_df.filter(prev_close > 0).withColumns(
        {
            "last_date": F.max(F.when(is_restated, day)).over(load_window),
            "factor": F.median(F.when(is_restated, close / prev_close)).over(
                load_window
            ),
        }
    )
    tolerance = F.greatest(
        _rounding_step(close), _rounding_step(prev_close) * F.col("factor")
    )
    load_stats_df = (
        factors_df.filter(day <= F.col("last_date"))
        .groupBy("ticker", "ingested_at", "last_date", "factor")
        .agg(
            F.count_if(is_restated).alias("restated_bars"),
            F.count("*").alias("reloaded_bars"),
            F.count_if(F.abs(close - prev_close * F.col("factor")) <= tolerance).alias(
                "fitting"
            ),
            F.min(F.when(is_restated, day)).alias("first_date"),
        )
    )
    reloaded_bars = F.col("reloaded_bars")
    is_rescaled = (F.col("fitting") >= _MIN_RESCALED_FRACTION * reloaded_bars) & (
        2 * F.col("restated_bars") > reloaded_bars
    )
    has_enough_bars = (reloaded_bars >= min_bars) & (
        2 * reloaded_bars >= F.col("known_bars")
    )
    return load_stats_df.join(bar_counts_df, ["ticker", "last_date"]).select(
        "ticker",
        "ingested_at",
        "restated_bars",
        "reloaded_bars",
        "known_bars",
        "first_date",
        "last_date",
        "factor",
        F.when(has_enough_bars | ~is_rescaled, is_rescaled).alias("is_rescaling"),
    )


def distinct_releases(raw_indicators_df: DataFrame) -> DataFrame:
    """Return each observation's distinct finite values with their first and last ingestion times.

    Every load repeats the full history, so this simple hash aggregate outputs very few rows.
    """
    return (
        raw_indicators_df.filter(is_finite(F.col("value")))
        .groupBy("series_id", "date", "value")
        .agg(
            F.min("ingested_at").alias("first_at"),
            F.max("ingested_at").alias("last_at"),
        )
    )


def first_release() -> Column:
    """Aggregate ``distinct_releases`` to the earliest value, taking the largest on ties."""
    return F.min_by("value", F.struct("first_at", -F.col("value")))


def latest_release(where: Column | None = None) -> Column:
    """Aggregate ``distinct_releases``, optionally filtered, to the latest load's largest value."""
    sort_key = F.struct("last_at", "value")
    return F.max_by("value", sort_key if where is None else F.when(where, sort_key))


def release_lags(raw_indicators_df: DataFrame) -> DataFrame:
    """Summarize revisions and the lag from observation date to first load, per series and year.
    This shows how stale and how provisional the latest regime label typically is.
    """
    initial = F.col("initial")
    latest = F.col("latest")
    return (
        distinct_releases(raw_indicators_df.dropna(subset=["series_id", "date"]))
        .groupBy("series_id", "date")
        .agg(
            F.datediff(utc_date(F.min("first_at")), "date").cast("bigint").alias("lag"),
            first_release().alias("initial"),
            latest_release().alias("latest"),
        )
        .groupBy("series_id", F.year("date").cast("bigint").alias("year"))
        .agg(
            F.count("*").alias("observations"),
            F.median("lag").alias("median_lag_days"),
            F.max("lag").alias("longest_lag_days"),
            F.count_if(latest != initial).alias("revised"),
            F.avg(F.abs(percent_change(latest, initial))).alias("mean_revision_pct"),
        )
    )


def regime_label_revisions(raw_indicators_df: DataFrame) -> DataFrame:
    """Compare monthly regime labels using the max, first and latest value of each observation."""
    version_exprs = {
        "economic_regime": F.max("value"),
        "initial_regime": first_release(),
        "latest_regime": latest_release(),
    }
    versions_df = (
        distinct_releases(raw_indicators_df)
        .groupBy("series_id", "date")
        .agg(*(expr.alias(name) for name, expr in version_exprs.items()))
        .unpivot(["series_id", "date"], list(version_exprs), "reading", "value")
        .withColumnsRenamed(_STAGING_COLUMN_NAMES)
    )
    labels_df = label_months(
        monthly_indicators(versions_df, by=["reading"]), by=["reading"]
    )
    pivot_exprs = (
        F.max(F.when(F.col("reading") == name, F.col("economic_regime"))).alias(name)
        for name in version_exprs
    )
    return (
        labels_df.filter(F.col("month").isNotNull())
        .groupBy("month")
        .agg(
            *pivot_exprs, has_multiple_values("economic_regime").alias("labels_differ")
        )
    )


def known_regimes(
    raw_indicators_df: DataFrame, start: date = HISTORY_START, end: date = CALENDAR_END
) -> DataFrame:
    """Return the point-in-time regime for each ``price_date`` before ``end``.

    This is the label of the latest month with all three indicators, using only rows loaded
    before 00:00 UTC on that date. The dimension is rebuilt for each date on which an indicator
    changed, so after the first aggregation the cost depends only on the date range.
    """
    indicators_df = _indicators_by_vintage(raw_indicators_df, start, end)
    is_complete = (
        F.col("fed_funds_rate").isNotNull()
        & F.col("inflation_rate_yoy").isNotNull()
        & F.col("unemployment_rate").isNotNull()
    )
    vintages_df = (
        label_months(indicators_df, by=["vintage"])
        .groupBy("vintage")
        .agg(
            F.max_by("economic_regime", F.when(is_complete, F.col("month"))).alias(
                "known_regime"
            )
        )
    )
    valid_until = F.coalesce(
        F.lead("vintage").over(Window.orderBy("vintage")), F.lit(end)
    )
    return (
        vintages_df.withColumn(
            "days", F.sequence("vintage", F.date_sub(valid_until, 1))
        )
        .filter(F.col("known_regime").isNotNull())
        .select(F.explode("days").alias("price_date"), "known_regime")
    )


def _indicators_by_vintage(
    raw_indicators_df: DataFrame, start: date, end: date
) -> DataFrame:
    """Return ``monthly_indicators`` as of each ``vintage``, a date on which any value changed."""
    known_from = F.greatest(F.date_add(utc_date(F.col("ingested_at")), 1), F.lit(start))
    releases_df = monthly_indicators(
        raw_indicators_df.filter(is_finite(F.col("value")) & (known_from < end))
        .withColumn("known_from", known_from)
        .withColumnsRenamed(_STAGING_COLUMN_NAMES),
        by=["known_from"],
    )
    month_window = Window.partitionBy("month").orderBy("known_from")
    running_maxes = (
        F.max(name).over(so_far(month_window)).alias(name) for name in INDICATOR_COLUMNS
    )
    changes_df = (
        releases_df.select(
            "month", "known_from", F.struct(*running_maxes).alias("figures")
        )
        .withColumn("before", F.lag("figures").over(month_window))
        .filter(~F.col("figures").eqNullSafe(F.col("before")))
        .withColumn(
            "known_until",
            F.coalesce(F.lead("known_from").over(month_window), F.lit(end)),
        )
    )
    change_days = changes_df.agg(F.collect_set("known_from")).scalar()
    valid_vintages = F.filter(
        "change_days",
        lambda day: (day >= F.col("known_from")) & (day < F.col("known_until")),
    )
    return changes_df.withColumn("change_days", change_days).select(
        F.explode(valid_vintages).alias("vintage"), "month", "figures.*"
    )


def _closes_with_previous(cleaned_df: DataFrame) -> DataFrame:
    """Return the close per bar and load, with ``previous_close`` from the prior load.

    The aggregation deduplicates to one row per bar and load. Including the date in the key avoids
    skew by distributing a frequently reloaded ticker across all tasks.
    """
    valid_df = cleaned_df.filter(F.col("ticker").isNotNull())
    deduped_df = valid_df.groupBy(*BAR_KEY, "ingested_at").agg(
        F.max("close_price").alias("close_price")
    )
    bar_window = Window.partitionBy(*BAR_KEY).orderBy("ingested_at")
    return deduped_df.withColumn(
        "previous_close", F.lag("close_price").over(bar_window)
    )


def _rounding_step(price: Column) -> Column:
    """Return the price's rounding unit, plus a 10% margin for error in the adjustment factor."""
    return 1.1 * F.when(F.round(price, 2) == price, 0.01).otherwise(
        10.0**-PRICE_DECIMAL_PLACES
    )
