"""Price history audits for data quality issues that staging does not catch."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrotide.functions.dates import is_weekday
from macrotide.models.bars import BAR_KEY, BAR_VALUES, ticker_window
from macrotide.operators.sequences import run_number

# Makes the median absolute deviation of normal data equal to its standard deviation.
_MAD_SCALE_FACTOR = 1.4826

_DAYS_PER_MASK = 64


def orphan_tickers(staged_prices: DataFrame, tickers: DataFrame) -> DataFrame:
    """Find traded tickers missing from the ticker dimension. Their bars get no sector."""
    traded = (
        staged_prices.filter(F.col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(
            F.count("*").alias("orphan_rows"),
            F.min("price_date").alias("first_date"),
            F.max("price_date").alias("last_date"),
        )
    )
    # Avoid an anti join: the optimizer would push it below the aggregate and join every bar.
    listed = tickers.select("ticker", F.lit(True).alias("listed")).distinct()
    return (
        traded.join(listed, "ticker", "left")
        .filter(F.col("listed").isNull())
        .drop("listed")
    )


def alias_matches(staged_prices: DataFrame, tickers: DataFrame) -> DataFrame:
    """Match ``orphan_tickers`` to the dimension by normalized ticker so they can get a sector.

    Feeds pad tickers with whitespace and write share classes as X-B, X/B or X.B. If there are
    multiple ``candidates``, the alphabetically first is returned.
    """
    stripped = F.regexp_replace("ticker", r"(?U)\A\s+|\s+\z", "")
    normalized_ticker = F.translate(stripped, "-/", "..").alias("spelling")
    listed = tickers.groupBy(normalized_ticker).agg(
        F.min("ticker").alias("listed_ticker"),
        F.count_distinct("ticker").alias("candidates"),
    )
    orphans = orphan_tickers(staged_prices, tickers).select("*", normalized_ticker)
    return orphans.join(listed, "spelling").drop("spelling")


def inconsistent_bars(staged_prices: DataFrame) -> DataFrame:
    """Return one row per staged bar and violated rule. Null comparisons are not violations."""
    violations = F.array(
        *(F.when(condition, name) for name, condition in _bar_rules().items())
    )
    exploded = staged_prices.select(
        F.explode(violations).alias("rule_name"), *BAR_KEY, *BAR_VALUES
    )
    return exploded.filter(F.col("rule_name").isNotNull())


def missing_trading_days(staged_prices: DataFrame) -> DataFrame:
    """Find gaps of consecutive market days with no bar within each ticker's history.

    A market day is a weekday on which any ticker traded. Market days are numbered, so a gap is a
    jump in day number between adjacent bars. Dates are shuffled as bitmasks, which also
    deduplicates bars, and only the boundaries of each contiguous run are unpacked and sorted.
    """
    bars = staged_prices.filter(F.col("ticker").isNotNull() & is_weekday("price_date"))
    calendar_window = Window.orderBy("price_date")
    market_days = (
        bars.select("price_date")
        .distinct()
        .select(
            "price_date",
            _mask_period("price_date").alias("period"),
            F.row_number().over(calendar_window).cast("bigint").alias("day_no"),
            F.lag("price_date").over(calendar_window).alias("day_before"),
            F.lead("price_date").over(calendar_window).alias("day_after"),
        )
    )
    window = ticker_window()
    gap_length = F.col("day_no") - F.lag("day_no").over(window) - 1
    return (
        bars.withColumn("bit", _mask_bit("price_date"))
        .groupBy("ticker", _mask_period("price_date").alias("period"))
        .agg(F.expr("bit_or(shiftleft(1L, bit))").alias("mask"))
        .join(F.broadcast(market_days), "period")
        .filter(
            _in_mask("price_date") & ~(_in_mask("day_before") & _in_mask("day_after"))
        )
        .select(
            "ticker",
            F.lag("day_after").over(window).alias("gap_start"),
            F.col("day_before").alias("gap_end"),
            F.when(~_in_mask("day_before"), gap_length).alias("missing_days"),
        )
        .filter(F.col("missing_days") > 0)
    )


def stale_price_runs(prices: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find runs of unchanged closes per ticker in ``latest_prices``, a sign of a stale feed."""
    window = ticker_window()
    close = F.col("close_price")
    adjacent_closes = {
        "unmoved": F.lag(close).over(window),
        "repeated": F.lead(close).over(window),
    }
    return (
        prices.withColumns(
            {name: close == other for name, other in adjacent_closes.items()}
        )
        .filter(F.col("unmoved") | F.col("repeated"))
        .withColumn("run", run_number(F.col("unmoved"), window))
        .groupBy("ticker", "run")
        .agg(
            F.min("price_date").alias("run_start"),
            F.max("price_date").alias("run_end"),
            F.count("*").alias("bars"),
            F.max("close_price").alias("close_price"),
            F.count_if(F.col("volume") == 0).alias("zero_volume_bars"),
        )
        .filter(F.col("bars") >= min_bars)
        .drop("run")
    )


def return_outliers(returns: DataFrame, min_score: float = 5) -> DataFrame:
    """Find outlier returns per ticker using a robust z-score (scaled median absolute deviation).

    Medians are robust to the outliers themselves. They are computed exactly, and each holds at
    most one value per trading day in memory.
    """
    window = Window.partitionBy("ticker")
    deviation = F.col("daily_return_pct") - F.col("median_return")
    return (
        returns.select(*BAR_KEY, "daily_return_pct")
        .withColumn("median_return", F.median("daily_return_pct").over(window))
        .withColumn("median_deviation", F.median(F.abs(deviation)).over(window))
        .withColumn(
            "score",
            F.try_divide(deviation, _MAD_SCALE_FACTOR * F.col("median_deviation")),
        )
        .filter(F.abs("score") > min_score)
    )


def _mask_period(date_col: str) -> Column:
    return F.floor(F.unix_date(date_col) / _DAYS_PER_MASK)


def _mask_bit(date_col: str) -> Column:
    return F.pmod(F.unix_date(date_col), F.lit(_DAYS_PER_MASK))


def _in_mask(date_col: str) -> Column:
    return _mask_period(date_col).eqNullSafe(F.col("period")) & (
        F.bit_get("mask", _mask_bit(date_col)) == 1
    )


def _bar_rules() -> dict[str, Column]:
    open_, high, low, close, volume = map(F.col, BAR_VALUES)
    return {
        "missing_field": open_.isNull()
        | high.isNull()
        | low.isNull()
        | volume.isNull(),
        "non_positive_price": F.least(open_, high, low, close) <= 0,
        "high_below_low": high < low,
        "outside_range": (F.greatest(open_, close) > high)
        | (F.least(open_, close) < low),
        "negative_volume": volume < 0,
        "weekend": ~is_weekday("price_date"),
    }
