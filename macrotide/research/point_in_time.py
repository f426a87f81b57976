"""Point-in-time versions of the two performance reports, using data known on each trading day."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.functions.dates import first_day_from
from macrotide.functions.numeric import annualize_return, mean_return
from macrotide.operators.frames import with_columns_evaluated_once
from macrotide.rules import CALENDAR_END, HISTORY_START


def returns_by_known_regime(
    daily_returns: DataFrame, known_regimes: DataFrame
) -> DataFrame:
    """Aggregate sector returns by point-in-time regime and count days matching the revised regime.

    ``known_regimes`` has one row per calendar day and is broadcast.
    """
    return (
        daily_returns.join(F.broadcast(known_regimes), "price_date")
        .groupBy("known_regime", "sector")
        .agg(
            annualize_return(mean_return()).alias("annualized_return"),
            F.count("*").alias("trading_days"),
            F.count_if(F.col("economic_regime") == F.col("known_regime")).alias(
                "agreeing_days"
            ),
        )
    )


def returns_by_point_in_time_sector(
    sector_returns: DataFrame, history: DataFrame, calendar_end: date = CALENDAR_END
) -> DataFrame:
    """Aggregate yearly returns by point-in-time membership and sector to avoid survivorship bias.

    A company in several indexes takes its sector from the index whose name sorts first.
    ``reassigned_days`` counts bars whose sector differs or is missing in the current constituents.
    """
    bars = sector_returns.withColumnRenamed("sector", "sector_today").withColumn(
        "year", F.year("price_date").cast("bigint")
    )
    price_date = F.col("price_date")
    active_intervals = F.filter(
        "stays", lambda x: price_date.between(x.first_day, x.last_day)
    )
    matched = with_columns_evaluated_once(
        bars.join(
            _yearly_membership_intervals(history, calendar_end), ["ticker", "year"]
        ),
        sector=F.get(active_intervals, 0).listing.sector,
    )
    return (
        matched.filter(F.col("sector").isNotNull())
        .groupBy("year", "sector")
        .agg(
            annualize_return(mean_return()).alias("annualized_return"),
            F.count("*").alias("trading_days"),
            F.count_distinct("ticker").alias("tickers"),
            F.count_if(~F.col("sector").eqNullSafe(F.col("sector_today"))).alias(
                "reassigned_days"
            ),
        )
    )


def _yearly_membership_intervals(history: DataFrame, calendar_end: date) -> DataFrame:
    """Collect membership date intervals per ticker and year into ``stays``, sorted by index name.

    One row per join key turns the range join into an equi-join with no fan-out. Intervals with
    identical dates are deduplicated, keeping the first, so the calendar bounds the array size.
    """
    exclusive_end = F.least(first_day_from(F.col("valid_to")), F.lit(calendar_end))
    intervals = history.select(
        "ticker",
        F.struct("list_name", "sector").alias("listing"),
        F.greatest(first_day_from(F.col("valid_from")), F.lit(HISTORY_START)).alias(
            "first_day"
        ),
        F.date_sub(exclusive_end, 1).alias("last_day"),
    ).filter(F.col("first_day") <= F.col("last_day"))
    interval = F.struct("listing", "first_day", "last_day")
    return (
        intervals.withColumn(
            "year", F.explode(F.sequence(F.year("first_day"), F.year("last_day")))
        )
        .groupBy(
            "ticker",
            F.col("year").cast("bigint").alias("year"),
            F.greatest("first_day", F.make_date("year", F.lit(1), F.lit(1))).alias(
                "first_day"
            ),
            F.least("last_day", F.make_date("year", F.lit(12), F.lit(31))).alias(
                "last_day"
            ),
        )
        .agg(F.min("listing").alias("listing"))
        .groupBy("ticker", "year")
        .agg(F.sort_array(F.collect_list(interval)).alias("stays"))
    )
