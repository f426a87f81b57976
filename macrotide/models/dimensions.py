"""The company and calendar dimensions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macrotide.functions.dates import is_weekday, month_start
from macrotide.functions.labels import surrogate_key
from macrotide.rules import CALENDAR_END, HISTORY_START


def dim_tickers(staged_constituents: DataFrame) -> DataFrame:
    """Build the company dimension, keyed by ticker hash. Duplicate tickers share a surrogate key."""
    return staged_constituents.select(
        surrogate_key("ticker").alias("ticker_id"),
        "ticker",
        "company_name",
        "sector",
        "sub_industry",
        "date_added",
    )


def dim_dates(
    spark: SparkSession, start: date = HISTORY_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build one row per day from ``start`` to ``end`` (exclusive). Sunday is day 1 of the week."""
    offsets = spark.range(0, (end - start).days, numPartitions=1)
    days = offsets.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date")
    )
    return days.select(
        surrogate_key("full_date").alias("date_id"),
        "full_date",
        F.year("full_date").cast("bigint").alias("year"),
        F.month("full_date").cast("bigint").alias("month"),
        F.quarter("full_date").cast("bigint").alias("quarter"),
        F.dayofweek("full_date").cast("bigint").alias("day_of_week"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        is_weekday("full_date").alias("is_weekday"),
        month_start("full_date").alias("month_start"),
        F.trunc("full_date", "quarter").alias("quarter_start"),
    )


def trading_calendar(dates: DataFrame, staged_prices: DataFrame) -> DataFrame:
    """Add daily bar counts to ``dim_dates`` to distinguish market days from holidays.

    ``market_days_in_year`` shows how far a year deviates from the 252 days the reports assume.
    """
    bar_counts = staged_prices.groupBy(F.col("price_date").alias("full_date")).count()
    year_window = Window.partitionBy("year")
    return (
        dates.join(bar_counts, "full_date", "left")
        .select(*dates.columns, F.coalesce("count", F.lit(0)).alias("bars"))
        .withColumn("is_market_day", F.col("is_weekday") & (F.col("bars") > 0))
        .withColumn(
            "market_days_in_year", F.count_if("is_market_day").over(year_window)
        )
    )
