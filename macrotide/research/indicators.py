"""Analyses of the macroeconomic indicator series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrotide.functions.dates import month_index, month_start
from macrotide.functions.numeric import percent_change


def year_over_year(staged_indicators: DataFrame) -> DataFrame:
    """Compute the year-over-year change in each series' monthly maximum.

    Unlike in the regime dimension, missing months do not shift the comparison period.
    """
    prior_year_window = (
        Window.partitionBy("series_id")
        .orderBy(month_index("month"))
        .rangeBetween(-12, -12)
    )
    return (
        staged_indicators.dropna(subset=["series_id", "indicator_date"])
        .groupBy("series_id", month_start("indicator_date").alias("month"))
        .agg(F.max("indicator_value").alias("indicator_value"))
        .withColumn("year_ago_value", F.max("indicator_value").over(prior_year_window))
        .withColumn(
            "yoy_pct", percent_change(F.col("indicator_value"), F.col("year_ago_value"))
        )
    )
