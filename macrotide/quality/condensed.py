"""Pre-aggregated models of the raw tables that make data quality checks cheaper."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.functions.labels import surrogate_key
from macrotide.models.bars import BAR_KEY
from macrotide.models.market import FACT_MODEL, Market
from macrotide.quality.checks import ALONE, ROWS, ModelReader


def aggregated_model_reader(market: Market) -> ModelReader:
    """Return a reader that pre-aggregates the fact model for null, uniqueness and key checks."""
    return lambda name: (
        _aggregate_fact(market) if name == FACT_MODEL else market.model(name)
    )


def _aggregate_fact(market: Market) -> DataFrame:
    """Count bars per symbol and day and multiply by the listing counts to avoid join fan-out.

    Aggregating first keeps heavily reloaded symbols from skewing the company join, and only
    duplicate keys are ever hashed.
    """
    bars = _count_by_null_status(market.stage_prices, BAR_KEY, "close_price", "bars")
    listings = _count_by_null_status(
        market.dim_tickers, ("ticker", "ticker_id"), "sector", "listings"
    )
    default_count = F.lit(1)
    return bars.join(listings, "ticker", "left").withColumns(
        {
            "performance_id": surrogate_key(*BAR_KEY),
            ROWS: F.col("bars") * F.coalesce("listings", default_count),
            ALONE: F.col("all_bars") * F.coalesce("all_listings", default_count) == 1,
        }
    )


def _count_by_null_status(
    df: DataFrame, keys: tuple[str, ...], column: str, count_col: str
) -> DataFrame:
    """Count non-null and null ``column`` values per key, returning one row per non-zero count."""
    total_col = f"all_{count_col}"
    counts = df.groupBy(*keys).agg(
        F.count("*").alias(total_col), F.count(column).alias("filled")
    )
    stacked = F.stack(
        F.lit(2), F.lit(True), "filled", F.lit(None), F.col(total_col) - F.col("filled")
    )
    return counts.select(*keys, total_col, stacked.alias(column, count_col)).filter(
        F.col(count_col) > 0
    )
