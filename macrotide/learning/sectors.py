"""Predict a symbol's sector from its daily returns.

A sector's factor is the daily excess return of its labelled symbols over the market. Each symbol is
assigned to the sector whose factor is most similar to its own excess returns. It is compared with
one series per sector, never with other symbols, so the cost is linear in the number of bars.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrotide.storage.scratch import materialize

# Hold out a quarter of the labelled symbols, selected by the first hex digit of their hash.
_HOLDOUT_DIGITS = ("0", "1", "2", "3")

# Clip returns so that an erroneous price cannot determine the sector: first in percent when
# estimating a symbol's scale, then in multiples of that scale.
_MAX_RETURN_PCT = 10.0
_MAX_NORMALIZED_RETURN = 4.0


def predict_sectors(sector_returns: DataFrame, min_days: int = 60) -> DataFrame:
    """Return a ``predicted_sector`` for unlabelled symbols and a held-out 'test' split.

    Test labels are excluded from training, so they can be used to measure accuracy. A symbol with
    no dates in common with the training symbols falls back to the most common training sector.
    """
    bars = materialize(_normalize_returns(sector_returns, min_days), "scaled-bars")
    excess_returns = (
        bars.filter(F.col("split") != "train")
        .join(_compute_daily_factors(bars), "price_date")
        .select(
            "ticker",
            "split",
            "sector",
            (F.col("move") - F.col("market_move")).alias("excess"),
            F.inline_outer("factors"),
        )
    )
    similarity = F.try_divide(
        F.sum(F.col("excess") * F.col("factor")),
        F.sqrt(F.sum(F.col("factor") * F.col("factor"))),
    )
    ranking_key = F.when(F.col("clarity").isNotNull(), F.struct("clarity", "candidate"))
    return (
        excess_returns.groupBy("ticker", "split", "sector", "candidate")
        .agg(similarity.alias("clarity"))
        .groupBy("ticker", "split", "sector")
        .agg(F.max_by("candidate", ranking_key).alias("clearest"))
        .select(
            "ticker",
            "split",
            "sector",
            F.coalesce("clearest", _most_common_sector(bars).scalar()).alias(
                "predicted_sector"
            ),
        )
    )


def _normalize_returns(sector_returns: DataFrame, min_days: int) -> DataFrame:
    """Scale returns by each symbol's mean absolute return (``move``) and assign its ``split``."""
    window = Window.partitionBy("ticker")
    daily_return = F.col("daily_return_pct")
    scale = F.avg(F.least(F.abs(daily_return), F.lit(_MAX_RETURN_PCT))).over(window)
    magnitude = F.least(
        F.try_divide(F.abs(daily_return), scale), F.lit(_MAX_NORMALIZED_RETURN)
    )
    split = (
        F.when(F.col("sector").isNull(), "unlabelled")
        .when(F.substring(F.md5("ticker"), 1, 1).isin(*_HOLDOUT_DIGITS), "test")
        .otherwise("train")
    )
    return sector_returns.select(
        "ticker",
        "price_date",
        "sector",
        (F.signum(daily_return) * magnitude).alias("move"),
        F.when(F.count("*").over(window) >= min_days, split).alias("split"),
    )


def _compute_daily_factors(bars: DataFrame) -> DataFrame:
    """Compute the daily market return and the excess return of each sector's training symbols."""
    candidate = F.when(F.col("split") == "train", F.col("sector")).alias("candidate")
    daily_stats = (
        bars.groupBy("price_date", candidate)
        .agg(F.sum("move").alias("total"), F.count("*").alias("bars"))
        .groupBy("price_date")
        .agg(
            (F.sum("total") / F.sum("bars")).alias("market_move"),
            F.collect_list(F.struct("candidate", "total", "bars")).alias("sectors"),
        )
    )

    def compute_factor(sector: Column) -> Column:
        # Add one to the count to shrink the factors of sectors with few symbols towards zero.
        excess = (sector.total - sector.bars * F.col("market_move")) / (sector.bars + 1)
        return F.struct(sector.candidate.alias("candidate"), excess.alias("factor"))

    factors = F.transform(
        F.filter("sectors", lambda s: s.candidate.isNotNull()), compute_factor
    )
    return daily_stats.select("price_date", "market_move", factors.alias("factors"))


def _most_common_sector(bars: DataFrame) -> DataFrame:
    train_labels = (
        bars.filter(F.col("split") == "train").select("ticker", "sector").distinct()
    )
    return train_labels.select(F.mode("sector", deterministic=True))
