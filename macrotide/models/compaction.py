"""Compact raw history by dropping unchanged reloads."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RawFeed:
    """An append-only raw table with its key column (series or ticker) and value columns."""

    name: str
    table: str
    key_column: str
    ignores_case: bool
    values: tuple[str, ...]

    def key(self) -> Column:
        """Return the series or ticker key, uppercased if the feed is case-insensitive."""
        return F.upper(self.key_column) if self.ignores_case else F.col(self.key_column)


RAW_FEEDS = (
    RawFeed("macro", "economic_indicators", "series_id", False, ("value",)),
    RawFeed(
        "prices",
        "stock_prices",
        "ticker",
        True,
        ("open", "high", "low", "close", "volume"),
    ),
)


def drop_unchanged_reloads(raw: DataFrame, feed: RawFeed) -> DataFrame:
    """Keep only the loads that changed an observation, identified by key and date.

    A load is dropped if its set of values equals that of the observation's previous load, so a
    revert to an earlier value is kept. Other loads keep one unmodified row per distinct value.
    Rows with a null key or date are all kept. Sets are compared row by row with window functions
    and are never collected.
    """
    has_key = feed.key().isNotNull() & F.col("date").isNotNull()
    dedup_keys = (
        feed.key().alias("key"),
        "date",
        "ingested_at",
        F.struct(*feed.values).alias("content"),
    )
    deduplicated = (
        raw.filter(has_key)
        .groupBy(*dedup_keys)
        .agg(F.min(F.struct(*raw.columns)).alias("row"))
    )

    observation_window = Window.partitionBy("key", "date")
    load_window = Window.partitionBy("key", "date", "load")
    content_window = Window.partitionBy("key", "date", "content").orderBy("load")
    in_prev_load = F.lag("load").over(content_window).eqNullSafe(F.col("load") - 1)
    prev_load_size = F.max("size").over(
        observation_window.orderBy("load").rangeBetween(-1, -1)
    )
    is_unchanged = F.bool_and("repeats").over(load_window) & F.col("size").eqNullSafe(
        prev_load_size
    )
    changes = (
        deduplicated.withColumn(
            "load", F.dense_rank().over(observation_window.orderBy("ingested_at"))
        )
        .withColumns({"repeats": in_prev_load, "size": F.count("*").over(load_window)})
        .withColumn("idle", is_unchanged)
        .filter(~F.col("idle"))
    )
    return changes.select("row.*").unionByName(raw.filter(~has_key))
