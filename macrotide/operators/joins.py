"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join a potentially skewed ``df`` to an aggregated lookup with one row per join key.

    Spark broadcasts the lookup if it is below the session's broadcast threshold. Otherwise,
    adaptive query execution splits skewed partitions, but only if both sides come directly from a
    shuffle. An aggregate is already partitioned by its key and would not be shuffled again, so it
    is rebalanced first.
    """
    return df.join(lookup_df.hint("rebalance"), on, how)
