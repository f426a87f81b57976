"""Top-N rows per group.

Spark applies a ``row_number`` limit both before and after the shuffle, so each task shuffles only
its local top rows and a very large group costs no more than a small one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Columns = Sequence[Column | str]


def top_per_group(
    df: DataFrame, keys: Columns, order: Columns, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based rank in ``rank_col``."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_df = df.withColumn(rank_col, rank).filter(F.col(rank_col) <= limit)
    return top_df.withColumn(rank_col, F.col(rank_col).cast("bigint"))


def first_per_group(df: DataFrame, keys: Columns, order: Columns) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order, 1, "_place").drop("_place")
