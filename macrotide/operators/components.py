"""Connected components of a graph represented as an edge list.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The edge count never increases, and the number of
iterations for a long chain is logarithmic in its length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.operators.joins import join_lookup
from macrotide.storage.scratch import materialize


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root ``node`` to its root ``parent``, the smallest node in its component.

    Each pass is materialized to shared storage, so losing an executor recomputes at most one pass.
    """
    edges_df = df.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("parent"),
    )
    while not _is_star_forest(edges_df):
        large_star_df = materialize(_large_star(edges_df), "components")
        edges_df = materialize(_small_star(large_star_df), "components")
    return edges_df


def _min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    grandparents_df = _min_parents(edges_df).withColumnRenamed("node", "parent")
    joined_df = join_lookup(edges_df, grandparents_df, "parent", "left")
    return joined_df.select("node", F.coalesce("smallest", "parent").alias("parent"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all of its other parents to its smallest parent."""
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined_df = join_lookup(edges_df, _min_parents(edges_df), "node")
    return joined_df.select(
        child.alias("node"), F.col("smallest").alias("parent")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("node", "parent")).alias("is_parent", "vertex")
    )
    degrees_df = endpoints_df.groupBy("vertex").agg(
        F.count("*").alias("links"), (F.min("is_parent") == 0).alias("has_parent")
    )
    return degrees_df.filter(F.col("has_parent") & (F.col("links") > 1)).isEmpty()
