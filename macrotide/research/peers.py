"""Return correlations and clustering for companies in the same sub-industry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.models.bars import join_sectors, ticker_sectors
from macrotide.operators.components import connected_components
from macrotide.operators.correlation import Correlator
from macrotide.operators.joins import join_lookup
from macrotide.operators.tasks import pack_series
from macrotide.storage.scratch import materialize

PEER_CORRELATOR = Correlator(group="sub_industry", member="ticker", min_days=60)


def peer_correlations(
    returns: DataFrame,
    staged_constituents: DataFrame,
    correlator: Correlator = PEER_CORRELATOR,
) -> DataFrame:
    """Compute pairwise daily return correlations for peers with enough overlapping trading days."""
    series = join_sectors(_pack_ticker_returns(returns), staged_constituents)
    pairs = correlator.pairs(series, roster=ticker_sectors(staged_constituents))
    return pairs.select(
        "ticker_a", "ticker_b", correlator.group, "common_days", "correlation"
    )


def comovement_clusters(
    returns: DataFrame,
    staged_constituents: DataFrame,
    threshold: float = 0.6,
    correlator: Correlator = PEER_CORRELATOR,
) -> DataFrame:
    """Find connected components of highly correlated peers, identified by their smallest ticker.

    Every traded ticker gets a row; one without ``links`` is a singleton cluster. Individual pairs
    stay within the tasks that compute them and are never shuffled.
    """
    packed_returns = materialize(_pack_ticker_returns(returns), "histories")
    series = join_sectors(packed_returns, staged_constituents)
    tile_edges = materialize(
        correlator.links(series, ticker_sectors(staged_constituents), threshold),
        "links",
    )
    roots = connected_components(tile_edges, "ticker", "anchor").toDF("ticker", "root")
    members = (
        packed_returns.select("ticker")
        .join(
            tile_edges.groupBy("ticker").agg(F.sum("links").alias("links")),
            "ticker",
            "left",
        )
        .join(roots, "ticker", "left")
        .withColumn("cluster_id", F.coalesce("root", "ticker"))
    )
    cluster_sizes = roots.groupBy(F.col("root").alias("cluster_id")).agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    return (
        join_lookup(members, cluster_sizes, "cluster_id", "left")
        .fillna({"cluster_size": 1, "links": 0})
        .select("ticker", "cluster_id", "cluster_size", "links")
    )


def _pack_ticker_returns(returns: DataFrame) -> DataFrame:
    return pack_series(returns, ["ticker"], "daily_return_pct")
