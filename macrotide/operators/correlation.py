"""Pairwise correlation of daily series within a group, using blocked matrix multiplication.

Joining series on date would shuffle one row per pair and day. Instead, each series is packed
into one row, a group's members are hashed into blocks, and each pair of blocks (a tile) is
processed in one task. Task memory depends only on the block size and the number of days, so
a very large group just produces more tiles.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.operators.joins import join_lookup
from macrotide.operators.tasks import GroupResult, apply_per_group, series_matrix
from macrotide.schemas import BIGINT, DOUBLE, STRING, columns

_TILE_KEYS = ("_low_block", "_high_block")

# Below this ratio of squared deviations to sum of squares, catastrophic cancellation is a risk.
_CANCELLATION_LIMIT = 1e-4


@dataclass(frozen=True)
class Correlator:
    """Compute Pearson correlations between the members of a group over their common days.

    The input is the output of ``pack_series``, with one row per group and member. ``roster``
    has one row for each member of a group. It is only used to compute the number of blocks,
    so it may include members that have no series.
    """

    group: str
    member: str
    min_days: int
    block_size: int = 512

    def pairs(self, series_df: DataFrame, roster: DataFrame) -> DataFrame:
        """Return one row per pair of members with at least ``min_days`` common days.

        The correlation is null if either series is constant.
        """
        member_columns = {f"{self.member}_a": STRING, f"{self.member}_b": STRING}
        schema = columns(**member_columns, common_days=BIGINT, correlation=DOUBLE)

        def compute_pairs(tile: pa.Table) -> GroupResult:
            members, idx_a, idx_b, common_days, correlation = self._correlate_tile(tile)
            return dict(
                zip(
                    schema.names,
                    (members[idx_a], members[idx_b], common_days, correlation),
                )
            )

        keys = [self.group, *_TILE_KEYS]
        return apply_per_group(
            self._tiles(series_df, roster), keys, compute_pairs, schema
        ).drop(*_TILE_KEYS)

    def links(
        self, series_df: DataFrame, roster: DataFrame, threshold: float
    ) -> DataFrame:
        """Aggregate pairs with correlation >= ``threshold`` into one row per member and tile.

        ``links`` is the member's degree within the tile, and ``anchor`` is the smallest member of
        its connected component in that tile. The member-to-anchor edges produce the same
        connected components as the original pairs.
        """

        def compute_links(tile: pa.Table) -> GroupResult:
            members, idx_a, idx_b, _, correlation = self._correlate_tile(tile)
            is_edge = correlation >= threshold
            src = np.r_[idx_a[is_edge], idx_b[is_edge]]
            dst = np.r_[idx_b[is_edge], idx_a[is_edge]]
            nodes, degrees = np.unique(src, return_counts=True)
            anchors = _component_labels(len(members), src, dst)
            return {
                self.member: members[nodes],
                "anchor": members[anchors[nodes]],
                "links": degrees,
            }

        schema = columns(**{self.member: STRING}, anchor=STRING, links=BIGINT)
        keys = [self.group, *_TILE_KEYS]
        return apply_per_group(
            self._tiles(series_df, roster), keys, compute_links, schema
        ).drop(*keys)

    def _tiles(self, series_df: DataFrame, roster: DataFrame) -> DataFrame:
        """Replicate each series with at least ``min_days`` days to every tile of its block."""
        block_counts = roster.groupBy(self.group).agg(
            F.ceil(F.count("*") / self.block_size).alias("_blocks")
        )
        return (
            join_lookup(
                series_df.filter(F.size("days") >= self.min_days),
                block_counts,
                self.group,
            )
            .withColumn("_block", F.pmod(F.xxhash64(self.member), "_blocks"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn("_low_block", F.least("_block", "_other"))
            .withColumn("_high_block", F.greatest("_block", "_other"))
        )

    def _correlate_tile(self, tile: pa.Table) -> tuple[np.ndarray, ...]:
        """Return the sorted members and each pair's indices, common day count and correlation."""
        tile = tile.sort_by(self.member)
        members, matrix = series_matrix(tile, self.member)
        blocks = tile["_block"].to_numpy()
        low_block, high_block = (tile[key][0].as_py() for key in _TILE_KEYS)
        left = np.flatnonzero(blocks == low_block)
        right = np.flatnonzero(blocks == high_block)
        common_days, correlation = _correlate_rows(
            matrix[left], matrix[right], self.min_days
        )
        pair_mask = common_days >= self.min_days
        if low_block == high_block:
            pair_mask = np.triu(pair_mask, 1)
        i, j = np.nonzero(pair_mask)
        idx_a = np.minimum(left[i], right[j])
        idx_b = np.maximum(left[i], right[j])
        return (
            members,
            idx_a,
            idx_b,
            common_days[i, j].astype(np.int64),
            correlation[i, j],
        )


def _correlate_rows(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return common day counts and correlations between all rows of ``left`` and ``right``."""
    with np.errstate(all="ignore"):
        (x, mask_x), (y, mask_y) = _center_rows(left), _center_rows(right)
        common_days = mask_x @ mask_y.T
        sum_x, sum_y = x @ mask_y.T, mask_x @ y.T
        sum_sq_x = (x * x) @ mask_y.T
        sum_sq_y = mask_x @ (y * y).T
        sq_dev_x = sum_sq_x - sum_x**2 / common_days
        sq_dev_y = sum_sq_y - sum_y**2 / common_days
        correlation = (x @ y.T - sum_x * sum_y / common_days) / np.sqrt(
            sq_dev_x * sq_dev_y
        )
        is_unstable = (
            np.fmin(sq_dev_x / sum_sq_x, sq_dev_y / sum_sq_y) < _CANCELLATION_LIMIT
        )
    for i, j in np.argwhere(is_unstable & (common_days >= min_days)):
        overlap = np.stack([left[i], right[j]])[:, mask_x[i] * mask_y[j] > 0]
        correlation[i, j] = (
            np.corrcoef(overlap)[0, 1] if np.ptp(overlap, axis=1).all() else np.nan
        )
    return common_days, np.clip(correlation, -1, 1)


def _center_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return mean-centered rows with missing days set to 0, and a 0/1 mask of observed days."""
    is_observed = ~np.isnan(matrix)
    deviations = matrix - np.nanmean(matrix, axis=1, keepdims=True)
    return np.where(is_observed, deviations, 0.0), is_observed.astype(float)


def _component_labels(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its connected component, given symmetric edges."""
    labels = np.arange(num_nodes)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        labels = labels[labels]
    return labels
