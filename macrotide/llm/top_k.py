"""Exact top-k search by inner product, with no-random-access aggregation.

Implements the NRA algorithm of Fagin, Lotem and Naor, "Optimal aggregation algorithms for
middleware" (2001). Candidates are stored as one sorted list per dimension, scanned inwards from
both ends so that one scan handles query weights of either sign. Unread entries lie between the
last two values read, which gives a lower and upper bound for every score. A query terminates once
no candidate outside its top k has an upper bound that reaches the k-th lower bound. Exact scores
are computed only after that.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide.operators.frames import with_columns_evaluated_once
from macrotide.operators.ranking import top_per_group
from macrotide.operators.tasks import apply_per_group
from macrotide.schemas import BIGINT, columns
from macrotide.storage.scratch import materialize

_HITS_SCHEMA = columns(query_id=BIGINT, vec_id=BIGINT, score=BIGINT)

# Number of candidates and queries per batch when computing score bounds.
_LIST_LENGTH = 2048
_QUERY_BATCH_SIZE = 128

# Scan depths, as fractions of each list, at which the stopping condition is checked.
_CHECKPOINTS = (0.5, 0.75, 0.875, 0.95, 0.99, 1.0)

# Bounds are floats. From this magnitude they lose precision, so a relative tolerance is applied.
_EXACT_FLOAT_LIMIT = 2.0**53
_ROUNDING_TOLERANCE = 2.0**-32

_MAX_SCORE = 2**63 - 1
_NO_SCORE = -(2**63)


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize to ``floor(scale * x)``; null if any component is null, non-finite or over 64 bits."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    is_valid = F.forall(scaled, lambda x: F.abs(x) < 2.0**63)
    return F.when(is_valid, F.transform(scaled, lambda x: F.floor(x)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    tile_queries: int = 8192,
    tile_candidates: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``. Ties go to the smaller id, and
    self-matches are excluded. Shorter vectors are zero-padded. Duplicate candidates are ranked
    separately; queries are deduplicated by id, keeping the greatest vector. Rows with a null id,
    vector or component are dropped, and scores are clamped to the 64-bit range.

    Queries and candidates are partitioned into blocks of about ``tile_queries`` and
    ``tile_candidates`` rows, and each task searches one pair. Nothing is broadcast or collected.
    """
    query_df = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    # Cap duplicates at k, since further copies cannot change any result.
    candidate_df = _filter_valid_vectors(candidates).groupBy("vec_id", "vector").count()
    candidate_df = with_columns_evaluated_once(
        candidate_df, copies=F.least("count", F.lit(k)).cast("int")
    ).select(
        "vec_id", F.explode(F.array_repeat("vector", F.col("copies"))).alias("vector")
    )
    query_df = materialize(query_df, "queries")
    candidate_df = materialize(candidate_df, "candidates")
    tile_rows = max(1, math.ceil(query_df.count() / tile_queries))
    tile_cols = max(1, math.ceil(candidate_df.count() / tile_candidates))
    tiles = _assign_tiles(
        query_df, True, _block_id(tile_rows), _explode_block_ids(tile_cols)
    ).unionByName(
        _assign_tiles(
            candidate_df, False, _explode_block_ids(tile_rows), _block_id(tile_cols)
        )
    )
    hits = apply_per_group(
        tiles, ["row", "col"], lambda tile: _search_tile(tile, k), _HITS_SCHEMA
    )
    top_hits = top_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
    return top_hits.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


class SortedLists:
    """A batch of candidates, indexed as one ascending list of (value, candidate) per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self._owners = np.argsort(vectors, axis=0, kind="stable")
        self._values = np.take_along_axis(vectors, self._owners, axis=0).astype(
            np.float64
        )
        self.magnitudes = np.abs(self._values[[0, -1]]).max(axis=0)

    def scan(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the components read, a mask of unread ones and their range at each checkpoint."""
        length, num_dims = self._values.shape
        known = np.zeros_like(self._values)
        unread = np.ones_like(self._values)
        prev_depth = 0
        for depth in sorted(
            {math.ceil(fraction * length / 2) for fraction in _CHECKPOINTS}
        ):
            positions = np.r_[prev_depth:depth, length - depth : length - prev_depth]
            known[self._owners[positions], np.arange(num_dims)] = self._values[
                positions
            ]
            unread[self._owners[positions], np.arange(num_dims)] = 0
            prev_depth = depth
            yield known, unread, self._values[[depth - 1, length - depth]]


class TopKBuffer:
    """The running top ``k`` candidates for each query in a batch, in rank order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self._ids = ids
        self._vectors = vectors
        self._k = k
        self._found = np.zeros((len(ids), k), np.int64)
        self._scores = np.full((len(ids), k), _NO_SCORE, np.int64)

    def search(self, lists: SortedLists) -> None:
        """Scan the lists until every query's top k is determined, and update the buffer."""
        active = np.arange(len(self._ids))
        for known, unread, frontier in lists.scan():
            weights = self._vectors[active].astype(np.float64)
            max_abs_score = np.abs(weights) @ lists.magnitudes[:, None]
            tolerance = np.where(
                max_abs_score < _EXACT_FLOAT_LIMIT,
                0,
                max_abs_score * _ROUNDING_TOLERANCE,
            )
            partial_scores = weights @ known.T
            term_bounds = weights * frontier[:, None]
            lower = partial_scores + term_bounds.min(axis=0) @ unread.T - tolerance
            upper = partial_scores + term_bounds.max(axis=0) @ unread.T + tolerance
            is_self_match = self._ids[active, None] == lists.ids
            lower[is_self_match] = -np.inf

            top_scores = np.where(
                self._scores[active] > _NO_SCORE, self._scores[active], -np.inf
            )
            threshold = np.partition(np.hstack([lower, top_scores]), -self._k, axis=1)[
                :, [-self._k]
            ]
            is_viable = (upper >= threshold) & ~is_self_match
            num_viable = is_viable.sum(axis=1) + (top_scores >= threshold).sum(axis=1)
            is_done = (num_viable <= self._k) | (not unread.any())

            query_idx, candidate_idx = np.nonzero(is_viable & is_done[:, None])
            is_inexact = (
                lower[query_idx, candidate_idx] < upper[query_idx, candidate_idx]
            )
            scores = np.where(is_inexact, 0, lower[query_idx, candidate_idx]).astype(
                np.int64
            )
            pairs = (
                self._vectors[active[query_idx[is_inexact]]],
                lists.vectors[candidate_idx[is_inexact]],
            )
            scores[is_inexact] = _exact_scores(*pairs, may_overflow=tolerance.any())
            self._admit(active[query_idx], lists.ids[candidate_idx], scores)
            active = active[~is_done]
            if not len(active):
                return

    def hits(self) -> np.ndarray:
        """Return one (query id, candidate id, score) row per buffered hit."""
        query_idx, rank_idx = np.nonzero(self._scores > _NO_SCORE)
        scores = self._scores[query_idx, rank_idx]
        return np.column_stack(
            [self._ids[query_idx], self._found[query_idx, rank_idx], scores]
        )

    def _admit(
        self, query_idx: np.ndarray, candidate_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        all_queries = np.arange(len(self._ids))
        query_idx = np.concatenate([all_queries.repeat(self._k), query_idx])
        candidate_ids = np.concatenate([self._found.ravel(), candidate_ids])
        scores = np.concatenate([self._scores.ravel(), scores])
        order = np.lexsort((candidate_ids, ~scores, query_idx))
        top_idx = order[
            np.searchsorted(query_idx[order], all_queries)[:, None] + np.arange(self._k)
        ]
        self._found, self._scores = candidate_ids[top_idx], scores[top_idx]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast(BIGINT),
        F.explode(F.array(F.col("vector").cast("array<bigint>"))).alias("vector"),
    )
    return typed.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _block_id(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def _assign_tiles(
    vectors: DataFrame, is_query: bool, row: Column, col: Column
) -> DataFrame:
    query_flag = F.lit(is_query).alias("is_query")
    return vectors.select(
        "vec_id", "vector", query_flag, row.alias("row"), col.alias("col")
    )


def _search_tile(tile: pa.Table, k: int) -> dict[str, np.ndarray] | None:
    ids = tile["vec_id"].to_numpy()
    vectors = _to_padded_matrix(tile["vector"].combine_chunks())
    is_query = tile["is_query"].to_numpy()
    if not is_query.any():
        return None
    buffers = [
        TopKBuffer(ids[idx], vectors[idx], k)
        for idx in _batch_indices(is_query, _QUERY_BATCH_SIZE)
    ]
    for idx in _batch_indices(~is_query, _LIST_LENGTH):
        lists = SortedLists(ids[idx], vectors[idx])
        for buffer in buffers:
            buffer.search(lists)
    return dict(
        zip(_HITS_SCHEMA.names, np.concatenate([buffer.hits() for buffer in buffers]).T)
    )


def _batch_indices(mask: np.ndarray, batch_size: int) -> list[np.ndarray]:
    indices = np.flatnonzero(mask)
    return [
        indices[start : start + batch_size]
        for start in range(0, len(indices), batch_size)
    ]


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack the vectors as rows of a zero-padded matrix."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _exact_scores(
    left: np.ndarray, right: np.ndarray, may_overflow: bool
) -> np.ndarray:
    products = (
        left.astype(object) * right.astype(object) if may_overflow else left * right
    )
    return products.sum(axis=1).clip(-_MAX_SCORE, _MAX_SCORE)
