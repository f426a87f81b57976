"""Tests for top-k inner product search against brute-force pairwise scoring."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from macrotide.llm import queries, sql, top_k
from tests.builders import collect_sorted_rows
from tests.comparison import assert_same_rows
from tests.llm.corpus import run_corpus_sql

VECTORS_SCHEMA = pa.schema({"vec_id": pa.int64(), "vector": pa.list_(pa.int64())})


def brute_force_top_k(
    query_rows: list[tuple], candidate_rows: list[tuple], k: int
) -> list[tuple]:
    hits = []
    for query_id, query in dict(query_rows).items():
        candidates = ((i, vector) for i, vector in candidate_rows if i != query_id)
        scores = sorted(
            (-sum(a * b for a, b in zip(query, v)), i) for i, v in candidates
        )
        hits += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(scores[:k], start=1)
        ]
    return sorted(hits)


@pytest.mark.parametrize(("size", "largest"), [(3, 5), (300, 1), (300, 2**28)])
def test_tiling_ties_and_edge_cases_match_brute_force(spark, size, largest):
    rng = random.Random(size)
    rows = [
        (i, [rng.randint(-largest, largest) for _ in range(6)]) for i in range(size)
    ]
    if size > 5:
        rows += [(i, rows[0][1]) for i in range(1000, 1100)] + [rows[7]] * 8
        rows += [(-10, []), (2000, [largest]), (2010, [0] * 9)]
    invalid_rows = [(None, [1]), (3000, None), (3010, [1, None])]
    vectors_df = spark.createDataFrame(
        pa.table(list(zip(*rows + invalid_rows)), VECTORS_SCHEMA)
    )
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(["score", "rank", "row", "count"], F.lit("extra"))
    )
    result = top_k.top_inner_products(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 5, 16, 128
    )
    assert collect_sorted_rows(result) == brute_force_top_k(
        [row for row in rows if row[0] % 10 == 0], rows, 5
    )


def test_large_components_are_scored_exactly_up_to_int64_limits():
    vectors = np.array([[2**60, 1], [2**60, 2], [2**62, 0], [-(2**62), 0]])
    buffer = top_k.TopKBuffer(np.array([-1]), np.array([[4, 1]]), 5)
    buffer.search(top_k.SortedLists(np.arange(4), vectors))
    expected = [[2, 2**63 - 1], [1, 2**62 + 2], [0, 2**62 + 1], [3, 1 - 2**63]]
    assert buffer.hits()[:, 1:].tolist() == expected


def test_scan_stops_early_when_no_remaining_candidate_can_enter_top_k():
    vectors = np.random.default_rng(0).integers(-100, 100, (1000, 3))
    sorted_lists = top_k.SortedLists(np.arange(1000), vectors)
    checkpoints = []
    original_scan = sorted_lists.scan
    sorted_lists.scan = lambda: (
        checkpoints.append(step[1].mean()) or step for step in original_scan()
    )

    buffer = top_k.TopKBuffer(np.array([-1]), np.array([[3, -2, 1]]), 5)
    buffer.search(sorted_lists)
    assert checkpoints[-1] >= 0.25
    assert (
        buffer.hits()[:, 2].tolist() == sorted(vectors @ [3, -2, 1], reverse=True)[:5]
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [
        [0.999, -0.001, 1.0],
        [],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [3e38],
    ]
    vectors_df = spark.createDataFrame(
        pa.table({"x": pa.array(vectors, pa.list_(pa.float32()))})
    )
    result = [row[0] for row in vectors_df.select(top_k.quantize(F.col("x"))).collect()]
    assert result == [[255, -1, 256], [], None, None, None, None, None]


def test_query_matches_reference_sql(spark, sample_folder):
    expected = run_corpus_sql(sample_folder, sql.NEAREST_EMBEDDINGS_SQL)
    assert_same_rows(queries.nearest_embeddings(spark, sample_folder), expected)
