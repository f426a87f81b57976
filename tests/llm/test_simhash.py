"""Tests for SimHash grouping against brute-force fingerprints and connected components."""

import itertools
import random

import pyarrow as pa
import pytest
import xxhash

from macrotide.llm import queries, simhash
from macrotide.session import overridden
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    ascii_lower,
    create_documents_df,
    make_edge_case_rows,
    sort_rows,
    generate_prose,
    read_table_rows,
)


def compute_simhash(text: str | None) -> int:
    words = ascii_lower(text).encode().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes: list[int], edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def find_near_duplicate_groups(
    fingerprints: list[int], radius: int = 2
) -> set[frozenset]:
    pairs = itertools.combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints,
        ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius),
    )


def brute_force_simhash_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, compute_simhash(text)) for doc_id, text in rows]
    group_ids = {}
    for group in find_near_duplicate_groups([value for _, value in fingerprints]):
        ids = [
            doc_id
            for doc_id, value in fingerprints
            if value in group and doc_id is not None
        ]
        group_ids |= dict.fromkeys(group, min(ids, default=None))
    return sort_rows(
        (doc_id, value, group_ids[value]) for doc_id, value in fingerprints
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_hamming_radius(radius):
    for fixed_mask in (0, simhash.build_covering_masks(2)[0]):
        masks = simhash.build_covering_masks(radius, fixed_mask)
        free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
        assert all(mask & fixed_mask == fixed_mask != mask for mask in masks)
        for flipped_bits in itertools.combinations(free_bits, radius):
            assert any(not mask & sum(flipped_bits) for mask in masks)


@pytest.mark.parametrize(("radius", "bucket_limit"), [(2, 6), (3, 500)])
def test_oversized_buckets_and_batch_boundaries_preserve_components(
    spark, radius, bucket_limit
):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) - 2**63 for _ in range(3)]
    flips = (
        sum(1 << bit for bit in rng.sample(range(0, 63, 2), 4)) for _ in range(900)
    )
    fingerprints = list({rng.choice(centres) ^ flip for flip in flips})
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        edges = collect_sorted_rows(
            simhash.build_fingerprint_edges(fingerprints_df, radius, bucket_limit)
        )
    assert find_connected_components(fingerprints, edges) == find_near_duplicate_groups(
        fingerprints, radius
    )
    assert 3 < len(find_near_duplicate_groups(fingerprints, radius)) < len(fingerprints)


def test_edge_cases_and_near_duplicates_match_brute_force(spark):
    original = generate_prose(1, 3_000)
    rows = (
        make_edge_case_rows()
        + [(i, f"{original} edit{i}") for i in range(5)]
        + [(None, original)]
    )
    rows += [
        (10, "one"),
        (11, "Two words"),
        (12, "two\tWORDS "),
        (13, "two\u00a0words"),
    ]
    expected = brute_force_simhash_groups(rows)
    documents_df = create_documents_df(spark, rows)
    actual = collect_sorted_rows(simhash.find_near_duplicates(documents_df))
    assert (
        sort_rows((i, value % 2**64, group_id) for i, value, group_id in actual)
        == expected
    )
    assert {group_id for doc_id, _, group_id in expected if doc_id in range(5)} == {0}

    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    canonical_rows = {row for row in expected if row[0] == row[2]}
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sort_rows(
        row[:1] for row in canonical_rows
    )


def test_query_matches_brute_force(spark, sample_folder):
    expected = brute_force_simhash_groups(
        read_table_rows(sample_folder, "documents", "doc_id", "text")
    )
    result = queries.near_duplicate_groups(spark, sample_folder)
    assert collect_sorted_rows(result) == [
        (i, f"{value:016x}", group_id) for i, value, group_id in expected
    ]
