"""Tests for the streaming digest index: incremental ingestion, restarts and hash collisions."""

import os
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from macrotide.llm import queries, sql
from macrotide.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from tests.builders import collect_sorted_rows
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    ascii_lower,
    run_corpus_sql,
    create_documents_df,
    make_edge_case_rows,
    sort_rows,
)

DEDUP_RESULT_COLUMNS = "doc_id", "keep_id", "group_size", "kept"


@pytest.fixture
def deliver(tmp_path):
    def write_source_file(filename: str, rows: list[tuple]) -> str:
        (tmp_path / "in box").mkdir(exist_ok=True)
        pq.write_table(
            pa.table(list(zip(*rows)), DOCUMENTS_SCHEMA), tmp_path / "in box" / filename
        )
        return str(tmp_path / "in box")

    return write_source_file


def brute_force_exact_dedup(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sort_rows(rows):
        groups[ascii_lower(text)].append(doc_id)
    return sort_rows(
        (doc_id, ids[-1], len(ids), row_number == len(ids))
        for ids in groups.values()
        for row_number, doc_id in enumerate(ids, start=1)
    )


def test_index_handles_restarts_replays_and_late_files(spark, tmp_path, deliver):
    early_rows = [(1, "Copy"), (7, "other"), (3, None)]
    late_rows = [(5, "COPY"), (2, "Other"), (4, "")]
    source_dir = deliver("early.parquet", early_rows)
    DigestIndex(spark, source_dir, str(tmp_path / "state")).catch_up()

    deliver("late.parquet", late_rows)
    os.utime(f"{source_dir}/late.parquet", (1e9, 1e9))
    index = DigestIndex(spark, source_dir, str(tmp_path / "state")).catch_up()
    # Simulate a crash just before the last micro-batch was committed.
    for commit in (tmp_path / "state" / "index" / "commits").glob("*1*"):
        commit.unlink()
    index.catch_up()

    assert collect_sorted_rows(
        index.decisions(), *DEDUP_RESULT_COLUMNS
    ) == brute_force_exact_dedup(early_rows + late_rows)
    entries = collect_sorted_rows(
        index.entries(), "keeper.doc_id", "keeper.file", "keeper.row", "copies"
    )
    assert [(i, file.rpartition("/")[2], row, n) for i, file, row, n in entries] == [
        (4, "late.parquet", 2, 2),
        (5, "late.parquet", 0, 2),
        (7, "early.parquet", 1, 2),
    ]


def test_resolves_digest_collisions_by_comparing_bytes(spark, tmp_path, deliver):
    rows = make_edge_case_rows() + [
        (i, ("abc", "ABC", "xyz", "Ébc", "ébc")[i % 5]) for i in range(400)
    ]
    source_dir = deliver("all.parquet", [*rows, (500, "one")])
    index = DigestIndex(
        spark, source_dir, f"{tmp_path}/state", lambda text: F.hex(F.length(text))
    )
    assert collect_sorted_rows(
        index.catch_up().decisions(), *DEDUP_RESULT_COLUMNS
    ) == brute_force_exact_dedup([*rows, (500, "one")])


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    rows = make_edge_case_rows() + [
        (i, "Hot text" if i % 3 else f"text {i}") for i in range(300)
    ]
    documents_df = create_documents_df(spark, rows)
    deduplicated_df = drop_exact_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "row") == [
        (r[0], "extra") for r in brute_force_exact_dedup(rows) if r[3]
    ]


def test_query_matches_reference_sql(spark, sample_folder):
    expected = run_corpus_sql(sample_folder, sql.EXACT_DUPLICATE_GROUPS_SQL)
    assert_same_rows(queries.exact_duplicate_groups(spark, sample_folder), expected)
