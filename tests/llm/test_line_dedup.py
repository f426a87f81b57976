"""Tests for line deduplication against brute-force and SQL reference implementations."""

from collections import defaultdict

from macrotide.llm import queries, sql
from macrotide.llm.line_dedup import drop_repeated_lines
from tests.builders import collect_sorted_rows
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    ascii_lower,
    run_corpus_sql,
    create_documents_df,
    make_edge_case_rows,
    sort_rows,
)

COPYRIGHT_NOTICE = "All rights reserved by the made-up authors."


def brute_force_line_dedup(rows: list[tuple]) -> list[tuple]:
    def normalise(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in doc_lines:
        for line in lines:
            doc_ids_by_line[normalise(line)] |= {doc_id} - {None}

    def should_keep(doc_id: int, line: str) -> bool:
        ids = doc_ids_by_line[normalise(line)]
        return len(normalise(line)) < 40 or len(ids) < 5 or doc_id == max(ids)

    filtered_docs = [
        (i, lines, [line for line in lines if should_keep(i, line)])
        for i, lines in doc_lines
    ]
    return sort_rows(
        (i, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        for i, lines, kept_lines in filtered_docs
    )


def test_keeps_frequent_line_only_in_document_with_max_id(spark):
    rows = [(i, f"own {i}\n\t{COPYRIGHT_NOTICE.upper()} \r\nend") for i in range(4)]
    result = drop_repeated_lines(
        create_documents_df(
            spark,
            [
                *rows,
                (4, COPYRIGHT_NOTICE),
                (5, f"{COPYRIGHT_NOTICE}\n{COPYRIGHT_NOTICE}"),
            ],
        )
    )
    assert collect_sorted_rows(result) == [
        *((i, f"own {i}\nend", 3, 1) for i in range(4)),
        (4, "", 1, 1),
        (5, f"{COPYRIGHT_NOTICE}\n{COPYRIGHT_NOTICE}", 2, 0),
    ]


def test_thresholds_and_edge_cases_match_brute_force(spark):
    rows = make_edge_case_rows()
    rows += [
        (i, f"{'😀' * 39}\n{'é' * 40}\n\u00a0{COPYRIGHT_NOTICE}\n") for i in range(5)
    ]
    rows += [(i, "\n".join(["y" * 40] * 3)) for i in (10, 11, 12, 13, 13, None)]
    rows += [(20, "É" * 40), (None, "é" * 40), (0, "é" * 40), (0, "é" * 40)]
    rows += [(-5, "\n".join(["é" * 40, "kept"] * 20_000))]
    assert collect_sorted_rows(
        drop_repeated_lines(create_documents_df(spark, rows))
    ) == brute_force_line_dedup(rows)


def test_query_matches_reference_sql(spark, sample_folder):
    expected = run_corpus_sql(sample_folder, sql.REPEATED_LINE_REMOVAL_SQL)
    assert_same_rows(queries.repeated_line_removal(spark, sample_folder), expected)
