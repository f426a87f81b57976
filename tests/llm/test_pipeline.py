"""End-to-end pipeline tests and empty-input tests for all queries."""

import inspect
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from macrotide.llm import queries
from macrotide.llm.line_dedup import drop_repeated_lines
from macrotide.llm.sanitise import sanitise
from macrotide.storage.scratch import materialize
from tests.builders import collect_sorted_rows
from tests.llm.corpus import create_documents_df, generate_prose

QUERIES = [
    function
    for _, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
]


@pytest.fixture(scope="module")
def empty_corpus(sample_folder, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for filename in ("documents.parquet", "labels.parquet", "embeddings.parquet"):
        pq.write_table(
            pq.read_schema(Path(sample_folder) / filename).empty_table(),
            corpus_dir / filename,
        )
    return str(corpus_dir)


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).toArrow().num_rows == 0


def test_text_transforms_preserve_passthrough_columns(spark):
    # The email address and licence line are synthetic.
    text = (
        "Write to someone@example.org\nAll of this text is under an invented licence."
    )
    documents_df = create_documents_df(
        spark, [(i, text) for i in range(5)] + [(5, None)]
    )
    documents_df = documents_df.withColumn(
        "source", F.when(F.col("doc_id") > 0, F.col("doc_id") * 10)
    )
    passthrough_columns = ["source", "document", "lines", "text"]
    result = sanitise(
        drop_repeated_lines(documents_df, carry=passthrough_columns),
        carry=passthrough_columns,
    )
    assert result.columns == ["doc_id", "text", "spans", "source", "document", "lines"]
    rows = collect_sorted_rows(result, "doc_id", "source", "document", "lines", "text")
    assert [row[:4] for row in rows] == [
        (i, i * 10 or None, "extra", "extra") for i in range(6)
    ]
    assert [row[4].endswith("[EMAIL]") for row in rows] == [True] * 4 + [False] * 2


def test_each_stage_drops_expected_documents(spark, tmp_path, monkeypatch):
    texts = {i: generate_prose(i, 1_500 if i < 2 else 60) for i in range(200)}
    # Add synthetic low-quality texts, a duplicate differing only in case, and a near duplicate.
    texts |= {i: " | ".join(generate_prose(i).split()) for i in range(200, 240)}
    texts |= {
        300: texts[0].replace(texts[0][:4], texts[0][:4].upper()),
        301: texts[1] + " More.",
    }
    document_data = {
        "doc_id": list(texts),
        "text": list(texts.values()),
        "lang": [("en", "de", None)[i % 3] for i in texts],
        "source": ["hot" if i % 5 else "cold" for i in texts],
        "n_chars": [len(text) for text in texts.values()],
    }
    pq.write_table(pa.table(document_data), tmp_path / "documents.parquet")
    label_data = {
        "doc_id": range(0, 240, 2),
        "quality": [int(i < 200) for i in range(0, 240, 2)],
    }
    pq.write_table(pa.table(label_data), tmp_path / "labels.parquet")

    stage_dfs = []

    def materialize_and_capture(df, name):
        stage_dfs.append(materialize(df, name))
        return stage_dfs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_and_capture)
    result = corpus_pipeline.run(spark, str(tmp_path))

    quality_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, encoded_ids = (
        {i for (i,) in collect_sorted_rows(df, "doc_id")} for df in stage_dfs
    )
    assert quality_ids == {*range(200), 300, 301}
    assert exact_dedup_ids == quality_ids - {0}
    assert near_dedup_ids == exact_dedup_ids - {301}
    assert 100 < len(mixed_ids) < 190 and encoded_ids == mixed_ids < near_dedup_ids
    assert all(df.columns == list(document_data) for df in stage_dfs[:-1])
    assert result.filter("NOT round_trip OR n_tokens = 0").isEmpty()
