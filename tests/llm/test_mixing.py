"""Tests that data mixing meets its target marginals and reports infeasible targets."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from macrotide.llm import queries
from macrotide.llm.columns import text_or_empty, word_count
from macrotide.llm.mixing import Margin, keyword_topic, mix_documents, rake
from macrotide.llm.settings import MIXTURE_SHARE
from tests.builders import collect_sorted_rows
from tests.llm.corpus import create_documents_df, make_edge_case_rows, sort_rows


def create_token_counts_df(spark, token_counts: dict[tuple, int]):
    rows = [
        {"cell": {"source": s, "lang": lang}, "tokens": n}
        for (s, lang), n in token_counts.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def margin(name: str, **weights: float) -> Margin:
    return Margin(name, F.col(name), weights)


def test_raking_matches_reference_iterative_proportional_fitting(spark):
    token_counts = np.array([[9000.0, 1000.0], [2000.0, 3000.0], [1500.0, 2500.0]])
    fitted = token_counts.copy()
    for _ in range(200):
        fitted *= (np.array([0.2, 0.3, 0.5]) * 1900 / fitted.sum(axis=1))[:, None]
        fitted *= np.array([0.6, 0.4]) * 1900 / fitted.sum(axis=0)

    counts_df = create_token_counts_df(
        spark, dict(zip(itertools.product("abc", ["de", "en"]), token_counts.ravel()))
    )
    margins = [margin("source", a=2, b=3, c=5), margin("lang", de=0.6, en=0.4)]
    result = collect_sorted_rows(
        rake(counts_df, margins, 0.1), "cell.source", "cell.lang", "probability"
    )
    assert [row[2] for row in result] == pytest.approx(
        (fitted / token_counts).ravel(), rel=0.002
    )


def test_fully_samples_undersized_source_and_excludes_unlisted_source(spark):
    counts_df = create_token_counts_df(
        spark,
        {("a", "en"): 7000, ("b", "en"): 2800, ("c", "en"): 100, ("d", "en"): 100},
    )
    result = rake(counts_df, [margin("source", a=1, b=1, c=1, absent=5)], 0.43)
    assert dict(
        collect_sorted_rows(result, "cell.source", "probability")
    ) == pytest.approx({"a": 0.3, "b": 0.75, "c": 1})


def test_conflicting_margins_are_logged(spark, caplog):
    counts_df = create_token_counts_df(spark, {("a", "en"): 1000, ("b", "de"): 1000})
    margins = [margin("source", a=1, b=1), margin("lang", en=3, de=1)]
    result = rake(counts_df, margins, 0.5, max_sweeps=2)
    assert "misses its goal" in caplog.text
    probabilities = dict(collect_sorted_rows(result, "cell.lang", "probability"))
    assert probabilities == pytest.approx({"de": 0.25, "en": 0.75})


def test_sampling_meets_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sources = rng.choices(["hot", "cold", None], [6, 2, 2], k=20_000)
    lengths = rng.choices([1, 9], k=20_000)
    table = pa.table({"doc_id": range(20_000), "source": sources, "n": lengths})
    margins = [Margin("source", F.col("source"), {"hot": 1, "cold": 2, None: 1})]
    sampled_dfs = [
        mix_documents(
            spark.createDataFrame(table).repartition(num_partitions),
            margins,
            F.col("n"),
            0.3,
        )
        .where("selected")
        .select("document.*")
        for num_partitions in (1, 5)
    ]
    assert collect_sorted_rows(sampled_dfs[0]) == collect_sorted_rows(sampled_dfs[1])
    totals = dict(sampled_dfs[0].groupBy("source").sum("n").collect())
    assert totals == pytest.approx(
        {"hot": 7_500, "cold": 15_000, None: 7_500}, rel=0.06
    )


def test_mixing_preserves_edge_case_rows(spark):
    documents_df = create_documents_df(spark, make_edge_case_rows())
    margins = [Margin("topic", keyword_topic(text_or_empty()), exponent=0)]
    mixed_df = mix_documents(
        documents_df, margins, word_count(text_or_empty()), budget_share=1
    )
    assert mixed_df.select("document.*").columns == documents_df.columns
    selected_df = mixed_df.where("selected")
    assert collect_sorted_rows(
        selected_df, "document.doc_id", "document.text"
    ) == sort_rows(make_edge_case_rows())


def test_keyword_topic_uses_most_frequent_long_word(spark):
    texts = [
        "Harbours and harbours near mountains",
        "the HARBOURS",
        "mountains",
        "short",
        None,
    ]
    topics_df = create_documents_df(spark, enumerate(texts)).select(
        "doc_id", keyword_topic(F.col("text"), 1000)
    )
    first, second, other, short, null = (
        topic for _, topic in collect_sorted_rows(topics_df)
    )
    assert first == second != other and short is null is None


def test_query_rebalances_sources_and_languages(spark, sample_folder):
    result = queries.source_mixture(spark, sample_folder).toArrow().to_pandas()
    result["expected"] = result.n_tokens * result.probability
    assert result.expected.sum() == pytest.approx(
        MIXTURE_SHARE * result.n_tokens.sum(), rel=0.002
    )
    for column, exponent in [("source", 0.5), ("lang", 0.8)]:
        totals = result.groupby(column)[["n_tokens", "expected"]].sum()
        ratios = totals.expected / totals.n_tokens**exponent
        assert ratios.max() / ratios.min() < 1.01
