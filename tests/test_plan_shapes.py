"""Tests for the physical plan properties that performance at scale depends on."""

import pytest
from pyspark.sql import functions as F

from macrotide.catalog import QUERIES
from macrotide.models.fact import join_tickers
from macrotide.operators.joins import join_lookup
from macrotide.quality import loads
from macrotide.storage.scratch import materialize


@pytest.fixture
def executed_plan(capsys):
    def run_and_explain(df) -> str:
        df.toArrow()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return run_and_explain


@pytest.fixture
def skewed_bars(spark):
    """Return a skewed DataFrame in which one ticker accounts for a third of the rows."""
    ticker = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1_000).cast("string")
    )
    return spark.range(0, 90_000, numPartitions=8).withColumns(
        {"ticker": ticker, "x": F.rand(0)}
    )


def test_fact_is_built_without_shuffling_bars(spark, sample_folder, executed_plan):
    plan = executed_plan(QUERIES["fct_stock_performance"](spark, sample_folder))
    assert plan.count("BroadcastHashJoin") == 3
    assert "hashpartitioning(ticker" not in plan
    assert "GreaterThan(close,0.0)" in plan


def test_reports_prune_unused_columns_and_tables(spark, sample_folder, executed_plan):
    plan = executed_plan(QUERIES["sector_returns_by_year"](spark, sample_folder))
    assert (
        "ReadSchema: struct<ticker:string,date:date,open:double,close:double>" in plan
    )
    assert "series_id" not in plan


def test_return_analyses_prune_range_and_volume_columns(
    spark, sample_folder, executed_plan
):
    plan = executed_plan(QUERIES["sector_index_levels"](spark, sample_folder))
    assert "volume" not in plan and "high" not in plan


@pytest.mark.usefixtures("nothing_is_small")
def test_bars_are_aggregated_before_large_company_join(
    spark, sample_folder, executed_plan
):
    plan = executed_plan(QUERIES["sector_returns_by_regime"](spark, sample_folder))
    below_join = plan[plan.index("SortMergeJoin") :]
    assert below_join.index("partial_count") < below_join.index("FileScan")


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("name", ["run_quality_suite", "check_unique"])
def test_checks_aggregate_bars_before_any_shuffle(
    spark, sample_folder, executed_plan, name
):
    plan = executed_plan(QUERIES[name](spark, sample_folder))
    *fragments_above_scans, _ = plan.split("stock_prices.parquet")
    assert fragments_above_scans
    for fragment in fragments_above_scans:
        first_shuffle, below_shuffle = fragment.rpartition("Exchange ")[2].split(
            "\n", 1
        )
        assert "partial_" in below_shuffle and "Join" not in below_shuffle
        assert "ticker_id" not in first_shuffle


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("name", ["source_freshness", "price_restatements"])
def test_audits_scan_prices_once(
    spark, sample_folder, executed_plan, monkeypatch, name
):
    plans = []

    def explain_and_materialize(df, purpose):
        plans.append(executed_plan(df))
        return materialize(df, purpose)

    monkeypatch.setattr(loads, "materialize", explain_and_materialize)
    plans.append(executed_plan(QUERIES[name](spark, sample_folder)))
    assert "".join(plans).count("stock_prices.parquet") == 1


@pytest.mark.usefixtures("nothing_is_small")
def test_company_join_splits_skewed_partition(spark, skewed_bars, executed_plan):
    column_names = ("ticker", "ticker_id", "sector", "company_name")
    tickers_df = spark.range(1_000).select(
        *(F.col("id").cast("string").alias(name) for name in column_names)
    )
    assert "skew=true" in executed_plan(join_tickers(skewed_bars, tickers_df))


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_to_aggregate_splits_skewed_partition(
    skewed_bars, executed_plan, how
):
    counts_df = skewed_bars.groupBy("ticker").count()
    assert "skew=true" not in executed_plan(skewed_bars.join(counts_df, "ticker", how))
    assert "skew=true" in executed_plan(
        join_lookup(skewed_bars, counts_df, "ticker", how)
    )


@pytest.mark.parametrize(
    ("name", "marker"),
    [
        ("recent_runs", "TakeOrderedAndProject"),
        ("latest_prices", "partial_max"),
        ("top_tickers_by_regime", "row_number(), 5, Partial"),
        ("ticker_betas", "ReusedExchange"),
    ],
)
def test_shuffles_are_reduced_or_reused(
    spark, sample_folder, executed_plan, name, marker
):
    plan = executed_plan(QUERIES[name](spark, sample_folder))
    assert marker in plan
    assert not any(
        slow_operator in plan
        for slow_operator in ("EvalPython", "CartesianProduct", "NestedLoopJoin")
    )
