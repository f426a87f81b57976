"""Tests that compare sketch-based approximate aggregates with exact results."""

import math

import pytest

from macrotide.quality.queries import approx_raw_profile
from macrotide.reports.queries import approx_active_tickers, approx_return_quantiles
from macrotide.schemas import RAW_TABLES
from tests.builders import collect_sorted_rows
from tests.comparison import run_sql_definition, run_sql


def approx_count(exact_count: int):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def load_weekday_facts(folder: str):
    facts = run_sql_definition(folder, "fct_stock_performance")
    return facts.filter(facts["is_weekday"]).to_pandas()


def test_approx_quantiles_are_within_rank_error_bound(spark, folder):
    facts = (
        load_weekday_facts(folder)
        .dropna(subset=["daily_return_pct"])
        .fillna({"sector": "none"})
    )
    groups = facts.groupby(["economic_regime", "sector"]).daily_return_pct
    actual = collect_sorted_rows(approx_return_quantiles(spark, folder))
    assert len(actual) == groups.ngroups
    for regime, sector, row_count, *estimates in actual:
        values = sorted(groups.get_group((regime, sector or "none")))
        assert row_count == len(values)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(
            [0.01, 0.05, 0.5, 0.95, 0.99], estimates, strict=True
        ):
            min_rank = max(math.floor((quantile - 0.001) * row_count), 1)
            max_rank = min(math.ceil((quantile + 0.001) * row_count) + 1, row_count)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_merged_sketches_estimate_distinct_tickers_per_period(spark, folder):
    facts = load_weekday_facts(folder)
    dates, expected = facts.price_date.astype(str), []
    for period in (dates.str[:7], dates.str[:4], "all"):
        for key, tickers in (
            facts.assign(period=period).groupby(["sector", "period"]).ticker
        ):
            expected.append((*key, len(tickers), approx_count(tickers.nunique())))
    assert collect_sorted_rows(approx_active_tickers(spark, folder)) == sorted(expected)


def test_profile_counts_missing_and_distinct_values(spark, folder):
    expected = []
    for table in RAW_TABLES:
        for column, values in run_sql(folder, f"FROM {table}").to_pandas().items():
            counts = len(values), values.isna().sum(), approx_count(values.nunique())
            expected.append((table, column, *counts))
    assert collect_sorted_rows(approx_raw_profile(spark, folder)) == sorted(expected)
