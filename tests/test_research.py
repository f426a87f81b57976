"""Tests for research queries not expressible in SQL, against direct computations on all bars."""

import numpy as np
import pandas as pd
import pytest

from macrotide.research import queries
from tests.builders import (
    bar,
    indicator_row,
    member,
    collect_sorted_rows,
    write_input_folder,
)
from tests.comparison import run_sql_definition

_MACRO_INDICATOR_COLUMNS = ["fed_funds_rate", "inflation_rate_yoy", "unemployment_rate"]


def pivot_sector_returns(returns_pdf: pd.DataFrame) -> pd.DataFrame:
    return returns_pdf.pivot(
        index="price_date", columns="sector", values="sector_return_pct"
    ).fillna(0)


def test_ewma_volatility_matches_recursive_formula(spark, folder):
    sort_keys = [("ticker", "ascending"), ("price_date", "ascending")]
    bars_pdf = (
        run_sql_definition(folder, "daily_returns").sort_by(sort_keys).to_pandas()
    )
    actual_pdf = (
        queries.ewma_volatility(spark, folder).toArrow().sort_by(sort_keys).to_pandas()
    )
    squared_returns = (bars_pdf.daily_return_pct**2).groupby(bars_pdf.ticker)
    variance = squared_returns.transform(
        lambda group: group.ewm(alpha=0.06, adjust=False).mean()
    )
    loss_limit = -2.326 * np.sqrt(variance.groupby(bars_pdf.ticker).shift())
    assert actual_pdf[["ticker", "price_date"]].equals(
        bars_pdf[["ticker", "price_date"]]
    )
    np.testing.assert_allclose(
        actual_pdf.volatility, np.sqrt(252 * variance), rtol=1e-9
    )
    np.testing.assert_allclose(actual_pdf.loss_limit_pct, loss_limit, rtol=1e-9)
    assert actual_pdf.breached.isna().equals(loss_limit.isna())
    assert list(actual_pdf.breached.dropna()) == list(
        (bars_pdf.daily_return_pct < loss_limit)[loss_limit.notna()]
    )


def test_risk_parity_weights_equalize_risk_contributions(spark, folder):
    actual_pdf = queries.sector_risk_parity(spark, folder).toArrow().to_pandas()
    returns_pdf = run_sql_definition(folder, "regime_sector_days").to_pandas()
    eligible_pdf = returns_pdf.groupby(["economic_regime", "sector"]).filter(
        lambda group: len(group) >= 60
    )
    assert set(actual_pdf.economic_regime) == set(eligible_pdf.economic_regime)
    for regime, regime_pdf in eligible_pdf.groupby("economic_regime"):
        portfolio_pdf = actual_pdf[actual_pdf.economic_regime == regime].set_index(
            "sector"
        )
        risk_contributions = portfolio_pdf.weight * (
            pivot_sector_returns(regime_pdf).cov() @ portfolio_pdf.weight
        )
        assert portfolio_pdf.weight.min() > 0
        assert portfolio_pdf.weight.sum() == pytest.approx(1)
        np.testing.assert_allclose(
            risk_contributions, risk_contributions.mean(), rtol=1e-8
        )
        np.testing.assert_allclose(
            portfolio_pdf.portfolio_volatility, np.sqrt(252 * risk_contributions.sum())
        )


def test_principal_factors_match_svd_of_returns(spark, folder):
    wide_pdf = pivot_sector_returns(
        run_sql_definition(folder, "sector_index_levels").to_pandas()
    )
    _, singular_values, vectors = np.linalg.svd(
        wide_pdf - wide_pdf.mean(), full_matrices=False
    )
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    expected = [
        (
            index + 1,
            sector,
            pytest.approx(loading, abs=1e-6),
            pytest.approx(variance_ratios[index]),
        )
        for index, vector in enumerate(vectors[:3])
        for sector, loading in zip(wide_pdf, vector * np.sign(max(vector, key=abs)))
    ]
    assert (
        collect_sorted_rows(queries.sector_principal_factors(spark, folder)) == expected
    )


def test_macro_sensitivities_match_ols_on_unaggregated_bars(spark, folder):
    bars_pdf = run_sql_definition(folder, "daily_returns").to_pandas()
    bars_pdf["month"] = [day.replace(day=1) for day in bars_pdf.price_date]
    regimes_pdf = run_sql_definition(folder, "dim_economic_regime").to_pandas().dropna()
    expected = []
    for sector, sector_pdf in bars_pdf.merge(regimes_pdf, on="month").groupby("sector"):
        if sector_pdf.month.nunique() >= 12:
            design_matrix = np.c_[
                np.ones(len(sector_pdf)), sector_pdf[_MACRO_INDICATOR_COLUMNS]
            ]
            returns = sector_pdf.daily_return_pct
            coefficients, (residual_ss,), *_ = np.linalg.lstsq(design_matrix, returns)
            fit_stats = [
                *coefficients,
                1 - residual_ss / (returns.var(ddof=0) * len(sector_pdf)),
            ]
            expected.append(
                (
                    sector,
                    len(sector_pdf),
                    *(pytest.approx(x, abs=1e-8) for x in fit_stats),
                )
            )
    assert (
        collect_sorted_rows(queries.sector_macro_sensitivity(spark, folder)) == expected
    )


def test_bootstrap_bounds_lie_in_tails_of_independent_resampling(spark, folder):
    returns_pdf = run_sql_definition(folder, "regime_sector_days").to_pandas()
    groups = returns_pdf.groupby(["economic_regime", "sector"]).sector_return_pct
    actual = collect_sorted_rows(queries.regime_return_bootstrap(spark, folder))
    assert len(actual) == (groups.size() >= 30).sum()
    assert actual == collect_sorted_rows(queries.regime_return_bootstrap(spark, folder))
    rng = np.random.default_rng(1)
    for regime, sector, sample_size, mean, lower, upper in actual:
        returns = np.sort(groups.get_group((regime, sector))) * 252
        bootstrap_means = rng.choice(returns, (5_000, len(returns))).mean(axis=1)
        assert (sample_size, mean) == (len(returns), pytest.approx(returns.mean()))
        assert (
            np.quantile(bootstrap_means, 0.01)
            <= lower
            <= np.quantile(bootstrap_means, 0.05)
        )
        assert (
            np.quantile(bootstrap_means, 0.95)
            <= upper
            <= np.quantile(bootstrap_means, 0.99)
        )


def test_collinear_sectors_and_constant_rate_have_no_unique_solutions(spark, tmp_path):
    months = pd.date_range("2020-01-01", periods=30, freq="MS").date
    business_days = pd.bdate_range("2021-01-01", "2022-06-30").date
    folder = write_input_folder(
        tmp_path,
        index_constituents=[member("A", "Energy"), member("B", "Utilities")],
        stock_prices=[
            bar(ticker, price_date, close=90.0 + price_date.day)
            for price_date in business_days
            for ticker in "AB"
        ],
        economic_indicators=[
            indicator_row(series_id, month_start, value)
            for n, month_start in enumerate(months)
            for series_id, value in {
                "FEDFUNDS": 2.0,
                "CPIAUCSL": 900.0 + n,
                "UNRATE": n % 3.0,
            }.items()
        ],
    )
    assert collect_sorted_rows(queries.sector_risk_parity(spark, folder)) == []
    assert collect_sorted_rows(
        queries.sector_principal_factors(spark, folder), "component"
    ) == [(1,), (1,)]
    sensitivities_df = queries.sector_macro_sensitivity(spark, folder).drop("sector")
    assert (
        collect_sorted_rows(sensitivities_df)
        == [(len(business_days), None, None, None, None, None)] * 2
    )
