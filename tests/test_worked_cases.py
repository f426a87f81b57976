"""Test audit and research queries on small datasets against hand-calculated results."""

from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pytest

from macrotide.catalog import QUERIES
from macrotide.learning import behaviour, latent_states
from macrotide.models.market import Market
from macrotide.research import portfolio
from macrotide.rules import NEAR_ZERO_RATES, NORMAL
from tests.builders import (
    run_log_row,
    bar,
    day,
    download,
    indicator_row,
    member,
    collect_sorted_rows,
    write_input_folder,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, **tables: QUERIES[query_name](
        spark, write_input_folder(tmp_path, **tables)
    )


def generate_weekdays(start: str, count: int) -> list[date]:
    days = (day(start) + timedelta(offset) for offset in range(2 * count + 2))
    return [dt for dt in days if dt.weekday() < 5][:count]


def make_fed_funds_rows(*monthly_rates: float) -> list[tuple]:
    return [
        indicator_row("FEDFUNDS", date(2024, 1 + i, 1), rate)
        for i, rate in enumerate(monthly_rates)
    ]


def test_distinguishes_price_adjustments_from_corrections(run):
    history = list(
        zip(
            generate_weekdays("2024-01-01", 200),
            (round(4 + i / 50, 2) for i in range(200)),
        )
    )

    def make_bars_with_reload(
        ticker: str,
        factor: float,
        restated_indices: range,
        reloaded_indices: range = range(200),
    ) -> list:
        initial_bars = [
            bar(ticker, dt, close=close, loaded="2025-01-01") for dt, close in history
        ]
        closes = (
            round(history[i][1] * (factor if i in restated_indices else 1), 2)
            for i in reloaded_indices
        )
        return initial_bars + [
            bar(ticker, history[i][0], close=close)
            for i, close in zip(reloaded_indices, closes)
        ]

    bars = [
        *make_bars_with_reload("CENT", 1.002, range(150, 151)),
        *make_bars_with_reload("CORRECTED", 1.01, range(100, 105)),
        *make_bars_with_reload("DIVIDEND", 0.995, range(200)),
        *make_bars_with_reload(
            "FEW", 1.01, range(100, 105), reloaded_indices=range(100, 105)
        ),
        *make_bars_with_reload("SAME", 1, range(200)),
        *make_bars_with_reload("SPLIT", 0.5, range(120)),
    ]
    result_df = run("price_adjustments", stock_prices=bars)
    select_exprs = (
        "ticker",
        "restated_bars",
        "reloaded_bars",
        "round(factor, 3)",
        "is_rescaling",
    )
    assert collect_sorted_rows(result_df.selectExpr(*select_exprs)) == [
        ("CENT", 1, 151, 1.001, False),
        ("CORRECTED", 5, 105, 1.01, False),
        ("DIVIDEND", 200, 200, 0.995, True),
        ("FEW", 5, 5, 1.01, None),
        ("SPLIT", 120, 120, 0.5, True),
    ]


@pytest.mark.parametrize(
    ("repeats", "reported_days", "distortion"), [(0, 4, 0), (1, 5, 8_484)]
)
def test_only_duplicate_bars_distort_report(run, repeats, reported_days, distortion):
    dirty_bars = [
        *[bar("A", "2024-01-02")] * (1 + repeats),
        bar("A", "2024-01-03", opening=-100.0),
        bar("A", "2024-01-04", opening=0.0),
        bar("A", "2024-01-05", opening=None),
        bar("A", "2024-01-06"),
        *(bar(None, "2024-01-02", close=close) for close in (90.0, 120.0)),
    ]
    tables = {
        "economic_indicators": make_fed_funds_rows(2.0),
        "index_constituents": [member("A")],
    }
    result_df = run("reload_distortion", stock_prices=dirty_bars, **tables)
    assert collect_sorted_rows(
        result_df, "sector", "reported_days", "current_days", "distortion"
    ) == [
        (None, 2, 2, 0),
        ("Energy", reported_days, 4, pytest.approx(distortion)),
    ]


def test_release_lags(run):
    releases = [
        indicator_row("GDP", "2024-01-01", 100.0, "2024-01-31"),
        indicator_row("GDP", "2024-01-01", 110.0, "2024-05-11"),
        indicator_row("GDP", "2024-04-01", 200.0, "2024-05-11"),
        indicator_row("GDP", "2024-04-01", 200.0, "2024-09-01"),
    ]
    assert collect_sorted_rows(
        run("macro_release_lags", economic_indicators=releases)
    ) == [("GDP", 2024, 2, 35, 40, 1, 5)]


def test_trading_calendar(run):
    bars = bar("A", "2024-01-02"), bar("B", "2024-01-02"), bar("A", "2024-01-06")
    calendar_df = run("trading_calendar", stock_prices=bars)
    days_df = calendar_df.filter(
        "full_date IN ('2024-01-01', '2024-01-02', '2024-01-06')"
    )
    assert collect_sorted_rows(
        days_df, "day_of_week", "bars", "is_market_day", "market_days_in_year"
    ) == [
        (2, 0, False, 1),
        (3, 2, True, 1),
        (7, 1, False, 1),
    ]


def test_alias_matches(run):
    bars = [bar(ticker, "2024-01-02") for ticker in ("X-B", " Y", "Z", "W-A")]
    constituents = [member(ticker) for ticker in ("X.B", "X/B", "Y", "Z")]
    matches_df = run(
        "ticker_alias_matches", stock_prices=bars, index_constituents=constituents
    )
    assert collect_sorted_rows(matches_df, "ticker", "listed_ticker", "candidates") == [
        (" Y", "Y", 1),
        ("X-B", "X.B", 2),
    ]


def test_macro_extract_audit(run):
    lines = (
        "date,value",
        "2009-12-01,1",
        "2024-02-01,2",
        "",
        "2024-01-01,3",
        "2024-03-01,.",
    )
    extracts = (
        download(1, "GDP", *lines),
        download(2, "gdp", *lines),
        download(3, "GDP"),
    )
    audit_df = run("macro_extract_audit", macro_extracts=extracts)
    assert collect_sorted_rows(
        audit_df, "extract_id", "data_lines", "rows_loaded", "last_date"
    ) == [
        (1, 4, 2, day("2024-02-01")),
        (2, 4, 0, None),
        (3, 0, 0, None),
    ]


def test_drawdowns(run):
    days = generate_weekdays("2024-01-01", 7)
    closes = {
        "BACK": [100, 200, 200, 100, 100, 150, 200],
        "DOWN": [80, 60],
        "UP": [1, 2],
    }
    bars = [
        bar(t, dt, close=float(close))
        for t in closes
        for dt, close in zip(days, closes[t])
    ]
    assert collect_sorted_rows(run("ticker_drawdowns", stock_prices=bars)) == [
        ("BACK", -50, days[1], days[3], days[6]),
        ("DOWN", -25, days[0], days[1], None),
        ("UP", 0, None, None, None),
    ]


def test_missing_trading_days(run):
    # No ticker has a bar on the 8th, and the 6th is a Saturday.
    days_by_ticker = {"A": (3, 4, 5, 6, 9, 10, 11), "B": (4, 10), "C": (9, 10)}
    bars = [
        bar(ticker, date(2024, 1, day_of_month))
        for ticker in days_by_ticker
        for day_of_month in days_by_ticker[ticker]
    ]
    assert collect_sorted_rows(run("missing_trading_days", stock_prices=bars)) == [
        ("B", day("2024-01-05"), day("2024-01-09"), 2)
    ]


def test_failure_incidents(run):
    logs = [
        *[run_log_row("a", "2026-01-01T08:00", "failure", error="timeout")] * 2,
        run_log_row("b", "2026-01-01T08:02", "skipped"),
        run_log_row("c", "2026-01-01T08:03", "success", task="ingest_stocks"),
        run_log_row("d", "2026-01-01T08:05", "failure"),
        run_log_row("e", "2026-01-01T08:10:00.5", "success"),
        run_log_row("f", "2026-01-02T08:00", "failure", error=None),
    ]
    incidents_df = run("failure_incidents", run_logs=logs)
    assert collect_sorted_rows(
        incidents_df, "first_run_id", "first_error", "failures", "recovery_seconds"
    ) == [
        ("a", "timeout", 2, 600.5),
        ("f", "", 1, None),
    ]


def test_equal_risk_weights_raises_on_non_convergence(monkeypatch):
    monkeypatch.setattr(portfolio, "_NEWTON_STEPS", 1)
    with pytest.raises(ArithmeticError, match="not converged"):
        portfolio._equal_risk_weights(np.array([[1, 0.9], [0.9, 1]]))


def test_principal_factors_raises_when_sector_limit_exceeded(run, monkeypatch):
    monkeypatch.setattr(portfolio, "_MOST_SECTORS", 1)
    factors_df = run(
        "sector_principal_factors",
        stock_prices=[bar("A", "2024-01-02"), bar("B", "2024-01-02")],
        index_constituents=[member("A"), member("B", "Utilities")],
    )
    with pytest.raises(Exception, match="too many sectors"):
        factors_df.collect()


def test_fit_hmm_logs_non_convergence(monkeypatch, caplog):
    monkeypatch.setattr(latent_states, "_ITERATIONS", 1)
    feature_names = *latent_states._MARKET_FEATURES, *latent_states._MACRO_FEATURES
    monthly_features = pa.table(
        dict.fromkeys(["month", "start", "economic_regime", *feature_names], [1, 2, 3])
    )
    latent_states._fit_hmm(monthly_features, states=2)
    assert "has not settled" in caplog.text


def test_cluster_tickers_logs_non_convergence(
    spark, sample_folder, monkeypatch, caplog
):
    monkeypatch.setattr(behaviour, "_MAX_ITERATIONS", 1)
    behaviour.cluster_tickers(Market.of(spark, sample_folder).bar_returns)
    assert "have not settled" in caplog.text
