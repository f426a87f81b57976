"""Tests for the star schema and its reports, using hand-calculated expected values."""

import hashlib
import math
from datetime import date

import pyarrow as pa
import pytest

from macrotide.models.dimensions import dim_dates
from macrotide.models.market import Market
from macrotide.models.regimes import RegimeThresholds, dim_economic_regime, regime_label
from macrotide.models.revisions import known_regimes
from macrotide.models.staging import stage_constituents, stage_indicators, stage_prices
from macrotide.quality.checks import (
    AcceptedValues,
    NotNull,
    Relationship,
    Unique,
    evaluate_checks,
)
from macrotide.reports.performance import (
    sector_returns_by_regime,
    sector_returns_by_year,
)
from macrotide.reports.run_health import recent_runs, run_success_rate
from macrotide.rules import (
    ACCOMMODATIVE,
    HIGH_UNEMPLOYMENT,
    NEAR_ZERO_RATES,
    NORMAL,
    TIGHTENING,
)
from tests.builders import (
    utc_timestamp,
    run_log_row,
    bar,
    indicator_row,
    frame,
    member,
    collect_sorted_rows,
    write_input_folder,
)


def month(offset: int) -> date:
    return date(2020 + offset // 12, offset % 12 + 1, 1)


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory) -> Market:
    folder = write_input_folder(
        tmp_path_factory.mktemp("market"),
        index_constituents=[member("AAA"), member("BBB")],
        economic_indicators=[indicator_row("FEDFUNDS", "2024-01-01", 5.33)],
        stock_prices=[
            bar("aaa", "2024-01-02", 185.0, 186.0, high=187.0, low=184.0),
            bar("AAA", "2024-01-03", 0.0, 186.0),
            *(
                bar("AAA", "2024-01-04", close=close)
                for close in (None, 0.0, -1.0, math.nan)
            ),
            bar("AAA", "2009-12-31"),
            bar("AAA", "2024-01-06", 100.0, 110.0),
            bar("BBB", "2024-01-02", 400.0, 420.0),
            bar("BBB", "2026-12-31"),
            bar("ZZZ", "2024-01-02", 10.0, 9.0),
        ],
    )
    return Market.of(spark, folder)


def test_fact_keeps_weekend_unmatched_ticker_and_post_calendar_bars(market):
    selected_columns = (
        "ticker",
        "daily_return_pct",
        "sector",
        "is_weekday",
        "economic_regime",
    )
    assert collect_sorted_rows(market.fct_stock_performance, *selected_columns) == [
        ("AAA", None, "Energy", True, NORMAL),
        ("AAA", 0.5405, "Energy", True, NORMAL),
        ("AAA", 10.0, "Energy", False, NORMAL),
        ("BBB", 1.0, "Energy", None, None),
        ("BBB", 5.0, "Energy", True, NORMAL),
        ("ZZZ", -10.0, None, True, NORMAL),
    ]


def test_fact_row_has_surrogate_key_and_measures(market):
    row = market.fct_stock_performance.filter("open_price = 185").first()
    assert row.performance_id == hashlib.md5(b"AAA-2024-01-02").hexdigest()
    assert (row.daily_pnl, row.daily_range) == (1.0, 3.0)


def test_regime_report_counts_null_returns_and_keeps_null_sector(market):
    report = sector_returns_by_regime(market.fct_stock_performance).collect()
    assert report == [(NORMAL, "Energy", 698.1, 3), (NORMAL, None, -2520.0, 1)]


def test_yearly_report_drops_null_sector(market):
    report = sector_returns_by_year(market.fct_stock_performance).collect()
    assert report == [(2024, "Energy", 698.1)]


def test_extended_calendar_includes_later_bars_in_reports(spark, market):
    extended_market = Market(spark, market.read_raw, calendar_end=date(2030, 1, 1))
    report_df = sector_returns_by_year(extended_market.fct_stock_performance)
    assert (2026, "Energy", 252.0) in collect_sorted_rows(report_df)


def test_reports_are_sorted(spark, sample_folder):
    fact_df = Market.of(spark, sample_folder).fct_stock_performance
    by_regime = sector_returns_by_regime(fact_df).collect()
    by_year = sector_returns_by_year(fact_df).collect()
    assert by_regime == sorted(
        by_regime, key=lambda row: (row[0], -row.annualized_return)
    )
    assert by_year == sorted(by_year)


def test_calendar_excludes_end_date_and_starts_week_on_sunday(spark):
    dates_df = dim_dates(spark, date(2024, 3, 30), date(2024, 4, 2))
    assert collect_sorted_rows(
        dates_df, "full_date", "day_of_week", "is_weekday", "month_name", "quarter"
    ) == [
        (date(2024, 3, 30), 7, False, "March", 1),
        (date(2024, 3, 31), 1, False, "March", 1),
        (date(2024, 4, 1), 2, True, "April", 2),
    ]


def test_tickers_are_unicode_uppercased_but_not_trimmed(spark):
    raw_df = frame(spark, "index_constituents", member(" straße"), member(None))
    staged_df = stage_constituents(raw_df, as_of=utc_timestamp("2027-01-06"))
    assert collect_sorted_rows(staged_df, "ticker", "updated_at") == [
        (" STRASSE", utc_timestamp("2027-01-06"))
    ]


def test_prices_are_filtered_before_rounding(spark):
    staged_df = stage_prices(
        frame(spark, "stock_prices", bar("A", "2024-01-02", 2.00005, 0.00004))
    )
    assert collect_sorted_rows(staged_df, "open_price", "close_price") == [(2.0001, 0)]
    assert staged_df.first().updated_at is not None


def test_regime_label_uses_first_matching_rule(spark):
    cases = [
        (4.01, 3.01, 9.0, TIGHTENING),
        (4.01, 3.0, 9.0, ACCOMMODATIVE),
        (4.01, 0.5, 9.0, ACCOMMODATIVE),
        (4.0, 0.99, 9.0, NEAR_ZERO_RATES),
        (4.0, 1.0, 7.01, HIGH_UNEMPLOYMENT),
        (4.0, 1.0, 7.0, NORMAL),
        (None, 0.1, 9.0, NEAR_ZERO_RATES),
        (9.0, None, 5.0, NORMAL),
        (None, None, None, NORMAL),
    ]
    column_names = [
        "inflation_rate_yoy",
        "fed_funds_rate",
        "unemployment_rate",
        "expected",
    ]
    months_df = spark.createDataFrame(
        pa.table(list(map(list, zip(*cases))), names=column_names)
    )
    assert months_df.withColumn("expected", regime_label()).collect() == cases


def test_inflation_uses_monthly_max_with_twelve_row_lag(spark):
    cpi_levels = {**dict.fromkeys(range(1, 13), 205.0), 0: 200.0, 13: 210.0}
    rows = [
        indicator_row("CPIAUCSL", month(n), level)
        for n, level in cpi_levels.items()
        if n != 6
    ]
    rows += [
        indicator_row("CPIAUCSL", month(13), 209.0, "2027-01-02"),
        indicator_row("FEDFUNDS", month(13), 2.0),
    ]
    staged_df = stage_indicators(frame(spark, "economic_indicators", *rows))

    def collect_regimes(thresholds: RegimeThresholds) -> list[tuple]:
        regimes_df = dim_economic_regime(staged_df, thresholds).dropna(
            subset=["inflation_rate_yoy"]
        )
        return collect_sorted_rows(
            regimes_df, "month", "inflation_rate_yoy", "economic_regime"
        )

    assert collect_regimes(RegimeThresholds()) == [(month(13), 5.0, ACCOMMODATIVE)]
    assert collect_regimes(RegimeThresholds(high_inflation=5)) == [
        (month(13), 5.0, NORMAL)
    ]


def test_regime_is_known_from_day_after_ingestion(spark):
    rows = [
        indicator_row("CPIAUCSL", month(offset), 200.0, "2021-02-01")
        for offset in range(13)
    ]
    rows += [
        indicator_row("UNRATE", month(12), 5.0, "2021-02-01"),
        indicator_row("FEDFUNDS", month(12), 0.5, "2021-02-02T00:00"),
        indicator_row("FEDFUNDS", month(12), 2.0, "2021-02-03T23:59"),
    ]
    regimes_df = known_regimes(
        frame(spark, "economic_indicators", *rows), end=date(2021, 2, 5)
    )
    assert collect_sorted_rows(regimes_df) == [
        (date(2021, 2, 3), NEAR_ZERO_RATES),
        (date(2021, 2, 4), NORMAL),
    ]


def test_run_health_covers_latest_fifty_rows_newest_first(spark):
    rows = [
        run_log_row(
            f"{n:02}",
            f"2026-01-01T00:{n // 2:02}",
            "success" if n % 25 else "failure",
            rows=n,
        )
        for n in range(60)
    ]
    logs_df = frame(spark, "run_logs", *rows)
    assert [row.rows_processed for row in recent_runs(logs_df).collect()][:4] == [
        58,
        59,
        56,
        57,
    ]
    assert run_success_rate(logs_df).collect() == [(50, 48, 96.0, "96.0%")]


def test_each_check_type_counts_failures(spark):
    models = {
        "child": spark.createDataFrame(
            pa.table({"key": ["a", "b", "b", "b", "c", None, None]})
        ),
        "parent": spark.createDataFrame(pa.table({"key": ["a", "a", None]})),
    }
    checks = [
        NotNull("child", "key"),
        Unique("child", "key"),
        AcceptedValues("child", "key", ("a", "b", "c")),
        Relationship("child", "key", "parent", "key"),
    ]
    assert collect_sorted_rows(
        evaluate_checks(models.get, checks), "check_name", "failures", "passed"
    ) == [
        ("accepted_values", 0, True),
        ("not_null", 2, False),
        ("relationships", 4, False),
        ("unique", 1, False),
    ]
