"""Data quality checks that a warehouse build is expected to pass."""

from macrotide.quality.checks import (
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    Unique,
)
from macrotide.rules import REGIMES, SECTORS, SERIES_NAMES

WAREHOUSE_CHECKS = (
    NotNull("stage_indicators", "series_id"),
    NotNull("stage_indicators", "indicator_date"),
    NotNull("stage_indicators", "indicator_value"),
    NotNull("stage_indicators", "indicator_name"),
    AcceptedValues("stage_indicators", "indicator_name", tuple(SERIES_NAMES.values())),
    NotNull("stage_prices", "ticker"),
    NotNull("stage_prices", "price_date"),
    NotNull("stage_prices", "close_price"),
    NotNull("stage_constituents", "ticker"),
    NotNull("stage_constituents", "sector"),
    NotNull("stage_constituents", "company_name"),
    Unique("stage_constituents", "ticker"),
    NotNull("dim_tickers", "ticker_id"),
    NotNull("dim_tickers", "ticker"),
    NotNull("dim_tickers", "sector"),
    Unique("dim_tickers", "ticker_id"),
    Unique("dim_tickers", "ticker"),
    AcceptedValues("dim_tickers", "sector", SECTORS),
    NotNull("dim_dates", "date_id"),
    NotNull("dim_dates", "full_date"),
    Unique("dim_dates", "date_id"),
    Unique("dim_dates", "full_date"),
    NotNull("dim_economic_regime", "regime_id"),
    Unique("dim_economic_regime", "regime_id"),
    AcceptedValues("dim_economic_regime", "economic_regime", REGIMES),
    NotNull("fct_stock_performance", "performance_id"),
    NotNull("fct_stock_performance", "ticker"),
    NotNull("fct_stock_performance", "price_date"),
    NotNull("fct_stock_performance", "close_price"),
    NotNull("fct_stock_performance", "sector"),
    NotNull("fct_stock_performance", "ticker_id"),
    Unique("fct_stock_performance", "performance_id"),
    Relationship("fct_stock_performance", "ticker_id", "dim_tickers", "ticker_id"),
)


def select_checks(check_type: type[Check], model: str | None = None) -> list[Check]:
    """Return the warehouse checks of the given type, optionally filtered to one model."""
    return [
        check
        for check in WAREHOUSE_CHECKS
        if isinstance(check, check_type) and model in (None, check.model)
    ]
