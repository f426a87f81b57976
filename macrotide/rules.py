"""Business constants shared by ingestion, models, quality checks and reports."""

from datetime import date

HISTORY_START = date(2010, 1, 1)

# Exclusive end of the calendar. Bars on or after this date are excluded from the reports.
CALENDAR_END = date(2026, 12, 31)

TRADING_DAYS_PER_YEAR = 252

# Decimal places for staged prices and the daily measures derived from them.
PRICE_DECIMAL_PLACES = 4

# IDs of the ingested macro series, with their display names and release frequencies.
POLICY_RATE = "FEDFUNDS"
PRICE_INDEX = "CPIAUCSL"
GDP = "GDP"
UNEMPLOYMENT = "UNRATE"
SERIES_NAMES = {
    POLICY_RATE: "Federal Funds Rate",
    PRICE_INDEX: "CPI Inflation",
    GDP: "GDP (Billions USD)",
    UNEMPLOYMENT: "Unemployment Rate",
}
SERIES_FREQUENCIES = {
    POLICY_RATE: "monthly",
    PRICE_INDEX: "monthly",
    GDP: "quarterly",
    UNEMPLOYMENT: "monthly",
}
SERIES_IDS = tuple(SERIES_NAMES)

# Economic regime labels, in rule evaluation order.
TIGHTENING = "High Inflation / Tightening"
ACCOMMODATIVE = "High Inflation / Accommodative"
NEAR_ZERO_RATES = "Near-Zero Rates"
HIGH_UNEMPLOYMENT = "High Unemployment"
NORMAL = "Normal"
REGIMES = (TIGHTENING, ACCOMMODATIVE, NEAR_ZERO_RATES, HIGH_UNEMPLOYMENT, NORMAL)

# Accepted sector values in the company dimension.
SECTORS = (
    "Technology",
    "Financials",
    "Health Care",
    "Energy",
    "Consumer Discretionary",
    "Consumer Staples",
    "Industrials",
    "Utilities",
    "Materials",
    "Real Estate",
    "Communication Services",
    "Information Technology",
)

# Minimum row count expected in each raw table when its feed is healthy.
MIN_ROW_COUNTS = {
    "economic_indicators": 600,
    "stock_prices": 200_000,
    "index_constituents": 500,
}

# Step statuses recorded in the audit log.
SUCCESS = "success"
FAILURE = "failure"
SKIPPED = "skipped"
