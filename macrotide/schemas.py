"""Explicit schemas for the input and stored tables. Schema inference is never used."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def extend_schema(schema: Iterable[StructField], **types: DataType) -> StructType:
    """Return ``schema`` with the given nullable columns appended."""
    return StructType([*schema, *columns(**types)])


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and cast them. A missing column raises an error."""
    return df.select(*(F.col(field.name).cast(field.dataType) for field in schema))


# Landing tables

SYMBOL_UNIVERSE = columns(sector=STRING, tickers=ArrayType(STRING))
PRICE_EXTRACTS = columns(
    extract_id=BIGINT, ticker=STRING, fetched_at=TIMESTAMP, body=STRING
)
MACRO_EXTRACTS = columns(
    extract_id=BIGINT, series_id=STRING, fetched_at=TIMESTAMP, body=STRING
)
CONSTITUENT_PAGES = columns(
    page_id=BIGINT, list_name=STRING, fetched_at=TIMESTAMP, html=STRING
)

# Raw tables

STOCK_PRICES = columns(
    ticker=STRING,
    date=DATE,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    volume=BIGINT,
    ingested_at=TIMESTAMP,
)
ECONOMIC_INDICATORS = columns(
    series_id=STRING, date=DATE, value=DOUBLE, ingested_at=TIMESTAMP
)
INDEX_CONSTITUENTS = columns(
    ticker=STRING,
    company_name=STRING,
    sector=STRING,
    sub_industry=STRING,
    date_added=DATE,
    ingested_at=TIMESTAMP,
)

# Operational tables

RUN_LOGS = columns(
    run_id=STRING,
    run_date=DATE,
    task_name=STRING,
    status=STRING,
    rows_processed=BIGINT,
    error_message=STRING,
    duration_seconds=DOUBLE,
    logged_at=TIMESTAMP,
)
BACKUP_MANIFEST = columns(path=STRING, size_bytes=BIGINT, written_at=TIMESTAMP)
PRICE_REJECTS = columns(
    extract_id=BIGINT, line_no=BIGINT, ticker=STRING, reason=STRING, line=STRING
)
QUALITY_RESULTS = columns(
    model=STRING, column_name=STRING, check_name=STRING, failures=BIGINT, passed=BOOLEAN
)
HOURLY_RUN_HEALTH = columns(
    window_start=TIMESTAMP,
    task_name=STRING,
    attempts=BIGINT,
    successes=BIGINT,
    failures=BIGINT,
    success_rate=DOUBLE,
    alert=BOOLEAN,
)

# Star schema

DIM_TICKERS = columns(
    ticker_id=STRING,
    ticker=STRING,
    company_name=STRING,
    sector=STRING,
    sub_industry=STRING,
    date_added=DATE,
)
DIM_DATES = columns(
    date_id=STRING,
    full_date=DATE,
    year=BIGINT,
    month=BIGINT,
    quarter=BIGINT,
    day_of_week=BIGINT,
    month_name=STRING,
    is_weekday=BOOLEAN,
    month_start=DATE,
    quarter_start=DATE,
)
DIM_ECONOMIC_REGIME = columns(
    regime_id=STRING,
    month=DATE,
    fed_funds_rate=DOUBLE,
    inflation_rate_yoy=DOUBLE,
    unemployment_rate=DOUBLE,
    economic_regime=STRING,
)
FCT_STOCK_PERFORMANCE = columns(
    performance_id=STRING,
    ticker=STRING,
    price_date=DATE,
    open_price=DOUBLE,
    high_price=DOUBLE,
    low_price=DOUBLE,
    close_price=DOUBLE,
    volume=BIGINT,
    daily_pnl=DOUBLE,
    daily_return_pct=DOUBLE,
    daily_range=DOUBLE,
    ticker_id=STRING,
    sector=STRING,
    company_name=STRING,
    date_id=STRING,
    year=BIGINT,
    month=BIGINT,
    quarter=BIGINT,
    is_weekday=BOOLEAN,
    regime_id=STRING,
    economic_regime=STRING,
)

# Auxiliary tables outside the star schema

CURRENT_PRICES = columns(
    ticker=STRING,
    price_date=DATE,
    open_price=DOUBLE,
    high_price=DOUBLE,
    low_price=DOUBLE,
    close_price=DOUBLE,
    volume=BIGINT,
    ingested_at=TIMESTAMP,
)
MERGED_PRICES = extend_schema(CURRENT_PRICES, action=STRING)
MERGED_INDICATORS = columns(
    series_id=STRING,
    date=DATE,
    initial_value=DOUBLE,
    latest_value=DOUBLE,
    first_ingested_at=TIMESTAMP,
    last_ingested_at=TIMESTAMP,
    action=STRING,
)
CONSTITUENT_HISTORY = columns(
    list_name=STRING,
    ticker=STRING,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    company_name=STRING,
    sector=STRING,
    sub_industry=STRING,
    is_current=BOOLEAN,
)
TICKER_SKETCHES = columns(
    sector=STRING, month_start=DATE, trading_days=BIGINT, ticker_sketch=BinaryType()
)
REGIME_TOTALS = columns(
    economic_regime=STRING,
    sector=STRING,
    annualized_return=DOUBLE,
    trading_days=BIGINT,
    return_units=DOUBLE,
    return_count=BIGINT,
)

RAW_TABLES = {
    "economic_indicators": ECONOMIC_INDICATORS,
    "stock_prices": STOCK_PRICES,
    "index_constituents": INDEX_CONSTITUENTS,
}
INPUT_TABLES = {
    **RAW_TABLES,
    "symbol_universe": SYMBOL_UNIVERSE,
    "price_extracts": PRICE_EXTRACTS,
    "macro_extracts": MACRO_EXTRACTS,
    "constituent_pages": CONSTITUENT_PAGES,
    "run_logs": RUN_LOGS,
    "backup_manifest": BACKUP_MANIFEST,
}
