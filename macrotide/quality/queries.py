"""Data quality checks and audits for the tables in an input folder or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from macrotide.models.fact import join_tickers
from macrotide.models.market import FACT_MODEL, Market
from macrotide.quality import checks, loads, prices
from macrotide.quality.condensed import aggregated_model_reader
from macrotide.quality.suite import WAREHOUSE_CHECKS, select_checks
from macrotide.schemas import INPUT_TABLES, RAW_TABLES
from macrotide.sources.tables import Source, TableStore, read_table


def run_quality_suite(spark: SparkSession, source: Source) -> DataFrame:
    """Return the failure count for each of the 33 warehouse checks."""
    return checks.evaluate_checks(
        aggregated_model_reader(Market.of(spark, source)), WAREHOUSE_CHECKS
    )


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Return fact rows that fail a not-null check, once per null column."""
    market = Market.of(spark, source)
    facts = join_tickers(market.dated_facts, market.dim_tickers)
    failures = checks.failing_rows(facts, select_checks(checks.NotNull, FACT_MODEL))
    return failures.select(
        "column_name", "performance_id", "ticker", "price_date", "close_price"
    )


def check_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Return key values that fail a uniqueness check, with their counts."""
    market = Market.of(spark, source)
    return checks.failing_values(
        aggregated_model_reader(market), select_checks(checks.Unique)
    )


def check_accepted_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return values that fail an accepted-values check, with their counts."""
    market = Market.of(spark, source)
    return checks.failing_values(market.model, select_checks(checks.AcceptedValues))


def check_ticker_relationship(spark: SparkSession, source: Source) -> DataFrame:
    """Find traded tickers missing from the ticker dimension."""
    market = Market.of(spark, source)
    return prices.orphan_tickers(market.stage_prices, market.dim_tickers)


def ticker_alias_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Find traded tickers that appear in the ticker dimension under an alias."""
    market = Market.of(spark, source)
    return prices.alias_matches(market.stage_prices, market.dim_tickers)


def table_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count of every feed, raw table and log in the source."""
    names = source.table_names() if isinstance(source, TableStore) else INPUT_TABLES
    return loads.table_row_counts(
        {name: read_table(spark, source, name) for name in names}
    )


def check_min_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each raw table meets its minimum row count."""
    return loads.check_min_rows(_raw_tables(spark, source))


def check_landed_files(spark: SparkSession, source: Source) -> DataFrame:
    """Check that the manifest lists all backup files for each refresh run date."""
    return loads.check_landed_files(
        read_table(spark, source, "run_logs"),
        read_table(spark, source, "backup_manifest"),
    )


def source_freshness(spark: SparkSession, source: Source) -> DataFrame:
    """Report freshness and load counts for each macro series and ticker."""
    return loads.source_freshness(
        read_table(spark, source, "economic_indicators"),
        read_table(spark, source, "stock_prices"),
    )


def approx_raw_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return missing and approximate distinct counts for every raw table column."""
    return loads.column_profile(_raw_tables(spark, source))


def bar_consistency_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return invalid staged bars with the consistency rules they violate."""
    return prices.inconsistent_bars(Market.of(spark, source).stage_prices)


def missing_trading_days(spark: SparkSession, source: Source) -> DataFrame:
    """Find gaps in each ticker's history on days when the market traded."""
    return prices.missing_trading_days(Market.of(spark, source).stage_prices)


def stale_price_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Find runs of five or more bars in which a ticker's close is unchanged."""
    return prices.stale_price_runs(Market.of(spark, source).latest_prices)


def return_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Find outliers in each ticker's daily returns."""
    return prices.return_outliers(Market.of(spark, source).returns)


def _raw_tables(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    return {name: read_table(spark, source, name) for name in RAW_TABLES}
