"""Report queries for the tables in an input folder or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from macrotide.functions.dates import month_start
from macrotide.models.market import Market
from macrotide.reports import estimates, performance, run_health
from macrotide.sources.tables import Source, read_table
from macrotide.storage.warehouse import Warehouse


def sector_returns_by_regime(spark: SparkSession, source: Source) -> DataFrame:
    """Build the main report: annualized return per sector and economic regime."""
    return performance.regime_report(_ticker_totals(spark, source, "economic_regime"))


def sector_returns_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the annualized return per sector and calendar year."""
    return performance.yearly_report(_ticker_totals(spark, source, "year"))


def sector_return_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Build a cube of annualized returns by regime, sector and year, with subtotals."""
    return performance.return_cube(
        _ticker_totals(spark, source, "economic_regime", "year")
    )


def reload_distortion(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the impact of duplicate loads and listings on the main report's returns."""
    totals = _ticker_totals(spark, source, "economic_regime")
    return performance.reload_distortion(totals, Market.of(spark, source).current_facts)


def approx_return_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate quantiles of daily returns per regime and sector."""
    return estimates.return_quantiles(Market.of(spark, source).fct_stock_performance)


def approx_active_tickers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate ticker counts per sector by month, year and overall from stored monthly sketches."""
    totals = _ticker_totals(spark, source, "month_start")
    sketch_table = Warehouse.scratch(spark).ticker_sketches
    sketch_table.replace(estimates.monthly_ticker_sketches(totals))
    return estimates.active_tickers(sketch_table.read())


def recent_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest 50 task runs from the audit log."""
    return run_health.recent_runs(read_table(spark, source, "run_logs"))


def run_success_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the success rate of the latest 50 task runs."""
    return run_health.run_success_rate(read_table(spark, source, "run_logs"))


def task_health_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Report each refresh task's success rate and duration per month."""
    return run_health.task_health_by_month(read_table(spark, source, "run_logs"))


def failure_incidents(spark: SparkSession, source: Source) -> DataFrame:
    """Group each refresh task's consecutive failures into incidents, with time to recovery."""
    return run_health.failure_incidents(read_table(spark, source, "run_logs"))


def _ticker_totals(spark: SparkSession, source: Source, *keys: str) -> DataFrame:
    """Compute ``bar_totals`` per ticker, sector and ``keys`` directly from the raw tables.

    Bars are aggregated before the sector join, so individual bars are not shuffled even when the
    ticker dimension is too large to broadcast.
    """
    market = Market.of(spark, source)
    bars = market.dated_facts.withColumn("month_start", month_start("price_date"))
    if "economic_regime" in keys:
        bars = market.with_regimes(bars)
    totals = performance.bar_totals(bars, "ticker", *keys)
    return performance.join_listings(totals, market.dim_tickers)
