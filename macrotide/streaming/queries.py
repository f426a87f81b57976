"""Run each streaming job to completion on an input directory, using a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from macrotide.plans.build import build_dimensions
from macrotide.quality.loads import reconcile_downloads
from macrotide.sources.tables import read_table, stream_table
from macrotide.storage.upserts import VERSION_COLUMN
from macrotide.storage.warehouse import Warehouse
from macrotide.streaming import jobs


def stream_price_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the price extract stream and return the resulting raw price table."""
    return _run_streaming_load(spark, folder).raw_prices.read()


def stream_audited_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stream price extracts and reconcile backups, loads and rejects per ticker and date."""
    warehouse = _run_streaming_load(spark, folder)
    return reconcile_downloads(
        read_table(spark, folder, "price_extracts"),
        backups=warehouse.price_backups.daily.read(),
        loaded=warehouse.raw_prices.read(),
        rejects=warehouse.price_rejects.read(),
    )


def stream_latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert streamed prices and return the latest bar per ticker and date."""
    warehouse = Warehouse.scratch(spark)
    bars_df = stream_table(spark, folder, "stock_prices")
    jobs.start_latest_prices(warehouse, bars_df).awaitTermination()
    return warehouse.live_prices.read().drop(VERSION_COLUMN)


def stream_fact_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append streamed bars to the fact table and return it."""
    warehouse = _warehouse_with_dimensions(spark, folder)
    bars_df = stream_table(spark, folder, "stock_prices")
    jobs.start_fact_append(warehouse, bars_df).awaitTermination()
    return warehouse.live_facts.read()


def stream_regime_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Build the regime dimension from streamed macro observations."""
    warehouse = Warehouse.scratch(spark)
    indicators_df = stream_table(spark, folder, "economic_indicators")
    jobs.start_regime_dimension(warehouse, indicators_df).awaitTermination()
    return warehouse.live_regimes.read()


def stream_regime_report(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate streamed bars into the report of sector returns by regime."""
    warehouse = _warehouse_with_dimensions(spark, folder)
    bars_df = stream_table(spark, folder, "stock_prices")
    jobs.start_regime_report(warehouse, bars_df).awaitTermination()
    return warehouse.live_regime_report.read().drop("return_units", "return_count")


def stream_run_health(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the audit log and flag hourly windows in which a task failed at least three times."""
    warehouse = Warehouse.scratch(spark)
    jobs.start_run_health(
        warehouse, stream_table(spark, folder, "run_logs")
    ).awaitTermination()
    return warehouse.live_run_health.read().drop(VERSION_COLUMN)


def _run_streaming_load(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    extracts_df = stream_table(spark, folder, "price_extracts")
    universe_df = read_table(spark, folder, "symbol_universe")
    jobs.start_price_ingest(warehouse, extracts_df, universe_df).awaitTermination()
    return warehouse


def _warehouse_with_dimensions(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark, history=folder)
    build_dimensions(warehouse)
    return warehouse
