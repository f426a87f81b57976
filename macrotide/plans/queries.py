"""Batch job entry points. Each runs on an input folder's tables in a new scratch warehouse."""

from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from macrotide.operators.frames import literal_frame
from macrotide.plans import (
    backups,
    build,
    incremental,
    ingest,
    maintenance,
    refresh,
    rehearsals,
)
from macrotide.sources.price_feed import validate_lines, rejected_lines
from macrotide.sources.tables import read_table
from macrotide.storage.warehouse import Warehouse


def ingest_macro_series(spark: SparkSession, folder: str) -> DataFrame:
    """Back up and load the macro extracts, and return the appended rows."""
    extracts = read_table(spark, folder, "macro_extracts")
    return ingest.ingest_macro(Warehouse.scratch(spark), extracts)


def ingest_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Back up and load the symbol universe's price extracts, and return the appended rows."""
    return ingest.ingest_prices(Warehouse.scratch(spark), *_price_feed(spark, folder))


def ingest_constituents(spark: SparkSession, folder: str) -> DataFrame:
    """Load the constituents from each index's latest valid page and return the raw table."""
    pages = read_table(spark, folder, "constituent_pages")
    return ingest.ingest_constituents(Warehouse.scratch(spark), pages, allow_empty=True)


def price_extract_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine every extract and line that the price load rejects, with the reason."""
    rejects = rejected_lines(validate_lines(*_price_feed(spark, folder)))
    return Warehouse.scratch(spark).price_rejects.append(rejects)


def backup_restore_macro(spark: SparkSession, folder: str) -> DataFrame:
    """Write the dated CSV backups of the macro series and read them back."""
    warehouse = Warehouse.scratch(spark)
    backups.back_up_macro(warehouse, read_table(spark, folder, "macro_extracts"))
    return warehouse.macro_backups.read()


def backup_restore_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Write a full CSV backup of the raw price table under a single date and read it back."""
    warehouse = Warehouse.scratch(spark, history=folder)
    backups.back_up_raw_prices(warehouse)
    return warehouse.price_backups.full.read()


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star schema from raw tables and return each model's row count and date range."""
    return build.build_warehouse(Warehouse.scratch(spark, history=folder))


def constituent_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the index and sector membership history from all saved pages."""
    pages = read_table(spark, folder, "constituent_pages")
    return build.build_constituent_history(Warehouse.scratch(spark), pages)


def feeds_to_regime_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap a warehouse from the landed feeds and report sector returns by regime."""
    return build.set_up_from_feeds(
        Warehouse.scratch(spark), partial(read_table, spark, folder)
    )


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the five-step refresh for the latest macro fetch date and return each step's outcome."""
    outcomes = [outcome._asdict() for outcome in _latest_refresh(spark, folder).run()]
    return literal_frame(spark, outcomes, refresh.STEP_OUTCOMES)


def daily_refresh_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Fail the daily refresh at step two, resume it, and return row counts after each step."""
    return rehearsals.simulate_restart(_latest_refresh(spark, folder))


def incremental_fact_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the last 90 days of loads to the fact table and compare each month before and after."""
    return rehearsals.replay_recent_loads(Warehouse.scratch(spark, history=folder))


def upsert_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert price extracts into the current prices and return each bar with its merge action."""
    warehouse = Warehouse.scratch(spark, history=folder)
    incremental.merge_price_feed(warehouse, *_price_feed(spark, folder))
    return incremental.read_merged_prices(warehouse)


def upsert_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert macro extracts into the table of each observation's first and latest value."""
    warehouse = Warehouse.scratch(spark, history=folder)
    incremental.merge_macro_feed(warehouse, read_table(spark, folder, "macro_extracts"))
    return warehouse.current_indicators.read()


def extend_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Extend the warehouse's calendar through 2027 and compare bar coverage before and after."""
    warehouse = Warehouse.scratch(spark, history=folder)
    ingest.ingest_prices(warehouse, *_price_feed(spark, folder))
    return rehearsals.simulate_calendar_extension(warehouse, date(2027, 12, 31))


def recover_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Restore a warehouse from full and incremental backups and report the recovered row counts."""
    source = Warehouse.scratch(spark)
    recovered = Warehouse.scratch(spark)
    return rehearsals.simulate_recovery(
        source, recovered, partial(read_table, spark, folder)
    )


def compact_raw_history(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the raw tables without unchanged reloads and return row counts before and after."""
    return maintenance.compact_raw_history(Warehouse.scratch(spark, history=folder))


def _price_feed(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "price_extracts"), read_table(
        spark, folder, "symbol_universe"
    )


def _latest_refresh(spark: SparkSession, folder: str) -> refresh.DailyRefresh:
    """Create the latest fetch date's refresh, with no retry delay because the inputs are static."""
    read_feed = partial(read_table, spark, folder)
    run_day = (
        refresh.last_fetch_day(read_feed("macro_extracts")) or datetime.now(UTC).date()
    )
    warehouse = Warehouse.scratch(spark, history=folder)
    return refresh.DailyRefresh(warehouse, run_day, read_feed, retry_delay_seconds=0)
