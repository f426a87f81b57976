"""Jobs to build the star schema from the raw tables, validate it and bootstrap a new warehouse."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.models.fact import assign_regimes, dated_facts, join_tickers
from macrotide.models.market import DIMENSION_MODELS, FACT_MODEL, STAGING_MODELS, Market
from macrotide.models.membership import constituent_history
from macrotide.operators.frames import union_all
from macrotide.plans.concurrency import run_concurrently
from macrotide.plans.ingest import (
    ingest_first_constituents,
    ingest_macro,
    ingest_prices,
)
from macrotide.plans.progress import RawExtent, fact_progress
from macrotide.quality.checks import Check, evaluate_checks
from macrotide.quality.suite import WAREHOUSE_CHECKS
from macrotide.reports.performance import sector_returns_by_regime
from macrotide.storage.warehouse import Warehouse

_logger = logging.getLogger(__name__)

_SETUP_LOAD_ID = "setup"

# Maps each model to its date column, in build order.
MODEL_DATES = {
    "stage_indicators": "indicator_date",
    "stage_prices": "price_date",
    "stage_constituents": "date_added",
    "dim_tickers": "date_added",
    "dim_dates": "full_date",
    "dim_economic_regime": "month",
    FACT_MODEL: "price_date",
}


def read_model(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a staging view over the raw tables, or the latest stored dimension or fact table."""
    if name not in MODEL_DATES:
        raise KeyError(f"unknown model {name!r}")
    if name in STAGING_MODELS:
        return Market.of(warehouse.spark, warehouse).model(name)
    table = getattr(warehouse, name)
    if not table.version().number:
        raise LookupError(f"{name} has never been built under {warehouse.root}")
    return table.read()


def build_dimensions(
    warehouse: Warehouse, market: Market | None = None, only_changed: bool = False
) -> None:
    """Write the three dimensions from ``market``, which defaults to the warehouse's raw tables.

    With ``only_changed``, ``dim_tickers`` keeps its current version if its rows are unchanged.
    """
    warehouse.keep_settings()
    market = market or Market.of(warehouse.spark, warehouse)
    names = list(DIMENSION_MODELS)
    if only_changed and warehouse.dim_tickers.version().number:
        existing_df = warehouse.dim_tickers.read()
        new_df = market.dim_tickers
        if existing_df.exceptAll(new_df).union(new_df.exceptAll(existing_df)).isEmpty():
            names.remove("dim_tickers")
    jobs = (
        partial(getattr(warehouse, name).replace, market.model(name)) for name in names
    )
    run_concurrently(warehouse.spark, *jobs)


def report_calendar_overrun(warehouse: Warehouse) -> int:
    """Count the stored fact rows past the calendar's end, and log a warning if there are any."""
    overrun_count = (
        read_model(warehouse, FACT_MODEL).filter(F.col("year").isNull()).count()
    )
    if overrun_count:
        _logger.warning(
            "%d fact rows are past the calendar's end and in no report", overrun_count
        )
    return overrun_count


def build_fact_rows(warehouse: Warehouse, staged_prices_df: DataFrame) -> DataFrame:
    """Build fact rows from staged bars and the current dimension tables, partitioned for writing.

    Rows are repartitioned by period before keys and measures are added, because those columns
    would triple the shuffle size.
    """
    joined_df = join_tickers(staged_prices_df, warehouse.dim_tickers.read())
    repartitioned_df = warehouse.fct_stock_performance.gathered(joined_df)
    facts_df = dated_facts(repartitioned_df, warehouse.dim_dates.read())
    return assign_regimes(facts_df, warehouse.dim_economic_regime.read())


def publish_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Register all seven models as temp views for ``spark.sql`` and return them by name."""
    models = {name: read_model(warehouse, name) for name in MODEL_DATES}
    for name, model_df in models.items():
        model_df.createOrReplaceTempView(name)
    return models


def build_warehouse(warehouse: Warehouse) -> DataFrame:
    """Rebuild dimensions, then the fact table; publish views and return row counts and date ranges.

    Each table's previous version remains readable until the new one is complete.
    """
    extent = RawExtent.of(warehouse)
    market = extent.market(warehouse)
    build_dimensions(warehouse, market)
    facts_df = build_fact_rows(warehouse, market.stage_prices)
    warehouse.fct_stock_performance.replace(facts_df, fact_progress(warehouse, extent))
    report_calendar_overrun(warehouse)
    models = publish_views(warehouse)
    return union_all(
        models[name].agg(
            F.lit(name).alias("model"),
            F.lit("view" if name in STAGING_MODELS else "table").alias("materialized"),
            F.count("*").alias("row_count"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
        )
        for name, date_col in MODEL_DATES.items()
    )


def build_constituent_history(warehouse: Warehouse, pages_df: DataFrame) -> DataFrame:
    """Rebuild the constituent history dimension from all saved pages and return it."""
    warehouse.constituent_history.replace(constituent_history(pages_df))
    return warehouse.constituent_history.read()


def check_warehouse(
    warehouse: Warehouse, checks: Sequence[Check] = WAREHOUSE_CHECKS
) -> bool:
    """Run quality checks on the built models, store the results and return whether all passed."""
    warehouse.quality_results.replace(
        evaluate_checks(partial(read_model, warehouse), checks)
    )
    return warehouse.quality_results.read().filter(~F.col("passed")).isEmpty()


def set_up_from_feeds(
    warehouse: Warehouse, read_feed: Callable[[str], DataFrame]
) -> DataFrame:
    """Ingest all feeds, build and validate the models, and report sector returns by regime.

    Failed checks are recorded in the warehouse's quality results and do not block the report.
    Ingestion is idempotent, and a warehouse populated by any other load is rejected.
    """
    warehouse.require_empty(but_for=_SETUP_LOAD_ID)
    price_feeds = read_feed("price_extracts"), read_feed("symbol_universe")
    run_concurrently(
        warehouse.spark,
        partial(ingest_macro, warehouse, read_feed("macro_extracts"), _SETUP_LOAD_ID),
        partial(ingest_prices, warehouse, *price_feeds, _SETUP_LOAD_ID),
        partial(ingest_first_constituents, warehouse, read_feed("constituent_pages")),
    )
    build_warehouse(warehouse)
    check_warehouse(warehouse)
    return sector_returns_by_regime(warehouse.fct_stock_performance.read())
