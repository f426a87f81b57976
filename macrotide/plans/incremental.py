"""Incremental updates that process only the data affected by new loads."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.functions.dates import month_start
from macrotide.models.bars import latest_prices
from macrotide.models.fact import assign_regimes, join_calendar
from macrotide.models.market import Market
from macrotide.models.merges import later_bars, merge_observations, superseding_bars
from macrotide.models.staging import clean_prices, stage_prices
from macrotide.plans.build import (
    build_dimensions,
    build_fact_rows,
    report_calendar_overrun,
)
from macrotide.plans.progress import EPOCH, RawExtent, fact_progress
from macrotide.rules import HISTORY_START
from macrotide.sources.macro_feed import macro_observations
from macrotide.sources.price_feed import price_bars
from macrotide.storage.scratch import materialize
from macrotide.storage.upserts import VERSION_COLUMN
from macrotide.storage.versions import Version
from macrotide.storage.warehouse import Warehouse


def upsert_prices(warehouse: Warehouse, raw_bars: DataFrame) -> None:
    """Upsert raw bars into the current prices table, writing only inserted or updated bars.

    The merge is atomic and idempotent: rerunning it writes no bars.
    """
    warehouse.current_prices.merge(latest_prices(clean_prices(raw_bars)), later_bars)


def read_merged_prices(warehouse: Warehouse) -> DataFrame:
    """Read the current prices, with the ``action`` that the last merge took on each bar."""
    table = warehouse.current_prices
    version = table.version()
    action = F.when(F.col(VERSION_COLUMN) == version.number, F.col("action")).otherwise(
        "kept"
    )
    return table.read(version).withColumn("action", action).drop(VERSION_COLUMN)


def materialize_latest_bars(warehouse: Warehouse) -> None:
    """Materialize the latest version of each raw bar so that studies can skip deduplication.

    Only loads added since the last call are read. Studies fall back to the raw table whenever
    this table is stale, so their results never depend on this job.
    """
    table = warehouse.latest_prices
    sources = warehouse.price_sources()
    applied = table.version().progress
    loads = sources["loads"]
    if (
        not applied
        or applied["history"] != sources["history"]
        or {*applied["loads"]} - {*loads}
    ):
        table.replace(
            latest_prices(clean_prices(warehouse.loaded("stock_prices", loads))),
            sources,
        )
    elif new_loads := sorted({*loads} - {*applied["loads"]}):
        new_bars = latest_prices(clean_prices(warehouse.raw_prices.read(new_loads)))
        table.merge(new_bars, superseding_bars, sources)


def upsert_indicators(warehouse: Warehouse, raw_indicators: DataFrame) -> None:
    """Upsert raw macro rows into the table of each observation's first and latest value."""
    warehouse.current_indicators.merge(raw_indicators, merge_observations)


def merge_price_feed(
    warehouse: Warehouse, extracts: DataFrame, universe: DataFrame
) -> None:
    """Merge price extracts into the current prices, seeding from the raw table on the first run."""
    if not warehouse.current_prices.version().number:
        upsert_prices(warehouse, warehouse.table("stock_prices"))
    upsert_prices(warehouse, price_bars(extracts, universe))


def merge_macro_feed(warehouse: Warehouse, extracts: DataFrame) -> None:
    """Merge macro extracts into current indicators, seeding from the raw table on the first run."""
    if not warehouse.current_indicators.version().number:
        upsert_indicators(warehouse, warehouse.table("economic_indicators"))
    upsert_indicators(warehouse, macro_observations(extracts))


def max_timestamp(df: DataFrame, column: str) -> datetime | None:
    """Return the maximum of a timestamp column, or None if it has no non-null values."""
    (micros,) = df.select(F.unix_micros(F.max(column))).first()
    return None if micros is None else EPOCH + timedelta(microseconds=micros)


def refresh_fact(warehouse: Warehouse, up_to: datetime | None = None) -> int:
    """Incrementally refresh the fact table from all raw rows, or those loaded through ``up_to``.

    Bars loaded since the last build or refresh are appended regardless of date. An existing
    partition is rewritten only if its regime, its calendar coverage or the listing of one of its
    tickers has changed. Progress metadata is committed atomically with the rows, so an interrupted
    refresh is safe to rerun. The result always matches a full build, which runs instead on the
    first call and when previously applied raw rows have changed or are now excluded.

    Returns the number of fact rows outside the calendar.
    """
    extent = RawExtent.of(warehouse, up_to)
    market = extent.market(warehouse)
    build_dimensions(warehouse, market, only_changed=True)

    table = warehouse.fct_stock_performance
    base = table.version()
    target = fact_progress(warehouse, extent)
    if not base.progress or not extent.includes(RawExtent(**base.progress["raw"])):
        table.replace(build_fact_rows(warehouse, market.stage_prices), target)
    elif base.progress != target:
        _apply_changes(warehouse, market, base, target)
    return report_calendar_overrun(warehouse)


def extend_calendar(warehouse: Warehouse, last_day: date) -> int:
    """Set the warehouse's calendar to end on ``last_day``, for this and all later builds.

    Refreshes the calendar dimension and the fact table, rewriting only the partitions between the
    old and new end dates. Returns the number of fact rows still outside the calendar.
    """
    if last_day < HISTORY_START:
        raise ValueError(f"the calendar starts on {HISTORY_START}")
    warehouse.keep_settings(calendar_end=last_day + timedelta(days=1))
    return refresh_fact(warehouse)


def _apply_changes(
    warehouse: Warehouse, market: Market, base: Version, target: dict
) -> None:
    table = warehouse.fct_stock_performance
    applied = base.progress
    stale_months = {
        month for month, _ in applied["regimes"].items() ^ target["regimes"].items()
    }
    stale_months |= _months_between(applied["calendar_end"], target["calendar_end"])
    new_bars = RawExtent(**target["raw"]).bars_since(
        RawExtent(**applied["raw"]), warehouse
    )
    staged = stage_prices(new_bars)

    # The listing join can fan out, so rebuild each changed ticker from all of its raw bars.
    changed_tickers = _tickers_with_changed_listings(warehouse, base)
    stale_rows = table.read(base).join(changed_tickers, "ticker", "left_semi")
    month_rows = (
        stale_rows.select(month_start("price_date").cast("string")).distinct().collect()
    )
    if month_rows:
        stale_months |= {month for (month,) in month_rows}
        restaged = market.stage_prices.join(changed_tickers, "ticker", "left_semi")
        staged = staged.join(changed_tickers, "ticker", "left_anti").unionByName(
            restaged
        )

    def relabel_and_append(existing: DataFrame) -> DataFrame:
        retained = existing.join(changed_tickers, "ticker", "left_anti")
        with_calendar = join_calendar(retained, warehouse.dim_dates.read())
        relabelled = assign_regimes(with_calendar, warehouse.dim_economic_regime.read())
        return relabelled.unionByName(build_fact_rows(warehouse, staged))

    table.rewrite(base, stale_months, relabel_and_append, target)


def _tickers_with_changed_listings(warehouse: Warehouse, base: Version) -> DataFrame:
    """Return the tickers whose listings may have changed since fact version ``base`` was built."""
    dim_tickers = warehouse.dim_tickers
    base_dim_version = Version(**base.progress["companies"])
    if base_dim_version == dim_tickers.version():
        return dim_tickers.read().select("ticker").limit(0)
    if not dim_tickers.holds(base_dim_version):
        return warehouse.fct_stock_performance.read(base).select("ticker").distinct()
    current = dim_tickers.read().withColumn("times", F.lit(1))
    unioned = current.unionByName(
        dim_tickers.read(base_dim_version).withColumn("times", F.lit(-1))
    )
    diff = unioned.groupBy("ticker", "sector", "company_name").agg(
        F.sum("times").alias("times")
    )
    return materialize(
        diff.filter("times != 0").select("ticker").distinct(), "relisted"
    )


def _months_between(old_end: str, new_end: str) -> set[str]:
    """Return the months affected by moving the calendar's exclusive end in either direction."""
    start, end = sorted(map(date.fromisoformat, (old_end, new_end)))
    days = (start + timedelta(days=offset) for offset in range((end - start).days))
    return {day.replace(day=1).isoformat() for day in days}
