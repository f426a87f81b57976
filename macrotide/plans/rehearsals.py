"""Simulations that run stateful jobs on a scratch warehouse and report how its tables change."""

from collections.abc import Callable
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide.functions.dates import month_start, utc_date
from macrotide.functions.numeric import (
    annualize_return,
    pooled_mean_return,
    partial_return_aggregates,
)
from macrotide.operators.frames import literal_frame, union_all
from macrotide.plans.backups import back_up_raw_prices
from macrotide.plans.build import build_warehouse
from macrotide.plans.incremental import extend_calendar, max_timestamp, refresh_fact
from macrotide.plans.ingest import (
    ingest_first_constituents,
    ingest_macro,
    ingest_prices,
)
from macrotide.plans.maintenance import recover_warehouse
from macrotide.plans.progress import EPOCH
from macrotide.plans.refresh import DailyRefresh
from macrotide.quality.loads import table_row_counts
from macrotide.rules import SKIPPED
from macrotide.schemas import BIGINT, RAW_TABLES, STRING, columns
from macrotide.storage.warehouse import Warehouse

_ROW_COUNT_COLUMNS = {
    "economic_indicators": "macro_rows",
    "stock_prices": "price_rows",
    "index_constituents": "constituent_rows",
}
_RESTART_TRACE_SCHEMA = columns(
    launch=BIGINT,
    step=BIGINT,
    task_name=STRING,
    status=STRING,
    **dict.fromkeys(_ROW_COUNT_COLUMNS.values(), BIGINT),
)


def simulate_restart(job: DailyRefresh) -> DataFrame:
    """Run one day's refresh three times and return the raw table row counts after every step.

    The first run fails on an unreachable minimum row count for prices. With the thresholds
    lowered, the second resumes at the failed step and the third skips every step.
    """

    def get_row_counts() -> dict[str, int]:
        counts = table_row_counts(job.warehouse.raw_tables()).collect()
        return {_ROW_COUNT_COLUMNS[table]: row_count for table, row_count in counts}

    row_counts, trace = get_row_counts(), []
    unreachable = {**job.floors, "stock_prices": row_counts["price_rows"] + 1}
    relaxed = dict.fromkeys(RAW_TABLES, 1)
    for run_number, min_row_counts in enumerate(
        [unreachable, relaxed, relaxed], start=1
    ):
        for outcome in replace(job, floors=min_row_counts).step_by_step():
            if outcome.status != SKIPPED:
                row_counts = get_row_counts()
            trace.append({"launch": run_number, **outcome._asdict(), **row_counts})
    return literal_frame(job.warehouse.spark, trace, _RESTART_TRACE_SCHEMA)


def replay_recent_loads(
    warehouse: Warehouse, lookback: timedelta = timedelta(days=90)
) -> DataFrame:
    """Build the fact table as of ``lookback`` before the last price load, refresh it
    incrementally, and compare each month before and after.
    """
    last_ingested_at = max_timestamp(warehouse.table("stock_prices"), "ingested_at")
    refresh_fact(warehouse, up_to=last_ingested_at and last_ingested_at - lookback)
    before = warehouse.fct_stock_performance.read().withColumn("is_after", F.lit(False))
    refresh_fact(warehouse)
    after = warehouse.fct_stock_performance.read().withColumn("is_after", F.lit(True))

    is_after = F.col("is_after")
    regime = F.col("economic_regime")
    return (
        before.unionByName(after)
        .groupBy(month_start("price_date").alias("month_start"), is_after, regime)
        .agg(F.count("*").alias("rows"), *partial_return_aggregates())
        .groupBy("month_start")
        .agg(
            F.sum(F.when(is_after, 0).otherwise(F.col("rows"))).alias("rows_before"),
            F.sum(F.when(is_after, F.col("rows")).otherwise(0)).alias("rows_after"),
            F.max(F.when(~is_after, regime)).alias("regime_before"),
            F.max(F.when(is_after, regime)).alias("regime_after"),
            pooled_mean_return(is_after).alias("mean_return_pct"),
        )
    )


def simulate_calendar_extension(warehouse: Warehouse, last_day: date) -> DataFrame:
    """Build the warehouse, extend its calendar, and compare before and after by year and sector."""
    build_warehouse(warehouse)
    before = warehouse.fct_stock_performance.read().withColumn("is_after", F.lit(False))
    extend_calendar(warehouse, last_day)
    after = warehouse.fct_stock_performance.read().withColumn("is_after", F.lit(True))

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    is_after = F.col("is_after")
    is_weekday = F.col("is_weekday")
    unmatched_count = F.count_if(F.col("date_id").isNull()).alias("outside")
    return (
        before.unionByName(after)
        .groupBy(
            F.year("price_date").cast("bigint").alias("year"),
            "sector",
            is_after,
            is_weekday,
        )
        .agg(F.count("*").alias("rows"), unmatched_count, *partial_return_aggregates())
        .groupBy("year", "sector")
        .agg(
            sum_if("rows", is_after).alias("fact_rows"),
            sum_if("outside", ~is_after).alias("outside_before"),
            sum_if("outside", is_after).alias("outside_after"),
            annualize_return(pooled_mean_return(~is_after & is_weekday)).alias(
                "return_before"
            ),
            annualize_return(pooled_mean_return(is_after & is_weekday)).alias(
                "return_after"
            ),
        )
    )


def simulate_recovery(
    source: Warehouse,
    recovered: Warehouse,
    read_input: Callable[[str], DataFrame],
    backup_age: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Populate an empty warehouse, restore it to another, and compare raw row counts by load date.

    ``source`` is seeded with the input's raw prices and ingests all feeds. A full price backup is
    taken ``backup_age`` before the last fetch, so recovery needs both full and incremental backups.
    """
    extracts = read_input("price_extracts")
    universe = read_input("symbol_universe")
    pre_backup = (
        F.col("fetched_at")
        <= (max_timestamp(extracts, "fetched_at") or EPOCH) - backup_age
    )
    source.raw_prices.append(read_input("stock_prices"))
    ingest_prices(source, extracts.filter(pre_backup), universe)
    back_up_raw_prices(source)
    ingest_prices(source, extracts.filter(~pre_backup), universe)
    ingest_macro(source, read_input("macro_extracts"))
    ingest_first_constituents(source, read_input("constituent_pages"))
    recover_warehouse(source, recovered, read_input("constituent_pages"))

    load_dates = union_all(
        df.select(
            F.lit(name).alias("table_name"),
            utc_date(F.col("ingested_at")).alias("load_date"),
            F.lit(warehouse is recovered).alias("is_recovered"),
        )
        for warehouse in (source, recovered)
        for name, df in warehouse.raw_tables().items()
    )
    return load_dates.groupBy("table_name", "load_date").agg(
        F.count_if(~F.col("is_recovered")).alias("rows_before"),
        F.count_if("is_recovered").alias("rows_recovered"),
    )
