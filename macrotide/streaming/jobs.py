"""Streaming jobs that apply the warehouse's batch transformations continuously.

Each job stores its checkpoint under the warehouse root and resumes from it. All sinks are
idempotent when Spark replays a micro-batch, which gives exactly-once semantics. No job sets a
watermark, because bars and revisions can arrive years late and must still be processed.

``every`` sets a processing-time trigger, such as '1 minute', and the job runs until stopped.
Without it, the job processes the available data and terminates, which suits scheduled runs.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from macrotide.models.bars import latest_prices
from macrotide.models.fact import dated_facts, fct_stock_performance
from macrotide.models.market import DIMENSION_MODELS
from macrotide.models.merges import superseding_bars
from macrotide.models.regimes import join_regimes, label_months, monthly_indicators
from macrotide.models.staging import clean_prices, stage_indicators, stage_prices
from macrotide.plans.build import read_model
from macrotide.plans.ingest import ingest_prices
from macrotide.reports.performance import bar_totals, join_listings, roll_up
from macrotide.reports.run_health import hourly_run_health
from macrotide.session import ROCKSDB_STATE_SETTINGS, overridden
from macrotide.storage.warehouse import Warehouse

Sink = Callable[[DataFrame, int], None]

# The state partition count cannot change once a checkpoint exists. These are sized for a few
# aggregates per month and for up to a few billion run IDs, respectively.
_MONTH_PARTITIONS = 2
RUN_ID_PARTITIONS = 16


def start_price_ingest(
    warehouse: Warehouse,
    extracts: DataFrame,
    universe: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Back up, quarantine and append each micro-batch of price extracts via ``ingest_prices``."""

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        ingest_prices(warehouse, batch_df, universe, _load_id(batch_df, batch_id))

    return _start_stream(warehouse, "price_ingest", extracts, ingest_batch, every)


def start_fact_append(
    warehouse: Warehouse, raw_bars: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append a fact row for each incoming bar, using dimension snapshots taken at startup."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.live_facts.append(batch_df, _load_id(batch_df, batch_id))

    facts_df = fct_stock_performance(
        stage_prices(raw_bars), *_stored_dimensions(warehouse)
    )
    return _start_stream(warehouse, "fact_append", facts_df, append_batch, every)


def start_latest_prices(
    warehouse: Warehouse, raw_bars: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest bar per ticker and date, by load time rather than arrival order.

    The target table is the only state, and each micro-batch writes only the changed bars.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.live_prices.merge(latest_prices(batch_df), superseding_bars)

    return _start_stream(
        warehouse, "latest_prices", clean_prices(raw_bars), upsert_batch, every
    )


def start_regime_dimension(
    warehouse: Warehouse, raw_indicators: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Refresh the regime dimension as macro releases and revisions arrive.

    The state holds three aggregates per month. All months are relabelled from it after each
    micro-batch, because one late observation can change the inflation rate of other months.
    """

    def relabel(batch_df: DataFrame, _: int) -> None:
        warehouse.live_regimes.replace(label_months(batch_df))

    monthly_df = monthly_indicators(stage_indicators(raw_indicators))
    with overridden(warehouse.spark, _state_settings(_MONTH_PARTITIONS)):
        return _start_stream(
            warehouse, "regime_dimension", monthly_df, relabel, every, "complete"
        )


def start_regime_report(
    warehouse: Warehouse, raw_bars: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the report of sector returns by regime, reading each bar once.

    The report stores its running totals and the ID of the last micro-batch merged into them.
    """
    tickers_df, dates_df, regimes_df = _stored_dimensions(warehouse)
    report = warehouse.live_regime_report

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = _stream_id(batch_df)
        last_batch_id = report.version().progress.get(stream_id)
        if last_batch_id == batch_id:
            return
        totals_df = join_listings(
            bar_totals(batch_df, "economic_regime", "ticker"), tickers_df
        )
        if last_batch_id is not None:
            totals_df = totals_df.unionByName(report.read(), allowMissingColumns=True)
        report.replace(
            roll_up(totals_df, "economic_regime", "sector"), {stream_id: batch_id}
        )

    bars_df = join_regimes(
        dated_facts(stage_prices(raw_bars), dates_df), regimes_df, "economic_regime"
    )
    returns_df = bars_df.filter(F.col("economic_regime").isNotNull()).select(
        "economic_regime", "ticker", "is_weekday", "daily_return_pct"
    )
    return _start_stream(warehouse, "regime_report", returns_df, merge_batch, every)


def start_run_health(
    warehouse: Warehouse,
    logs: DataFrame,
    every: str | None = None,
    state_partitions: int = RUN_ID_PARTITIONS,
) -> StreamingQuery:
    """Maintain hourly status counts and alerts per task from the audit log stream.

    Each micro-batch upserts only the hours whose counts changed. Deduplicating arbitrarily late
    rows requires keeping every ``run_id`` in state. ``state_partitions`` is fixed on first start.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.live_run_health.upsert(batch_df)

    with overridden(warehouse.spark, _state_settings(state_partitions)):
        return _start_stream(
            warehouse,
            "run_health",
            hourly_run_health(logs),
            upsert_batch,
            every,
            "update",
        )


def _start_stream(
    warehouse: Warehouse,
    job_name: str,
    stream_df: DataFrame,
    sink: Sink,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(sink)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=warehouse.path(f"checkpoints/{job_name}"))


def _state_settings(num_partitions: int) -> dict[str, str]:
    return {
        **ROCKSDB_STATE_SETTINGS,
        "spark.sql.shuffle.partitions": str(num_partitions),
    }


def _stored_dimensions(warehouse: Warehouse) -> list[DataFrame]:
    return [read_model(warehouse, name) for name in DIMENSION_MODELS]


def _stream_id(batch_df: DataFrame) -> str:
    """Return the micro-batch's streaming query ID, which is stable for the checkpoint's lifetime."""
    return batch_df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def _load_id(batch_df: DataFrame, batch_id: int) -> str:
    return f"stream-{_stream_id(batch_df)}-{batch_id}"
