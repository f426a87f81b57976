"""Tests that streaming jobs match their batch results regardless of arrival order or restarts."""

import os
import random
import time
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from macrotide.plans.build import build_dimensions
from macrotide.sources.tables import read_table, stream_table
from macrotide.storage.files import Folder
from macrotide.storage.warehouse import Warehouse
from macrotide.streaming import jobs
from tests.awkward_tables import edge_case_tables
from tests.builders import (
    PRICE_HEADER,
    arrow_table,
    run_log_row,
    bar,
    download,
    frame,
    collect_sorted_rows,
    write_input_folder,
)
from tests.comparison import assert_same_rows, run_sql_definition

# Maps each SQL definition name to its (streaming job, source table, target table).
STREAMS = {
    "stream_price_ingest": (jobs.start_price_ingest, "price_extracts", "raw_prices"),
    "stream_latest_prices": (jobs.start_latest_prices, "stock_prices", "live_prices"),
    "stream_fact_append": (jobs.start_fact_append, "stock_prices", "live_facts"),
    "stream_regime_report": (
        jobs.start_regime_report,
        "stock_prices",
        "live_regime_report",
    ),
    "stream_regime_dimension": (
        jobs.start_regime_dimension,
        "economic_indicators",
        "live_regimes",
    ),
    "stream_run_health": (jobs.start_run_health, "run_logs", "live_run_health"),
}


def write_landing_file(
    path: Path, table_name: str, rows: list[tuple], days_old: int = 0
) -> None:
    """Write a Parquet file, backdating its modification time to simulate a copied backlog file."""
    pq.write_table(arrow_table(table_name, rows), path)
    os.utime(path, (time.time() - days_old * 86_400,) * 2)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_after_out_of_order_files_and_replay(
    spark, awkward_folder, tmp_path, monkeypatch, name
):
    start_job, source, target = STREAMS[name]
    if source == "price_extracts":
        start_job = partial(
            start_job, universe=read_table(spark, awkward_folder, "symbol_universe")
        )
    open_warehouse = partial(
        Warehouse, spark, str(tmp_path / "warehouse"), history=awkward_folder
    )
    build_dimensions(open_warehouse())
    rows = edge_case_tables()[source]
    landing_dir = tmp_path / f"{source}.parquet"
    random.Random(0).shuffle(rows)
    landing_dir.mkdir()

    def write_and_process_batch(batch_index: int) -> None:
        write_landing_file(
            landing_dir / f"{batch_index}.parquet",
            source,
            rows[batch_index::3],
            days_old=400 * batch_index,
        )
        start_job(
            open_warehouse(), stream_table(spark, str(tmp_path), source)
        ).awaitTermination()

    def publish_and_crash(folder, *names, publish=Folder.publish):
        publish(folder, *names)
        raise OSError("stopped before the batch was marked as done")

    write_and_process_batch(0)
    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="marked"
    ):
        patcher.setattr(Folder, "publish", publish_and_crash)
        write_and_process_batch(1)
    write_and_process_batch(2)

    expected = run_sql_definition(awkward_folder, name)
    assert_same_rows(
        getattr(open_warehouse(), target).read().select(expected.schema.names), expected
    )


def test_raw_table_stream_reads_history_and_incremental_loads(spark, tmp_path):
    history = write_input_folder(
        tmp_path, stock_prices=[bar("A", "2024-01-02", loaded="2024-01-03")]
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), history)

    def run_and_collect_close_prices() -> list[tuple]:
        jobs.start_latest_prices(
            warehouse, warehouse.stream_raw("stock_prices")
        ).awaitTermination()
        return collect_sorted_rows(warehouse.live_prices.read(), "close_price")

    assert run_and_collect_close_prices() == [(101,)]
    warehouse.raw_prices.append(
        frame(spark, "stock_prices", bar("A", "2024-01-02", close=7.0))
    )
    assert run_and_collect_close_prices() == [(7,)]


@pytest.mark.parametrize(
    "stop_after", ["audit/price_rejects", "raw/stock_prices", "prices/loads"]
)
def test_replayed_load_is_backed_up_and_quarantined_exactly_once(
    spark, warehouse, tmp_path, monkeypatch, stop_after
):
    universe_df = frame(spark, "symbol_universe", (None, ["A"]))
    landing_dir = tmp_path / "price_extracts.parquet"
    landing_dir.mkdir()

    def run_ingest() -> None:
        extracts_df = stream_table(spark, str(tmp_path), "price_extracts")
        jobs.start_price_ingest(warehouse, extracts_df, universe_df).awaitTermination()

    def publish_and_crash(folder, *names, publish=Folder.publish):
        publish(folder, *names)
        if folder.path.endswith(stop_after):
            raise OSError("stopped before the batch was marked as done")

    lines = PRICE_HEADER, "2026-01-02,1,1,1,1,1", "?"
    write_landing_file(
        landing_dir / "1.parquet", "price_extracts", [download(1, "A", *lines)]
    )
    run_ingest()
    write_landing_file(
        landing_dir / "2.parquet",
        "price_extracts",
        [download(2, "A", *lines), download(3, "A", "")],
    )
    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="marked"
    ):
        patcher.setattr(Folder, "publish", publish_and_crash)
        run_ingest()
    run_ingest()

    assert (
        warehouse.price_backups.daily.read().count()
        == warehouse.raw_prices.read().count()
        == 2
    )
    assert_same_rows(warehouse.price_backups.restored(), warehouse.raw_prices.read())
    reasons = collect_sorted_rows(
        warehouse.price_rejects.read(), "extract_id", "reason"
    )
    assert reasons == [(1, "field_count"), (2, "field_count"), (3, "empty")]


def test_latest_prices_batch_skips_duplicate_and_stale_bars(spark, warehouse):
    def process_and_list_files(*bars: tuple) -> set[str]:
        warehouse.raw_prices.append(frame(spark, "stock_prices", *bars))
        jobs.start_latest_prices(
            warehouse, warehouse.raw_prices.stream()
        ).awaitTermination()
        return set(warehouse.live_prices.read().inputFiles())

    initial_files = process_and_list_files(
        bar("A", "2024-01-02"), bar("B", "2024-01-02")
    )
    assert (
        process_and_list_files(
            bar("A", "2024-01-02"), bar("B", "2024-01-02", loaded="2025-01-01")
        )
        == initial_files
    )
    new_files = (
        process_and_list_files(bar("A", "2024-01-02", close=200.0)) - initial_files
    )
    assert collect_sorted_rows(
        spark.read.parquet(*new_files), "ticker", "close_price"
    ) == [("A", 200)]


def test_run_health_batch_writes_only_updated_hours(spark, warehouse):
    def process_and_list_files(*attempts: tuple) -> set[str]:
        warehouse.run_logs.append(frame(spark, "run_logs", *attempts))
        logs_df = warehouse.run_logs.stream()
        jobs.start_run_health(warehouse, logs_df, state_partitions=3).awaitTermination()
        return set(warehouse.live_run_health.read().inputFiles())

    first_attempt = run_log_row("a", "2026-01-01T08:10", "success")
    initial_files = process_and_list_files(
        first_attempt, run_log_row("b", "2026-01-01T09:10", "failure")
    )
    new_files = (
        process_and_list_files(
            first_attempt, run_log_row("c", "2026-01-01T09:20", "failure")
        )
        - initial_files
    )
    assert collect_sorted_rows(
        spark.read.parquet(*new_files), "attempts", "failures"
    ) == [(2, 2)]
    assert collect_sorted_rows(warehouse.live_run_health.read(), "attempts") == [
        (1,),
        (2,),
    ]
    assert (
        len(list(Path(warehouse.path("checkpoints/run_health/state/0")).glob("[0-9]*")))
        == 3
    )
