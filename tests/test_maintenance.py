"""Tests for backup restore, warehouse recovery and raw history compaction."""

import gzip
import math
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from macrotide.models.market import Market
from macrotide.models.revisions import price_restatements
from macrotide.plans import backups, ingest, maintenance
from macrotide.storage.backups import CsvBackup
from macrotide.storage.warehouse import Warehouse
from tests.builders import (
    PRICE_HEADER,
    utc_timestamp,
    bar,
    download,
    indicator_row,
    frame,
    html_table,
    listing,
    collect_sorted_rows,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def target(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "target"))


@pytest.fixture
def load(spark, warehouse):
    def load_prices(ticker: str, fetched_at: str) -> None:
        lines = PRICE_HEADER, "2026-01-02,1,1,1,1,1"
        extract = download(ord(ticker), ticker, *lines, fetched=fetched_at)
        universe_df = frame(spark, "symbol_universe", (None, [ticker]))
        ingest.ingest_prices(
            warehouse, frame(spark, "price_extracts", extract), universe_df
        )

    return load_prices


def test_restore_combines_full_backup_with_same_day_loads(warehouse, target, load):
    load("A", "2027-01-04T08:00")
    load("B", "2027-01-05T08:00")
    backups.back_up_raw_prices(warehouse)
    for ticker, fetched_at in [
        ("C", "2027-01-05T09:00"),
        ("D", "2027-01-05T07:00"),
    ] * 2:
        load(ticker, fetched_at)
    for _ in range(2):
        backups.restore_raw_tables(warehouse, target)
    assert collect_sorted_rows(target.raw_prices.read(), "ticker") == list(
        zip("ABCCDD")
    )
    assert_same_rows(target.raw_prices.read(), warehouse.raw_prices.read())


def test_incomplete_full_backup_is_never_restored(warehouse, load, monkeypatch):
    def run_interrupted_backup() -> None:
        with monkeypatch.context() as patched, pytest.raises(OSError):
            patched.setattr(CsvBackup, "write_note", Mock(side_effect=OSError))
            backups.back_up_raw_prices(warehouse)

    load("A", "2027-01-04")
    run_interrupted_backup()
    with pytest.raises(LookupError, match="none was finished"):
        warehouse.price_backups.restored()
    backups.back_up_raw_prices(warehouse)
    load("B", "2027-01-05")
    run_interrupted_backup()
    assert_same_rows(warehouse.price_backups.restored(), warehouse.raw_prices.read())


def test_interrupted_backup_preserves_earlier_same_day_backup(
    spark, warehouse, load, monkeypatch
):
    # This bar is not in any per-load backup, so only the full backup can restore it.
    historical_bar = bar("OLD", "2024-01-02", loaded="2027-01-05T07:00")
    warehouse.raw_prices.append(frame(spark, "stock_prices", historical_bar))
    backups.back_up_raw_prices(warehouse)
    load("A", "2027-01-05T08:00")
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(CsvBackup, "write_note", Mock(side_effect=OSError))
        backups.back_up_raw_prices(warehouse)
    assert collect_sorted_rows(warehouse.price_backups.restored(), "ticker") == [
        ("A",),
        ("OLD",),
    ]


def test_restore_rejects_target_with_unrelated_loads(spark, warehouse, target):
    target.raw_prices.append(frame(spark, "stock_prices", bar("A", "2024-01-02")))
    with pytest.raises(FileExistsError):
        backups.restore_raw_tables(warehouse, target)


def test_interrupted_recovery_can_be_rerun_from_backups_only(
    spark, warehouse, target, load, tmp_path
):
    load("A", "2027-01-04")
    rates_extract = download(1, "FEDFUNDS", "date,value", "2026-01-01,0.5")
    ingest.ingest_macro(warehouse, frame(spark, "macro_extracts", rates_extract))
    (tmp_path / "lost").mkdir()
    (tmp_path / "lost" / "backups").symlink_to(warehouse.path("backups"))
    recover = partial(
        maintenance.recover_warehouse, Warehouse(spark, f"{tmp_path}/lost"), target
    )

    pages_df = frame(
        spark, "constituent_pages", download(1, "Large", html_table(listing("A")))
    )
    with pytest.raises(Exception, match="disk on fire"):
        recover(
            pages_df.repartition(2).filter(
                "assert_true(page_id < 0, 'disk on fire') IS NULL"
            )
        )
    recover(pages_df)
    facts = collect_sorted_rows(
        target.fct_stock_performance.read(), "ticker", "sector", "economic_regime"
    )
    assert facts == [("A", "Energy", "Near-Zero Rates")]


def test_backups_and_recovered_tables_are_compressed(spark, warehouse, target, load):
    # Synthetic tickers that cover CSV read and write edge cases.
    tickers = [None, "", " a ", '"', "a,b", "a\r\nb", "é", "A"]
    history = [bar(tickers[i % 8], "2024-01-02", 100 + i / 100) for i in range(8000)]
    warehouse.raw_prices.append(frame(spark, "stock_prices", *history))
    backups.back_up_raw_prices(warehouse)
    load("B", "2027-01-05")
    maintenance.recover_warehouse(warehouse, target, frame(spark, "constituent_pages"))
    assert collect_sorted_rows(target.raw_prices.read()) == collect_sorted_rows(
        warehouse.raw_prices.read()
    )

    compressed = [
        file.read_bytes()
        for file in Path(warehouse.path("backups")).rglob("part-*.csv*")
    ]
    decompressed = [gzip.decompress(content) for content in compressed]
    assert all(
        text.startswith(b"ticker,date,open,high,low,close,volume,")
        for text in decompressed
    )
    assert sum(map(len, compressed)) < sum(map(len, decompressed)) / 3
    footers = map(pq.read_metadata, Path(target.root).rglob("*.parquet"))
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_compaction_drops_only_redundant_loads(spark, warehouse):
    def build_load_history(*daily_values: list) -> list[tuple]:
        return [
            indicator_row("GDP", "2024-01-01", value, f"2027-01-{day:02}")
            for day, values in enumerate(daily_values, start=1)
            for value in values
        ]

    equal_pairs = [None], [None], [math.nan], [math.nan], [0], [-0.0]
    history = build_load_history([1, 1], [1], [1, 2], [2, 1], [2], [1], *equal_pairs)
    null_date_rows = [indicator_row("GDP", None, 5.0)] * 2
    null_ticker_bars = [bar(None, "2024-01-02")] * 2
    mixed_case_bars = bar("a", "2024-01-02"), bar(
        "A", "2024-01-02", loaded="2027-01-02"
    )
    warehouse.raw_indicators.append(
        frame(spark, "economic_indicators", *history, *null_date_rows)
    )
    warehouse.raw_prices.append(
        frame(spark, "stock_prices", *mixed_case_bars, *null_ticker_bars)
    )

    for _ in range(2):
        assert collect_sorted_rows(maintenance.compact_raw_history(warehouse)) == [
            ("macro", "GDP", 17, 10, utc_timestamp("2027-01-11")),
            ("prices", None, 2, 2, utc_timestamp("2027-01-01")),
            ("prices", "A", 2, 1, utc_timestamp("2027-01-01")),
        ]
    compacted_df = (
        warehouse.compacted["economic_indicators"].read().filter("date IS NOT NULL")
    )
    assert [ts.day for (ts,) in collect_sorted_rows(compacted_df, "ingested_at")] == [
        1,
        3,
        3,
        5,
        6,
        7,
        9,
        11,
    ]
    assert (
        collect_sorted_rows(warehouse.compacted["stock_prices"].read())[-1]
        == mixed_case_bars[0]
    )


def test_compaction_preserves_every_revision(spark, awkward_folder, target, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), awkward_folder)
    maintenance.compact_raw_history(warehouse)
    original = Market.of(spark, warehouse)
    compacted = Market(spark, lambda name: warehouse.compacted[name].read())
    assert_same_rows(compacted.dim_economic_regime, original.dim_economic_regime)
    assert_same_rows(
        *(price_restatements(market.clean_prices) for market in (compacted, original))
    )

    for name, table in target.appended.items():
        table.append(warehouse.compacted[name].read())
    assert (
        maintenance.compact_raw_history(target)
        .filter("rows_after != rows_before")
        .isEmpty()
    )
