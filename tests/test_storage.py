"""Tests for stored tables and backups, covering write failures, retries and round trips."""

import gzip
import math
from datetime import date
from functools import partial
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from macrotide.plans import backups
from macrotide.schemas import BIGINT, DATE, STRING, columns
from macrotide.session import overridden
from macrotide.storage import upserts
from macrotide.storage.files import Folder
from macrotide.storage.periods import BarTable
from macrotide.storage.scratch import materialize
from macrotide.storage.upserts import VERSION_COLUMN, KeyedTable
from macrotide.streaming.jobs import start_latest_prices
from tests.builders import (
    bar,
    download,
    get_partition_files,
    frame,
    collect_sorted_rows,
)

JANUARY = bar("A", "2024-01-02")
FEBRUARY = bar("B", "2024-02-02")
VOLUMES = columns(ticker=STRING, price_date=DATE, volume=BIGINT, year=BIGINT)


@pytest.fixture
def bars(spark):
    return lambda *rows: frame(spark, "stock_prices", *rows)


@pytest.fixture
def volumes(bars):
    select_exprs = "ticker", "date AS price_date", "volume", "year(date) AS year"
    return lambda *rows: bars(*rows).selectExpr(*select_exprs)


@pytest.fixture
def monthly(spark, tmp_path) -> BarTable:
    return BarTable(spark, str(tmp_path), VOLUMES, monthly_from=date(2024, 1, 1))


@pytest.fixture
def keyed(spark, tmp_path) -> KeyedTable:
    return KeyedTable(spark, str(tmp_path), VOLUMES, ["ticker", "price_date"])


def added_up(stored, incoming):
    combined_df = stored.unionByName(incoming)
    return combined_df.groupBy("ticker", "price_date", "year").agg(
        F.sum("volume").alias("volume")
    )


def inject_task_failure(df):
    """Return a version of the DataFrame that raises an error during task execution."""
    return df.repartition(2).withColumn(
        "volume", F.raise_error("disk on fire").cast("bigint")
    )


def test_append_is_idempotent_only_with_load_id(warehouse, bars):
    for load_id in (None, None, "monday", "monday"):
        warehouse.raw_prices.append(bars(JANUARY), load_id)
    assert collect_sorted_rows(warehouse.raw_prices.read()) == [JANUARY] * 3


def test_failed_load_commits_no_rows_and_can_be_retried(warehouse, bars):
    with pytest.raises(Exception, match="disk on fire"):
        warehouse.raw_prices.append(inject_task_failure(bars(JANUARY)), "monday")
    assert collect_sorted_rows(warehouse.raw_prices.read()) == []
    warehouse.raw_prices.append(bars(JANUARY), "monday")
    assert collect_sorted_rows(warehouse.raw_prices.read()) == [JANUARY]


def test_unpublished_load_is_not_visible_to_readers(warehouse, bars, monkeypatch):
    warehouse.raw_prices.append(bars(JANUARY))
    with monkeypatch.context() as patcher, pytest.raises(OSError):
        patcher.setattr(Folder, "publish", Mock(side_effect=OSError))
        warehouse.raw_prices.append(bars(FEBRUARY))
    assert collect_sorted_rows(warehouse.raw_prices.read()) == [JANUARY]
    start_latest_prices(warehouse, warehouse.raw_prices.stream()).awaitTermination()
    assert collect_sorted_rows(warehouse.live_prices.read(), "ticker") == [("A",)]


def test_append_rejects_missing_column(warehouse, bars):
    with pytest.raises(AnalysisException):
        warehouse.raw_prices.append(bars(JANUARY).drop("close"))


def test_append_rejects_load_id_with_path_characters(warehouse, bars):
    with pytest.raises(ValueError):
        warehouse.raw_prices.append(bars(JANUARY), "../2024/*")


def test_failed_replace_preserves_previous_version(monthly, volumes):
    monthly.replace(volumes(JANUARY), progress={"step": 1})
    with pytest.raises(Exception, match="disk on fire"):
        monthly.replace(inject_task_failure(volumes(FEBRUARY)), progress={"step": 2})
    assert collect_sorted_rows(monthly.read(), "ticker") == [("A",)]
    assert monthly.version().progress == {"step": 1}


def test_rewrite_replaces_only_target_partitions(monthly, volumes):
    monthly.replace(volumes(JANUARY, FEBRUARY))
    snapshot_df = monthly.read()
    january_files = get_partition_files(monthly, "2024-01")
    incoming_df = volumes(FEBRUARY, bar("C", "2024-02-02"))
    monthly.rewrite(
        monthly.version(), ["2024-02-01"], lambda stored: added_up(stored, incoming_df)
    )

    assert collect_sorted_rows(monthly.read(), "ticker", "volume") == [
        ("A", 1000),
        ("B", 2000),
        ("C", 1000),
    ]
    assert collect_sorted_rows(snapshot_df, "ticker", "volume") == [
        ("A", 1000),
        ("B", 1000),
    ]
    assert get_partition_files(monthly, "2024-01") == january_files
    assert [path.rpartition("=")[2] for path in monthly.superseded_paths()] == [
        "2024-02"
    ]


def test_rewrite_handles_yearly_and_monthly_partitions(
    spark, monthly, volumes, tmp_path
):
    yearly = BarTable(spark, str(tmp_path), VOLUMES, monthly_from=date(2030, 1, 1))
    monthly.replace(volumes(JANUARY, FEBRUARY))
    for table, row in [(yearly, JANUARY), (yearly, FEBRUARY), (monthly, JANUARY)]:
        transform = partial(added_up, incoming=volumes(row))
        table.rewrite(table.version(), [str(row[1].replace(day=1))], transform)
        assert get_partition_files(table, "2024" if table is yearly else "2024-02")
    assert collect_sorted_rows(monthly.read(), "ticker", "volume") == [
        ("A", 3000),
        ("B", 2000),
    ]


def test_year_filter_prunes_other_partitions(monthly, volumes):
    monthly.replace(volumes(JANUARY, bar("OLD", "2019-05-06")))
    for file in get_partition_files(monthly, "2019"):
        # Corrupt the file so the read fails unless its partition is pruned.
        Path(urlparse(file).path).write_bytes(b"not a Parquet file")
    assert collect_sorted_rows(monthly.read().filter("year = 2024"), "ticker") == [
        ("A",)
    ]


@pytest.mark.parametrize("bystanders", [1, 100], ids=["large_batch", "small_batch"])
def test_merge_writes_only_changed_rows(keyed, volumes, bystanders):
    unchanged_rows = [(f"X{index:03}", 1000, 1) for index in range(bystanders)]
    keyed.upsert(
        volumes(
            JANUARY, FEBRUARY, *(bar(row[0], "2024-02-02") for row in unchanged_rows)
        )
    )
    snapshot_df = keyed.read()
    keyed.merge(volumes(FEBRUARY, bar("C", "2024-02-02")), added_up)

    merged_rows = collect_sorted_rows(keyed.read(), "ticker", "volume", VERSION_COLUMN)
    assert merged_rows == [
        ("A", 1000, 1),
        ("B", 2000, 2),
        ("C", 1000, 2),
        *unchanged_rows,
    ]
    assert collect_sorted_rows(snapshot_df, "ticker", "volume", VERSION_COLUMN) == [
        merged_rows[0],
        ("B", 1000, 1),
        *unchanged_rows,
    ]
    assert set(snapshot_df.inputFiles()) < set(keyed.read().inputFiles())
    assert keyed.superseded_paths() == []


def test_minor_and_major_compaction_preserve_rows(keyed, volumes, monkeypatch):
    monkeypatch.setattr(upserts, "_MOST_CHANGE_FOLDERS", 2)
    for rows in ([JANUARY, FEBRUARY], [JANUARY], [bar("C", "2024-03-04")], [JANUARY]):
        keyed.merge(volumes(*rows), added_up)
    expected = [("A", 3000, 4), ("B", 1000, 1), ("C", 1000, 3)]
    for folder_count in (2, 1):
        assert (
            collect_sorted_rows(keyed.read(), "ticker", "volume", VERSION_COLUMN)
            == expected
        )
        assert len(keyed.version().folders) == folder_count
        keyed.compact()


def test_merge_fails_on_concurrent_write_conflict(keyed, volumes):
    keyed.upsert(volumes(JANUARY))

    def merge_with_concurrent_write(stored, incoming):
        keyed.upsert(volumes(FEBRUARY))
        return added_up(stored, incoming)

    with pytest.raises(FileExistsError):
        keyed.merge(volumes(JANUARY), merge_with_concurrent_write)
    assert collect_sorted_rows(keyed.read(), "ticker", "volume") == [
        ("A", 1000),
        ("B", 1000),
    ]


def test_backup_round_trip_preserves_values(warehouse, bars):
    # Synthetic tickers that cover edge cases in CSV writing and parsing.
    tickers = [None, "", " a ", '"', '""', "a,b", "\\", '\\"', "#a", "é"]
    tickers += ["\n", "\r", "a\r\nb", "\0"]
    prices = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, 2e23, -1e-7]
    dates = [None, "0001-01-01", "1582-10-10", "9999-12-31"]
    bars_df = bars(
        *(
            bar(ticker, "2024-01-02", loaded="2026-10-03T16:30:00.000001")
            for ticker in tickers
        ),
        *(bar("NUMBER", "2024-01-02", price, volume=-(2**63)) for price in prices),
        *(bar("DAY", price_date) for price_date in dates),
    )
    warehouse.price_backups.full.write(bars_df, F.lit(date(2027, 1, 1)))
    assert collect_sorted_rows(
        warehouse.price_backups.full.read().drop("snapshot_date")
    ) == collect_sorted_rows(bars_df)


def test_non_finite_prices_are_restored_as_null(warehouse, bars):
    warehouse.raw_prices.append(bars(bar("A", "2024-01-02", math.nan, -math.inf)))
    backups.back_up_raw_prices(warehouse)
    backups.back_up_raw_prices(warehouse)
    restored = collect_sorted_rows(
        warehouse.price_backups.full.read(), "snapshot_date", "open", "close"
    )
    assert restored == [(date(2027, 1, 1), None, None)]


def test_backup_overwrites_only_matching_series_and_date(spark, warehouse):
    def back_up(series_id: str, fetched: str, value: int) -> None:
        extract = download(
            1, series_id, "date,value", f"2024-01-01,{value}", fetched=fetched
        )
        backups.back_up_macro(warehouse, frame(spark, "macro_extracts", extract))

    back_up("GDP", "2027-01-04", 1)
    back_up("GDP", "2027-01-05", 2)
    back_up("UNRATE", "2027-01-05", 3)
    back_up("GDP", "2027-01-05T23:00", 4)
    assert collect_sorted_rows(warehouse.macro_backups.read(), "value") == [
        (1,),
        (3,),
        (4,),
    ]


@pytest.mark.parametrize(
    ("fetched", "number"), [("2027-01-05T08:00", 9), ("2027-01-05T09:00", 4)]
)
def test_older_extract_does_not_overwrite_newer_backup(
    spark, warehouse, fetched, number
):
    newer = download(5, "GDP", "date,value", "2024-01-01,2", fetched="2027-01-05T09:00")
    older = download(number, "GDP", "date,value", "2024-01-01,1", fetched=fetched)
    for extract in (newer, older):
        backups.back_up_macro(warehouse, frame(spark, "macro_extracts", extract))
    assert collect_sorted_rows(warehouse.macro_backups.read(), "value") == [(2,)]


def test_superseded_backup_files_are_retained_but_not_read(warehouse, bars):
    store = warehouse.price_backups.full
    root = Path(warehouse.path("backups/prices/full"))
    store.write(bars(JANUARY), F.lit(date(2027, 1, 1)))
    (original_file,) = root.rglob("*.csv")
    store.write(bars(FEBRUARY), F.lit(date(2027, 1, 1)))
    assert (
        collect_sorted_rows(store.read(), "ticker") == [("B",)]
        and store.files().count() == 1
    )
    assert original_file.exists() and store.superseded_paths() == [
        str(original_file.parent)
    ]
    assert [entry.name for entry in root.iterdir()] == ["snapshot_date=2027-01-01"]


def test_backup_with_mismatched_header_is_rejected(warehouse):
    folder = Path(warehouse.path("backups/prices/full/snapshot_date=2027-01-01"))
    folder.mkdir(parents=True)
    swapped_header = "ticker,date,close,high,low,open,volume,ingested_at"
    (folder / "part.csv").write_text(
        f"{swapped_header}\nA,2024-01-02,1,1,1,1,1,2027-01-01T00:00:00Z\n"
    )
    with pytest.raises(Exception, match="header"):
        warehouse.price_backups.full.read().collect()


def test_reads_externally_written_plain_and_gzip_backups(warehouse):
    csv_bytes = b"ticker,date,open,high,low,close,volume,ingested_at\nA,,,,,,,2027-01-01T00:00:00Z\n"
    for day, filename, content in [
        (1, "part.csv", csv_bytes),
        (2, "part.csv.gz", gzip.compress(csv_bytes)),
    ]:
        folder = Path(
            warehouse.path(f"backups/prices/full/snapshot_date=2027-01-0{day}")
        )
        folder.mkdir(parents=True)
        (folder / filename).write_bytes(content)
    restored = collect_sorted_rows(
        warehouse.price_backups.full.read(), "snapshot_date", "ticker"
    )
    assert restored == [(date(2027, 1, 1), "A"), (date(2027, 1, 2), "A")]


def test_append_respects_session_compression_codec(spark, warehouse, bars):
    with overridden(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        files = warehouse.raw_prices.append(bars(JANUARY)).inputFiles()
    assert files and all(file.endswith(".snappy.parquet") for file in files)


def test_materialize_writes_to_checkpoint_dir(spark, bars):
    files = materialize(bars(JANUARY), "test").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )
