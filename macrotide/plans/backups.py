"""Jobs to write, verify and restore dated CSV backups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.functions.dates import utc_date
from macrotide.quality.loads import PRICE_FEED, backup_name, check_landed_files
from macrotide.sources.macro_feed import last_daily_downloads, macro_observations
from macrotide.storage.warehouse import Warehouse

_RESTORE_LOAD_ID = "restored"


def back_up_macro(warehouse: Warehouse, extracts_df: DataFrame) -> None:
    """Back up the latest valid download per series and UTC day, unless a newer backup exists."""
    store, selected = warehouse.macro_backups, []
    for series_id, day, (fetched_at, extract_id) in last_daily_downloads(
        extracts_df
    ).collect():
        partition, download = {"series_id": series_id, "snapshot_date": day}, [
            fetched_at,
            extract_id,
        ]
        saved_metadata = store.read_note(**partition)
        if not saved_metadata or saved_metadata["download"] <= download:
            selected.append((partition, download))
    selected_df = extracts_df.filter(
        F.col("extract_id").isin([download[1] for _, download in selected])
    )
    metadata = [(partition, {"download": download}) for partition, download in selected]
    store.write(
        macro_observations(selected_df), utc_date(F.col("ingested_at")), metadata
    )


def back_up_raw_prices(warehouse: Warehouse) -> None:
    """Write a full backup of the raw price table, dated by the UTC day of its latest load."""
    load_ids = warehouse.raw_prices.load_ids()
    warehouse.price_backups.write_full(
        warehouse.loaded("stock_prices", load_ids), load_ids
    )


def restore_raw_tables(source: Warehouse, target: Warehouse) -> None:
    """Restore the raw price and macro tables from ``source`` backups into an empty ``target``.

    All backed-up price rows are restored, including duplicates. Macro rows are restored from each
    day's last download. Each table is restored atomically and only once, so an interrupted run is
    safe to retry.
    """
    if target.history:
        raise ValueError(
            "a full backup holds the history too, so the target must have none"
        )
    target.require_empty(but_for=_RESTORE_LOAD_ID)
    target.raw_indicators.append(source.macro_backups.read(), _RESTORE_LOAD_ID)
    target.raw_prices.append(source.price_backups.restored(), _RESTORE_LOAD_ID)


def check_backups(warehouse: Warehouse) -> DataFrame:
    """Run ``check_landed_files`` against the warehouse's audit log and backup directories."""
    macro_df = warehouse.macro_backups.files().withColumnRenamed("series_id", "feed")
    daily_df = warehouse.price_backups.daily.files()
    full_df = warehouse.price_backups.full.files()
    prices_df = full_df.unionByName(daily_df.drop("part")).withColumn(
        "feed", F.lit(PRICE_FEED)
    )
    manifest_df = (
        macro_df.unionByName(prices_df)
        .groupBy(backup_name(F.col("feed"), F.col("snapshot_date")).alias("path"))
        .agg(
            F.sum("length").alias("size_bytes"),
            F.max("modificationTime").alias("written_at"),
        )
    )
    return check_landed_files(warehouse.run_logs.read(), manifest_df)
