"""Maintenance jobs for table compaction and disaster recovery."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.models.compaction import RAW_FEEDS, RawFeed, drop_unchanged_reloads
from macrotide.operators.frames import union_all
from macrotide.plans.backups import restore_raw_tables
from macrotide.plans.build import build_warehouse
from macrotide.plans.concurrency import run_concurrently
from macrotide.plans.ingest import ingest_first_constituents
from macrotide.storage.warehouse import Warehouse


def recover_warehouse(lost: Warehouse, target: Warehouse, pages: DataFrame) -> None:
    """Rebuild a warehouse in empty storage, using only ``pages`` and the backups of ``lost``.

    Constituents are not backed up, so they are reingested. The recovery is idempotent.
    """
    restore_raw_tables(lost, target)
    ingest_first_constituents(target, pages)
    build_warehouse(target)


def compact_raw_history(warehouse: Warehouse) -> DataFrame:
    """Write compacted copies of the raw price and macro tables, dropping unchanged reloads.

    The raw tables are not modified, and earlier copies are overwritten. Returns, per feed and
    series or symbol, the row counts before and after and the ingestion time of the last change.
    """
    jobs = (partial(_compact, warehouse, feed) for feed in RAW_FEEDS)
    return union_all(run_concurrently(warehouse.spark, *jobs))


def compact_merged_tables(warehouse: Warehouse) -> None:
    """Compact the tables written by merges and streams. Run only while no writer is active."""
    for table in (
        warehouse.current_prices,
        warehouse.live_prices,
        warehouse.live_run_health,
    ):
        table.compact()


def _compact(warehouse: Warehouse, feed: RawFeed) -> DataFrame:
    raw = warehouse.table(feed.table)
    compacted_table = warehouse.compacted[feed.table]
    compacted_table.replace(drop_unchanged_reloads(raw, feed))
    compacted = compacted_table.read().withColumn("kept", F.lit(True))
    is_retained = F.col("kept")
    unioned = raw.withColumn("kept", F.lit(False)).unionByName(compacted)
    return unioned.groupBy(
        F.lit(feed.name).alias("feed"), feed.key().alias("feed_key")
    ).agg(
        F.count_if(~is_retained).alias("rows_before"),
        F.count_if(is_retained).alias("rows_after"),
        F.max(F.when(is_retained, F.col("ingested_at"))).alias("last_change_at"),
    )
