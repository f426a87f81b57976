"""Backup and exact restore of the raw price table."""

from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotide.functions.dates import utc_date
from macrotide.operators.frames import empty_frame, union_all
from macrotide.schemas import STOCK_PRICES, STRING, extend_schema
from macrotide.storage.backups import CsvBackup
from macrotide.storage.files import Folder


class PriceBackups:
    """Incremental ``daily`` backups of each load's bars and ``full`` backups of the whole table.

    A daily backup has one ``part`` per set of downloads, named by a checksum of its bars. Reloading
    the same downloads overwrites that part, while different downloads add a new one. Manifests
    record which parts each load appended and which loads each full backup contains.

    The files are compressed because plain CSV takes several times the space of the table itself.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        daily_schema = extend_schema(STOCK_PRICES, part=STRING)
        self.daily = CsvBackup(
            spark, f"{path}/daily", daily_schema, ["snapshot_date", "part"]
        )
        self.full = CsvBackup(spark, f"{path}/full", STOCK_PRICES)
        self._loads = Folder(spark, f"{path}/loads")

    def write_daily(self, bars: DataFrame) -> dict[str, str]:
        """Back up bars by UTC ingestion date, and return a mapping of date to part name."""
        bars_with_day = bars.withColumn(
            "day", utc_date(F.col("ingested_at")).cast("string")
        )
        checksum = F.sum(F.xxhash64(*bars.columns).cast("decimal(38)")).cast("string")
        parts = dict(bars_with_day.groupBy("day").agg(F.md5(checksum)).collect())
        if parts:
            backup_df = bars_with_day.join(
                F.broadcast(self._frame(parts, "day", "part")), "day"
            )
            self.daily.write(backup_df, utc_date(F.col("ingested_at")), gzip=True)
        return parts

    def record_load(self, load_id: str, parts: Mapping[str, str]) -> None:
        """Write a manifest recording that the parts from ``write_daily`` were appended as a load."""
        self._loads.write_json(f"load-{load_id}", parts)

    def has_load(self, load_id: str) -> bool:
        """Return whether a load has been backed up and appended."""
        return self._loads.contains(f"load-{load_id}")

    def write_full(self, prices: DataFrame, load_ids: Sequence[str]) -> None:
        """Back up the whole table and its load IDs under its latest UTC ingestion date."""
        (snapshot_date,) = prices.select(utc_date(F.max("ingested_at"))).first()
        if snapshot_date:
            metadata_entry = {"snapshot_date": snapshot_date}, {"loads": list(load_ids)}
            self.full.write(prices, F.lit(snapshot_date), [metadata_entry], gzip=True)

    def restored(self) -> DataFrame:
        """Rebuild the table from the latest complete full backup plus any loads not included in it."""
        snapshot_date, covered_ids = self._newest_full()
        load_ids = (name.removeprefix("load-") for name in self._loads.names("load-*"))
        manifests = (
            self._loads.read_json(f"load-{load_id}")
            for load_id in load_ids
            if load_id not in covered_ids
        )
        part_counts = Counter(
            part for manifest in manifests for part in manifest.values()
        )

        sources = [empty_frame(self._spark, STOCK_PRICES)]
        if snapshot_date:
            sources.append(
                self.full.read().filter(F.col("snapshot_date") == snapshot_date)
            )
        if part_counts:
            daily_bars = self.daily.read().filter(F.col("part").isin(*part_counts))
            bars_with_counts = daily_bars.join(
                self._frame(part_counts, "part", "times"), "part"
            )
            sources.append(
                bars_with_counts.select("*", F.explode(F.sequence(F.lit(1), "times")))
            )
        return union_all(df.select(*STOCK_PRICES.names) for df in sources)

    def _frame(self, entries: Mapping, key_column: str, value_column: str) -> DataFrame:
        return self._spark.createDataFrame(
            pa.table({key_column: [*entries], value_column: [*entries.values()]})
        )

    def _newest_full(self) -> tuple[date | None, set[str]]:
        snapshot_dates = self.full.days()
        for snapshot_date in reversed(snapshot_dates):
            if metadata := self.full.read_note(snapshot_date=snapshot_date):
                return snapshot_date, set(metadata["loads"])
        if snapshot_dates:
            raise LookupError(
                "a full backup of the prices was begun, but none was finished"
            )
        return None, set()
