"""Fact table storage, partitioned by period so that updates rewrite only affected partitions."""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from macrotide.operators.frames import empty_frame
from macrotide.schemas import STRING, extend_schema
from macrotide.session import table_codec
from macrotide.storage.versions import Version, VersionedTable


class BarTable(VersionedTable):
    """A versioned table of rows with a non-null ``price_date`` and a ``year``.

    ``year`` is a partition column, so filtering on it prunes other years. Dates from
    ``monthly_from`` onward, which receive most updates, are partitioned by month. Earlier dates are
    partitioned by year, so the few historical bars in each load do not create many small files.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, monthly_from: date
    ):
        super().__init__(spark, path, schema)
        self._monthly_from = monthly_from

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance new rows so small periods produce few files and large ones span many tasks."""
        keys = {"_period": self._period(), "_quarter": F.quarter("price_date")}
        return df.withColumns(keys).hint("rebalance", *keys).drop(*keys)

    def rewrite(
        self,
        base: Version,
        months: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        progress: dict | None = None,
    ) -> None:
        """Atomically rewrite the partitions covering ``months`` by applying ``transform`` to them.

        Each month is given as its first day, in yyyy-MM-dd format. The result may add rows for any
        date. ``base`` is the version the update was computed from, and must still be current.
        """
        affected, unchanged = [], []
        for folder in base.folders:
            period = folder.rpartition("=")[2]
            (
                affected
                if any(month.startswith(period) for month in months)
                else unchanged
            ).append(folder)
        self._publish(
            base, unchanged + self._store(transform(self._scan(*affected))), progress
        )

    def _period(self) -> Column:
        price_date = F.col("price_date")
        month = F.when(
            price_date >= self._monthly_from, F.lpad(F.month(price_date), 2, "0")
        )
        return F.concat_ws("-", F.year(price_date), month)

    def _open(self, *folders: str) -> DataFrame:
        if not folders:
            return empty_frame(self._spark, self._schema)
        reader = self._spark.read.schema(
            extend_schema(self._schema, data=STRING, period=STRING)
        )
        reader = reader.option("basePath", self._folder.path)
        return reader.parquet(*map(self._folder.child, folders)).select(
            *self._schema.names
        )

    def _write(self, df: DataFrame, path: str) -> None:
        writer = df.withColumn("period", self._period()).write.partitionBy(
            "year", "period"
        )
        writer.parquet(path, compression=table_codec(self._spark))

    def _leaves(self, data_folder: str) -> list[str]:
        def list_subfolders(folder: str, pattern: str) -> list[str]:
            return [
                f"{folder}/{name}" for name in self._folder.names(f"{folder}/{pattern}")
            ]

        return [
            period
            for year in list_subfolders(data_folder, "year=*")
            for period in list_subfolders(year, "period=*")
        ]
