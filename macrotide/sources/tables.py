"""Readers for an input folder, which stores each table as a ``<name>.parquet`` file or folder."""

from collections.abc import Sequence
from datetime import date
from typing import Protocol, runtime_checkable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from macrotide.operators.frames import empty_frame
from macrotide.schemas import INPUT_TABLES

# Process a backlog in micro-batches of about this size, so a failure reprocesses only one batch.
_BYTES_PER_BATCH = 512 * 2**30

# By default a file stream skips files over a week older than its newest file, which can drop a
# copied backlog. Lifting the limit avoids data loss, but the stream tracks every path it has read.
_UNLIMITED_FILE_AGE = "365000d"

FILE_STREAM_OPTIONS = {
    "maxBytesPerTrigger": _BYTES_PER_BATCH,
    "maxFileAge": _UNLIMITED_FILE_AGE,
}


@runtime_checkable
class TableStore(Protocol):
    """A provider of input tables, such as a warehouse, used in place of an input folder."""

    calendar_end: date

    def table(self, name: str) -> DataFrame:
        """Read an input table by name."""

    def table_names(self) -> list[str]:
        """List the available input tables."""

    def prepared_bars(self) -> DataFrame | None:
        """Return the precomputed latest version of each raw bar, or None if unavailable."""


Source = str | TableStore


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    if isinstance(source, TableStore):
        return source.table(name)
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{source}/{name}.parquet")


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    # A file stream rejects a path to a single file but accepts a glob that matches it.
    return stream_parquet(spark, f"{folder}/{{{name}}}.parquet", INPUT_TABLES[name])


def scan_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Recursively read Parquet files under ``paths``. An empty list yields an empty DataFrame."""
    if not paths:
        return empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def stream_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream all Parquet files under a path, regardless of their modification time."""
    reader = spark.readStream.schema(schema).options(**FILE_STREAM_OPTIONS)
    return reader.parquet(path, recursiveFileLookup=True)
