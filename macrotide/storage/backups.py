"""Date-partitioned CSV backups of raw rows whose values round-trip exactly."""

import posixpath
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from macrotide.functions.numeric import finite_or_null
from macrotide.operators.frames import empty_frame
from macrotide.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    STRING,
    TIMESTAMP,
    columns,
    conform_to_schema,
    extend_schema,
)
from macrotide.storage.files import Folder

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
_MICROSECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Multiline CSV files are not splittable, so cap their size.
_ROWS_PER_FILE = 1_000_000

_VERSION_PREFIX = "edition-"
_METADATA_FILE = "_note.json"
_BINARY_FILE_SCHEMA = columns(
    path=STRING, modificationTime=TIMESTAMP, length=BIGINT, content=BinaryType()
)


class CsvBackup:
    """Backups of one raw table, stored as one folder of CSV files per partition.

    The partition columns are ``snapshot_date`` and, optionally, any of the table's columns.
    Methods that take a ``partition_spec`` require a value for each of them.

    Each write adds a numbered version to a partition with a single rename, and only the latest
    version is read, so an interrupted write never destroys the previous backup. A partition with
    no version folders is read directly, so a backup can also be copied in.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_columns: Sequence[str] = ("snapshot_date",),
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._partitions = list(partition_columns)
        self._all_places = self._name(dict.fromkeys(partition_columns, "*"))

    def write(
        self,
        df: DataFrame,
        snapshot_date: Column,
        partition_metadata: Iterable[tuple[Mapping, Mapping]] = (),
        gzip: bool = False,
    ) -> None:
        """Overwrite the backup partitions present in ``df``, leaving all others unchanged.

        ``partition_metadata`` holds (partition spec, metadata) pairs, committed with their data.
        NaN and infinite values are written as null. Reads handle both plain and ``gzip`` files.
        """
        double_columns = [
            field.name for field in self._schema if field.dataType == DOUBLE
        ]
        snapshot_df = conform_to_schema(df, self._schema).withColumns(
            {
                "snapshot_date": snapshot_date,
                **{c: finite_or_null(F.col(c)) for c in double_columns},
            }
        )
        writer = snapshot_df.write.partitionBy(*self._partitions).options(
            **_CSV_OPTIONS,
            timestampFormat=_MICROSECOND_FORMAT,
            maxRecordsPerFile=_ROWS_PER_FILE,
        )
        with self._folder.draft() as staging_name:
            path = self._folder.child(staging_name)
            writer.csv(path, mode="append", compression="gzip" if gzip else None)
            staged_backup = CsvBackup(self._spark, path, self._schema, self._partitions)
            partitions = staged_backup._folder.nested_names(self._all_places)
            for partition in partitions:
                self._folder.create(partition)
            for partition_spec, metadata in partition_metadata:
                staged_backup.write_note(metadata, **partition_spec)
            for partition in partitions:
                self._folder.publish(
                    f"{staging_name}/{partition}", self._next_edition(partition)
                )

    def read(self) -> DataFrame:
        """Read all backups, failing on a header mismatch or a malformed record."""
        schema = extend_schema(self._schema, snapshot_date=DATE)
        column_order = dict.fromkeys([*self._partitions, *schema.names])
        paths = self._current_paths()
        if not paths:
            return empty_frame(self._spark, schema).select(*column_order)
        # With the default nullValue, the reader would turn a quoted empty string into null.
        reader = self._spark.read.schema(schema).options(
            **_CSV_OPTIONS,
            nullValue=uuid.uuid4().hex,
            multiLine=True,
            enforceSchema=False,
            mode="FAILFAST",
            basePath=self._folder.path,
        )
        return reader.csv(paths).select(*column_order)

    def holds(self, **partition_spec: object) -> bool:
        """Return whether a backup exists for the partition."""
        return bool(self._current(self._name(partition_spec)))

    def days(self) -> list[date]:
        """List snapshot dates in order, including those of incomplete backups.

        Requires ``snapshot_date`` to be the first partition column.
        """
        names = self._folder.names("snapshot_date=*")
        return [date.fromisoformat(name.partition("=")[2]) for name in names]

    def write_note(self, metadata: Mapping, **partition_spec: object) -> None:
        """Attach metadata to a backup, if it exists. Later versions do not inherit it."""
        for version_folder in self._current(self._name(partition_spec)):
            self._folder.write_json(f"{version_folder}/{_METADATA_FILE}", metadata)

    def read_note(self, **partition_spec: object) -> dict | None:
        """Return a backup's metadata, or None if the backup or its metadata is missing."""
        for version_folder in self._current(self._name(partition_spec)):
            if self._folder.contains(f"{version_folder}/{_METADATA_FILE}"):
                return self._folder.read_json(f"{version_folder}/{_METADATA_FILE}")
        return None

    def files(self) -> DataFrame:
        """List each file's partition, ``length`` and ``modificationTime`` without opening it."""
        backup_schema = extend_schema(self._schema, snapshot_date=DATE)
        schema = StructType(
            [*_BINARY_FILE_SCHEMA, *(backup_schema[c] for c in self._partitions)]
        )
        if paths := self._current_paths():
            files = self._spark.read.load(
                paths, "binaryFile", schema, basePath=self._folder.path
            )
        else:
            files = empty_frame(self._spark, schema)
        return files.select(*self._partitions, "length", "modificationTime")

    def superseded_paths(self) -> list[str]:
        """List the paths of superseded versions, for a retention job to remove."""
        versions = set(
            self._folder.nested_names(f"{self._all_places}/{_VERSION_PREFIX}*")
        )
        return sorted(
            map(self._folder.child, versions - set(self._current(self._all_places)))
        )

    def _name(self, partition_spec: Mapping[str, object]) -> str:
        return "/".join(f"{key}={partition_spec[key]}" for key in self._partitions)

    def _current(self, pattern: str) -> list[str]:
        """Return the latest data folder of each partition that matches a glob."""
        versions = self._folder.nested_names(f"{pattern}/{_VERSION_PREFIX}*")
        unversioned = map(
            posixpath.dirname, self._folder.nested_names(f"{pattern}/*.{{csv,csv.gz}}")
        )
        latest_folders = {partition: partition for partition in unversioned}
        latest_folders |= {
            posixpath.dirname(version): version for version in sorted(versions)
        }
        return list(latest_folders.values())

    def _current_paths(self) -> list[str]:
        return [self._folder.child(name) for name in self._current(self._all_places)]

    def _next_edition(self, partition: str) -> str:
        latest = self._folder.last_name(f"{partition}/{_VERSION_PREFIX}*")
        return f"{partition}/{_VERSION_PREFIX}{int(latest.removeprefix(_VERSION_PREFIX)) + 1 if latest else 1:06d}"
