"""Versioned Parquet tables with atomic overwrites.

Spark's overwrite mode deletes the old files before the new ones are committed, and cannot read the
table it is writing. Here each write goes to a new folder, and a JSON manifest then lists the
folders that make up the table. Readers see the previous version until the manifest is committed.
"""

import functools
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from macrotide.schemas import conform_to_schema
from macrotide.session import table_codec
from macrotide.sources.tables import scan_parquet
from macrotide.storage.files import Folder

Combine = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class Version:
    """A table snapshot: its data folders and the writer's progress metadata."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    progress: dict = field(default_factory=dict)


class VersionedTable:
    """A single-writer, multi-reader table. A write fails if another writer commits first."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        # Data folders are immutable, so recent file listings are safe to cache.
        self._scan = functools.lru_cache(maxsize=2)(self._open)

    def version(self) -> Version:
        """Return the current version, or version 0 if the table has never been written."""
        latest_manifest = self._folder.last_name("version-*.json")
        return (
            Version(**self._folder.read_json(latest_manifest))
            if latest_manifest
            else Version()
        )

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version, by default the current one. The result is isolated from later writes."""
        return self._scan(*(version or self.version()).folders)

    def holds(self, version: Version) -> bool:
        """Return whether all data folders of a version still exist."""
        return all(map(self._folder.contains, version.folders))

    def replace(self, rows: DataFrame, progress: dict | None = None) -> None:
        """Overwrite the table with ``rows``."""
        self._publish(self.version(), self._store(rows), progress)

    def merge(self, incoming: DataFrame, combine: Combine) -> None:
        """Overwrite the table with ``combine(existing, incoming)``."""
        base = self.version()
        self._publish(base, self._store(combine(self.read(base), incoming)))

    def superseded_paths(self) -> list[str]:
        """List data folders not in the current version. Delete them only while no job is running."""
        all_folders = (
            leaf
            for folder in self._folder.names("data=*")
            for leaf in self._leaves(folder)
        )
        return sorted(
            map(self._folder.child, set(all_folders) - set(self.version().folders))
        )

    def _open(self, *folders: str) -> DataFrame:
        return scan_parquet(
            self._spark, list(map(self._folder.child, folders)), self._schema
        )

    def _store(self, df: DataFrame) -> list[str]:
        """Write ``df`` to new data folders without committing them to a version."""
        data_folder = f"data={uuid.uuid4().hex}"
        self._write(
            conform_to_schema(df, self._schema), self._folder.child(data_folder)
        )
        return self._leaves(data_folder)

    def _publish(
        self, base: Version, folders: list[str], progress: dict | None = None
    ) -> None:
        version = Version(base.number + 1, folders, progress or {})
        self._folder.write_json(f"version-{version.number:010d}.json", asdict(version))

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path, compression=table_codec(self._spark))

    def _leaves(self, data_folder: str) -> list[str]:
        return [data_folder]
