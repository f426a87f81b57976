"""Merge-on-read tables with one row per key, where an upsert writes only the changed rows."""

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from macrotide.operators.frames import cached
from macrotide.operators.ranking import first_per_group
from macrotide.schemas import BIGINT, extend_schema
from macrotide.storage.versions import Combine, Version, VersionedTable

VERSION_COLUMN = "written_in_version"

# Once there are this many delta folders, the next write compacts them into one.
_MOST_CHANGE_FOLDERS = 32


class KeyedTable(VersionedTable):
    """A versioned table stored as a base folder followed by delta folders of upserted rows.

    Keys are never null. Each row stores its version number in ``written_in_version``, and readers
    see the latest row for each key. After ``compact``, reads are a plain scan again.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        super().__init__(spark, path, extend_schema(schema, **{VERSION_COLUMN: BIGINT}))
        self._keys = list(keys)

    def read(self, version: Version | None = None) -> DataFrame:
        """Return the latest row for each key in a version, by default the current one."""
        folders = (version or self.version()).folders
        if len(folders) < 2:
            return self._scan(*folders)
        changes = self._scan(*folders[1:])
        unchanged = self._scan(folders[0]).join(changes, self._keys, "left_anti")
        return self._latest(changes).unionByName(unchanged)

    def replace(self, rows: DataFrame, progress: dict | None = None) -> None:
        """Overwrite the table with ``rows``, which must be unique by key."""
        super().replace(_with_version_column(rows, self.version()), progress)

    def upsert(self, rows: DataFrame) -> None:
        """Insert ``rows``, which must be unique by key, replacing existing rows with those keys."""
        self._supersede(self.version(), rows)

    def merge(
        self, incoming: DataFrame, combine: Combine, progress: dict | None = None
    ) -> None:
        """Upsert ``combine(matched, incoming)``, where ``matched`` is the existing rows for its keys.

        Existing rows are never rewritten, and are not shuffled as long as Spark finds the incoming
        keys small enough to broadcast. No data is written if the result is empty.
        """
        base = self.version()
        with cached(incoming) if base.folders else nullcontext():
            candidates = self._scan(*base.folders).join(
                incoming, self._keys, "left_semi"
            )
            matched = self._latest(candidates).drop(VERSION_COLUMN)
            self._supersede(base, combine(matched, incoming), progress)

    def compact(self) -> None:
        """Rewrite the table as one folder, dropping superseded rows. Read results are unchanged."""
        base = self.version()
        if len(base.folders) > 1:
            self._publish(base, self._store(self.read(base)), base.progress)

    def _supersede(
        self, base: Version, rows: DataFrame, progress: dict | None = None
    ) -> None:
        changes = _with_version_column(rows, base)
        if base.folders:
            with cached(changes):
                folders = (
                    self._extended(base.folders, changes)
                    if changes.count()
                    else base.folders
                )
        else:
            # The initial load may be a full history, too large to cache for a count.
            new_folders = self._store(changes)
            folders = [] if self._scan(*new_folders).isEmpty() else new_folders
        self._publish(base, folders, progress)

    def _extended(self, folders: list[str], changes: DataFrame) -> list[str]:
        if len(folders) <= _MOST_CHANGE_FOLDERS:
            return folders + self._store(changes)
        prior_changes = self._scan(*folders[1:])
        compacted = self._latest(
            prior_changes.unionByName(changes.select(prior_changes.columns))
        )
        return folders[:1] + self._store(compacted)

    def _latest(self, rows: DataFrame) -> DataFrame:
        return first_per_group(rows, self._keys, [F.desc(VERSION_COLUMN)])


def _with_version_column(rows: DataFrame, base: Version) -> DataFrame:
    return rows.withColumn(VERSION_COLUMN, F.lit(base.number + 1))
