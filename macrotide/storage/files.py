"""File system operations that DataFrame readers and writers do not provide."""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        """Return the full path of an entry in this folder."""
        return f"{self.path}/{name}"

    def uri(self) -> str:
        """Return the folder's fully qualified URI, which resolves the same way on every node."""
        return (
            self._files.makeQualified(self._new_path(self.path)).toUri().toASCIIString()
        )

    def create(self, name: str = "") -> None:
        """Create the folder, or a subfolder, if it does not exist."""
        self._files.mkdirs(self._new_path(self.child(name)))

    def create_until_exit(self) -> None:
        """Create the folder, which must not exist, and mark it for deletion on application exit."""
        path = self._new_path(self.path)
        if self._files.exists(path):
            raise FileExistsError(f"{self.path} is not a new folder")
        self._files.mkdirs(path)
        self._files.deleteOnExit(path)

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield the name of a new hidden staging folder, deleting unpublished contents on exit."""
        name = f"_draft-{uuid.uuid4().hex}"
        self.create(name)
        try:
            yield name
        finally:
            self._files.delete(self._new_path(self.child(name)), True)

    def contains(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._files.exists(self._new_path(self.child(name)))

    def names(self, pattern: str) -> list[str]:
        """List the sorted names of entries matching a glob; empty if the folder is missing."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def nested_names(self, pattern: str) -> list[str]:
        """List the relative paths of entries matching a multi-level glob."""
        depth = pattern.count("/") + 1
        paths = (status.getPath().toString() for status in self._matches(pattern))
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def summary(self, name: str) -> list[int] | None:
        """Return an entry's file count and size in bytes, or None if it is missing."""
        if not self.contains(name):
            return None
        content_summary = self._files.getContentSummary(
            self._new_path(self.child(name))
        )
        return [content_summary.getFileCount(), content_summary.getLength()]

    def empty_files(self, pattern: str) -> list[tuple[str, int]]:
        """List the path and modification time, in milliseconds, of each matching zero-byte file."""
        empty = (
            status
            for status in self._matches(pattern)
            if not status.getLen() and status.isFile()
        )
        return [
            (status.getPath().toString(), status.getModificationTime())
            for status in empty
        ]

    def read_json(self, name: str) -> dict:
        """Read a record from a small JSON file."""
        stream = self._files.open(self._new_path(self.child(name)))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, record: Mapping) -> None:
        """Stage and publish a record as a small JSON file, failing if the file already exists."""
        staging_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._new_path(self.child(staging_name)), False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        self.publish(staging_name, name)

    def publish(self, staging_name: str, name: str) -> None:
        """Commit a staged file or folder with a single rename, failing if the target exists."""
        source = self._new_path(self.child(staging_name))
        target = self._new_path(self.child(name))
        if self.contains(name):
            raise FileExistsError(
                f"another writer has already published {self.child(name)}"
            )
        if not self._files.rename(source, target):
            raise OSError(f"could not publish {self.child(name)}")

    def _matches(self, pattern: str) -> Sequence:
        return self._files.globStatus(self._new_path(self.child(pattern))) or []
