"""Append-only Parquet tables, stored as one folder per load."""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from macrotide.schemas import conform_to_schema
from macrotide.session import table_codec
from macrotide.sources.tables import scan_parquet, stream_parquet
from macrotide.storage.files import Folder

_LOAD_PREFIX = "load-"


def new_load_id() -> str:
    """Generate a unique load ID."""
    return uuid.uuid4().hex


class LoadTable:
    """An append-only table with atomic, idempotent loads.

    Each load is written to a hidden staging folder and then renamed. An interrupted write exposes
    no rows, and a retry with the same load ID cannot create duplicates.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema

    def append(self, df: DataFrame, load_id: str | None = None) -> DataFrame:
        """Append ``df`` unless the load ID already exists, and return the stored load."""
        name = _LOAD_PREFIX + (load_id or new_load_id())
        if not re.fullmatch(r"[\w.-]+", name):
            raise ValueError(
                f"a load id takes only letters, digits, '.', '_' and '-': {load_id!r}"
            )
        if not self._folder.contains(name):
            staging_name = f"_draft-{new_load_id()}"
            writer = conform_to_schema(df, self._schema).write
            writer.parquet(
                self._folder.child(staging_name), compression=table_codec(self._spark)
            )
            self._folder.publish(staging_name, name)
        return self._scan(self._folder.child(name))

    def load_ids(self) -> list[str]:
        """Return the sorted IDs of all committed loads."""
        return [
            name.removeprefix(_LOAD_PREFIX)
            for name in self._folder.names(f"{_LOAD_PREFIX}*")
        ]

    def read(self, load_ids: Sequence[str] | None = None) -> DataFrame:
        """Read the given loads, or all committed loads by default."""
        if load_ids is not None:
            return self._scan(
                *(self._folder.child(_LOAD_PREFIX + load_id) for load_id in load_ids)
            )
        has_loads = self._folder.last_name(f"{_LOAD_PREFIX}*")
        return self._scan(self._folder.path) if has_loads else self._scan()

    def read_loads(self, id_prefix: str) -> DataFrame:
        """Read the loads whose ID starts with ``id_prefix``."""
        names = self._folder.names(f"{_LOAD_PREFIX}{id_prefix}*")
        return self._scan(*map(self._folder.child, names))

    def stream(self) -> DataFrame:
        """Read existing and future loads as a stream."""
        self._folder.create()
        return stream_parquet(self._spark, self._folder.path, self._schema)

    def _scan(self, *paths: str) -> DataFrame:
        return scan_parquet(self._spark, paths, self._schema)
