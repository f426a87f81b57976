"""Scratch folders on shared storage that all executors can access and that survive executor loss."""

import atexit
import functools
import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from macrotide.storage.files import Folder

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new path under the shared folder that the session names in ``spark.checkpoint.dir``."""
    return f"{_shared_folder(spark).rstrip('/')}/macrotide-{purpose}-{uuid.uuid4().hex}"


def working_folder(spark: SparkSession, purpose: str) -> Folder:
    """Create a folder at a new ``scratch_path`` that is deleted on application exit."""
    folder = Folder(spark, scratch_path(spark, purpose))
    folder.create_until_exit()
    return folder


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a scratch folder and read it back, truncating its lineage."""
    spark = df.sparkSession
    path = working_folder(spark, purpose).child("rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(_SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {_SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _local_temp_folder()


@functools.cache
def _local_temp_folder() -> str:
    """Return a per-process temp folder for local sessions with no shared folder configured."""
    folder = tempfile.mkdtemp(prefix="macrotide-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return Path(folder).as_uri()
