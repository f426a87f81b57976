"""Read downloaded files from the landing zone into landing tables.

Each feed directory has one subdirectory per series, ticker or index, with one file per download:
``prices/XYZ/monday.csv``. A file's modification time is used as its fetch time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotide.schemas import INPUT_TABLES
from macrotide.storage.files import Folder

# Landing zone subdirectory for each feed.
FEED_FOLDERS = {
    "macro_extracts": "macro",
    "price_extracts": "prices",
    "constituent_pages": "constituents",
}
_UNIVERSE_FILE = "symbol_universe.json"


def read_landed(spark: SparkSession, landing: str, name: str) -> DataFrame:
    """Read a feed from the landing zone using the schema of the input table with the same name.

    The symbol universe is a JSON Lines file with a ``sector`` and its ``tickers`` on each line.
    """
    schema = INPUT_TABLES[name]
    if name == "symbol_universe":
        return spark.read.schema(schema).json(
            f"{landing}/{_UNIVERSE_FILE}", mode="FAILFAST"
        )
    folder = Folder(spark, f"{landing}/{FEED_FOLDERS[name]}")
    # Unlike the text reader, binaryFile does not require the whole file to be valid UTF-8.
    files = spark.read.format("binaryFile").load(folder.path, recursiveFileLookup=True)
    # Spark's readers skip zero-byte files. Add them back so they are reported as failed downloads.
    if empty_files := folder.empty_files("*/[^._]*"):
        metadata = spark.createDataFrame(empty_files, "path string, millis bigint")
        empty_file_rows = metadata.select(
            "path", F.timestamp_millis("millis"), F.lit(0), F.lit(b"")
        )
        files = files.union(empty_file_rows)
    return files.select(
        F.xxhash64("path"),
        F.element_at(F.split("path", "/"), -2),
        "modificationTime",
        F.make_valid_utf8(F.col("content").cast("string")),
    ).toDF(*schema.names)
