"""Incremental exact deduplication of Parquet files with Structured Streaming.

Each document is hashed once, when its file is ingested. A streaming aggregation without a watermark
then keeps one entry per digest in RocksDB indefinitely: the canonical (retained) document's id, its
locator (file and row), and the digest's occurrence count. No text is stored in the state. When a
digest repeats, both texts are fetched by their locators and compared in full.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from macrotide.llm.columns import ascii_lower, text_or_empty
from macrotide.operators.frames import empty_frame
from macrotide.operators.joins import join_lookup
from macrotide.schemas import BIGINT, STRING, columns
from macrotide.session import ROCKSDB_STATE_SETTINGS, overridden
from macrotide.sources.tables import scan_parquet, stream_parquet
from macrotide.storage.files import Folder
from macrotide.storage.scratch import materialize, working_folder

_DOCUMENT_SCHEMA = columns(doc_id=BIGINT, text=STRING)
_OCCURRENCE_SCHEMA = columns(digest=STRING, doc_id=BIGINT, file=STRING, row=BIGINT)
_LOCATOR_COLUMNS = ["file", "row"]

# A run usually has one micro-batch, so unload each partition's state store after it commits.
_STATE_STORE_CONFIG = {
    **ROCKSDB_STATE_SETTINGS,
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}

# Duplicate groups are salted into buckets of about this size, each joined to the canonical text.
_DUPLICATES_PER_SALT = 64


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the text's UTF-8 bytes as lowercase hex."""
    return F.sha2(text, 256)


class DigestIndex:
    """Deduplication state for the documents in ``source``, a Parquet file or directory.

    Texts are duplicates if they match after ASCII lowercasing, with null treated as empty. State is
    stored under ``path``, which must be accessible to all executors. Files may be added to
    ``source`` at any time but must not be modified. The state partition count is fixed to the
    session's shuffle partition count at the first ``catch_up``, so size it for the expected corpus.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        path: str,
        digest: Callable[[Column], Column] = sha256,
    ):
        self._spark = spark
        self._source = source.rstrip("/")
        self._folder = Folder(spark, path)
        self._digest = digest

    def catch_up(self) -> "DigestIndex":
        """Ingest files added since the last call, resuming any interrupted run."""
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        parent, slash, name = self._source.rpartition("/")
        documents = stream_parquet(
            self._spark, f"{parent}{slash}{{{name}}}", _DOCUMENT_SCHEMA
        )
        digest = self._digest(ascii_lower(text_or_empty()))
        occurrences = documents.select(
            digest.alias("digest"), "doc_id", *_row_locator(documents)
        )
        log_path = self._folder.child("sightings")
        self._drain(
            occurrences.writeStream.format("parquet").option("path", log_path),
            "arrivals",
        )

        entries = _aggregate_occurrences(
            stream_parquet(self._spark, log_path, _OCCURRENCE_SCHEMA), "digest"
        )
        self._drain(entries.writeStream.format("noop").outputMode("update"), "index")
        return self

    def entries(self) -> DataFrame:
        """Return each ``digest``, its count (``copies``) and canonical id/locator (``keeper``)."""
        if not self._folder.last_name("index/commits/[0-9]*"):
            return _aggregate_occurrences(
                empty_frame(self._spark, _OCCURRENCE_SCHEMA), "digest"
            )
        state = self._spark.read.format("statestore").load(self._folder.child("index"))
        return state.select("key.*", "value.*").toDF("digest", "keeper", "copies")

    def decisions(self) -> DataFrame:
        """Return one row per ingested document, including dropped duplicates.

        The columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and the
        locator ``file``, ``row``. Each duplicate group keeps exactly one row: the one with the
        largest id (nulls sort lowest), with ties going to the last by file and row. Different texts
        with the same digest (hash collisions) form separate groups.
        """
        repeated_digests = self.entries().filter(F.col("copies") > 1)
        occurrences = materialize(
            join_lookup(self._sightings(), repeated_digests, "digest", "left"),
            "sightings",
        )
        collisions = self._collisions(occurrences.filter(F.col("copies").isNotNull()))
        collision_counts = collisions.groupBy("digest").agg(
            F.count("*").alias("strays")
        )
        collision_groups = join_lookup(
            collisions, _aggregate_occurrences(collisions, "text"), "text"
        ).select(*_LOCATOR_COLUMNS, F.struct("keeper", "copies").alias("own"))
        current_row = F.struct("doc_id", *_LOCATOR_COLUMNS)
        canonical_row = F.coalesce("own.keeper", "keeper", current_row)
        verified_count = F.col("copies") - F.coalesce("strays", F.lit(0))
        with_collision_counts = join_lookup(
            occurrences, collision_counts, "digest", "left"
        )
        return with_collision_counts.join(
            collision_groups, _LOCATOR_COLUMNS, "left"
        ).select(
            "doc_id",
            canonical_row["doc_id"].alias("keep_id"),
            F.coalesce("own.copies", verified_count, F.lit(1)).alias("group_size"),
            (canonical_row == current_row).alias("kept"),
            "digest",
            *_LOCATOR_COLUMNS,
        )

    def _collisions(self, candidates: DataFrame) -> DataFrame:
        """Return candidates that differ from their digest's canonical text, with their ``text``."""
        source_rows = _fetch_rows(
            scan_parquet(self._spark, [self._source], _DOCUMENT_SCHEMA), candidates
        )
        text = ascii_lower(F.coalesce("document.text", F.lit("")))
        candidate_texts = source_rows.select(
            *_LOCATOR_COLUMNS, text.alias("text")
        ).join(candidates, _LOCATOR_COLUMNS)
        candidate_texts = materialize(candidate_texts, "hits")
        if candidate_texts.count() != candidates.count():
            raise RuntimeError(
                f"files in {self._source} have changed since they were taken in"
            )

        n_salts = F.ceil(F.col("copies") / _DUPLICATES_PER_SALT)
        canonical_texts = candidate_texts.filter(
            F.col("keeper") == F.struct("doc_id", *_LOCATOR_COLUMNS)
        ).select(
            "digest",
            F.col("text").alias("kept_text"),
            F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("salt"),
        )
        salted = candidate_texts.withColumn(
            "salt", F.pmod(F.xxhash64(*_LOCATOR_COLUMNS), n_salts)
        )
        collisions = salted.join(canonical_texts, ["digest", "salt"]).filter(
            "text != kept_text"
        )
        return materialize(
            collisions.select(*_OCCURRENCE_SCHEMA.names, "text"), "collisions"
        )

    def _sightings(self) -> DataFrame:
        return scan_parquet(
            self._spark, [self._folder.child("sightings")], _OCCURRENCE_SCHEMA
        )

    def _drain(self, writer: DataStreamWriter, checkpoint_name: str) -> None:
        writer = writer.option(
            "checkpointLocation", self._folder.child(checkpoint_name)
        )
        with overridden(self._spark, _STATE_STORE_CONFIG):
            query = writer.trigger(availableNow=True).start()
        query.awaitTermination()


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate documents with a ``DigestIndex``, preserving all columns.

    DataFrame rows have no locators, so they are first staged as Parquet in the shared directory.
    """
    spark = documents.sparkSession
    staging_path, state_path = map(
        working_folder(spark, "exact-dedup").child, ["landed", "state"]
    )
    documents.withColumn("doc_id", F.col("doc_id").cast(BIGINT)).write.parquet(
        staging_path
    )
    decisions = DigestIndex(spark, staging_path, state_path).catch_up().decisions()
    return _fetch_rows(
        spark.read.parquet(staging_path), decisions.filter("kept")
    ).select("document.*")


def _aggregate_occurrences(occurrences: DataFrame, key: str) -> DataFrame:
    return occurrences.groupBy(key).agg(
        F.max(F.struct("doc_id", *_LOCATOR_COLUMNS)).alias("keeper"),
        F.count("*").alias("copies"),
    )


def _row_locator(source_df: DataFrame) -> list[Column]:
    metadata = source_df.metadataColumn("_metadata")
    return [metadata["file_path"].alias("file"), metadata["row_index"].alias("row")]


def _fetch_rows(source_df: DataFrame, locators: DataFrame) -> DataFrame:
    """Fetch rows from a file scan by locator, each as a ``document`` struct plus its locator.

    Locators are packed into bitmaps with one bit per row. Spark broadcasts them as long as their
    estimated size is small enough, which avoids shuffling the text.
    """
    block = F.shiftright("row", 6).alias("run")
    row_mask = F.expr("shiftleft(1L, int(row % 64))")
    bitmaps = locators.groupBy("file", block).agg(F.bit_or(row_mask).alias("bits"))
    rows = source_df.select(
        F.struct("*").alias("document"), *_row_locator(source_df)
    ).select("*", block)
    matched = rows.join(materialize(bitmaps, "locators"), ["file", "run"])
    return matched.filter(F.col("bits").bitwiseAND(row_mask) != 0).select(
        "document", *_LOCATOR_COLUMNS
    )
