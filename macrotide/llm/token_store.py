"""Storage for a corpus as one token id sequence, in compressed binary shards with a chunk index.

``shards/`` contains one file per range of document ids. Each file is a series of chunks (see
``planes``), all but the last with the same number of ids. ``index/`` is a Parquet table with one
row per chunk, recording its file offset, its global token offset and the documents starting in it.

Each task attempt writes its own file, and only files referenced by the index belong to the store.
Spark commits the index last, so failed or retried tasks do not affect the data.
"""

import itertools
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from macrotide.llm.batches import cache_per_worker, slice_texts
from macrotide.llm.columns import text_or_empty
from macrotide.llm.encoders import Encoder
from macrotide.llm.planes import (
    BIT_PLANES,
    BYTE_PLANES,
    TOKEN_ID_DTYPE,
    pack_chunk,
    read_chunk,
)
from macrotide.llm.word_cache import TOKEN_IDS_TYPE, TOKENIZATION_BATCH_BYTES
from macrotide.schemas import BIGINT, STRING, columns
from macrotide.storage.files import Folder
from macrotide.storage.scratch import materialize

_INDEX_SCHEMA = columns(
    file=STRING,
    byte_offset=BIGINT,
    n_bytes=BIGINT,
    start=BIGINT,
    n_ids=BIGINT,
    documents=ArrayType(columns(doc_id=BIGINT, offset=BIGINT, n_tokens=BIGINT)),
)


class TokenStore:
    """A token store at a path all executors can access via PyArrow: a mount, HDFS, S3 or GCS."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._shards = Folder(spark, self._folder.child("shards"))

    def write(
        self,
        documents: DataFrame,
        make_encoder: Callable[[], Encoder],
        end_id: int,
        chunk_ids: int = 2**16,
        planes: int = BYTE_PLANES,
    ) -> "TokenStore":
        """Tokenize each text, append ``end_id`` and write the ids in ascending ``doc_id`` order.

        Null or empty text is stored as just ``end_id``. Duplicate rows are all stored, rows with
        the same id are ordered by a hash of their text, and null ids sort last. An existing store
        is never overwritten.
        """
        if planes not in (BYTE_PLANES, BIT_PLANES) or chunk_ids < 1:
            raise ValueError(
                "a chunk takes at least one id, in byte planes or bit planes"
            )
        if self._folder.contains("index"):
            raise FileExistsError(f"{self._folder.path} already holds a token store")
        self._shards.create()
        shards_uri = self._shards.uri()
        get_encoder = cache_per_worker(self._spark, make_encoder)

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            blocks = _pack_blocks(
                _encode_batches(batches, get_encoder(), end_id), chunk_ids
            )
            return _write_shard(shards_uri, blocks, planes)

        sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
        texts = documents.select(
            F.col("doc_id").cast(BIGINT), text_or_empty().alias("text")
        )
        sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        chunks = materialize(
            sorted_texts.mapInArrow(write_shard, _INDEX_SCHEMA), "chunks"
        )
        _with_global_offsets(chunks).write.parquet(self._folder.child("index"))
        return self

    def index(self) -> DataFrame:
        """Read the index, one row per chunk. ``start`` is the chunk's global token offset."""
        return self._spark.read.schema(_INDEX_SCHEMA).parquet(
            self._folder.child("index")
        )

    def read(
        self, start: int = 0, stop: int | None = None, packed: bool = False
    ) -> DataFrame:
        """Read the documents starting at token offsets in ``[start, stop)``, or all by default.

        Returns ``doc_id``, ``start`` and ``ids``, including the end id. If ``packed``, the ids are
        little-endian uint32 bytes. Only the chunks containing those documents are read.
        """
        shards_uri = self._shards.uri()

        def read_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                row.as_py() for batch in batches for row in batch.to_struct_array()
            )
            for name, file_chunks in itertools.groupby(
                chunks, key=lambda chunk: chunk["file"]
            ):
                fs, shards_dir = _resolve_filesystem(shards_uri)
                with fs.open_input_file(f"{shards_dir}/{name}") as file:
                    yield from (
                        _read_chunk_documents(file, chunk, packed)
                        for chunk in file_chunks
                    )

        def is_in_range(document):
            position = F.col("start") + document["offset"]
            return (
                position >= start if stop is None else position.between(start, stop - 1)
            )

        chunks = self.index().withColumn(
            "documents", F.filter("documents", is_in_range)
        )
        # Set the partition count explicitly: the index is tiny relative to the data it points to.
        num_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        partitioned = chunks.where(F.size("documents") > 0).repartitionByRange(
            num_partitions, "start"
        )
        output_schema = (
            f"doc_id bigint, start bigint, ids {'binary' if packed else 'array<int>'}"
        )
        return partitioned.sortWithinPartitions("start").mapInArrow(
            read_documents, output_schema
        )


def _encode_batches(
    batches: Iterable[pa.RecordBatch], encode: Encoder, end_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in batches:
        for row_slice in slice_texts(batch["text"], TOKENIZATION_BATCH_BYTES):
            ids = encode(batch["text"][row_slice])
            ends = np.cumsum(ids.value_lengths().to_numpy())
            terminated_ids = np.insert(ids.flatten().to_numpy(), ends, end_id)
            boundaries = (ends + np.arange(1, len(ends) + 1))[:-1]
            yield from zip(
                batch["doc_id"][row_slice].to_pylist(),
                np.split(terminated_ids, boundaries),
            )


def _pack_blocks(
    documents: Iterable[tuple[int | None, np.ndarray]], block_size: int
) -> Iterator[tuple[np.ndarray, list[dict]]]:
    """Pack token ids into fixed-size blocks, yielding each with the documents that start in it."""
    block = np.empty(block_size, TOKEN_ID_DTYPE)
    offset = 0
    doc_entries = []
    for doc_id, ids in documents:
        doc_entries.append({"doc_id": doc_id, "offset": offset, "n_tokens": len(ids)})
        while len(ids):
            n_to_copy = min(len(ids), block_size - offset)
            block[offset : offset + n_to_copy], ids = ids[:n_to_copy], ids[n_to_copy:]
            offset += n_to_copy
            if offset == block_size:
                yield block, doc_entries
                block = np.empty(block_size, TOKEN_ID_DTYPE)
                offset = 0
                doc_entries = []
    if offset:
        yield block[:offset], doc_entries


def _write_shard(
    shards_uri: str, blocks: Iterator[tuple[np.ndarray, list[dict]]], planes: int
) -> Iterator[pa.RecordBatch]:
    """Write a task's blocks to a new shard and yield index rows with shard-relative offsets."""
    first_block = next(blocks, None)
    if first_block is None:
        return
    name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.planes"
    (fs, shards_dir), schema, start = (
        _resolve_filesystem(shards_uri),
        to_arrow_schema(_INDEX_SCHEMA),
        0,
    )
    with fs.open_output_stream(f"{shards_dir}/{name}") as file:
        for ids, documents in itertools.chain([first_block], blocks):
            chunk = pack_chunk(ids, planes)
            row = name, file.tell(), len(chunk), start, len(ids), documents
            file.write(chunk)
            start += len(ids)
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row))], schema)


def _with_global_offsets(chunks: DataFrame) -> DataFrame:
    """Offset each ``start`` by the token count of earlier files. The window has one row per file."""
    sizes = chunks.groupBy("file").agg(F.sum("n_ids").alias("size"))
    base_offset = F.sum("size").over(Window.orderBy("file")) - F.col("size")
    joined = chunks.join(sizes.select("file", base_offset.alias("base")), "file")
    return joined.withColumn("start", F.col("base") + F.col("start")).select(
        *_INDEX_SCHEMA.names
    )


def _read_chunk_documents(file: BinaryIO, chunk: dict, packed: bool) -> pa.RecordBatch:
    """Read the documents that start in a chunk. The last one may extend into later chunks."""
    spans = [
        (doc["offset"], doc["offset"] + doc["n_tokens"]) for doc in chunk["documents"]
    ]
    file.seek(chunk["byte_offset"])
    chunk_count = -(-spans[-1][1] // chunk["n_ids"])
    ids = np.concatenate([read_chunk(file) for _ in range(chunk_count)]).view("<i4")
    sequences = [ids[begin:end] for begin, end in spans]
    return pa.record_batch(
        {
            "doc_id": pa.array(
                [doc["doc_id"] for doc in chunk["documents"]], pa.int64()
            ),
            "start": pa.array(
                [chunk["start"] + begin for begin, _ in spans], pa.int64()
            ),
            "ids": (
                pa.array([seq.tobytes() for seq in sequences])
                if packed
                else pa.array(sequences, TOKEN_IDS_TYPE)
            ),
        }
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
