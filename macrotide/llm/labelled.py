"""Labelled training examples, partitioned into blocks for distributed classifier training.

Block size is bounded and the block count grows with the input. Tasks compute statistics one block
at a time and Spark aggregates them, so nothing larger than a model is collected to the driver.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide.llm.batches import (
    apply_in_batches,
    limit_arrow_batch_size,
    release_memory,
    get_utf8_buffers,
)
from macrotide.llm.columns import text_or_empty
from macrotide.llm.sparse_join import split_by_keys
from macrotide.operators.joins import join_lookup
from macrotide.session import overridden
from macrotide.storage.scratch import materialize

_BLOCK_TEXTS = 2048
_BLOCK_BYTES = 8 * 2**20

# (keys, values): unique integer keys and a matrix with one row per key.
KeyedArrays = tuple[np.ndarray, np.ndarray]
Aggregates = Sequence[Callable[[str], Column]]
FeatureExtractor = Callable[[pa.Array], np.ndarray]


@dataclass(frozen=True)
class Sample:
    """An in-memory block of examples with the same training interface as ``Examples``.

    ``inputs`` holds full texts or one feature vector per text, and ``labels`` are booleans. The
    ``weights`` of a text sum to 1 across the blocks that contain it.
    """

    inputs: pa.Array | np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    n_blocks = 1

    @property
    def counts(self) -> tuple[int, int]:
        """The number of texts with label 0 and with label 1."""
        return int((~self.labels).sum()), int(self.labels.sum())

    def described(self, feature_extractor: FeatureExtractor) -> "Sample":
        """Return a copy with each text replaced by its feature vector."""
        return replace(self, inputs=apply_in_batches(feature_extractor, self.inputs))

    def total(self, compute_stats: Callable[["Sample"], np.ndarray]) -> np.ndarray:
        """Apply ``compute_stats`` to this block and return the resulting vector."""
        return compute_stats(self)

    def by_key(
        self, compute_stats: Callable[["Sample"], KeyedArrays], aggregates: Aggregates
    ) -> KeyedArrays:
        """Apply ``compute_stats`` to this block. Keys are unique, so no aggregation is needed."""
        return compute_stats(self)


@dataclass(frozen=True)
class Examples:
    """A distributed training set with one row per block, plus text counts for labels 0 and 1."""

    blocks: DataFrame
    n_blocks: int
    counts: tuple[int, int]

    def has_both_labels(self) -> bool:
        """Return whether both classes are present, as training requires."""
        return all(self.counts)

    def described(self, feature_extractor: FeatureExtractor) -> "Examples":
        """Return a materialized copy with each text replaced by its feature vector."""

        @F.arrow_udf("array<binary>")
        def extract_features(blocks: pa.Array) -> pa.Array:
            rows = [
                _serialize_features(feature_extractor, texts.values) for texts in blocks
            ]
            return pa.array(rows, pa.list_(pa.binary()))

        return replace(
            self,
            blocks=_materialize_blocks(
                self.blocks.withColumn("input", extract_features("input"))
            ),
        )

    def total(self, compute_stats: Callable[[Sample], np.ndarray]) -> np.ndarray:
        """Sum ``compute_stats`` over all blocks. Its vectors must all have the same length."""

        def compute_indexed_stats(block: Sample) -> KeyedArrays:
            vector = compute_stats(block)
            return np.arange(len(vector)), vector[:, None]

        return self.by_key(compute_indexed_stats, [F.sum])[1][:, 0]

    def by_key(
        self, compute_stats: Callable[[Sample], KeyedArrays], aggregates: Aggregates
    ) -> KeyedArrays:
        """Apply ``compute_stats`` to each block, then aggregate and sort the results by key.

        ``aggregates`` has one function per value column. Key cardinality must be bounded.
        """
        value_cols = [f"value_{i}" for i in range(len(aggregates))]

        def compute_partition_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    keys, values = compute_stats(_block_to_sample(row))
                    columns = [keys.astype(np.int64), *values.astype(np.float64).T]
                    yield pa.record_batch(columns, ["key", *value_cols])
                release_memory()

        schema = ", ".join(["key bigint", *(f"{name} double" for name in value_cols)])
        agg_exprs = (
            aggregate(name).alias(name)
            for aggregate, name in zip(aggregates, value_cols)
        )
        aggregated_df = (
            self.blocks.mapInArrow(compute_partition_stats, schema)
            .groupBy("key")
            .agg(*agg_exprs)
        )
        table = aggregated_df.toArrow().sort_by("key")
        return table["key"].to_numpy(), np.column_stack(
            [table[name].to_numpy() for name in value_cols]
        )


def of_leading_row(column: str) -> Column:
    """Return a ``by_key`` aggregate that takes ``column`` from the row with the max ``value_0``."""
    return F.max_by(column, "value_0")


def build_labelled_examples(
    documents: DataFrame,
    labels: DataFrame,
    feature_extractor: FeatureExtractor | None = None,
    block_texts: int = _BLOCK_TEXTS,
    block_bytes: int = _BLOCK_BYTES,
) -> Examples:
    """Partition the labelled texts, or their features, into blocks that each contain both labels.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1 are ignored. Texts
    are deduplicated, and conflicting labels resolve to 1. A block holds about ``block_texts`` texts
    or ``block_bytes`` bytes, but at least a few dozen texts. Examples of a class too rare to cover
    every block are replicated and down-weighted. Block assignment and ordering use a hash of the
    text, so they are independent of ids and input partitioning.
    """
    limit_arrow_batch_size(documents.sparkSession)
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1)).select("doc_id", "label").distinct()
    )
    text = text_or_empty()
    texts = documents.select(
        "doc_id", F.xxhash64(text).alias("hash"), text.alias("input")
    )
    text_sizes = texts.select("doc_id", "hash", F.octet_length("input").alias("size"))
    grouped_by_text = join_lookup(text_sizes, valid_labels, "doc_id").groupBy(
        "hash", "size"
    )
    label = F.col("label").cast("boolean")
    deduped_df = grouped_by_text.agg(
        F.min("doc_id").alias("doc_id"), F.max(label).alias("label")
    )
    deduped_df = materialize(deduped_df, "labelled")
    *counts, total_bytes = deduped_df.agg(
        F.count_if(~label), F.count_if(label), F.sum("size")
    ).first()

    # Hash each class into buckets averaging at least 32 texts to avoid empty buckets.
    target_blocks = math.ceil(
        max(sum(counts) / block_texts, (total_bytes or 0) / block_bytes)
    )
    buckets_per_label = [max(1, min(target_blocks, count // 32)) for count in counts]
    n_blocks = max(buckets_per_label)
    n_buckets = F.when(label, buckets_per_label[1]).otherwise(buckets_per_label[0])
    block_ids = F.sequence(
        F.pmod("hash", n_buckets).cast("int"), F.lit(n_blocks - 1), n_buckets
    )

    inputs, _ = split_by_keys(texts, deduped_df, "doc_id")
    if feature_extractor:

        @F.arrow_udf("binary")
        def extract_features(texts: pa.Array) -> pa.Array:
            return pa.array(_serialize_features(feature_extractor, texts), pa.binary())

        inputs = inputs.withColumn("input", extract_features("input"))
    example = F.struct("hash", "input", "label", "weight")
    blocks = (
        inputs.join(deduped_df, ["doc_id", "hash"])
        .withColumns({"weight": 1 / F.size(block_ids), "block": F.explode(block_ids)})
        .repartitionById(n_blocks, "block")
        .groupBy("block")
        .agg(F.sort_array(F.collect_set(example)).alias("examples"))
        .select("examples.input", "examples.label", "examples.weight")
    )
    return Examples(_materialize_blocks(blocks), n_blocks, tuple(counts))


def _materialize_blocks(blocks: DataFrame) -> DataFrame:
    """Write one file per block, because Parquet readers and writers buffer many rows per file."""
    with overridden(blocks.sparkSession, {"spark.sql.files.maxRecordsPerFile": "1"}):
        return materialize(blocks, "examples")


def _serialize_features(
    feature_extractor: FeatureExtractor, texts: pa.Array
) -> list[bytes]:
    release_memory()
    return [
        row.tobytes()
        for row in apply_in_batches(feature_extractor, texts).astype(np.float64)
    ]


def _block_to_sample(block: pa.StructScalar) -> Sample:
    inputs, labels, weights = (
        block[name].values for name in ("input", "label", "weight")
    )
    if inputs.type in (pa.binary(), pa.large_binary()):
        inputs = get_utf8_buffers(inputs)[0].view(np.float64).reshape(len(labels), -1)
    return Sample(inputs, labels.to_numpy(zero_copy_only=False), weights.to_numpy())
