"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

The hash tables' bit masks follow Pagh, "Locality-sensitive hashing without false negatives" (2016).
Each bit position is assigned a non-zero vector of ``radius + 1`` bits. Each such vector defines a
mask of the positions whose assigned vector has an odd dot product with it. For any ``radius``
positions, some vector is orthogonal to all of their vectors, so two fingerprints that differ only
at those positions are equal under its mask.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide.llm.batches import limit_arrow_batch_size, iter_utf8_bytes
from macrotide.llm.columns import document_key, text_or_empty
from macrotide.llm.sparse_join import split_by_keys
from macrotide.operators.components import connected_components
from macrotide.operators.frames import union_all
from macrotide.operators.joins import join_lookup
from macrotide.storage.scratch import materialize

_SEED = 42
_BITS = 64
_SHINGLE_BATCH_SIZE = 2**15
_BUCKET_KEY = ["mask", "bucket"]


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    bucket_limit: int = 128,
) -> DataFrame:
    """Return each row's ``doc_id``, signed ``fingerprint`` and ``component_id``.

    Fingerprints are connected if their Hamming distance is at most ``radius``, and each component
    is labelled with its smallest id. Null and empty texts have fingerprint zero and are matched
    like any other. Duplicate rows are all returned. A row with a null id can connect other rows
    but does not supply the component id. ``bucket_limit`` only bounds the work per bucket and has
    no effect on the result.
    """
    clustered = _with_components(documents, shingle_words, radius, bucket_limit)
    return clustered.select(
        "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    bucket_limit: int = 128,
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component, the one with the smallest id."""
    clustered = _with_components(documents, shingle_words, radius, bucket_limit)
    is_canonical = F.bool_or(F.col("key") == F.col("first")).alias("stays")
    key_stats = clustered.groupBy("key").agg(is_canonical, F.count("*").alias("rows"))
    duplicate_keys = materialize(
        key_stats.filter(~F.col("stays") | (F.col("rows") > 1)), "near-copies"
    )

    keyed_documents = documents.select(
        document_key().alias("key"), F.struct("*").alias("document")
    )
    candidates, unmatched = split_by_keys(keyed_documents, duplicate_keys, "key")
    deduplicated = candidates.dropDuplicates(["key"]).join(
        duplicate_keys.filter("NOT stays"), "key", "left_anti"
    )
    return deduplicated.unionByName(unmatched).select("document.*")


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of non-null text.

    Text is split on ASCII whitespace, with A to Z lowercased. A bit is set if it is set in the
    XXH64 of more than half the shingles, including duplicates. Text shorter than
    ``shingle_words`` words is treated as a single shingle.
    """

    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _fingerprint(utf8, shingle_words) for utf8 in iter_utf8_bytes(texts)
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return fingerprint(text)


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build signed masks so that any ``radius`` bits outside ``base_mask`` are clear in some mask.

    Every mask includes the bits of ``base_mask`` and about half of the remaining bits.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(_BITS) if not base_mask >> bit & 1]
    bit_values = [-(2**bit) if bit == _BITS - 1 else 2**bit for bit in free_bits]
    assignments = list(zip(bit_values, itertools.cycle(vectors)))
    return [
        base_mask
        + sum(
            value
            for value, bit_vector in assignments
            if (bit_vector & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def build_fingerprint_edges(
    fingerprints: DataFrame, radius: int, bucket_limit: int
) -> DataFrame:
    """Build ``left``, ``right`` edges between distinct fingerprints.

    The edges produce the same connected components as the full set of pairs within ``radius``.
    Buckets larger than ``bucket_limit`` are split again with covering masks over their unmasked
    bits. This loses no pairs, and terminates because the number of unmasked bits bounds bucket size.
    """
    if bucket_limit < 2**radius:
        raise ValueError(f"bucket_limit must be at least {2**radius} for this radius")
    pending = fingerprints.withColumn("mask", F.lit(0))
    masks = [0]
    completed = []
    while masks:
        entries = _expand_to_buckets(pending, masks, radius)
        sizes = entries.groupBy(*_BUCKET_KEY).count()
        oversized = materialize(
            sizes.filter(F.col("count") > bucket_limit), "crowded-buckets"
        )
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        completed.append(entries.join(oversized, _BUCKET_KEY, "left_anti"))
        pending = entries.join(oversized, _BUCKET_KEY, "left_semi")
    buckets = (
        union_all(completed)
        .repartition(*_BUCKET_KEY)
        .sortWithinPartitions(*_BUCKET_KEY)
    )

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Carry over the tail of each batch so that buckets spanning batches are compared in full.
        rows = np.empty((0, 3), np.int64)
        for batch in batches:
            batch_rows = np.column_stack(
                [batch[name] for name in (*_BUCKET_KEY, "fingerprint")]
            )
            rows = np.concatenate([rows[-bucket_limit:], batch_rows])
            yield pa.record_batch(
                _to_star_edges(*_find_near_pairs(rows, radius)), names=["left", "right"]
            )

    return buckets.mapInArrow(generate_edges, "left bigint, right bigint").distinct()


def _with_components(
    documents: DataFrame, shingle_words: int, radius: int, bucket_limit: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and its component's canonical key (``first``)."""
    limit_arrow_batch_size(documents.sparkSession)
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprints = materialize(
        documents.select(document_key().alias("key"), fingerprint), "simhashes"
    )
    rank = F.struct(F.col("key.doc_id").isNull(), F.col("key"))
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(rank).alias("rank")), "simhashes"
    )

    edges = build_fingerprint_edges(nodes.select("fingerprint"), radius, bucket_limit)
    parents = connected_components(materialize(edges, "links"), "left", "right")
    with_roots = nodes.join(
        parents.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = with_roots.withColumn("root", F.coalesce("parent", "fingerprint"))
    canonical_keys = with_roots.groupBy("root").agg(F.min("rank")["key"].alias("first"))
    components = join_lookup(with_roots, canonical_keys, "root").select(
        "fingerprint", "first"
    )
    return fingerprints.join(components, "fingerprint")


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        itertools.islice(words, i, None) for i in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), itertools.repeat(_SEED)
    )
    bit_counts = np.zeros(_BITS, np.int64)
    shingle_count = 0
    while len(
        batch := np.fromiter(itertools.islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")
    ):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(0, dtype=np.uint16)
        )
        shingle_count += len(batch)
    return np.packbits(2 * bit_counts > shingle_count).tobytes()


def _expand_to_buckets(df: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Explode each row into one bucket per refinement of its mask, which must be in ``masks``."""
    refined_masks = (
        F.when(
            F.col("mask") == mask,
            F.lit(build_covering_masks(radius, mask)).cast("array<bigint>"),
        )
        for mask in masks
    )
    entries = df.select(
        "fingerprint", F.explode(F.coalesce(*refined_masks)).alias("mask")
    )
    return entries.withColumn("bucket", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _find_near_pairs(rows: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Find same-bucket fingerprint pairs within ``radius``. Rows must be sorted by bucket."""
    masks, buckets, fingerprints = rows.T
    lefts = [fingerprints[:0]]
    rights = [fingerprints[:0]]
    idx = np.arange(len(rows))
    for offset in itertools.count(1):
        idx = idx[idx + offset < len(rows)]
        idx = idx[
            (buckets[idx] == buckets[idx + offset])
            & (masks[idx] == masks[idx + offset])
        ]
        if not len(idx):
            break
        match_idx = idx[
            np.bitwise_count(
                (fingerprints[idx] ^ fingerprints[idx + offset]).view(np.uint64)
            )
            <= radius
        ]
        lefts.append(fingerprints[match_idx])
        rights.append(fingerprints[match_idx + offset])
    return np.concatenate(lefts), np.concatenate(rights)


def _to_star_edges(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Reduce pairs to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(0), roots[endpoints].min(0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_non_root = nodes[roots] != nodes
    return [nodes[is_non_root], nodes[roots[is_non_root]]]
