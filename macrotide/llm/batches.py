"""Utilities for processing Arrow text batches in Python tasks with bounded memory."""

import itertools
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import macrotide

# Pickle functions by value so the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(macrotide)

T = TypeVar("T")

# Scoring allocates arrays many times larger than the input text, and they should fit in CPU cache.
SCORING_BATCH_BYTES = 2**18

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size unless it is already configured.

    Spark's default suits short rows. With full documents it produces batches of tens of megabytes,
    for which both the JVM and the Python workers retain several buffers. Results are unaffected.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def release_memory() -> None:
    """Release unused Arrow memory to the OS, since workers are reused across tasks."""
    pa.default_memory_pool().release_unused()


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for tasks that calls ``factory()`` once per Python worker and caches it.

    ``factory`` is broadcast with everything it references, so its size must be bounded. If a
    worker is lost, its replacement rebuilds the value.
    """
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        cache = broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache["recipe"])()
        return cache["value"]

    return get_or_create


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices, each totalling at most ``limit`` plus its first item's size."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    if len(sizes):
        yield from itertools.starmap(
            slice, itertools.pairwise([0, *boundaries.tolist(), len(sizes)])
        )


def slice_texts(texts: pa.Array, limit: int) -> Iterator[slice]:
    """Yield consecutive slices that batch whole non-null texts into about ``limit`` bytes each."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their offsets, including the end."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Iterate over non-null texts as UTF-8 byte strings."""
    data, offsets = get_utf8_buffers(texts)
    return (
        data[start:end].tobytes() for start, end in itertools.pairwise(offsets.tolist())
    )


def apply_in_batches(
    func: Callable[[pa.Array], np.ndarray], texts: pa.Array
) -> np.ndarray:
    """Apply ``func``, which returns one result per text, in small batches and concatenate."""
    results = [func(texts[batch]) for batch in slice_texts(texts, SCORING_BATCH_BYTES)]
    return np.concatenate(results) if results else func(texts)


def score_text(text: Column, score_fn: Callable[[pa.Array], np.ndarray]) -> Column:
    """Score each text with ``score_fn`` in an Arrow UDF, treating null as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        release_memory()
        return pa.array(apply_in_batches(score_fn, texts.fill_null("")), pa.float64())

    return score(text)
