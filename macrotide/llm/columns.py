"""Shared column expressions for text and arrays. All run in the JVM."""

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Prevents name collisions between the caller's columns and an operator's intermediate columns.
_PASSTHROUGH_PREFIX = "carried_"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return F.struct(F.col("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash"))


def select_keyed_texts(
    documents: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Select the ``document`` key, the full ``text`` and the prefixed ``passthrough_cols``."""
    prefixed = (
        F.col(name).alias(_PASSTHROUGH_PREFIX + name)
        for name in dict.fromkeys(passthrough_cols)
    )
    return documents.select(
        document_key().alias("document"), text_or_empty().alias("text"), *prefixed
    )


def select_with_passthrough(keyed_texts: DataFrame, **results: Column) -> DataFrame:
    """Select ``doc_id``, ``results`` and passthrough columns from ``select_keyed_texts`` output.

    Passthrough columns whose names conflict with ``doc_id`` or a result column are dropped.
    """
    results = {"doc_id": F.col("document.doc_id"), **results}
    names = (
        name.removeprefix(_PASSTHROUGH_PREFIX)
        for name in keyed_texts.columns
        if name.startswith(_PASSTHROUGH_PREFIX)
    )
    passthrough = {
        name: F.col(_PASSTHROUGH_PREFIX + name)
        for name in names
        if name.lower() not in results
    }
    return keyed_texts.select(
        *(col.alias(name) for name, col in (results | passthrough).items())
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    # On pure ASCII, lower() is equivalent to translate() and many times faster.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array, such as a running sum.

    The stride doubles on each pass, so the cost is O(n log n), compared with O(n^2) for appending
    to an accumulator array.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        last_step = F.floor(F.log2(F.greatest(F.size(array), F.lit(1))))
        return F.aggregate(F.sequence(F.lit(0), last_step), array, scan_step)

    return let(values, scan)
