"""Keys, labels and sketches derived from other columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_NULL_PLACEHOLDER = "_null_"

# A HyperLogLog sketch with 2**14 buckets has a standard error of 0.8%.
_SKETCH_BITS = 14


def surrogate_key(*columns: str) -> Column:
    """Return the hex MD5 of the columns as strings joined by '-', with '_null_' for nulls."""
    parts = (
        F.coalesce(F.col(name).cast("string"), F.lit(_NULL_PLACEHOLDER))
        for name in columns
    )
    return F.md5(F.concat_ws("-", *parts))


def lookup(key: Column, mapping: Mapping[str, str | int]) -> Column:
    """Look up ``key`` in a small constant mapping, returning null if it is missing."""
    return F.coalesce(
        *(F.when(key == map_key, value) for map_key, value in mapping.items())
    )


def percent_label(percent: Column) -> Column:
    """Format a percentage like '96.0%', rounding half to even."""
    return F.concat(F.bround(percent, 1).cast("string"), F.lit("%"))


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values of any type into a mergeable HyperLogLog distinct-count sketch."""
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_BITS)
