"""Join documents to a lookup table that matches few of them, without shuffling the rest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum size of the bitmap filter in 64-bit words, regardless of the number of keys.
_FILTER_WORDS = 2**20


def split_by_keys(
    df: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``lookup`` and rows that cannot match.

    Membership is tested against a broadcast bitmap of the hashed keys. Hundreds of millions of
    keys saturate the bitmap, making nearly every row a candidate.
    """
    key_hash = F.xxhash64(key)
    word_index = F.pmod(key_hash, F.lit(_FILTER_WORDS))
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.shiftrightunsigned(key_hash, 58)
    )
    bitmap = lookup.groupBy(word_index.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    probed = df.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
    may_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit) != 0
    candidates = probed.filter(may_match)
    unmatched = probed.filter(~may_match)
    return candidates.drop(*bitmap.columns), unmatched.drop(*bitmap.columns)


def join_sparse(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join ``df`` to ``lookup`` on ``key``. This scans ``df`` twice."""
    candidates, unmatched = split_by_keys(df, lookup, key)
    return candidates.join(lookup, key, "left").unionByName(
        unmatched, allowMissingColumns=True
    )
