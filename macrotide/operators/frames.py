"""Helpers for building DataFrames and controlling their execution plans."""

import functools
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with ``schema`` that the optimizer prunes from joins and unions."""
    null_cols = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*null_cols).filter(F.lit(False))


def literal_frame(
    spark: SparkSession, records: Sequence[Mapping], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from one or more records without starting Python workers."""
    rows = (
        F.struct(*(F.lit(record[name]) for name in schema.names)).cast(schema)
        for record in records
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(F.array(*rows)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return functools.reduce(DataFrame.unionByName, dfs)


def with_columns_evaluated_once(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    With ``withColumns``, a downstream filter is pushed below the projection and duplicates the
    expression for each reference. Filters on a generator's output are not pushed down.
    """
    struct_col = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    return rows.select("*", F.inline(F.array(struct_col)))


def force_column_evaluation(rows: DataFrame) -> DataFrame:
    """Force columns used downstream to be evaluated at this point, leaving the data unchanged.

    Whole-stage codegen defers an expression until its first use. Before a join, this moves it into
    the loop over matching rows, in one large method that the JVM is slow to optimize. A generator
    ends that method while still allowing predicate pushdown and column pruning.
    """
    return with_columns_evaluated_once(rows, _marker=F.lit(0)).drop("_marker")


def repartition_for_parsing(documents_df: DataFrame) -> DataFrame:
    """Repartition a scan with few splits across all cores before expensive per-row parsing.

    Text compresses so well that one row group can take minutes to parse, and Spark creates one
    split per core even for a file with a single row group. A scan with more than two splits per
    core, which includes any large scan, is returned unchanged without a shuffle.
    """
    parallelism = documents_df.sparkSession.sparkContext.defaultParallelism
    if (
        documents_df.isStreaming
        or documents_df.rdd.getNumPartitions() > 2 * parallelism
    ):
        return documents_df
    return documents_df.repartition(parallelism)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
