"""Cross-document line deduplication for boilerplate such as licences, menus and disclaimers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide.llm.columns import (
    WHITESPACE,
    ascii_lower,
    select_keyed_texts,
    select_with_passthrough,
)
from macrotide.operators.frames import with_columns_evaluated_once
from macrotide.operators.joins import join_lookup
from macrotide.storage.scratch import materialize


def drop_repeated_lines(
    documents: DataFrame,
    min_length: int = 40,
    min_documents: int = 5,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Remove lines that are repeated across documents.

    Returns ``doc_id``, the remaining ``text``, the original ``n_lines`` and ``n_dropped`` per row.

    Texts are split on line feeds. The deduplication key is the line with ASCII whitespace trimmed
    and ASCII letters lowercased. If a key has at least ``min_length`` code points and occurs under
    at least ``min_documents`` distinct ids, its lines are kept only under the largest id.

    A null or empty text counts as one empty line, and a text with all lines dropped becomes empty.
    Rows that share an id count as one document but each produce an output row. Null ids are never
    counted or treated as the largest. Lines are shuffled as 128-bit hashes, and full texts at most
    once. Columns in ``carry`` pass through unless an output column has the same name.
    """
    texts = select_keyed_texts(documents, carry)
    line_hashes = materialize(_hash_lines(texts, min_length), "line-hashes")
    drops_df = materialize(
        _find_positions_to_drop(line_hashes, min_documents), "line-drops"
    )
    joined_df = with_columns_evaluated_once(
        texts.join(drops_df, "document", "left"), lines=F.split("text", "\n")
    )
    dropped_positions = F.col("dropped")
    deduped_text = _join_remaining_lines(F.col("lines"), dropped_positions)
    return select_with_passthrough(
        joined_df,
        text=F.when(dropped_positions.isNull(), F.col("text")).otherwise(deduped_text),
        n_lines=F.size("lines").cast("bigint"),
        n_dropped=F.coalesce(F.array_size(dropped_positions), F.lit(0)).cast("bigint"),
    )


def _hash_lines(texts: DataFrame, min_length: int) -> DataFrame:
    """Return the position and key hash of each line that meets ``min_length`` after trimming."""
    trimmed_lines = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE))
    )
    lines = texts.select(
        "document", F.posexplode_outer(trimmed_lines).alias("position", "line")
    )
    line_hash = F.unhex(F.substring(F.sha2(ascii_lower(F.col("line")), 256), 1, 32))
    long_lines = lines.filter(F.length("line") >= min_length)
    return long_lines.select("document", "position", line_hash.alias("line_hash"))


def _find_positions_to_drop(line_hashes: DataFrame, min_documents: int) -> DataFrame:
    """Collect the line positions to drop per affected document, bounded by its line count."""
    doc_id = F.col("document.doc_id")
    frequent_hashes = (
        line_hashes.groupBy("line_hash")
        .agg(F.count_distinct(doc_id).alias("documents"), F.max(doc_id).alias("owner"))
        .filter(F.col("documents") >= min_documents)
    )
    duplicates = join_lookup(line_hashes, frequent_hashes, "line_hash").filter(
        ~doc_id.eqNullSafe(F.col("owner"))
    )
    return duplicates.groupBy("document").agg(
        F.collect_set("position").alias("dropped")
    )


def _join_remaining_lines(lines: Column, dropped_positions: Column) -> Column:
    remaining_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), dropped_positions
    )
    return F.array_join(
        F.transform(remaining_positions, lambda position: lines[position]), "\n"
    )
