"""Corpus sampling that matches target token proportions along several dimensions at once.

Tokens are summed per cell, i.e. per combination of margin values such as source, language and
topic. Iterative proportional fitting (Deming and Stephan, 1940) scales the cells' sampling rates
to each margin in turn until all targets are met, and each document is sampled with its cell's
probability. Fitting uses only the per-cell aggregates, regardless of the document count.
"""

import functools
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrotide.operators.frames import union_all
from macrotide.storage.scratch import materialize

_log = logging.getLogger(__name__)

# Cap the scale factor so rates stay finite when the margins conflict.
_MAX_STEP = 100.0

# Fitting takes dozens of cheap iterations, so batch several per job and use few partitions.
_SWEEPS_PER_JOB = 4
_CELLS_PER_PARTITION = 250_000


@dataclass(frozen=True)
class Margin:
    """One dimension of the mixture and the target token shares of its values.

    Shares are proportional to ``weights``, and unlisted values are excluded. Without weights,
    they are proportional to each value's token count raised to ``exponent``: 1 preserves the
    corpus distribution and 0 makes it uniform. Null is treated as a regular value.
    """

    name: str
    value: Column
    weights: Mapping[object, float] | None = None
    exponent: float = 1.0

    def weight(self, value: Column, tokens: Column) -> Column:
        """Return the target weight of ``value``, given its token count in the corpus."""
        if self.weights is None:
            return F.pow(tokens, self.exponent)
        weight_exprs = (
            F.when(value.eqNullSafe(key), float(w)) for key, w in self.weights.items()
        )
        return F.coalesce(*weight_exprs, F.lit(0.0))


def mix_documents(
    documents: DataFrame,
    margins: Sequence[Margin],
    tokens: Column,
    budget_share: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample a mixture that contains ``budget_share`` of all ``tokens`` in expectation.

    Each input row is returned as a ``document`` struct with its ``cell`` of margin values, its
    ``probability`` and a ``selected`` flag. Sampling is without replacement. The random draw
    depends only on ``doc_id`` and ``seed``, so task retries are deterministic and rows with the
    same id, including null, share a draw. Cells with no tokens have probability zero.
    """
    cell = F.struct(*(margin.value.alias(margin.name) for margin in margins))
    cells = documents.groupBy(cell.alias("cell")).agg(F.sum(tokens).alias("tokens"))
    cell_probabilities = rake(cells, margins, budget_share).select(
        "cell", "probability"
    )
    keyed_df = documents.select(
        F.struct("*").alias("document"), F.explode(F.array(cell)).alias("cell")
    )
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "document.doc_id"), 11) / 2.0**53
    )
    probability = F.coalesce("probability", F.lit(0.0))
    return keyed_df.join(cell_probabilities, "cell", "left").select(
        "document",
        "cell",
        probability.alias("probability"),
        (uniform_draw < probability).alias("selected"),
    )


def rake(
    cells: DataFrame,
    margins: Sequence[Margin],
    budget_share: float,
    tolerance: float = 0.002,
    max_sweeps: int = 25,
) -> DataFrame:
    """Fit a sampling ``probability`` for each ``cell`` with positive ``tokens`` and weights.

    Probabilities are capped at 1. A value with too few tokens for its share is included in full,
    and the margin's other values fill the remaining budget. Fitting stops when every value is
    within ``tolerance`` of its target. If the margins cannot all be met, the last one takes
    precedence and a warning is logged.
    """
    if not 0 < budget_share <= 1:
        raise ValueError("budget_share must be above 0 and at most 1")
    cells = materialize(cells.filter(F.col("tokens") > 0), "cells")
    n_cells, total_tokens = cells.agg(F.count("*"), F.sum("tokens")).first()
    n_partitions = n_cells // _CELLS_PER_PARTITION + 1
    weight_filters = (
        margin.weight(F.col("cell")[margin.name], F.col("tokens")) > 0
        for margin in margins
    )
    cells = cells.filter(functools.reduce(Column.__and__, weight_filters)).coalesce(
        n_partitions
    )
    levels = _solve_fill_levels(cells, margins, budget_share * (total_tokens or 0))

    cells = cells.withColumn("rate", F.lit(float(budget_share)))
    for completed_sweeps in range(0, max_sweeps, _SWEEPS_PER_JOB):
        for _ in range(min(_SWEEPS_PER_JOB, max_sweeps - completed_sweeps)):
            cells = cells.withColumn("miss", F.lit(0.0))
            for margin in margins:
                cells = _scale_to_margin(cells, margin, levels[margin.name])
        cells = materialize(cells, "cells").coalesce(n_partitions)
        max_error = cells.agg(F.max("miss")).first()[0] or 0.0
        if max_error <= tolerance:
            break
    else:
        _log.warning(
            "after %d sweeps a margin misses its goal by %.1f%%",
            max_sweeps,
            100 * max_error,
        )
    return cells.select(
        "cell", "tokens", F.least("rate", F.lit(1.0)).alias("probability")
    )


def keyword_topic(text: Column, n_topics: int = 8) -> Column:
    """Derive a proxy topic for an unlabelled text by hashing its most frequent long word.

    Texts with the same keyword get the same topic, from 0 to ``n_topics - 1``. Ties go to the
    smallest hash. The topic is null if the text has no word of at least seven letters.
    """

    def make_accumulator(
        word: Column, count: Column, top_word: Column, max_count: Column
    ) -> Column:
        fields = {"word": word, "count": count, "best": top_word, "most": max_count}
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def update_accumulator(acc: Column, word: Column) -> Column:
        count = F.when(word == acc["word"], acc["count"] + 1).otherwise(1)
        top_word = F.when(count > acc["most"], word).otherwise(acc["best"])
        return make_accumulator(word, count, top_word, F.greatest(count, acc["most"]))

    words = F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}{7,}"), 0)
    hashes = F.sort_array(F.transform(words, lambda word: F.xxhash64(word)))
    null_hash = F.lit(None).cast("bigint")
    zero = F.lit(0)
    keyword_hash = F.aggregate(
        hashes, make_accumulator(null_hash, zero, null_hash, zero), update_accumulator
    )["best"]
    return F.pmod(keyword_hash, F.lit(n_topics)).cast("int")


def _solve_fill_levels(
    cells: DataFrame, margins: Sequence[Margin], budget: float
) -> dict[str, float]:
    """Find each margin's level such that the targets ``min(supply, level * weight)`` sum to ``budget``.

    Uses water-filling: each iteration caps saturated values at their available tokens and
    redistributes the remaining budget, until no more values saturate.
    """
    marginal_totals = union_all(
        cells.groupBy(F.col("cell")[margin.name].alias("value"))
        .agg(F.sum("tokens").alias("supply"))
        .select(
            F.lit(margin.name).alias("margin"),
            "supply",
            margin.weight(F.col("value"), F.col("supply")).alias("weight"),
        )
        for margin in margins
    )
    levels, prev_n_saturated = {margin.name: 0.0 for margin in margins}, -1
    while True:
        level = F.coalesce(
            *(F.when(F.col("margin") == name, value) for name, value in levels.items())
        )
        is_saturated = F.col("supply") <= level * F.col("weight")
        margin_stats = marginal_totals.groupBy("margin").agg(
            F.count_if(is_saturated).alias("short"),
            F.sum(F.when(is_saturated, F.col("supply")).otherwise(0)).alias("whole"),
            F.sum(F.when(~is_saturated, F.col("weight"))).alias("open"),
        )
        rows = margin_stats.collect()
        n_saturated = sum(row.short for row in rows)
        if n_saturated <= prev_n_saturated:
            return levels
        levels |= {
            row.margin: (budget - row.whole) / row.open for row in rows if row.open
        }
        prev_n_saturated = n_saturated


def _scale_to_margin(cells: DataFrame, margin: Margin, level: float) -> DataFrame:
    """Scale the sampling rates towards one margin's targets and track the max relative error."""
    value = F.col("cell")[margin.name]
    rate = F.col("rate")
    expected_tokens = F.col("tokens") * F.least(rate, F.lit(1.0))
    token_exprs = {
        "supply": F.col("tokens"),
        "taken": expected_tokens,
        "free": F.when(rate < 1, expected_tokens),
    }
    window_sums = (
        F.sum(expr).over(Window.partitionBy(value)).alias(name)
        for name, expr in token_exprs.items()
    )
    available, sampled, unsaturated = map(F.col, token_exprs)

    target = F.least(available, level * margin.weight(value, available))
    # Saturated cells (rate >= 1) have no more tokens, so unsaturated cells cover any shortfall.
    upscale_factor = 1 + F.try_divide(target - sampled, unsaturated)
    factor = F.when(target > sampled, upscale_factor).otherwise(
        F.try_divide(target, sampled)
    )
    return cells.select("*", *window_sums).select(
        "cell",
        "tokens",
        (rate * F.least(F.coalesce(factor, F.lit(1.0)), F.lit(_MAX_STEP))).alias(
            "rate"
        ),
        F.greatest("miss", F.abs(F.try_divide(sampled, target) - 1)).alias("miss"),
    )
