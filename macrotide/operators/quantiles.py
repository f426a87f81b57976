"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrotide.operators.sequences import so_far

# Margin on each side of a quantile, in multiples of the sketch's relative error: one for the
# sketch itself and the rest for the two adjacent ranks used to interpolate the quantile.
_BRACKET_ERRORS = 4


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Mapping[str, float],
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute one quantile column per named probability for each group with a non-null value.

    Results match ``F.percentile``, which holds all of a group's values in one task's memory.
    To avoid that, a sketch first bounds each quantile. A second pass only counts the values below
    the bounds and sorts the few distinct values within them, at most about ``10 / accuracy`` of
    the group. Keys must not be null.
    """
    values_df = df.select(*keys, F.col(column).alias("_value")).filter(
        F.col("_value").isNotNull()
    )
    value_in_bounds = F.when(F.col("_value") >= F.col("_low"), F.col("_value"))
    counts_df = (
        values_df.join(
            _quantile_bounds(values_df, keys, probabilities, accuracy), list(keys)
        )
        .filter(F.col("_value") <= F.col("_high"))
        .groupBy(*keys, "_name", "_position", value_in_bounds.alias("_inside"))
        .agg(F.count("*").alias("_count"))
    )
    value_window = Window.partitionBy(*keys, "_name").orderBy(
        F.asc_nulls_first("_inside")
    )
    cumulative_count = F.sum("_count").over(so_far(value_window))
    ranked_df = counts_df.repartition(*keys).withColumn("_through", cumulative_count)
    return ranked_df.groupBy(*keys).agg(
        *(_interpolate_quantile(name).alias(name) for name in probabilities)
    )


def _quantile_bounds(
    values_df: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    accuracy: int,
) -> DataFrame:
    """Return each quantile's sorted position and its lower and upper bounds, per group."""
    offsets = (-_BRACKET_ERRORS / accuracy, _BRACKET_ERRORS / accuracy)
    bound_probs = [
        min(max(p + offset, 0.0), 1.0)
        for p in probabilities.values()
        for offset in offsets
    ]
    sketch_df = values_df.groupBy(*keys).agg(
        F.count("*").alias("_size"),
        F.min("_value").alias("_least"),
        F.max("_value").alias("_greatest"),
        F.percentile_approx("_value", bound_probs, accuracy).alias("_edges"),
    )
    is_small = F.col("_size") <= accuracy
    bounds = (
        F.struct(
            F.lit(name).alias("_name"),
            ((F.col("_size") - 1) * probability).alias("_position"),
            F.when(is_small, F.col("_least"))
            .otherwise(F.get("_edges", 2 * i))
            .alias("_low"),
            F.when(is_small, F.col("_greatest"))
            .otherwise(F.get("_edges", 2 * i + 1))
            .alias("_high"),
        )
        for i, (name, probability) in enumerate(probabilities.items())
    )
    return sketch_df.select(*keys, F.inline(F.array(*bounds)))


def _interpolate_quantile(name: str) -> Column:
    matches_name = F.col("_name") == name

    def get_value_at(index: Column) -> Column:
        return F.min(
            F.when(matches_name & (F.col("_through") > index), F.col("_inside"))
        )

    lower = get_value_at(F.floor("_position"))
    upper = get_value_at(F.ceil("_position"))
    fraction = F.max(F.when(matches_name, F.col("_position") - F.floor("_position")))
    return lower + (upper - lower) * fraction
