"""Upsert rules for merging newly loaded rows into tables with one row per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.models.bars import BAR_KEY, BAR_VALUES, DEDUP_ORDER
from macrotide.models.revisions import distinct_releases, first_release, latest_release


def later_bars(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming ``latest_prices`` rows that are new or ingested after the stored version.

    ``action`` is 'inserted' for a new bar, 'updated' if its values changed and 'confirmed' if they
    did not. Join keys are unique on both sides, so the join has no skew.
    """
    old = F.col("old")
    is_unchanged = F.struct(*BAR_VALUES) == F.struct(
        *(old[name].alias(name) for name in BAR_VALUES)
    )
    action = (
        F.when(old.isNull(), "inserted")
        .when(is_unchanged, "confirmed")
        .otherwise("updated")
    )
    should_upsert = old.isNull() | (F.col("ingested_at") > old["ingested_at"])
    return (
        _join_stored_bars(stored, incoming)
        .filter(should_upsert)
        .withColumn("action", action)
        .drop("old")
    )


def superseding_bars(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming ``latest_prices`` that are new or outrank stored rows by ``DEDUP_ORDER``."""
    should_upsert = F.col("old").isNull() | (F.struct(*DEDUP_ORDER) > F.col("old"))
    return _join_stored_bars(stored, incoming).filter(should_upsert).drop("old")


def merge_observations(stored: DataFrame, raw_indicators: DataFrame) -> DataFrame:
    """Merge raw macro rows into a table of each observation's first and latest value.

    Each stored row is unpivoted into its two releases, so the merge is a single aggregation.
    ``action`` is 'inserted' for a new key, 'revised' if the latest value changed, else 'unchanged'.
    """
    timestamp_columns = {
        "initial_value": "first_ingested_at",
        "latest_value": "last_ingested_at",
    }
    release_structs = (
        F.struct(value_col, ts_col, ts_col).cast(
            "struct<value:double,first_at:timestamp,last_at:timestamp>"
        )
        for value_col, ts_col in timestamp_columns.items()
    )
    stored_releases = stored.select(
        "series_id", "date", F.inline(F.array(*release_structs))
    )
    incoming_releases = distinct_releases(
        raw_indicators.dropna(subset=["series_id", "date"])
    )
    releases = stored_releases.withColumn("was_stored", F.lit(True)).unionByName(
        incoming_releases.withColumn("was_stored", F.lit(False))
    )
    previous_value = latest_release(where=F.col("was_stored"))
    return releases.groupBy("series_id", "date").agg(
        first_release().alias("initial_value"),
        latest_release().alias("latest_value"),
        F.min("first_at").alias("first_ingested_at"),
        F.max("last_at").alias("last_ingested_at"),
        F.when(previous_value.isNull(), "inserted")
        .when(previous_value != latest_release(), "revised")
        .otherwise("unchanged")
        .alias("action"),
    )


def _join_stored_bars(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    stored_versions = stored.select(*BAR_KEY, F.struct(*DEDUP_ORDER).alias("old"))
    return incoming.join(stored_versions, list(BAR_KEY), "left")
