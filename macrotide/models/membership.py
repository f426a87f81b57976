"""Index membership changes between two loads and across all saved page snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide.operators.ranking import first_per_group
from macrotide.operators.sequences import with_nearest_value
from macrotide.sources.constituent_feed import page_members, usable_pages

_ATTRIBUTE_COLUMNS = ("company_name", "sector", "sub_industry")
_MEMBER_VERSION_COLUMNS = ("list_name", "ticker", *_ATTRIBUTE_COLUMNS)


def constituent_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the tickers whose sets of distinct rows differ between two constituent lists.

    Rows are compared individually and then aggregated, so no ticker's set is held in memory.
    """
    columns = ("ticker", *_ATTRIBUTE_COLUMNS, "date_added")
    combined = old.select(*columns, F.lit(False).alias("is_new")).unionByName(
        new.select(*columns, F.lit(True).alias("is_new"))
    )
    row_presence = combined.groupBy(*columns).agg(
        F.bool_or(~F.col("is_new")).alias("in_old"), F.bool_or("is_new").alias("in_new")
    )

    def min_if(column: str, flag_column: str) -> Column:
        return F.min(F.when(F.col(flag_column), F.col(column)))

    change_type = (
        F.when(~F.bool_or("in_old"), "added")
        .when(~F.bool_or("in_new"), "removed")
        .when(F.bool_or(F.col("in_old") != F.col("in_new")), "changed")
    )
    return (
        row_presence.groupBy("ticker")
        .agg(
            change_type.alias("change_type"),
            min_if("sector", "in_old").alias("old_sector"),
            min_if("sector", "in_new").alias("new_sector"),
            min_if("company_name", "in_old").alias("old_name"),
            min_if("company_name", "in_new").alias("new_name"),
        )
        .filter(F.col("change_type").isNotNull())
    )


def constituent_history(pages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 company dimension: one row per continuous period of index membership
    with the same name, sector and sub-industry.

    A page snapshot is valid until the index's next usable page. When a member is unchanged across
    consecutive pages, its end (-1) and start (+1) events sum to zero. Only the boundaries of
    membership periods remain to be sorted, however often an index was fetched.
    """
    valid_pages = usable_pages(pages)
    members = first_per_group(
        page_members(valid_pages), keys=["page_id", "ticker"], order=["row_no"]
    )
    boundary_events = F.array(
        F.struct(F.col("fetched_at").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("next_fetched_at").alias("at"), F.lit(-1).alias("step")),
    )
    boundaries = (
        members.join(_page_validity_intervals(valid_pages), "page_id")
        .select(*_MEMBER_VERSION_COLUMNS, F.inline(boundary_events))
        .filter(F.col("at").isNotNull())
        .groupBy(*_MEMBER_VERSION_COLUMNS, "at")
        .agg(F.sum("step").alias("step"))
        .filter(F.col("step") != 0)
    )
    intervals = with_nearest_value(
        boundaries,
        "valid_to",
        F.col("at"),
        keys=_MEMBER_VERSION_COLUMNS,
        order=["at"],
        later=True,
    )
    return intervals.filter(F.col("step") > 0).select(
        "list_name",
        "ticker",
        F.col("at").alias("valid_from"),
        "valid_to",
        *_ATTRIBUTE_COLUMNS,
        F.col("valid_to").isNull().alias("is_current"),
    )


def _page_validity_intervals(valid_pages: DataFrame) -> DataFrame:
    """Return the highest ``page_id`` per index and fetch time, with the next fetch time."""
    deduplicated = valid_pages.groupBy("list_name", "fetched_at").agg(
        F.max("page_id").alias("page_id")
    )
    intervals = with_nearest_value(
        deduplicated,
        "next_fetched_at",
        F.col("fetched_at"),
        keys=["list_name"],
        order=["fetched_at", "page_id"],
        later=True,
    )
    return intervals.select("page_id", "next_fetched_at")
