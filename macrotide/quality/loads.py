"""Completeness and freshness checks for the raw tables and their backups."""

import functools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from macrotide.functions.dates import utc_date
from macrotide.functions.labels import distinct_sketch, lookup
from macrotide.operators.frames import union_all
from macrotide.rules import MIN_ROW_COUNTS, SERIES_IDS
from macrotide.storage.scratch import materialize

PRICE_FEED = "stocks"

# Folder of each feed's daily files, as listed in the backup manifest.
_BACKUP_FOLDERS = {
    **{series: f"fred/{series}" for series in SERIES_IDS},
    PRICE_FEED: "stocks/all_tickers",
}


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table."""
    return union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def check_min_rows(
    tables: Mapping[str, DataFrame], floors: Mapping[str, int] = MIN_ROW_COUNTS
) -> DataFrame:
    """Check that each table has at least the minimum row count given in ``floors``."""
    min_rows = lookup(F.col("table_name"), {name: floors[name] for name in tables})
    return (
        table_row_counts(tables)
        .withColumn("min_rows", min_rows.cast("bigint"))
        .withColumn("passed", F.col("row_count") >= F.col("min_rows"))
    )


def backup_name(feed: Column, day: Column) -> Column:
    """Build the manifest path of a feed's backup file for the given day."""
    return F.concat(
        lookup(feed, _BACKUP_FOLDERS), F.lit("/"), day.cast("string"), F.lit(".csv")
    )


def check_landed_files(logs: DataFrame, manifest: DataFrame) -> DataFrame:
    """Check that the manifest lists a backup file for each run date and feed."""
    return (
        logs.select("run_date")
        .distinct()
        .withColumn("feed", F.explode(F.lit(list(_BACKUP_FOLDERS))))
        .withColumn("path", backup_name(F.col("feed"), F.col("run_date")))
        .join(manifest.withColumn("listed", F.lit(True)), "path", "left")
        .select(
            "run_date",
            "feed",
            "path",
            F.col("listed").isNotNull().alias("landed"),
            "size_bytes",
            "written_at",
        )
    )


def reconcile_downloads(
    extracts: DataFrame, backups: DataFrame, loaded: DataFrame, rejects: DataFrame
) -> DataFrame:
    """Count extracts, backup rows, loaded rows and rejects per ticker and UTC fetch date."""
    downloads = extracts.select(
        "extract_id", "ticker", F.col("fetched_at").alias("ingested_at")
    )
    reject_counts = rejects.groupBy("extract_id").agg(
        F.count_if(F.col("line_no") == 0).alias("refused_extracts"),
        F.count_if(F.col("line_no") > 0).alias("rejected_lines"),
    )
    sources = {
        "extracts": downloads.join(reject_counts, "extract_id", "left"),
        "backup_rows": backups.select("ticker", "ingested_at"),
        "loaded_rows": loaded.select("ticker", "ingested_at"),
    }
    tagged = (df.withColumn(name, F.lit(1)) for name, df in sources.items())
    count_columns = [*sources, "refused_extracts", "rejected_lines"]
    return (
        functools.reduce(
            functools.partial(DataFrame.unionByName, allowMissingColumns=True), tagged
        )
        .groupBy("ticker", utc_date(F.col("ingested_at")).alias("fetch_date"))
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns))
    )


def source_freshness(raw_indicators: DataFrame, raw_prices: DataFrame) -> DataFrame:
    """Return row, date and load counts per series or ticker, and its lag behind its own feed."""
    macro_freshness = _freshness(raw_indicators, "macro", F.col("series_id"))
    return macro_freshness.unionByName(
        _freshness(raw_prices, "prices", F.upper("ticker"))
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count missing values and estimate distinct non-missing values per table and column."""
    return union_all(_profile_table(name, df) for name, df in tables.items())


def _freshness(raw: DataFrame, feed: str, key: Column) -> DataFrame:
    valid_rows = raw.select(key.alias("feed_key"), "date", "ingested_at").dropna(
        subset=["feed_key", "date"]
    )
    # Pre-aggregate each load's dates into 64-day bitmasks so the grouping sets expand fewer rows.
    day_bit = F.expr("shiftleft(1L, pmod(unix_date(date), 64))")
    date_bucket = F.shiftright(F.unix_date("date"), 6).alias("span")
    bitmasks = valid_rows.groupBy("feed_key", "ingested_at", date_bucket).agg(
        F.count("*").alias("rows"),
        F.bit_or(day_bit).alias("days"),
        F.max("date").alias("last"),
    )
    grouping_sets = [["feed_key", "span"], ["feed_key", "ingested_at"]]
    subtotals = bitmasks.groupingSets(
        grouping_sets, "feed_key", "span", "ingested_at"
    ).agg(
        F.sum("rows").alias("rows"),
        F.bit_or("days").alias("days"),
        F.max("last").alias("last"),
    )
    is_bucket_total = F.col("span").isNotNull()
    key_stats = subtotals.groupBy("feed_key").agg(
        F.sum(F.when(is_bucket_total, F.col("rows"))).alias("row_count"),
        F.sum(F.when(is_bucket_total, F.bit_count("days"))).alias("dates"),
        F.count("ingested_at").alias("loads"),
        F.max("last").alias("last_date"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    key_stats = materialize(key_stats, "freshness")
    days_behind = F.datediff(
        key_stats.agg(F.max("last_date")).scalar(), "last_date"
    ).cast("bigint")
    return key_stats.select(
        F.lit(feed).alias("feed"), "*", days_behind.alias("days_behind")
    )


def _profile_table(table_name: str, rows: DataFrame) -> DataFrame:
    summary = rows.agg(F.array(*map(_column_summary, rows.schema)).alias("columns"))
    return summary.select(F.lit(table_name).alias("table_name"), F.inline("columns"))


def _column_summary(field: StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, DoubleType):
        value = F.when(~F.isnan(value), value)
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.count("*").alias("row_count"),
        F.count_if(value.isNull()).alias("missing_count"),
        F.hll_sketch_estimate(distinct_sketch(value)).alias("distinct_count"),
    )
