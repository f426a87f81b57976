"""Queries over the landed feeds in an input folder or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from macrotide.sources import constituent_feed, html_tables, macro_feed, price_feed
from macrotide.sources.tables import Source, read_table


def expand_universe(spark: SparkSession, source: Source) -> DataFrame:
    """Return the symbols to download and the number of times each is listed."""
    return price_feed.expand_universe(read_table(spark, source, "symbol_universe"))


def symbol_load_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report the number of bars loaded per listed symbol and which symbols are skipped."""
    return price_feed.symbol_load_report(
        read_table(spark, source, "price_extracts"),
        read_table(spark, source, "symbol_universe"),
    )


def extract_html_table(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the cells of each saved page's first table, labeled by column header."""
    return html_tables.table_cells(read_table(spark, source, "constituent_pages"))


def constituent_page_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report which saved pages the constituents load accepts and why others are rejected."""
    return constituent_feed.page_audit(read_table(spark, source, "constituent_pages"))


def macro_extract_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report the number of lines loaded and the latest loaded date for each macro download."""
    return macro_feed.download_audit(read_table(spark, source, "macro_extracts"))
