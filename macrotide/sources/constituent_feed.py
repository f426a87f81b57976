"""Parse saved index membership web pages into raw constituent rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide.functions.html import cell_text
from macrotide.functions.parsing import listing_date
from macrotide.operators.frames import with_columns_evaluated_once
from macrotide.operators.ranking import first_per_group
from macrotide.sources.html_tables import data_rows, first_tables

# Required headers of a constituents table, keyed by target column.
_HEADERS = {
    "symbol": "Symbol",
    "company_name": "Security",
    "sector": "GICS Sector",
    "sub_industry": "GICS Sub-Industry",
    "added": "Date added",
}


def usable_pages(pages: DataFrame) -> DataFrame:
    """Return ``first_tables`` for pages with all required headers and at least one data row."""
    return first_tables(pages).filter(_page_reject_reason().isNull())


def page_audit(pages: DataFrame) -> DataFrame:
    """Return every saved page with its ``verdict``: 'usable' or the rejection reason.

    Ingestion silently falls back to an older page, so use this audit to detect layout changes.
    """
    return first_tables(pages).select(
        "page_id",
        "list_name",
        "fetched_at",
        F.coalesce(_page_reject_reason(), F.lit("usable")).alias("verdict"),
        F.coalesce(F.array_size("rows"), F.lit(0)).cast("bigint").alias("data_rows"),
        F.nullif(F.array_join(_missing_headers(), ", "), F.lit("")).alias(
            "missing_headers"
        ),
    )


def page_members(valid_pages: DataFrame) -> DataFrame:
    """Extract constituents from ``usable_pages``, one per table row that has a symbol."""
    header_positions = F.array(
        *(F.array_position("headers", header) for header in _HEADERS.values())
    )
    rows = data_rows(
        with_columns_evaluated_once(
            valid_pages, places=header_positions.cast("array<int>")
        )
    )
    cells = F.transform("places", lambda position: F.try_element_at("cells", position))
    return (
        with_columns_evaluated_once(rows, texts=F.transform(cells, cell_text))
        .withColumns(
            {column: F.get("texts", index) for index, column in enumerate(_HEADERS)}
        )
        .filter(F.col("symbol").isNotNull())
        .select(
            "page_id",
            "list_name",
            "fetched_at",
            "row_no",
            F.upper("symbol").alias("ticker"),
            "company_name",
            "sector",
            "sub_industry",
            listing_date(F.col("added")).alias("date_added"),
        )
    )


def current_members(pages: DataFrame) -> DataFrame:
    """Return raw constituents from each index's latest valid page.

    Invalid pages are skipped so that an error page cannot remove constituents.
    """
    latest_pages = first_per_group(
        usable_pages(pages),
        keys=["list_name"],
        order=[F.desc("fetched_at"), F.desc("page_id")],
    )
    return page_members(latest_pages).select(
        "ticker",
        "company_name",
        "sector",
        "sub_industry",
        "date_added",
        F.col("fetched_at").alias("ingested_at"),
    )


def _missing_headers() -> Column:
    return F.array_except(F.lit(list(_HEADERS.values())), "headers")


def _page_reject_reason() -> Column:
    return (
        F.when(F.col("headers").isNull(), "no_table")
        .when(F.size(_missing_headers()) > 0, "missing_headers")
        .when(F.size("rows") == 0, "no_rows")
    )
