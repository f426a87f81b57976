"""Parse the first HTML table of each saved web page into rows and cells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.functions.html import (
    cell_text,
    extract_first_table_rows,
    extract_row_cells,
)
from macrotide.operators.frames import (
    repartition_for_parsing,
    with_columns_evaluated_once,
)


def first_tables(pages: DataFrame) -> DataFrame:
    """Replace each page's ``html`` with its first table's ``headers`` and raw HTML ``rows``."""
    tables = with_columns_evaluated_once(
        repartition_for_parsing(pages), all_rows=extract_first_table_rows(F.col("html"))
    )
    return with_columns_evaluated_once(
        tables,
        headers=F.transform(extract_row_cells(F.get("all_rows", 0)), cell_text),
        rows=F.filter("all_rows", lambda _, index: index > 0),
    ).drop("html", "all_rows")


def data_rows(tables: DataFrame) -> DataFrame:
    """Explode ``first_tables`` into data rows, each with a ``row_no`` and raw HTML ``cells``."""
    rows = tables.select("*", F.posexplode("rows").alias("row_index", "row"))
    numbered_rows = rows.withColumn("row_no", (F.col("row_index") + 1).cast("bigint"))
    return with_columns_evaluated_once(
        numbered_rows, cells=extract_row_cells(F.col("row"))
    ).drop("rows", "row_index", "row")


def table_cells(pages: DataFrame) -> DataFrame:
    """Extract cell text, returning one row per page, data row and header position.

    Missing cells in short rows are null, and cells beyond the last header are ignored.
    """
    cells = data_rows(first_tables(pages)).select(
        "page_id",
        "row_no",
        "cells",
        F.posexplode("headers").alias("position", "header"),
    )
    return cells.select(
        "page_id",
        "row_no",
        (F.col("position") + 1).cast("bigint").alias("column_no"),
        "header",
        cell_text(F.get("cells", F.col("position"))).alias("cell"),
    )
