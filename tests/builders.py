"""Helpers for building small test tables. All data is synthetic."""

import os
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from macrotide.schemas import INPUT_TABLES
from macrotide.storage.periods import BarTable

PRICE_HEADER = "Date,Open,High,Low,Close,Volume"
PAGE_HEADERS = ("Symbol", "Security", "GICS Sector", "GICS Sub-Industry", "Date added")


def data_folder() -> Path:
    """Return the root directory of the sample datasets."""
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


def day(value: str | date | None) -> date | None:
    return date.fromisoformat(value) if isinstance(value, str) else value


def utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def bar(
    ticker, on, opening=100.0, close=101.0, loaded="2027-01-01", **overrides
) -> tuple:
    """Build a ``stock_prices`` row."""
    high, low, volume = (
        {"high": 110.0, "low": 90.0, "volume": 1000} | overrides
    ).values()
    return ticker, day(on), opening, high, low, close, volume, utc_timestamp(loaded)


def indicator_row(series_id, on, value, loaded="2027-01-01") -> tuple:
    """Build an ``economic_indicators`` row."""
    return series_id, day(on), value, utc_timestamp(loaded)


def member(
    ticker, sector="Energy", sub_industry="Wells", added=None, name="A Company"
) -> tuple:
    """Build an ``index_constituents`` row."""
    return ticker, name, sector, sub_industry, day(added), utc_timestamp("2026-10-01")


def run_log_row(
    run_id, logged_at, status, task="ingest_fred", rows=1, error="", seconds=1.0
) -> tuple:
    """Build a ``run_logs`` row."""
    return (
        run_id,
        utc_timestamp(logged_at).date(),
        task,
        status,
        rows,
        error,
        seconds,
        utc_timestamp(logged_at),
    )


def download(
    extract_id: int, key: str, *lines: str, fetched="2027-01-05T08:00"
) -> tuple:
    """Build a ``price_extracts``, ``macro_extracts`` or ``constituent_pages`` row."""
    return extract_id, key, utc_timestamp(fetched), "\n".join(lines) if lines else None


def html_table(*rows: Sequence[str], headers: Sequence[str] = PAGE_HEADERS) -> str:
    def render_row(cells: Sequence[str], tag: str) -> str:
        return "<tr>" + "".join(f"<{tag}>{cell}</{tag}>" for cell in cells) + "</tr>"

    return f"<table>{render_row(headers, 'th')}{''.join(render_row(row, 'td') for row in rows)}</table>"


def listing(symbol: str, sector: str = "Energy", added: str = "2011-06-09") -> tuple:
    """Build a row for an HTML table of index constituents."""
    return symbol, "A Company", sector, "Wells", added


def arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = to_arrow_schema(INPUT_TABLES[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def frame(spark: SparkSession, name: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(arrow_table(name, rows), INPUT_TABLES[name])


def write_input_folder(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write the input tables as Parquet and return the directory. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = (tuple(row.values()) for row in selected_df.toArrow().to_pylist())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_partition_files(table: BarTable, period: str) -> set[str]:
    """Return the files in a period's partition, asserting that there is at least one."""
    files = {file for file in table.read().inputFiles() if f"/period={period}/" in file}
    assert files
    return files
