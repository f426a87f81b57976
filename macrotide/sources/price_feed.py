"""Parse landed price downloads into raw daily bars.

Each download is CSV text with its own header, so columns are resolved by name per download. Every
line is either loaded or rejected with a reason. Malformed content never fails the job.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide.functions.numeric import finite_or_null
from macrotide.functions.parsing import (
    csv_fields,
    decimal_number,
    iso_date,
    long_integer,
    split_lines,
)
from macrotide.operators.frames import (
    repartition_for_parsing,
    with_columns_evaluated_once,
)
from macrotide.operators.joins import join_lookup
from macrotide.rules import HISTORY_START

_NUMBER_PARSERS = {
    "open": decimal_number,
    "high": decimal_number,
    "low": decimal_number,
    "close": decimal_number,
    "volume": long_integer,
}
_FIELD_PARSERS = {"date": iso_date, **_NUMBER_PARSERS}
_POSITION_COLUMNS = {name: f"{name}_position" for name in _FIELD_PARSERS}
_MISSING_VALUE_TOKENS = ("", "NaN")

# Matches a MultiIndex header cell such as ('Close', 'XYZ'); the first level is the column name.
_MULTIINDEX_HEADER_PATTERN = r"\A\('([^']*)',.*\)\z"


def expand_universe(universe: DataFrame) -> DataFrame:
    """Return the distinct symbols in the manually maintained lists, with occurrence counts."""
    return (
        universe.select(F.explode("tickers").alias("ticker"))
        .filter(F.col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(F.count("*").alias("times_listed"))
    )


def validate_lines(
    extracts: DataFrame, universe: DataFrame, start: date = HISTORY_START
) -> DataFrame:
    """Parse each non-empty data line into a bar, setting ``reason`` if the line is rejected.

    A download that is rejected entirely yields one row, with ``line_no`` 0 and a null ``line``.
    """
    downloads = _validate_downloads(extracts, universe)
    accepted_lines = F.when(F.col("refusal").isNull(), F.col("lines"))
    lines = downloads.select(
        "extract_id",
        "ticker",
        F.col("fetched_at").alias("ingested_at"),
        "refusal",
        "width",
        *_POSITION_COLUMNS.values(),
        F.posexplode_outer(accepted_lines).alias("index", "line"),
    ).filter(F.col("index").isNull() | ((F.col("index") > 0) & (F.col("line") != "")))
    lines = with_columns_evaluated_once(lines, fields=csv_fields(F.col("line")))
    bars = with_columns_evaluated_once(
        lines, **{name: parse(_field(name)) for name, parse in _FIELD_PARSERS.items()}
    )
    return with_columns_evaluated_once(
        bars, reason=F.coalesce("refusal", _line_reject_reason(start))
    ).select(
        "extract_id",
        F.coalesce(F.col("index") + 1, F.lit(0)).cast("bigint").alias("line_no"),
        "ticker",
        "reason",
        "line",
        *_FIELD_PARSERS,
        "ingested_at",
    )


def accepted_bars(validated_lines: DataFrame) -> DataFrame:
    """Return the valid bars from ``validate_lines`` with their extract ID, keeping duplicates."""
    accepted = validated_lines.filter(F.col("reason").isNull())
    return accepted.select("ticker", *_FIELD_PARSERS, "ingested_at", "extract_id")


def rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the downloads and lines rejected by ``validate_lines``."""
    rejected = validated_lines.filter(F.col("reason").isNotNull())
    return rejected.select("extract_id", "line_no", "ticker", "reason", "line")


def price_bars(
    extracts: DataFrame, universe: DataFrame, start: date = HISTORY_START
) -> DataFrame:
    """Parse the downloads for symbols in the universe into raw price rows."""
    return accepted_bars(validate_lines(extracts, universe, start)).drop("extract_id")


def symbol_load_report(extracts: DataFrame, universe: DataFrame) -> DataFrame:
    """Count downloads and loaded bars per listed symbol; symbols with no bars are ``skipped``."""
    download_counts = extracts.groupBy("ticker").agg(F.count("*").alias("extracts"))
    load_stats = (
        price_bars(extracts, universe)
        .groupBy("ticker")
        .agg(
            F.count("*").alias("rows_loaded"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    return (
        expand_universe(universe)
        .join(download_counts, "ticker", "left")
        .join(load_stats, "ticker", "left")
        .fillna(0, ["extracts", "rows_loaded"])
        .withColumn("skipped", F.col("rows_loaded") == 0)
    )


def _validate_downloads(extracts: DataFrame, universe: DataFrame) -> DataFrame:
    """Add each download's ``lines``, header layout and rejection reason (``refusal``), if any."""
    downloads = join_lookup(
        repartition_for_parsing(extracts), expand_universe(universe), "ticker", "left"
    )
    downloads = with_columns_evaluated_once(downloads, lines=split_lines(F.col("body")))
    downloads = with_columns_evaluated_once(
        downloads,
        header=F.transform(csv_fields(F.get("lines", 0)), _normalize_column_name),
    )
    known_columns = F.filter("header", lambda name: name.isin(*_FIELD_PARSERS))
    positions = {
        column: (F.array_position("header", name) - 1).cast("int")
        for name, column in _POSITION_COLUMNS.items()
    }
    return with_columns_evaluated_once(
        downloads,
        width=F.size("header"),
        **positions,
        refusal=F.when(F.col("times_listed").isNull(), "not_in_universe")
        .when(F.col("body").isNull() | (F.col("body") == ""), "empty")
        .when(
            F.sort_array(known_columns) != F.lit(sorted(_FIELD_PARSERS)), "bad_header"
        ),
    )


def _normalize_column_name(header_cell: Column) -> Column:
    return F.lower(F.regexp_replace(header_cell, _MULTIINDEX_HEADER_PATTERN, "$1"))


def _field(name: str) -> Column:
    return F.get("fields", F.col(_POSITION_COLUMNS[name]))


def _line_reject_reason(start: date) -> Column:
    has_bad_number = F.lit(False)
    for name in _NUMBER_PARSERS:
        has_bad_number |= finite_or_null(F.col(name)).isNull() & ~_field(name).isin(
            *_MISSING_VALUE_TOKENS
        )
    return (
        F.when(F.size("fields") != F.col("width"), "field_count")
        .when(F.col("date").isNull(), "bad_date")
        .when(has_bad_number, "bad_number")
        .when(F.col("date") < start, "before_start")
        .when(F.col("close").isNull() | (F.col("close") <= 0), "no_close")
    )
