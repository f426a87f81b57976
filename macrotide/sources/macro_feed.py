"""Parse macro series downloads from the landing zone into raw observations.

A download is a header line followed by ``date,value`` lines. A line is valid only if it has exactly
those two fields: a valid date on or after the history start and a finite number. Other lines, such
as those with the '.' missing-value marker, are dropped without failing the job.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide.functions.dates import utc_date
from macrotide.functions.numeric import is_finite
from macrotide.functions.parsing import decimal_number, iso_date, split_lines
from macrotide.operators.frames import (
    repartition_for_parsing,
    with_columns_evaluated_once,
)
from macrotide.rules import HISTORY_START, SERIES_IDS


def macro_observations(
    extracts: DataFrame,
    series_ids: Sequence[str] = SERIES_IDS,
    start: date = HISTORY_START,
) -> DataFrame:
    """Parse each valid line of the given series into a raw row timestamped with its fetch time."""
    return _parse_observations(
        repartition_for_parsing(extracts.filter(F.col("series_id").isin(*series_ids))),
        start,
    )


def last_daily_downloads(
    extracts: DataFrame,
    series_ids: Sequence[str] = SERIES_IDS,
    start: date = HISTORY_START,
) -> DataFrame:
    """Return the latest valid download per series and UTC ``day``.

    ``download`` holds the fetch time in microseconds and the extract ID. Each download contains the
    full history, so the daily backup needs only the latest. Later error pages are ignored.
    """
    has_valid_line = F.exists(
        _data_lines(), lambda line: _is_usable(*_parse_date_and_value(line), start)
    )
    return (
        extracts.filter(F.col("series_id").isin(*series_ids) & has_valid_line)
        .groupBy("series_id", utc_date(F.col("fetched_at")).alias("day"))
        .agg(
            F.max(F.array(F.unix_micros("fetched_at"), "extract_id")).alias("download")
        )
    )


def download_audit(
    extracts: DataFrame,
    series_ids: Sequence[str] = SERIES_IDS,
    start: date = HISTORY_START,
) -> DataFrame:
    """Report each download's non-empty data line count, loaded row count and latest loaded date.

    Ingestion silently drops invalid lines, so use this audit to detect corrupt or truncated files.
    """
    is_selected_series = F.col("series_id").isin(*series_ids)
    lines = F.coalesce(F.array_remove(_data_lines(), ""), F.array())
    valid_lines = F.filter(
        "lines",
        lambda line: is_selected_series
        & _is_usable(*_parse_date_and_value(line), start),
    )
    return with_columns_evaluated_once(
        with_columns_evaluated_once(repartition_for_parsing(extracts), lines=lines),
        kept=valid_lines,
    ).select(
        "extract_id",
        "series_id",
        "fetched_at",
        F.size("lines").cast("bigint").alias("data_lines"),
        F.size("kept").cast("bigint").alias("rows_loaded"),
        _parse_date_and_value(F.array_max("kept"))[0].alias("last_date"),
    )


def _parse_observations(extracts: DataFrame, start: date) -> DataFrame:
    lines = extracts.select(
        "series_id", "fetched_at", F.explode(_data_lines()).alias("line")
    )
    observation_date, value = _parse_date_and_value(F.col("line"))
    return (
        with_columns_evaluated_once(lines, date=observation_date, value=value)
        .filter(_is_usable(F.col("date"), F.col("value"), start))
        .select("series_id", "date", "value", F.col("fetched_at").alias("ingested_at"))
    )


def _data_lines() -> Column:
    lines = split_lines(F.col("body"))
    return F.filter(lines, lambda _, index: index > 0)


def _parse_date_and_value(line: Column) -> tuple[Column, Column]:
    """Parse a ``date,value`` line. Extra fields remain in the value, so it fails to parse."""
    fields = F.split(line, ",", 2)
    return iso_date(F.get(fields, 0)), decimal_number(F.get(fields, 1))


def _is_usable(observation_date: Column, value: Column, start: date) -> Column:
    return (observation_date >= start) & is_finite(value)
