"""Strict parsers for downloaded text. Malformed input returns null instead of raising an error.

Spark's casts trim whitespace and accept values such as '1d' or '2024-1', so each parser validates
the format first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
_LONG_DATE = r"\A([A-Za-z]+) (\d{1,2}), (\d{4})\z"
_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_INTEGER = r"\A[+-]?\d++\z"
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'

# English month names, in calendar order.
_MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()


def split_lines(text: Column) -> Column:
    """Split text into lines, removing the LF or CRLF endings."""
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def csv_fields(line: Column) -> Column:
    """Split one CSV record into fields, removing any enclosing double quotes.

    ``from_csv`` needs one schema for all rows, whereas every download has its own columns.
    """
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_QUOTED_FIELD}|[^,]*+),")
    )
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.rlike(rf"\A{_QUOTED_FIELD}\z"), unquoted).otherwise(field)


def iso_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def listing_date(text: Column) -> Column:
    """Parse a date formatted as yyyy-MM-dd or like 'June 9, 2011' (case-insensitive)."""
    month_name, day, year = (
        F.regexp_extract(text, _LONG_DATE, group) for group in (1, 2, 3)
    )
    month = F.array_position(F.lit(_MONTH_NAMES), F.lower(month_name)).cast("string")
    iso_text = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.coalesce(iso_date(text), iso_date(iso_text))


def decimal_number(text: Column) -> Column:
    """Parse a decimal with optional sign and exponent as a double. Overflow yields infinity."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def long_integer(text: Column) -> Column:
    """Parse an integer literal that fits in 64 bits."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))
