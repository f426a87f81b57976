"""Date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400
_FRIDAY = 4


def _floor_seconds(instant: Column, step: int) -> Column:
    seconds = F.unix_seconds(instant)
    return seconds - F.pmod(seconds, F.lit(step))


def utc_date(instant: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    epoch_days = _floor_seconds(instant, _SECONDS_PER_DAY) / _SECONDS_PER_DAY
    return F.date_from_unix_date(epoch_days.cast("int"))


def utc_hour(instant: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(_floor_seconds(instant, _SECONDS_PER_HOUR))


def first_day_from(instant: Column) -> Column:
    """Return the first date whose 00:00 UTC is at or after a timestamp."""
    return F.date_add(utc_date(F.timestamp_micros(F.unix_micros(instant) - 1)), 1)


def month_start(day: Column | str) -> Column:
    """Return the first day of a date's month."""
    return F.trunc(day, "month")


def month_index(day: Column | str) -> Column:
    """Return a sequential month index, in which adjacent calendar months differ by one."""
    return F.year(day) * 12 + F.month(day)


def is_weekday(day: Column | str) -> Column:
    """Return whether a date falls on Monday to Friday. Holidays are not considered."""
    return F.weekday(day) <= _FRIDAY
