"""Date and timestamp helpers. All results are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    floor,
    substring,
    unix_seconds,
    when,
)

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, returning null for other formats and invalid dates."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def leading_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd prefix, ignoring any trailing time or time zone."""
    return parse_date(substring(text, 1, 10))


def next_forecast_date(last_date: Column) -> Column:
    """Return the forecast's display date: the next calendar day, even if it is on a weekend."""
    return date_add(last_date, 1)


def time_bucket(instant: Column, length: timedelta) -> Column:
    """Return the timestamp's bucket index, using epoch-aligned buckets of duration `length`."""
    return floor(unix_seconds(instant) / length.total_seconds())


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(instant, timedelta(days=1)).cast("int"))


def to_micros(length: timedelta) -> int:
    """Convert a duration to microseconds for exact arithmetic with `unix_micros`."""
    return length // timedelta(microseconds=1)
