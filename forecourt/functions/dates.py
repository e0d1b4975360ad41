"""Expressions for posting dates and link-check timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    floor,
    get,
    split,
    substring,
    unix_seconds,
    when,
)

from forecourt.functions.text import strip_whitespace

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def post_date(post_time: Column) -> Column:
    """Parse the leading ``yyyy-MM-dd`` of ``post_time`` as the seller's local date; null if invalid."""
    has_date_prefix = post_time.rlike("^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
    return when(has_date_prefix, substring(post_time, 1, 10).try_cast("date"))


def split_post_time(post_time: Column) -> tuple[Column, Column]:
    """Split ``post_time`` on spaces and return the first two parts: the date and time strings."""
    parts = split(post_time, " ", 3)
    return strip_whitespace(get(parts, 0)), strip_whitespace(get(parts, 1))


def weekday_name(date: Column) -> Column:
    """Return the full English name of the weekday."""
    return date_format(date, "EEEE")


def month_name(date: Column) -> Column:
    """Return the full English name of the month."""
    return date_format(date, "MMMM")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
