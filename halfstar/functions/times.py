"""Expressions for epoch seconds and timestamps. All use UTC, regardless of session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    unix_seconds,
    when,
    year,
)

from halfstar.functions.text import parse_release_year

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MAX_EPOCH_SECONDS = 253_402_300_799


def is_valid_epoch(ts: Column) -> Column:
    """Return whether epoch seconds fall in the years 1970 to 9999. Catches epoch milliseconds."""
    return ts.between(0, MAX_EPOCH_SECONDS)


def epoch_to_timestamp(ts: Column) -> Column:
    """Convert epoch seconds to a timestamp; return null outside the years 1970 to 9999."""
    return timestamp_seconds(when(is_valid_epoch(ts), ts))


def epoch_to_date(ts: Column) -> Column:
    """Convert epoch seconds to a date; return null outside the years 1970 to 9999."""
    return _epoch_to_date(when(is_valid_epoch(ts), ts))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return _epoch_to_date(unix_seconds(timestamp))


def movie_age(ts: Column, movie_year: Column) -> Column:
    """Return the calendar years from a movie's release to its rating; null if either is unknown."""
    return year(epoch_to_date(ts)) - parse_release_year(movie_year)


def _epoch_to_date(seconds: Column) -> Column:
    return date_from_unix_date(floor(seconds / SECONDS_PER_DAY).cast("int"))
