"""Instants and calendar days.

Feed instants are ISO 8601 text with an offset (``Z``, ``+00:00`` or a local
``-05:00``). Days are derived without relying on the session time zone: the
expressions shift explicitly between UTC, New York and the session clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtcast.functions.numbers import as_col

NEW_YORK = "America/New_York"


def instant(text: Column | str) -> Column:
    """ISO 8601 text to a timestamp, honouring its offset; null if unreadable
    or without a date (a bare time would read as today)."""
    text = as_col(text)
    return F.when(text.rlike(r"^\s*\d{4}-"), text).try_cast("timestamp")


def local_day(ts: Column | str, zone: str) -> Column:
    """Calendar day of an instant in ``zone`` (daylight saving included)."""
    wall = F.from_utc_timestamp(as_col(ts), zone)
    return F.to_date(F.to_utc_timestamp(wall, F.current_timezone()))


def new_york_day(ts: Column | str) -> Column:
    return local_day(ts, NEW_YORK)


def utc_day(ts: Column | str) -> Column:
    return F.to_date(F.to_utc_timestamp(as_col(ts), F.current_timezone()))


def written_date(text: Column | str) -> Column:
    """The date written in the first ten characters of ISO text, no zone shift."""
    return F.substring(as_col(text), 1, 10).try_cast("date")
