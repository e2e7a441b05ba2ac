"""Rendering epoch milliseconds as text, always in UTC whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall_clock(ms: str | Column) -> Column:
    """Epoch milliseconds as a TIMESTAMP_NTZ holding the UTC wall clock.

    Adding to the epoch in TIMESTAMP_NTZ never consults the session time zone.
    """
    return F.timestamp_add("MILLISECOND", _col(ms), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def event_time_text(ms: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.f`` where ``f`` is the milliseconds without trailing zeros, keeping
    at least one digit: 1000 -> ``1970-01-01 00:00:01.0``, 1050 -> ``...:01.05``, 1234 ->
    ``...:01.234``.  This is how a JDBC-style timestamp prints."""
    full = F.date_format(utc_wall_clock(ms), "yyyy-MM-dd HH:mm:ss.SSS")
    return F.regexp_replace(full, "0{1,2}$", "")


def date_text(ms: str | Column) -> Column:
    """English weekday, month, two-digit day, time, zone and year, to the second:
    1655194440070 -> ``Tue Jun 14 08:14:00 UTC 2022``.  This is how a Java date prints."""
    return F.date_format(utc_wall_clock(ms), "EEE MMM dd HH:mm:ss 'UTC' yyyy")


def timestamp_to_ms(ts: str | Column) -> Column:
    """A TIMESTAMP as epoch milliseconds (sub-millisecond digits truncated)."""
    return F.unix_millis(_col(ts))
