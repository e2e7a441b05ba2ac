"""Decoding message bytes as UTF-8 without failing on bad input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8_lenient(raw: str | Column) -> Column:
    """Binary -> string; each maximal invalid byte sequence becomes one U+FFFD.

    ``decode(..., 'UTF-8')`` raises on malformed input, so the bytes are reinterpreted as a
    string and then repaired with ``make_valid_utf8``.  Null stays null.
    """
    c = F.col(raw) if isinstance(raw, str) else raw
    return F.make_valid_utf8(c.cast("string"))
