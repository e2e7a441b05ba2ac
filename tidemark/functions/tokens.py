"""Splitting text lines into words at single spaces.

A line is split at every U+0020.  Empty tokens before and between spaces stay; empty tokens at
the end of the line are dropped, so a line of only spaces gives no token while an empty line
gives one empty token.  Tabs, no-break and ideographic spaces are ordinary characters of a
token, and words are compared exactly (no case folding or Unicode normalization).

    "a  b" -> ["a", "", "b"]     " a" -> ["", "a"]     "a  " -> ["a"]
    ""     -> [""]               " "  -> []            "a\\tb" -> ["a\\tb"]
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_words(line: Column) -> Column:
    """The token array of a line column, by the rules above."""
    trimmed = F.rtrim(line)
    only_spaces = (F.length(line) > 0) & (F.length(trimmed) == 0)
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(F.split(trimmed, " ", -1))


def tokenize_lines(lines: DataFrame, value_col: str = "value",
                   keep: tuple[str, ...] = ("doc_name", "line_no")) -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (0-based place in its line), ``word``."""
    return lines.select(*keep, F.posexplode(split_words(F.col(value_col))).alias("pos", "word"))


def words(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Just the ``word`` column of every token (what counting needs)."""
    return lines.select(F.explode(split_words(F.col(value_col))).alias("word"))
