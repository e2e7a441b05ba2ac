"""Word counts over text lines (tokens as in :mod:`tidemark.functions.tokens`)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.tokens import words

RUNNING_CHUNK = 4096


def word_count(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """``word, n``: occurrences of every distinct word, the empty word included."""
    return words(lines, value_col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_running(lines: DataFrame, value_col: str = "value",
                       chunk: int = RUNNING_CHUNK) -> DataFrame:
    """``word, n``: the trace of a per-occurrence running count, ``(w, 1) .. (w, N)`` for a word
    occurring ``N`` times.

    Whatever order occurrences are met in, the set of emitted rows is the same, so it is
    generated from the totals: each word's range 1..N is cut into chunks of ``chunk`` values,
    the chunks are spread over the cluster, and each chunk is expanded locally.  No task ever
    holds more than ``chunk`` values of one word, and nothing is sorted.
    """
    totals = word_count(lines, value_col)
    chunks = totals.select("word", "n", F.explode(
        F.sequence(F.lit(0).cast("long"), F.floor((F.col("n") - 1) / chunk).cast("long"))
    ).alias("_chunk"))
    spread = chunks.repartition("word", "_chunk")
    lo = F.col("_chunk") * chunk + 1
    hi = F.least(F.col("n"), (F.col("_chunk") + 1) * chunk)
    return spread.select("word", F.explode(F.sequence(lo, hi)).alias("n"))


def approx_distinct_words(lines: DataFrame, value_col: str = "value",
                          rsd: float = 0.01) -> DataFrame:
    """``distinct_words``: HyperLogLog++ estimate of the number of distinct words."""
    return words(lines, value_col).agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))
