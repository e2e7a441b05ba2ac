"""Top-N per group and ordered lists per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int,
          rank_col: str = "rnk") -> DataFrame:
    """Keep the first ``n`` rows of every group in ``order``, numbered 1..n in ``rank_col``.

    ``order`` must break every tie so that ranks are repeatable.  Spark plans the filter on
    ``row_number`` as a partial group limit before the shuffle, so each task forwards at most
    ``n`` rows per group however many rows a group has.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("long"))
              .where(F.col(rank_col) <= n))


def top_urls_per_window(counts: DataFrame, n: int) -> DataFrame:
    """``start_ms, end_ms, url, pv, rnk``: the ``n`` most viewed URLs of each window, by views
    descending, then URL ascending by code point (binary string order)."""
    ranked = top_n(counts, ["start_ms", "end_ms"], [F.col("pv").desc(), F.col("url").asc()], n)
    return ranked.select("start_ms", "end_ms", "url", "pv", "rnk")


def sorted_url_list(counts: DataFrame) -> DataFrame:
    """``start_ms, end_ms, urls``: every URL of a window with its count, most viewed first, ties
    by URL.  Input must already be one row per (window, url), so each window collects its
    distinct URLs, never its raw rows."""
    entry = F.struct((-F.col("pv")).alias("neg_pv"), F.col("url").alias("url"),
                     F.col("pv").alias("pv"))
    collected = counts.groupBy("start_ms", "end_ms").agg(F.collect_list(entry).alias("_entries"))
    as_list = F.transform(F.sort_array("_entries"),
                          lambda e: F.struct(e["url"].alias("url"), e["pv"].alias("pv")))
    return collected.select("start_ms", "end_ms", as_list.alias("urls"))
