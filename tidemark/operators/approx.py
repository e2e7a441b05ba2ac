"""Bounded-memory window metrics: sketches instead of exact distinct sets and counters.

The late-row rule is the same as for the exact metrics; only the per-window aggregation is
approximate.  Each sketch is built partially on the map side and merged after the shuffle, so
a window's memory is bounded by the sketch size however many rows it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ranking import top_n
from tidemark.operators.windows import counted_window_rows

# log2 of the nominal entries of the theta sketches that estimate visitors: exact up to
# 4096 distinct users per window, about 1.6% relative standard error beyond, at most
# 4096 hashes of memory per window.
UV_LG_ENTRIES = 12
# Counters kept per window by the frequent-items sketch; the count error is below
# (a few) / TRACKED of the window's rows.
TRACKED = 16384
# Hash slots per wanted rank from which a window with few outstanding URLs is filled.
SLOTS_PER_RANK = 8


def approx_uv_pv(clicks: DataFrame, size_ms: int = 10_000, slide_ms: int | None = None,
                 delay_ms: int = 0, order_cols="seq", lg_entries: int = UV_LG_ENTRIES) -> DataFrame:
    """``start_ms, end_ms, uv_est, pv``: estimated distinct users, exact views, per window.

    A theta sketch keeps exact hashes until it is full, so small windows are counted exactly
    (HyperLogLog registers can collide even for a handful of users).
    """
    counted = counted_window_rows(clicks, size_ms, slide_ms, delay_ms, order_cols)
    return (counted.groupBy("start_ms", "end_ms")
                   .agg(F.theta_sketch_estimate(F.theta_sketch_agg("user_name", lg_entries))
                         .cast("double").alias("uv_est"),
                        F.count(F.lit(1)).alias("pv")))


def approx_views_per_visitor(clicks: DataFrame, size_ms: int = 10_000, slide_ms: int = 2_000,
                             delay_ms: int = 0, order_cols="seq") -> DataFrame:
    """``start_ms, end_ms, pv, ratio_est``: exact views over estimated distinct users."""
    est = approx_uv_pv(clicks, size_ms, slide_ms, delay_ms, order_cols)
    return est.select("start_ms", "end_ms", "pv",
                      (F.col("pv") / F.greatest(F.col("uv_est"), F.lit(1.0))).alias("ratio_est"))


def approx_top_urls(clicks: DataFrame, n: int = 2, size_ms: int = 10_000, slide_ms: int = 5_000,
                    delay_ms: int = 0, order_cols="seq", tracked: int = TRACKED) -> DataFrame:
    """``start_ms, end_ms, url, pv_est, rnk``: most viewed URLs per window from a frequent-items
    sketch per window (``approx_top_k``), ranked by estimate, then URL.

    The sketch names only URLs that stand out from its error.  Where these are fewer than ``n``, every
    other URL was viewed less often than the error, so any of them may follow: the least URL of
    some hash slots is taken, with an estimate of one view.
    """
    counted = counted_window_rows(clicks, size_ms, slide_ms, delay_ms, order_cols).where(F.col("url").isNotNull())
    # A few spare candidates so that the URL tie-break is applied to every tied estimate.
    k = n + 8
    slot = F.pmod(F.xxhash64("url"), F.lit(2 * n * SLOTS_PER_RANK))
    sketched = counted.groupBy("start_ms", "end_ms").agg(
        F.expr(f"approx_top_k(url, {k}, {tracked})").alias("_top"),
        F.array(*[F.min(F.when(slot == i, F.col("url"))) for i in range(2 * n * SLOTS_PER_RANK)]).alias("_any"))
    named = F.transform("_top", lambda t: F.struct(t["item"].alias("url"),
                                                   t["count"].cast("double").alias("pv_est")))
    spare = F.array_except(F.array_compact("_any"), F.transform("_top", lambda t: t["item"]))
    filling = F.transform(spare, lambda url: F.struct(url.alias("url"), F.lit(1.0).alias("pv_est")))
    items = sketched.select("start_ms", "end_ms", F.inline(
        F.when(F.size("_top") < n, F.concat(named, filling)).otherwise(named)))
    ranked = top_n(items, ["start_ms", "end_ms"], [F.col("pv_est").desc(), F.col("url").asc()], n)
    return ranked.select("start_ms", "end_ms", "url", "pv_est", "rnk")
