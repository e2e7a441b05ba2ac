"""Running per-user metrics in arrival order.

All three operators are keyed by user and ordered by arrival (``seq``).  They are computed with
the order-bucket carries of :mod:`tidemark.operators.ordering`, so a crawler holding a large
share of all rows is spread over every bucket instead of one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.ordering import (BUCKET, keyed_previous, keyed_running_count,
                                         prefix_max, with_order_buckets)


def user_pv_running(clicks: DataFrame, user_col: str = "user_name",
                    order_col: str = "seq", **bucket_kw) -> DataFrame:
    """``seq, user_name, pv``: each user's cumulative view count after every view.

    Event time plays no part; re-sent copies count again.
    """
    base = clicks.select(order_col, user_col)
    counted = keyed_running_count(base, user_col, order_col, "pv", **bucket_kw)
    return counted.select(order_col, user_col, "pv")


def most_active_user(clicks: DataFrame, user_col: str = "user_name", order_col: str = "seq",
                     **bucket_kw) -> DataFrame:
    """``seq, user_name, pv``: after every view, the user with the most views so far.

    Every row carries the pair (its user, that user's running count).  The leader after row
    ``s`` is the largest pair among rows up to ``s`` by count, ties going to the later row, i.e.
    a running maximum of ``struct(pv, seq, user)`` along arrival order.
    """
    base = with_order_buckets(clicks.select(order_col, user_col), order_col, **bucket_kw)
    counted = keyed_running_count(base, user_col, order_col, "_pv")
    pair = F.struct(F.col("_pv").alias("pv"), F.col(order_col).alias("at"),
                    F.col(user_col).alias("who"))
    # Each bucket's best pair comes from per-(user, bucket) totals: a user's best pair in a
    # bucket is its last row there, with its count so far.
    per = base.groupBy(user_col, BUCKET).agg(F.count(F.lit(1)).alias("n"),
                                             F.max(order_col).alias("last"))
    earlier = Window.partitionBy(user_col).orderBy(BUCKET).rowsBetween(
        Window.unboundedPreceding, -1)
    totals = per.withColumn("upto", F.coalesce(F.sum("n").over(earlier), F.lit(0)) + F.col("n"))
    best = F.struct(F.col("upto").alias("pv"), F.col("last").alias("at"),
                    F.col(user_col).alias("who"))
    bucket_values = totals.groupBy(BUCKET).agg(F.max(best).alias("_bucket_value"))
    led = prefix_max(counted, order_col, pair, "_leader", inclusive=True,
                     bucket_values=bucket_values)
    return led.select(order_col, F.col("_leader.who").alias(user_col),
                      F.col("_leader.pv").alias("pv"))


def previous_event(clicks: DataFrame, user_col: str = "user_name", order_col: str = "seq",
                   **bucket_kw) -> DataFrame:
    """``seq, user_name, url, ts_ms, prev_url, prev_ts_ms``: each view with the same user's
    previous view in arrival order (nulls for a user's first view)."""
    base = clicks.select(order_col, user_col, "url", "ts_ms")
    out = keyed_previous(base, user_col, order_col, ["url", "ts_ms"], prefix="prev_", **bucket_kw)
    return out.select(order_col, user_col, "url", "ts_ms", "prev_url", "prev_ts_ms")

