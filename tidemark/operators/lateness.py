"""Late data: audit each row's lateness, count with corrections, divert what is too late.

For a row with event time ``ts`` in the tumbling window ending at ``e``, with watermark delay
``d`` and allowed lateness ``L``, and ``M`` the largest event time that arrived before it:

=============  ==============================  ==============================================
status         condition                       effect
=============  ==============================  ==============================================
on_time        no ``M``, or ``M < e + d``      counted in the window's first result
late_update    ``e + d <= M < e + d + L``      counted; a corrected result is emitted at once
too_late       ``M >= e + d + L``              not counted; sent to the side output
=============  ==============================  ==============================================

Lateness depends on the window's end, not on the row's own time.  The watermark is advanced
after every row, which makes results repeatable.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordering import keyed_running_count
from tidemark.operators.windows import (WATERMARK_BASE, arrival_place, floor_to, sent_or_shuffled, slot_windows,
                                        with_seen_max)

ON_TIME, LATE_UPDATE, TOO_LATE = "on_time", "late_update", "too_late"


def with_lateness(clicks: DataFrame, size_ms: int = 10_000, delay_ms: int = 2_000,
                  lateness_ms: int = 60_000, order_cols="seq", **bucket_kw) -> DataFrame:
    """Add ``window_end_ms``, ``watermark_ms`` (``M - d - 1``, null without ``M``) and
    ``status`` to every row; ``seen_max_ms`` (``M``) is kept for further use."""
    seen = clicks if WATERMARK_BASE in clicks.columns else with_seen_max(clicks, order_cols,
                                                                         **bucket_kw)
    m = F.col(WATERMARK_BASE)
    end = floor_to(F.col("ts_ms"), size_ms) + size_ms
    status = (F.when(m.isNull() | (m < F.col("window_end_ms") + delay_ms), F.lit(ON_TIME))
               .when(m < F.col("window_end_ms") + delay_ms + lateness_ms, F.lit(LATE_UPDATE))
               .otherwise(F.lit(TOO_LATE)))
    return (seen.withColumn("window_end_ms", end)
                .withColumn("watermark_ms", m - delay_ms - 1)
                .withColumn("status", status))


def slot_length(size_ms: int, delay_ms: int, lateness_ms: int) -> int:
    """The longest slots of event time whose first arrivals tell every row's status."""
    return math.gcd(size_ms, delay_ms, lateness_ms)


def window_ends(slots: DataFrame, size_ms: int, delay_ms: int, lateness_ms: int) -> DataFrame:
    """``_slot, closed_at, dropped_at``: the arrivals after which rows of a slot are late and too late,
    null while there is none.  ``slots`` are the first arrivals of slots of :func:`slot_length`."""
    def reached(after_ms: int, out: str) -> DataFrame:
        windows = slot_windows(slots, size_ms, size_ms, after_ms, slot_length(size_ms, delay_ms, lateness_ms))
        return windows.select("_slot", F.col("_windows")[0]["closed_at"].alias(out))
    return reached(delay_ms, "closed_at").join(reached(delay_ms + lateness_ms, "dropped_at"), "_slot")


def with_status(clicks: DataFrame, ends: DataFrame, m_before: int | None, size_ms: int = 10_000,
                delay_ms: int = 2_000, lateness_ms: int = 60_000,
                order_cols: str | Sequence[str] = "seq") -> DataFrame:
    """Add ``window_end_ms`` and ``status`` as :func:`with_lateness` does, without the watermark and so
    without sorting the rows.

    ``ends`` are the persisted :func:`window_ends` of the same rows and ``m_before`` is the largest event
    time of all rows before them.  Rows without an event time are in no window and too late.
    """
    place, end = arrival_place(order_cols), F.col("window_end_ms")

    def passed(arrival: str, after_ms: int) -> Column:
        here = F.coalesce(place > F.col(arrival), F.lit(False))
        return here if m_before is None else here | (end + after_ms <= F.lit(m_before))
    status = (F.when(F.col("ts_ms").isNull() | passed("dropped_at", delay_ms + lateness_ms), F.lit(TOO_LATE))
               .when(passed("closed_at", delay_ms), F.lit(LATE_UPDATE)).otherwise(F.lit(ON_TIME)))
    slot = floor_to(F.col("ts_ms"), slot_length(size_ms, delay_ms, lateness_ms))
    return (clicks.withColumn("_slot", slot).join(sent_or_shuffled(ends), "_slot", "left")
            .withColumn("window_end_ms", floor_to(F.col("ts_ms"), size_ms) + size_ms)
            .withColumn("status", status).drop("_slot", "closed_at", "dropped_at"))


def lateness_audit(clicks: DataFrame, size_ms: int = 10_000, delay_ms: int = 2_000,
                   lateness_ms: int = 60_000, order_cols="seq") -> DataFrame:
    """``seq, ts_ms, window_end_ms, watermark_ms, status`` for every row, null urls included."""
    audited = with_lateness(clicks.select("seq", "ts_ms"), size_ms, delay_ms, lateness_ms,
                            order_cols)
    return audited.select("seq", "ts_ms", "window_end_ms", "watermark_ms", "status")


def url_views_with_lateness(statused: DataFrame, size_ms: int = 10_000,
                            order_cols="seq") -> DataFrame:
    """``url, start_ms, end_ms, revision, pv`` from rows carrying ``status``.

    Revision 0 of a (url, window) counts its on-time rows (present only when there is one).
    Its late-update rows, in arrival order, give revisions 1, 2, ... with ``pv`` = on-time
    count + revision.  Too-late rows are never counted; null urls are ignored.
    """
    rows = statused.where(F.col("url").isNotNull() & (F.col("status") != TOO_LATE))
    on_time = (rows.groupBy("url", "window_end_ms")
                   .agg(F.count(F.when(F.col("status") == ON_TIME, 1)).alias("on_time")))
    late = rows.where(F.col("status") == LATE_UPDATE)
    ranked = keyed_running_count(late, ["url", "window_end_ms"], order_cols, "revision")
    revisions = (ranked.join(on_time, ["url", "window_end_ms"], "inner")
                       .select("url", "window_end_ms", "revision",
                               (F.col("on_time") + F.col("revision")).alias("pv")))
    firsts = (on_time.where(F.col("on_time") > 0)
                     .select("url", "window_end_ms", F.lit(0).cast("long").alias("revision"),
                             F.col("on_time").alias("pv")))
    both = firsts.unionByName(revisions)
    return both.select("url", (F.col("window_end_ms") - size_ms).alias("start_ms"),
                       F.col("window_end_ms").alias("end_ms"), "revision", "pv")


def too_late_rows(statused: DataFrame, columns=("seq", "user_name", "url", "ts_ms")) -> DataFrame:
    """The side output: rows with a url whose status is too late, with their own columns."""
    return (statused.where(F.col("url").isNotNull() & (F.col("status") == TOO_LATE))
                    .select(*columns))
