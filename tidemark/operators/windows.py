"""Event-time windows with a per-row lateness rule.

Windows are half-open ``[start_ms, end_ms)`` on the event time, aligned to the epoch (so a
start may be negative), ``end_ms = start_ms + size``.  A sliding window of ``size`` and
``slide`` holds a row in ``ceil(size / slide)`` windows.

Lateness is judged per row against the *watermark it met*: ``M``, the largest event time among
rows that arrived before it.  A row is left out of a window when ``M >= end_ms + delay``; it
still counts in its other windows and still raises the watermark for later rows.  Rows that
arrived first (no ``M``) are never late.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.ordering import prefix_max

WATERMARK_BASE = "seen_max_ms"
# Slots of event time that are handled by one task when looking for the arrivals that close windows.
SLOTS_PER_SPAN = 4096
# Slots whose windows are sent to every task rather than shuffled with the rows, when they are at hand.
BROADCAST_SLOTS = 1_000_000
# Windows of one visitor that are looked at together when their visits are merged.
WINDOWS_PER_SPAN = 4096


def with_seen_max(df: DataFrame, order_cols="seq", ts_col: str = "ts_ms",
                  out: str = WATERMARK_BASE, unique_order: bool | None = None,
                  **bucket_kw) -> DataFrame:
    """Add ``out``: the largest ``ts_col`` among rows strictly earlier in arrival order.

    Rows sharing an arrival place (exact copies of a log line) are not earlier than each other.
    ``unique_order`` defaults to true for the single ``seq`` column, which is unique by design.
    """
    if unique_order is None:
        unique_order = order_cols == "seq"
    return prefix_max(df, order_cols, ts_col, out, inclusive=False, unique_order=unique_order,
                      **bucket_kw)


def floor_to(ts: Column, step_ms: int) -> Column:
    """Largest multiple of ``step_ms`` not above ``ts`` (exact integer arithmetic)."""
    return ts - F.pmod(ts, F.lit(step_ms).cast("long"))


def assign_windows(df: DataFrame, size_ms: int, slide_ms: int | None = None,
                   ts_col: str = "ts_ms") -> DataFrame:
    """One output row per (row, window holding it), with ``start_ms`` and ``end_ms`` added."""
    slide = slide_ms or size_ms
    ts = F.col(ts_col)
    last_start = floor_to(ts, slide)
    hops = math.ceil(size_ms / slide)
    if slide == size_ms:
        return df.withColumn("start_ms", last_start).withColumn("end_ms", last_start + size_ms)
    offsets = F.explode(F.array(*[F.lit(i * slide).cast("long") for i in range(hops)]))
    out = df.withColumn("_hop", offsets).withColumn("start_ms", last_start - F.col("_hop"))
    out = out.withColumn("end_ms", F.col("start_ms") + size_ms).drop("_hop")
    if size_ms % slide:
        out = out.where(F.col("end_ms") > ts)
    return out


def not_late(seen_max: str, delay_ms: int = 0, end_col: str = "end_ms") -> Column:
    """True when a row still counts in the window ending at ``end_col``."""
    m = F.col(seen_max)
    return m.isNull() | (m < F.col(end_col) + F.lit(delay_ms))


def arrival_place(order_cols: str | Sequence[str]) -> Column:
    """A row's place in arrival order."""
    return F.col(order_cols) if isinstance(order_cols, str) else F.struct(*order_cols)


def first_arrivals(df: DataFrame, step_ms: int, order_cols: str | Sequence[str]) -> DataFrame:
    """``_slot, _first, _latest``: the earliest arrival and the largest event time of each slot of event
    time that is ``step_ms`` long."""
    return (df.where(F.col("ts_ms").isNotNull()).groupBy(floor_to(F.col("ts_ms"), step_ms).alias("_slot"))
            .agg(F.min(arrival_place(order_cols)).alias("_first"), F.max("ts_ms").alias("_latest")))


def slot_windows(slots: DataFrame, size_ms: int, slide_ms: int, delay_ms: int, step_ms: int) -> DataFrame:
    """``_slot, _windows``: the windows of each slot of event time, and where each one closes.

    A window closes at the first arrival (``closed_at``, null while there is none) whose event
    time reaches its end plus the delay.  ``step_ms`` divides sizes and delay, so the earliest
    arrival of each slot of that length (see :func:`first_arrivals`) tells.  Minima over all later slots are taken span by
    span, with one carried value per span.
    """
    none = F.lit(None).cast(slots.schema["_first"].dataType)
    last = floor_to(F.col("_slot"), slide_ms)
    starts = F.filter(F.array(*[last - hop * slide_ms for hop in range(math.ceil(size_ms / slide_ms))]),
                      lambda start: start + size_ms > F.col("_slot"))
    arrival = F.struct(F.col("_slot").alias("_at"), "_first", F.lit(None).cast("long").alias("start_ms"))
    closings = F.transform(starts, lambda start: F.struct(
        (start + size_ms + delay_ms).alias("_at"), none.alias("_first"), start.alias("start_ms")))
    span_ms = step_ms * SLOTS_PER_SPAN
    marks = (slots.select("_slot", F.inline(F.concat(F.array(arrival), closings)))
             .withColumn("_span", floor_to(F.col("_at"), span_ms)))

    # Closings stand in the span of their slot or in one of the next, which may be without arrivals.
    span = floor_to(F.col("_slot"), span_ms).alias("_from")
    following = F.sequence("_from", F.col("_from") + math.ceil((size_ms + delay_ms) / span_ms) * span_ms,
                           F.lit(span_ms).cast("long"))
    later_spans = Window.orderBy(F.desc("_span")).rowsBetween(Window.unboundedPreceding, -1)
    later = (slots.groupBy(span).agg(F.min("_first").alias("_first"))
             .select("_from", "_first", F.explode(following).alias("_span"))
             .groupBy("_span").agg(F.min(F.when(F.col("_span") == F.col("_from"), F.col("_first"))).alias("_first"))
             .select("_span", F.min("_first").over(later_spans).alias("_later")))
    from_here_on = Window.partitionBy("_span").orderBy(F.desc("_at"))
    return (marks.withColumn("_here", F.min("_first").over(from_here_on)).where("start_ms is not null")
            .join(later, "_span").groupBy("_slot").agg(F.collect_list(F.struct(
                "start_ms", (F.col("start_ms") + size_ms).alias("end_ms"),
                F.least("_here", "_later").alias("closed_at"))).alias("_windows")))


def counted_window_rows(df: DataFrame, size_ms: int, slide_ms: int | None = None,
                        delay_ms: int = 0, order_cols: str | Sequence[str] = "seq",
                        windows: DataFrame | None = None) -> DataFrame:
    """Rows expanded to their windows, keeping only (row, window) pairs that are not late.

    Rows that carry the watermark they met are judged by it.  Otherwise a row is late for a
    window when it arrived after the row that closed it; this takes one shuffle of the rows by
    slot of event time and no sort.  Rows without an event time are in no window.  ``windows`` may
    give the windows of all slots (see :func:`slot_windows`), persisted by the caller.
    """
    if WATERMARK_BASE in df.columns:
        return assign_windows(df, size_ms, slide_ms).where(not_late(WATERMARK_BASE, delay_ms))
    return (with_slot_windows(df, size_ms, slide_ms or size_ms, delay_ms, order_cols, windows)
            .select(*df.columns, "_place", F.inline("_windows"))
            .where(F.col("closed_at").isNull() | (F.col("closed_at") >= F.col("_place"))).drop("closed_at", "_place"))


def with_slot_windows(df: DataFrame, size_ms: int, slide_ms: int, delay_ms: int,
                      order_cols: str | Sequence[str], windows: DataFrame | None = None) -> DataFrame:
    """Rows with their ``_place`` in arrival order and the ``_windows`` of their slot."""
    step = math.gcd(size_ms, slide_ms, delay_ms)
    if windows is None:
        slots = first_arrivals(df, step, order_cols)
        windows = slot_windows(slots, size_ms, slide_ms, delay_ms, step).hint("shuffle_hash")
    else:
        windows = sent_or_shuffled(windows)
    return (df.withColumn("_slot", floor_to(F.col("ts_ms"), step)).join(windows, "_slot")
            .withColumn("_place", arrival_place(order_cols)))


def sent_or_shuffled(slots: DataFrame) -> DataFrame:
    """A persisted table of slots for a join with rows, which stay where they are if it is small."""
    return F.broadcast(slots) if slots.count() <= BROADCAST_SLOTS else slots.hint("shuffle_hash")


def url_window_counts(rows: DataFrame, size_ms: int, slide_ms: int | None = None,
                      delay_ms: int = 0, order_cols: str | Sequence[str] = "seq") -> DataFrame:
    """``url, pv, start_ms, end_ms`` per (url, window) with counted rows; null urls are skipped,
    but still raise the watermark."""
    counted = counted_window_rows(rows, size_ms, slide_ms, delay_ms, order_cols)
    return (counted.where(F.col("url").isNotNull()).groupBy("url", "start_ms", "end_ms")
                   .agg(F.count(F.lit(1)).alias("pv"))
                   .select("url", "pv", "start_ms", "end_ms"))


def with_window_range(rows: DataFrame, size_ms: int, slide_ms: int, delay_ms: int,
                      order_cols: str | Sequence[str]) -> DataFrame:
    """Add ``first_ms`` and ``last_ms``, the starts of the first and the last window that a row counts in.

    Windows close in order, so a late row is missing from the first ones only.  Rows that count in no
    window are left out.
    """
    if WATERMARK_BASE in rows.columns:
        holding = floor_to(F.col("ts_ms") - size_ms, slide_ms) + slide_ms
        still_open = floor_to(F.col(WATERMARK_BASE) - delay_ms - size_ms, slide_ms) + slide_ms
        first = F.greatest(holding, still_open)
    else:
        rows = with_slot_windows(rows, size_ms, slide_ms, delay_ms, order_cols)
        counted = F.filter("_windows", lambda w: w["closed_at"].isNull() | (w["closed_at"] >= F.col("_place")))
        first = F.array_min(F.transform(counted, lambda w: w["start_ms"]))
    ranged = rows.withColumn("first_ms", first).withColumn("last_ms", floor_to(F.col("ts_ms"), slide_ms))
    return ranged.where("first_ms <= last_ms")


def newly_covered(ranges: DataFrame, key: str, size_ms: int, slide_ms: int) -> DataFrame:
    """Cut ranges of windows (key, first_ms, last_ms) so that those of a key don't overlap and cover the same.

    A key's ranges are taken span by span, so one that is always there isn't gathered in one task.  Ranges
    are shorter than spans; those that reach into the next span are looked at there too.
    """
    span_ms = slide_ms * max(WINDOWS_PER_SPAN, -(-size_ms // slide_ms))
    own, reached = floor_to(F.col("first_ms"), span_ms), floor_to(F.col("last_ms"), span_ms)
    placed = ranges.withColumn("_own", own).withColumn("_span", F.explode(F.array_distinct(F.array(own, reached))))
    earlier = (Window.partitionBy(key, "_span").orderBy("first_ms", "last_ms")
               .rowsBetween(Window.unboundedPreceding, -1))
    return (placed.withColumn("_covered", F.max("last_ms").over(earlier)).where("_span = _own")
            .withColumn("first_ms", F.greatest("first_ms", F.col("_covered") + slide_ms))
            .where("first_ms <= last_ms").select(key, "first_ms", "last_ms"))


def site_uv_pv(rows: DataFrame, size_ms: int, slide_ms: int | None = None, delay_ms: int = 0,
               order_cols: str | Sequence[str] = "seq") -> DataFrame:
    """``start_ms, end_ms, uv, pv`` per window: exact distinct users and counted rows.

    Rows stand for the range of windows they count in and are expanded only once they have been
    counted per range, so the work doesn't grow with the number of windows that hold a row.
    """
    slide = slide_ms or size_ms
    ranged = with_window_range(rows, size_ms, slide, delay_ms, order_cols)
    visits = ranged.groupBy("user_name", "first_ms", "last_ms").agg(F.count(F.lit(1)).alias("pv"))
    visitors = visits.where(F.col("user_name").isNotNull()).select("user_name", "first_ms", "last_ms")
    if size_ms > slide:
        visitors = newly_covered(visitors, "user_name", size_ms, slide)
    none = F.lit(0).cast("long")
    counts = (visits.select("first_ms", "last_ms", none.alias("uv"), "pv")
              .unionByName(visitors.select("first_ms", "last_ms", F.lit(1).cast("long").alias("uv"), none.alias("pv")))
              .groupBy("first_ms", "last_ms").agg(F.sum("uv").alias("uv"), F.sum("pv").alias("pv")))
    starts = F.sequence("first_ms", "last_ms", F.lit(slide).cast("long"))
    return (counts.withColumn("start_ms", F.explode(starts)).groupBy("start_ms")
            .agg(F.sum("uv").alias("uv"), F.sum("pv").alias("pv"))
            .select("start_ms", (F.col("start_ms") + size_ms).alias("end_ms"), "uv", "pv"))


def with_event_time(df: DataFrame, ms_col: str = "ts_ms", out: str = "ts") -> DataFrame:
    """Declare an epoch-millisecond column as event time: add it as a TIMESTAMP."""
    return df.withColumn(out, F.timestamp_millis(F.col(ms_col)))


def project_pairs(df: DataFrame, key: str) -> DataFrame:
    """``key, one``: every row as its key and a unit count, ready to be summed per key."""
    return df.select(F.col(key), F.lit(1).cast("long").alias("one"))
