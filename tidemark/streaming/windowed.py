"""Exact event-time window results over a click stream that arrives in order.

Spark's built-in watermark advances once per micro-batch, so rows inside one batch are never
judged against each other.  These streams apply the per-row rule of
:mod:`tidemark.operators.windows` exactly, however the input is cut into batches:

* the largest event time seen so far (``M``) is carried from batch to batch as state;
* a row is late for windows that the carried ``M`` or an earlier row of the batch has closed, which
  the first arrival in each slot of event time tells without sorting the batch;
* partial aggregates of windows that can still change are carried as state;
* a window is final - and emitted, once - as soon as ``M >= end + delay``, because every row
  arriving after that is late for it.  Windows still open at the end of input are emitted by
  :func:`flush`.

State is versioned by batch id and outputs are written per batch id (see
:mod:`tidemark.streaming.tables`), so a replayed batch neither loses nor repeats results.
State holds only windows that are still open, so it is bounded by the input's disorder, not
by its length.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.ratio import float_ratio_text
from tidemark.functions.timefmt import event_time_text
from tidemark.operators.ranking import top_urls_per_window
from tidemark.operators.windows import (WATERMARK_BASE, counted_window_rows, first_arrivals, slot_windows,
                                        with_event_time, with_seen_max)
from tidemark.streaming import runner, tables

M_SCHEMA = "m bigint"


@dataclass(frozen=True)
class WindowMetric:
    """How one window metric counts a single row (``partial``), merges such counts and finalizes them."""
    size_ms: int
    slide_ms: int | None
    delay_ms: int
    state_schema: str
    output_schema: str
    partial: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    finalize: Callable[[DataFrame], DataFrame]
    needs_url: bool = False


def _url_partial(counted: DataFrame) -> DataFrame:
    return counted.select("start_ms", "end_ms", "url", F.lit(1).cast("long").alias("pv"))


def _url_merge(parts: DataFrame) -> DataFrame:
    return parts.groupBy("start_ms", "end_ms", "url").agg(F.sum("pv").cast("long").alias("pv"))


def _user_partial(counted: DataFrame) -> DataFrame:
    return counted.select("start_ms", "end_ms", "user_name", F.lit(1).cast("long").alias("c"))


def _user_merge(parts: DataFrame) -> DataFrame:
    return parts.groupBy("start_ms", "end_ms", "user_name").agg(F.sum("c").cast("long").alias("c"))


def _uv_pv(closed: DataFrame) -> DataFrame:
    return closed.groupBy("start_ms", "end_ms").agg(F.count(F.lit(1)).alias("uv"),
                                                    F.sum("c").cast("long").alias("pv"))


def _mean_partial(counted: DataFrame) -> DataFrame:
    return counted.select("user_name", "start_ms", "end_ms", F.col("ts_ms").cast("decimal(38,0)").alias("s"),
                          F.lit(1).cast("long").alias("n"))


def _mean_merge(parts: DataFrame) -> DataFrame:
    return parts.groupBy("user_name", "start_ms", "end_ms").agg(
        F.sum("s").cast("decimal(38,0)").alias("s"), F.sum("n").cast("long").alias("n"))


def _mean_finalize(closed: DataFrame) -> DataFrame:
    mean = F.expr("(s - pmod(s, n)) div n").cast("long")
    return (closed.withColumn("mean_ms", mean)
                  .select("user_name", "start_ms", "end_ms", "mean_ms",
                          event_time_text("mean_ms").alias("mean_text")))


URL_STATE = "start_ms bigint, end_ms bigint, url string, pv bigint"
USER_STATE = "start_ms bigint, end_ms bigint, user_name string, c bigint"
MEAN_STATE = "user_name string, start_ms bigint, end_ms bigint, s decimal(38,0), n bigint"


def url_counts(size_ms: int = 1_000, slide_ms: int | None = None, delay_ms: int = 0) -> WindowMetric:
    """Views per URL and window."""
    return WindowMetric(size_ms, slide_ms, delay_ms, URL_STATE,
                        "url string, pv bigint, start_ms bigint, end_ms bigint",
                        _url_partial, _url_merge,
                        lambda c: c.select("url", "pv", "start_ms", "end_ms"), needs_url=True)


def top_urls(n: int = 2, size_ms: int = 10_000, slide_ms: int = 5_000,
             delay_ms: int = 0) -> WindowMetric:
    """The ``n`` most viewed URLs of every window, ranked when the window closes."""
    return WindowMetric(size_ms, slide_ms, delay_ms, URL_STATE,
                        "start_ms bigint, end_ms bigint, url string, pv bigint, rnk bigint",
                        _url_partial, _url_merge, lambda c: top_urls_per_window(c, n),
                        needs_url=True)


def uv_pv(size_ms: int = 10_000, slide_ms: int | None = None, delay_ms: int = 0) -> WindowMetric:
    """Exact distinct users and views per window: the state keeps one row per (window, user)."""
    return WindowMetric(size_ms, slide_ms, delay_ms, USER_STATE,
                        "start_ms bigint, end_ms bigint, uv bigint, pv bigint",
                        _user_partial, _user_merge,
                        lambda c: _uv_pv(c).select("start_ms", "end_ms", "uv", "pv"))


def views_per_visitor(size_ms: int = 10_000, slide_ms: int = 2_000,
                      delay_ms: int = 0) -> WindowMetric:
    """Views per unique visitor, the ratio printed as a 32-bit float with two decimals."""
    return WindowMetric(size_ms, slide_ms, delay_ms, USER_STATE,
                        "start_ms bigint, end_ms bigint, pv bigint, uv bigint, ratio string",
                        _user_partial, _user_merge,
                        lambda c: _uv_pv(c).select("start_ms", "end_ms", "pv", "uv",
                                                   float_ratio_text("pv", "uv").alias("ratio")))


def mean_event_time(size_ms: int = 10_000, delay_ms: int = 2_000) -> WindowMetric:
    """Floor of the mean event time per user and tumbling window."""
    return WindowMetric(size_ms, None, delay_ms, MEAN_STATE,
                        "user_name string, start_ms bigint, end_ms bigint, mean_ms bigint, "
                        "mean_text string",
                        _mean_partial, _mean_merge, _mean_finalize)


def carried_seen_max(batch: DataFrame, m_prev: int | None, order_cols="seq",
                     unique_order: bool | None = None) -> DataFrame:
    """Rows of one batch with the watermark each met, earlier batches included."""
    seen = with_seen_max(batch, order_cols, unique_order=unique_order)
    if m_prev is None:
        return seen
    return seen.withColumn(WATERMARK_BASE, F.greatest(F.lit(m_prev).cast("long"),
                                                      F.col(WATERMARK_BASE)))


def previous_m(spark: SparkSession, state_dir: str, batch_id: int) -> int | None:
    prev = tables.read_version(spark, f"{state_dir}/m", batch_id - 1, M_SCHEMA)
    return None if prev is None else prev.first()["m"]


def write_m(spark: SparkSession, state_dir: str, batch_id: int, m: int | None) -> None:
    tables.write_version(spark.createDataFrame([(m,)], M_SCHEMA), f"{state_dir}/m", batch_id)


def batch_max(batch: DataFrame, m_prev: int | None, ts_col: str = "ts_ms") -> int | None:
    top = batch.agg(F.max(ts_col)).first()[0]
    if m_prev is None:
        return top
    return m_prev if top is None else max(m_prev, top)


def window_batch_handler(metric: WindowMetric, out_dir: str, state_dir: str,
                         order_cols="seq") -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function of a window stream.

    A batch is read again for each step instead of being kept: that is faster, as no step needs it sorted
    or shuffled.
    """
    size, slide, delay = metric.size_ms, metric.slide_ms or metric.size_ms, metric.delay_ms
    step = math.gcd(size, slide, delay)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        m_prev = previous_m(spark, state_dir, batch_id)
        open_prev = (tables.read_version(spark, f"{state_dir}/open", batch_id - 1,
                                         metric.state_schema)
                     or tables.empty(spark, metric.state_schema))
        slots = first_arrivals(batch, step, order_cols).persist(StorageLevel.MEMORY_AND_DISK)
        m_new = batch_max(slots, m_prev, "_latest")
        windows = slot_windows(slots, size, slide, delay, step).persist(StorageLevel.MEMORY_AND_DISK)
        rows = batch.where(F.col("url").isNotNull()) if metric.needs_url else batch
        counted = counted_window_rows(rows, size, slide, delay, order_cols, windows)
        if m_prev is not None:
            counted = counted.where(F.col("end_ms") + delay > F.lit(m_prev))
        parts = open_prev.unionByName(metric.partial(counted))
        closes = F.lit(False) if m_new is None else F.col("end_ms") + delay <= F.lit(m_new)
        tables.write_batch(metric.finalize(metric.merge(parts.where(closes))), out_dir, batch_id)
        tables.write_version(metric.merge(parts.where(~closes)), f"{state_dir}/open", batch_id)
        write_m(spark, state_dir, batch_id, m_new)
        windows.unpersist()
        slots.unpersist()
    return handle


def start(stream: DataFrame, metric: WindowMetric, out_dir: str, state_dir: str,
          checkpoint: str, order_cols="seq", available_now: bool = False) -> StreamingQuery:
    """Start a window stream over clicks arriving in order of ``order_cols``."""
    handler = window_batch_handler(metric, out_dir, state_dir, order_cols)
    return runner.start_foreach_batch(stream, handler, checkpoint, available_now)


def flush(spark: SparkSession, metric: WindowMetric, out_dir: str, state_dir: str) -> None:
    """End of input: emit every window still open."""
    version = tables.latest_version(spark, f"{state_dir}/m", M_SCHEMA)
    if version is None:
        return
    still_open = tables.read_version(spark, f"{state_dir}/open", version, metric.state_schema)
    tables.write_batch(metric.finalize(metric.merge(still_open)), out_dir, tables.FINAL_BATCH)


def results(spark: SparkSession, metric: WindowMetric, out_dir: str) -> DataFrame:
    """Everything the stream emitted."""
    return tables.read_batches(spark, out_dir, metric.output_schema)


def watermarked(stream: DataFrame, delay: str = "2 seconds", ms_col: str = "ts_ms",
                ts_col: str = "ts") -> DataFrame:
    """Spark's own event-time watermark on a millisecond column: the stream's largest event time
    of earlier micro-batches minus ``delay``.  It advances once per micro-batch, so rows in one
    batch are not judged against each other; use the carried-watermark streams above when the
    per-row rule must hold exactly."""
    return with_event_time(stream, ms_col, ts_col).withWatermark(ts_col, delay)


def native_url_counts(stream: DataFrame, size: str = "1 second", slide: str | None = None,
                      delay: str = "0 seconds") -> DataFrame:
    """``url, pv, start_ms, end_ms`` with Spark's built-in windowed aggregation in append mode:
    each window is emitted once after the per-batch watermark passes its end, and its state is
    then dropped.  Rows behind the watermark of earlier batches are discarded by Spark."""
    timed = watermarked(stream.where(F.col("url").isNotNull()), delay)
    window = F.window("ts", size, slide) if slide else F.window("ts", size)
    counts = timed.groupBy(window.alias("w"), "url").agg(F.count(F.lit(1)).alias("pv"))
    return counts.select("url", "pv", F.unix_millis(F.col("w.start")).alias("start_ms"),
                         F.unix_millis(F.col("w.end")).alias("end_ms"))


def closing_view(views: DataFrame, size_ms: int, delay_ms: int) -> DataFrame:
    """One view to send after all of ``views`` when no more will come, so late that Spark's
    watermark passes every window holding one of them.  Its own windows stay open and are never
    emitted.  Without any view there is nothing to close and no row."""
    last = F.max("ts_ms")
    return (views.agg((F.max("seq") + 1).alias("seq"), F.lit("").alias("user_name"), F.lit("").alias("url"),
                      (last + size_ms + delay_ms).alias("ts_ms"))
            .where(F.col("ts_ms").isNotNull()))
