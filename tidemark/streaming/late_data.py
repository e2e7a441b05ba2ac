"""The late-data job as a stream: an on-time result per (url, window), then an immediate
correction for every late row allowed in, and a side table of rows that came too late.

Statuses are those of :mod:`tidemark.operators.lateness`, judged against the largest event
time of *all* earlier rows, across micro-batches.  State per (url, window): the on-time count,
the number of late rows counted so far and whether the on-time result was emitted.  An entry
is dropped once ``M >= end + delay + lateness`` (every later row is too late for it), so the
state is bounded by the allowed lateness.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.parse import parse_click_lines, parsed_only, rejected_only
from tidemark.operators import lateness
from tidemark.operators.ordering import keyed_running_count
from tidemark.operators.windows import first_arrivals
from tidemark.streaming import runner, tables
from tidemark.streaming.windowed import M_SCHEMA, batch_max, previous_m, write_m

STATE_SCHEMA = "url string, window_end_ms bigint, on_time bigint, late bigint, emitted boolean"
REVISION_SCHEMA = "url string, start_ms bigint, end_ms bigint, revision bigint, pv bigint"


def _revision(df: DataFrame, size_ms: int, revision, pv) -> DataFrame:
    return df.select("url", (F.col("window_end_ms") - size_ms).alias("start_ms"),
                     F.col("window_end_ms").alias("end_ms"), revision.cast("long").alias("revision"),
                     pv.cast("long").alias("pv"))


def revisions_batch(clicks: DataFrame, m_prev: int | None, state_prev: DataFrame, order_cols,
                    size_ms: int, delay_ms: int,
                    lateness_ms: int) -> tuple[DataFrame, DataFrame, DataFrame, int | None,
                                               list[DataFrame]]:
    """One batch: ``(revisions, too_late rows, new state, new M, persisted frames)``; the
    caller unpersists the frames once the outputs are written."""
    step = lateness.slot_length(size_ms, delay_ms, lateness_ms)
    slots = first_arrivals(clicks, step, order_cols).persist(StorageLevel.MEMORY_AND_DISK)
    m_new = batch_max(slots, m_prev, "_latest")
    ends = lateness.window_ends(slots, size_ms, delay_ms, lateness_ms).persist(StorageLevel.MEMORY_AND_DISK)
    kept = lateness.with_status(clicks.where(F.col("url").isNotNull()), ends, m_prev, size_ms, delay_ms,
                                lateness_ms, order_cols)
    behind = kept.where(F.col("status") != lateness.ON_TIME).persist(StorageLevel.MEMORY_AND_DISK)
    too_late = behind.where(F.col("status") == lateness.TOO_LATE)
    late = behind.where(F.col("status") == lateness.LATE_UPDATE)

    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")

    def counts(rows: DataFrame, on_time, late_now) -> DataFrame:
        return rows.select("url", "window_end_ms", on_time.alias("on_time"), none.alias("late_before"),
                           late_now.alias("late"), F.lit(False).alias("emitted"))
    merged = (state_prev.select("url", "window_end_ms", "on_time", F.col("late").alias("late_before"), "late", "emitted")
              .unionByName(counts(kept.where(F.col("status") == lateness.ON_TIME), one, none))
              .unionByName(counts(late, none, one)).groupBy("url", "window_end_ms")
              .agg(*[F.sum(c).alias(c) for c in ("on_time", "late_before", "late")], F.max("emitted").alias("emitted"))
              .persist(StorageLevel.MEMORY_AND_DISK))
    closed = F.lit(False) if m_new is None else F.col("window_end_ms") + delay_ms <= F.lit(m_new)
    firsts = merged.where(closed & ~F.col("emitted") & (F.col("on_time") > 0))
    first_rows = _revision(firsts, size_ms, F.lit(0), F.col("on_time"))
    ranked = keyed_running_count(late, ["url", "window_end_ms"], order_cols, "k")
    late_rows = ranked.join(merged.select("url", "window_end_ms", "on_time", "late_before"),
                            ["url", "window_end_ms"])
    late_rows = _revision(late_rows, size_ms, F.col("late_before") + F.col("k"),
                          F.col("on_time") + F.col("late_before") + F.col("k"))
    alive = F.lit(True) if m_new is None else (
        F.col("window_end_ms") + delay_ms + lateness_ms > F.lit(m_new))
    state = merged.where(alive).select(
        "url", "window_end_ms", "on_time", "late",
        (F.col("emitted") | (closed & (F.col("on_time") > 0))).alias("emitted"))
    return first_rows.unionByName(late_rows), too_late, state, m_new, [merged, behind, ends, slots]


def late_data_handler(out_dir: str, late_dir: str, state_dir: str, order_cols="seq",
                      size_ms: int = 10_000,
                      delay_ms: int = 2_000, lateness_ms: int = 60_000,
                      too_late_cols=("seq", "user_name", "url", "ts_ms"),
                      parse_lines: bool = False, quarantine_dir: str | None = None
                      ) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function.  With ``parse_lines`` the input is raw log lines
    (``file_name, line_no, value``), parsed first, rejected lines going to ``quarantine_dir``."""
    def handle(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        # Parsed lines are kept, so that each is parsed once.  Clicks are read again instead: it is faster.
        batch = clicks = batch_df
        if parse_lines:
            batch = parse_click_lines(batch_df, keep=tuple(order_cols), for_windows=True)
            batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
            tables.write_batch(rejected_only(batch).select(*order_cols, "reject_reason"),
                               quarantine_dir, batch_id)
            clicks = parsed_only(batch).drop("reject_reason")
        m_prev = previous_m(spark, state_dir, batch_id)
        state_prev = (tables.read_version(spark, f"{state_dir}/open", batch_id - 1, STATE_SCHEMA)
                      or tables.empty(spark, STATE_SCHEMA))
        revisions, too_late, state, m_new, cached = revisions_batch(
            clicks, m_prev, state_prev, order_cols, size_ms, delay_ms, lateness_ms)
        tables.write_batch(too_late.select(*too_late_cols), late_dir, batch_id)
        tables.write_batch(revisions, out_dir, batch_id)
        tables.write_version(state, f"{state_dir}/open", batch_id)
        write_m(spark, state_dir, batch_id, m_new)
        for frame in cached:
            frame.unpersist()
        if parse_lines:
            batch.unpersist()
    return handle


def start(stream: DataFrame, out_dir: str, late_dir: str, state_dir: str, checkpoint: str,
          available_now: bool = False, **kw) -> StreamingQuery:
    return runner.start_foreach_batch(
        stream, late_data_handler(out_dir, late_dir, state_dir, **kw), checkpoint, available_now)


def flush(spark: SparkSession, out_dir: str, state_dir: str, size_ms: int = 10_000) -> None:
    """End of input: the on-time result of every window that never closed."""
    version = tables.latest_version(spark, f"{state_dir}/m", M_SCHEMA)
    if version is None:
        return
    state = tables.read_version(spark, f"{state_dir}/open", version, STATE_SCHEMA)
    pending = state.where(~F.col("emitted") & (F.col("on_time") > 0))
    tables.write_batch(_revision(pending, size_ms, F.lit(0), F.col("on_time")), out_dir,
                       tables.FINAL_BATCH)


def revisions(spark: SparkSession, out_dir: str) -> DataFrame:
    return tables.read_batches(spark, out_dir, REVISION_SCHEMA)
