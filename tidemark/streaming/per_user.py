"""Per-user streams: running totals, the current leader, previous views, follow-up notices,
throttled periodic counts, and the view/purchase join.

Where Spark's own stateful operators have the required semantics they are used directly
(update-mode aggregation, stream-stream join, ``applyInPandasWithState``); where the result
depends on the watermark each *row* met, the watermark is carried between micro-batches as
versioned state (see :mod:`tidemark.streaming.windowed`).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tidemark.operators import timers
from tidemark.operators.joins import views_with_purchases
from tidemark.operators.windows import WATERMARK_BASE, project_pairs
from tidemark.session import path_exists
from tidemark.streaming import runner, tables
from tidemark.streaming.windowed import M_SCHEMA, batch_max, carried_seen_max, previous_m, write_m

# Places in the join's state that the lists of one user's views are dealt to.
SPREAD = 8
# States that the last views of all users are kept in.
USER_GROUPS = 2048
USER_PV_SCHEMA = "user_name string, pv bigint"
LEADER_SCHEMA = "pv bigint, at bigint, who string"
FOLLOW_UP_SCHEMA = "user_name string, fire_ms bigint"
PREVIOUS_SCHEMA = ("seq bigint, user_name string, url string, ts_ms bigint, prev_url string, "
                   "prev_ts_ms bigint")
JOIN_SCHEMA = ("user_name string, seq bigint, url string, view_ts_ms bigint, purchase_id bigint, "
               "purchase_ts_ms bigint, amount double")


# Running totals ------------------------------------------------------------------------------

def start_user_pv(stream: DataFrame, out_dir: str, checkpoint: str,
                  available_now: bool = False) -> StreamingQuery:
    """Views per user, kept by Spark's state store and emitted in update mode: every batch
    writes the users it changed with their new totals."""
    totals = project_pairs(stream, "user_name").groupBy("user_name").agg(F.sum("one").alias("pv"))

    def handle(changed: DataFrame, batch_id: int) -> None:
        tables.write_batch(changed, out_dir, batch_id)

    return runner.start_foreach_batch(totals, handle, checkpoint, available_now,
                                      output_mode="update")


def latest_totals(spark: SparkSession, out_dir: str, key: str = "user_name",
                  value: str = "pv", schema: str = USER_PV_SCHEMA) -> DataFrame:
    """The current total per key: totals only grow, so the largest emitted one is current."""
    emitted = tables.read_batches(spark, out_dir, schema)
    return emitted.groupBy(key).agg(F.max(value).alias(value))


# Leader --------------------------------------------------------------------------------------

def start_most_active(stream: DataFrame, state_dir: str, checkpoint: str,
                      available_now: bool = False) -> StreamingQuery:
    """The user with the most views, newer rows winning ties.

    Spark keeps each user's total and last arrival (``count``, ``max(seq)``) and emits the
    users a batch changed; the leader after the batch is the larger of the previous leader and
    the best changed user by (total, last arrival).  Only the leader is carried as state.
    """
    totals = stream.groupBy("user_name").agg(F.count(F.lit(1)).alias("pv"),
                                             F.max("seq").alias("at"))

    def handle(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        prev = tables.read_version(spark, state_dir, batch_id - 1, LEADER_SCHEMA)
        best = changed.select(F.struct("pv", "at", F.col("user_name").alias("who")).alias("l"))
        if prev is not None:
            best = best.unionByName(prev.select(F.struct("pv", "at", "who").alias("l")))
        leader = best.agg(F.max("l").alias("l")).select("l.pv", "l.at", "l.who")
        tables.write_version(leader.where(F.col("who").isNotNull() | F.col("pv").isNotNull()),
                             state_dir, batch_id)

    return runner.start_foreach_batch(totals, handle, checkpoint, available_now,
                                      output_mode="update")


def current_leader(spark: SparkSession, state_dir: str) -> DataFrame:
    """``user_name, pv`` of the leader after the last batch."""
    version = tables.latest_version(spark, state_dir, LEADER_SCHEMA)
    if version is None:
        return tables.empty(spark, USER_PV_SCHEMA)
    leader = tables.read_version(spark, state_dir, version, LEADER_SCHEMA)
    return leader.select(F.col("who").alias("user_name"), "pv")


# Previous view -------------------------------------------------------------------------------

def make_previous_views():
    """The state function for one group of users, built as a closure so that it ships to executors by
    value and needs only pandas there.  Each view is paired with the same user's view before it; each
    user's last view is kept as state."""
    def previous_views(key, frames, state):
        pdf = pd.concat(list(frames), ignore_index=True)
        codes, users = pd.factorize(pdf["user_name"], use_na_sentinel=False)
        order = np.lexsort((pdf["seq"].to_numpy(), codes))
        pdf, codes = pdf.iloc[order], codes[order]
        urls, times = pdf["url"].to_numpy(dtype=object), pdf["ts_ms"].to_numpy(dtype="int64")
        urls[pd.isna(urls)] = None
        # Sorted by code, the first view of each user stands in the order of ``users``.
        first = np.r_[True, codes[1:] != codes[:-1]]
        last = np.r_[first[1:], True]
        names = [None if pd.isna(user) else user for user in users]
        held = {user: (url, ts) for user, url, ts in zip(*state.get)} if state.exists else {}
        before = [held.get(user) for user in names]
        prev_urls, prev_times = np.roll(urls, 1), np.roll(times, 1)
        prev_urls[first] = [view and view[0] for view in before]
        prev_times[first] = [view[1] if view else 0 for view in before]
        missing = np.zeros(len(pdf), dtype=bool)
        missing[first] = [view is None for view in before]
        held.update(zip(names, zip(urls[last].tolist(), times[last].tolist())))
        state.update((list(held), [url for url, _ in held.values()], [ts for _, ts in held.values()]))
        out = pdf.assign(prev_url=prev_urls, prev_ts_ms=pd.arrays.IntegerArray(prev_times, missing))
        yield out[["seq", "user_name", "url", "ts_ms", "prev_url", "prev_ts_ms"]]
    return previous_views


def previous_event_stream(stream: DataFrame, groups: int = USER_GROUPS) -> DataFrame:
    """Each view with the same user's previous view, across micro-batches.  Users share ``groups`` states
    by a hash of their name, since calling Python for each user takes far longer than its few views; a
    state holds the last view of each of its users.  No timers are needed."""
    grouped = stream.select("seq", "user_name", "url", "ts_ms",
                            F.pmod(F.xxhash64("user_name"), F.lit(groups)).alias("user_group"))
    return (grouped.groupBy("user_group")
                   .applyInPandasWithState(make_previous_views(), PREVIOUS_SCHEMA,
                                           "users array<string>, urls array<string>, times array<bigint>", "append",
                                           GroupStateTimeout.NoTimeout))


# Follow-up notices ---------------------------------------------------------------------------

def start_follow_ups(stream: DataFrame, out_dir: str, state_dir: str, checkpoint: str,
                     after_ms: int = 10_000, available_now: bool = False) -> StreamingQuery:
    """A notice at (watermark met + ``after_ms``) per view, the watermark carried across
    batches.  Notice times never fall, so a pair can repeat across batches only at the
    latest notice time; the users already notified at that time are the only state."""
    def handle(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        batch = batch_df.select("seq", "user_name", "ts_ms")
        m_prev = previous_m(spark, state_dir, batch_id)
        last = (tables.read_version(spark, f"{state_dir}/last", batch_id - 1, FOLLOW_UP_SCHEMA)
                or tables.empty(spark, FOLLOW_UP_SCHEMA))
        seen = carried_seen_max(batch, m_prev)
        pairs = (seen.where(F.col(WATERMARK_BASE).isNotNull())
                     .select("user_name", (F.col(WATERMARK_BASE) - 1 + after_ms).alias("fire_ms"))
                     .distinct())
        tables.write_batch(pairs.join(last, ["user_name", "fire_ms"], "left_anti"), out_dir, batch_id)
        fresh = tables.read_batch(spark, out_dir, batch_id, FOLLOW_UP_SCHEMA)
        m_new = batch_max(batch, m_prev)
        top = None if m_new is None else m_new - 1 + after_ms
        latest = fresh.unionByName(last).where(F.col("fire_ms") == F.lit(top)).distinct()
        tables.write_version(latest, f"{state_dir}/last", batch_id)
        write_m(spark, state_dir, batch_id, m_new)
    return runner.start_foreach_batch(stream, handle, checkpoint, available_now)


# Throttled periodic counts -------------------------------------------------------------------

TIMES_SCHEMA = "user_name string, ts_ms bigint, n bigint"
PROGRESS_SCHEMA = "user_name string, last_fire bigint, upto bigint"


def _advance(pending: DataFrame, progress: DataFrame, limit: int | None, period_ms: int, out_dir: str,
             batch_id: int | str) -> tuple[DataFrame, DataFrame]:
    """Continue every user's timers over the pending views from its last final firing and write the
    firings up to ``limit`` (all without one).  Returns the new progress and pending views."""
    met = pending.join(progress, "user_name", "left")
    counted = F.coalesce(F.col("ts_ms") <= F.col("last_fire"), F.lit(False))
    waiting = met.where(~counted).select("user_name", "ts_ms", "n")
    # Views at or before the last firing set no timer; later firings count them.
    behind = met.where(counted).select("user_name", "last_fire", F.col("n").alias("upto"))
    reached = progress.unionByName(behind).groupBy("user_name").agg(
        F.max("last_fire").alias("last_fire"), F.sum("upto").cast("long").alias("upto"))
    fires = timers.periodic_user_pv(waiting, period_ms, weight_col="n")
    if limit is not None:
        fires = fires.where(F.col("fire_ms") <= limit)
    fires = fires.join(reached.select("user_name", "upto"), "user_name", "left").select(
        "user_name", "fire_ms", (F.col("pv") + F.coalesce("upto", F.lit(0))).alias("pv"))
    tables.write_batch(fires, out_dir, batch_id)
    written = tables.read_batch(pending.sparkSession, out_dir, batch_id, "user_name string, fire_ms bigint, pv bigint")
    # Firings and counts only grow, so the largest are the latest.
    progress = (reached.unionByName(written.toDF("user_name", "last_fire", "upto")).groupBy("user_name")
                       .agg(F.max("last_fire").alias("last_fire"), F.max("upto").alias("upto")))
    left = waiting.join(progress, "user_name", "left").where(
        F.col("last_fire").isNull() | (F.col("ts_ms") > F.col("last_fire")))
    return progress, left.select("user_name", "ts_ms", "n")


def start_periodic_user_pv(stream: DataFrame, out_dir: str, state_dir: str, checkpoint: str,
                           period_ms: int = 10_000, allowed_lateness_ms: int | None = None,
                           available_now: bool = False) -> StreamingQuery:
    """Throttled cumulative counts per user on event-time timers, no row ever dropped.

    A timer firing at ``F`` is final once no row at or before ``F`` can still arrive, i.e. once
    the largest event time seen passes ``F + allowed_lateness_ms``.  State per user is its last
    final firing with the views counted up to it, plus the event times after it (pending);
    each batch continues the users' timers as far as they are final.  State therefore
    spans the allowed lateness, not the stream's history.  Without an allowed lateness every
    firing waits for :func:`flush_periodic_user_pv` at the end of input; a batch then only adds its
    views per user and event time to the state and rewrites none of it.
    """
    def handle(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        fresh = batch_df.groupBy("user_name", "ts_ms").agg(F.count(F.lit(1)).alias("n"))
        if allowed_lateness_ms is None:
            tables.write_batch(fresh, f"{state_dir}/arrived", batch_id)
            return
        m_prev = previous_m(spark, state_dir, batch_id)
        fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
        pending = (tables.read_version(spark, f"{state_dir}/pending", batch_id - 1, TIMES_SCHEMA)
                   or tables.empty(spark, TIMES_SCHEMA)).unionByName(fresh)
        progress = (tables.read_version(spark, f"{state_dir}/progress", batch_id - 1,
                                        PROGRESS_SCHEMA) or tables.empty(spark, PROGRESS_SCHEMA))
        m_new = batch_max(fresh, m_prev)
        limit = -(1 << 62) if m_new is None else m_new - allowed_lateness_ms
        progress, pending = _advance(pending, progress, limit, period_ms, out_dir, batch_id)
        tables.write_version(progress, f"{state_dir}/progress", batch_id)
        tables.write_version(pending, f"{state_dir}/pending", batch_id)
        write_m(spark, state_dir, batch_id, m_new)
        fresh.unpersist()
    return runner.start_foreach_batch(stream, handle, checkpoint, available_now)


def flush_periodic_user_pv(spark: SparkSession, out_dir: str, state_dir: str,
                           period_ms: int = 10_000,
                           allowed_lateness_ms: int | None = None) -> None:
    """End of input: fire every timer still pending."""
    if allowed_lateness_ms is None:
        if not path_exists(spark, f"{state_dir}/arrived"):
            return
        # Nothing has fired yet, so every timer starts from the user's first view.
        arrived = tables.read_batches(spark, f"{state_dir}/arrived", TIMES_SCHEMA)
        tables.write_batch(timers.periodic_user_pv(arrived, period_ms, weight_col="n"), out_dir, tables.FINAL_BATCH)
        return
    version = tables.latest_version(spark, f"{state_dir}/m", M_SCHEMA)
    if version is None:
        return
    pending = tables.read_version(spark, f"{state_dir}/pending", version, TIMES_SCHEMA)
    progress = tables.read_version(spark, f"{state_dir}/progress", version, PROGRESS_SCHEMA)
    _advance(pending, progress, None, period_ms, out_dir, tables.FINAL_BATCH)


# Join ----------------------------------------------------------------------------------------

def start_join(views: DataFrame, purchases: DataFrame, path: str, checkpoint: str,
               available_now: bool = False) -> StreamingQuery:
    """Views and purchases joined by user as both streams arrive.  Without watermarks Spark
    keeps both sides as state for ever, so every pair is emitted exactly once whatever the
    arrival order; the file sink's log keeps the output exactly once across restarts.  The views that
    a user has in one batch are kept as a few lists, spread over ``SPREAD`` places of the state."""
    return runner.start_files(views_with_purchases(views, purchases, spread=SPREAD), path, checkpoint,
                              available_now)
