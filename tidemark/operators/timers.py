"""Per-user event-time timers, computed in batch.

* :func:`periodic_user_pv` - a throttled cumulative counter: a view with no timer pending sets
  one for its own time plus a period; when it fires, the user's count of views up to that time
  is reported and only the timer is cleared.
* :func:`user_follow_ups` - every view schedules a notice a fixed delay after the watermark it
  met; equal (user, time) notices collapse, as equal timers of one key do.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.windows import WATERMARK_BASE, with_seen_max

PERIODIC_SCHEMA = "user_name string, fire_ms bigint, pv bigint"


FREE = -1  # chain state: no start in the bucket just before, the next view starts a timer
CONSTANT = -2  # summary key meaning "whatever the entry state"
CHUNK_SCHEMA = "user_name string, chunk bigint, g_in array<bigint>, g_out array<bigint>, rows bigint"
ENTRY_SCHEMA = "user_name string, chunk bigint, entry bigint, before bigint"
# Users with more rows than this are followed chunk by chunk.
HEAVY_TIMES = 200_000
# Rows of lighter users that are replayed together, about.
ROWS_PER_GROUP = 500_000
# Largest heavy-user list that is broadcast; a longer one is joined by a shuffle.
HEAVY_BROADCAST_LIMIT = 100_000


def chain_tools(period_ms: int):
    """``(buckets, step)`` helpers of the chain, built as closures so that everything the
    pandas functions use ships to executors by value.

    ``buckets(times)`` splits distinct times by period bucket into (bucket ids, sorted offset
    arrays); ``step(offsets, state)`` is the start in a bucket given the state entering it.
    """
    def buckets(times: np.ndarray):
        uniq = np.unique(times)
        if len(uniq) == 0:
            return uniq, []
        ids = np.floor_divide(uniq, period_ms)
        starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
        ends = np.r_[starts[1:], len(uniq)]
        return ids[starts], [uniq[a:b] - ids[a] * period_ms for a, b in zip(starts, ends)]

    def step(offsets: np.ndarray, state: int) -> int:
        if state == FREE:
            return int(offsets[0])
        j = int(np.searchsorted(offsets, state, side="right"))
        return int(offsets[j]) if j < len(offsets) else FREE

    def fires(own_times: np.ndarray, counted_times: np.ndarray, counted_views: np.ndarray,
              state: int, before: int, previous) -> tuple[np.ndarray, np.ndarray]:
        """Replay the chain over ``own_times`` from ``state`` (relative to bucket ``previous``,
        None for "no bucket"), with views counted up to each firing among ``counted_times``
        (sorted) plus ``before``."""
        out = []
        ids, offsets = buckets(own_times)
        for bucket, offs in zip(ids, offsets):
            if previous is None or bucket != previous + 1:
                state = FREE
            state = step(offs, state)
            if state != FREE:
                out.append(int(bucket) * period_ms + state + period_ms)
            previous = bucket
        fired = np.asarray(out, dtype="int64")
        cumulative = np.cumsum(counted_views)
        upto = np.searchsorted(counted_times, fired, side="right")
        pvs = before + np.where(upto > 0, cumulative[np.maximum(upto - 1, 0)], 0)
        return fired, pvs.astype("int64")

    return buckets, step, fires


def make_chunk_summary(period_ms: int, chunk_periods: int):
    """Per (user, chunk): how the timer chain crosses the chunk.

    Time is cut into buckets of one period; a chunk is ``chunk_periods`` buckets.  A timer
    started in bucket b fires in bucket b + 1, so a chain has at most one start per bucket and
    all it carries from one bucket to the next is the offset of the last start (or FREE when
    the bucket before held no start).  The chunk is summarised as the map from every possible
    entry state (the offsets of the bucket just before the chunk, plus FREE) to the exit state
    at its last bucket.  Built as a closure so it ships to executors by value.
    """
    buckets, step, _ = chain_tools(period_ms)

    def summary(pdf: pd.DataFrame) -> pd.DataFrame:
        user, chunk = pdf["user_name"].iloc[0], int(pdf["chunk"].iloc[0])
        first_bucket = chunk * chunk_periods
        side = pdf["side"].to_numpy()
        times = pdf["ts_ms"].to_numpy()
        if not (side == 0).any():
            # Only neighbouring views: the chunk itself is empty and resets the chain.
            return pd.DataFrame({"user_name": [user], "chunk": [chunk], "g_in": [[CONSTANT]],
                                 "g_out": [[FREE]], "rows": [0]})
        behind = np.unique(times[side == -1]) - (first_bucket - 1) * period_ms
        entries = [FREE] + [int(x) for x in behind]
        states = list(entries)
        previous = first_bucket - 1
        ids, offsets = buckets(times[side == 0])
        for bucket, offs in zip(ids, offsets):
            if bucket != previous + 1:
                states = [FREE] * len(states)
            if len(set(states)) == 1:
                states = [step(offs, states[0])] * len(states)
            else:
                states = [step(offs, st) for st in states]
            previous = bucket
        if previous != first_bucket + chunk_periods - 1:
            states = [FREE] * len(states)
        if len(set(states)) == 1:
            entries, states = [CONSTANT], [states[0]]
        rows = int(pdf["n"].to_numpy()[side == 0].sum())
        return pd.DataFrame({"user_name": [user], "chunk": [chunk], "g_in": [entries],
                             "g_out": [states], "rows": [rows]})
    return summary


def make_chain_chunks():
    """Per user, in chunk order: the state entering each chunk and the views before it.
    One small row per chunk, so a user's group grows with the time span, not with views."""
    def chain_chunks(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("chunk")
        state, seen, last_chunk = FREE, 0, None
        entries, befores = [], []
        for chunk, g_in, g_out, rows in zip(pdf["chunk"], pdf["g_in"], pdf["g_out"], pdf["rows"]):
            if last_chunk is None or chunk != last_chunk + 1:
                state = FREE
            entries.append(state)
            befores.append(seen)
            keys = list(g_in)
            state = int(g_out[0]) if keys == [CONSTANT] else int(g_out[keys.index(state)])
            seen += int(rows)
            last_chunk = chunk
        return pd.DataFrame({"user_name": pdf["user_name"].to_numpy(),
                             "chunk": pdf["chunk"].to_numpy(), "entry": entries,
                             "before": befores})
    return chain_chunks


def make_chunk_replay(period_ms: int, chunk_periods: int):
    """Per (user, chunk) of a heavy user, with its entry state and the views before it: the
    firings of timers started in the chunk.  The views of the next chunk's first bucket are in
    the group too, since timers started in the chunk's last bucket fire there."""
    _, _, fires = chain_tools(period_ms)

    def replay(pdf: pd.DataFrame) -> pd.DataFrame:
        side = pdf["side"].to_numpy()
        times, views = pdf["ts_ms"].to_numpy(), pdf["n"].to_numpy()
        counted = side >= 0
        order = np.argsort(times[counted], kind="stable")
        fired, pvs = fires(times[side == 0], times[counted][order], views[counted][order],
                           int(pdf["entry"].iloc[0]), int(pdf["before"].iloc[0]),
                           int(pdf["chunk"].iloc[0]) * chunk_periods - 1)
        return pd.DataFrame({"user_name": pdf["user_name"].iloc[0], "fire_ms": fired, "pv": pvs})
    return replay


def make_users_replay(period_ms: int):
    """A group of whole users (hashed together to keep the number of groups small): each
    user's chain replayed from its first view."""
    _, _, fires = chain_tools(period_ms)

    def replay(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["user_name", "ts_ms"], kind="stable")
        users = pdf["user_name"].to_numpy()
        times, views = pdf["ts_ms"].to_numpy(), pdf["n"].to_numpy()
        cuts = np.flatnonzero(users[1:] != users[:-1]) + 1
        names, all_fires, all_pvs = [], [], []
        for lo, hi in zip(np.r_[0, cuts], np.r_[cuts, len(users)]):
            fired, pvs = fires(times[lo:hi], times[lo:hi], views[lo:hi], FREE, 0, None)
            names.extend([users[lo]] * len(fired))
            all_fires.append(fired)
            all_pvs.append(pvs)
        return pd.DataFrame({"user_name": names,
                             "fire_ms": np.concatenate(all_fires) if all_fires else [],
                             "pv": np.concatenate(all_pvs) if all_pvs else []})
    return replay


def periodic_user_pv(clicks: DataFrame, period_ms: int = 10_000,
                     user_col: str = "user_name", ts_col: str = "ts_ms",
                     weight_col: str | None = None, chunk_periods: int = 360,
                     heavy_times: int = HEAVY_TIMES) -> DataFrame:
    """``user_name, fire_ms, pv``: one row per user and timer firing.

    Arrival order plays no part and no row is dropped as late.  Views are first counted per
    (user, event time) on the map side.  A user with at most ``heavy_times`` rows is replayed in
    one pandas group.  Heavier users (a crawler) are never gathered in one task:

    1. per (user, chunk of ``chunk_periods`` periods) the chunk is summarised as the map from
       the chain state entering it to the state leaving it (see :func:`make_chunk_summary`);
    2. per user those small maps are chained in time order, giving the state entering every
       chunk and the views before it;
    3. per (user, chunk) the chain is replayed from its entry state and the firings emitted.

    With ``weight_col`` each input row stands for that many views (already counted input).
    """
    views = F.count(F.lit(1)) if weight_col is None else F.sum(weight_col)
    per_time = (clicks.groupBy(F.col(user_col).alias("user_name"), F.col(ts_col).alias("ts_ms"))
                      .agg(views.cast("long").alias("n")))
    # Rows per user bound the distinct times from above and need only a tiny partial
    # aggregation of one column; either path gives the same firings, so a user counted heavy
    # by this bound is still exact.
    users = clicks.groupBy(F.col(user_col).alias("user_name")).agg(F.count(F.lit(1)).alias("times"))
    heavy = users.where(F.col("times") > heavy_times).select("user_name", F.lit(True).alias("heavy"))
    rows, heavy_users = users.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count_if(F.col("times") > heavy_times)).first()
    if heavy_users <= HEAVY_BROADCAST_LIMIT:
        heavy = F.broadcast(heavy)
    flagged = per_time.join(heavy, "user_name", "left").withColumn("side", F.lit(0))
    light = flagged.where(F.col("heavy").isNull()).drop("heavy")
    # Light users share groups: one pandas group per user would pay Arrow's per-group cost
    # once per user.  Each group holds about (light rows / groups) rows.
    groups = max(int(clicks.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")),
                 math.ceil(rows / ROWS_PER_GROUP))
    slot = F.pmod(F.xxhash64("user_name"), F.lit(groups))
    result = light.groupBy(slot.alias("_slot")).applyInPandas(make_users_replay(period_ms),
                                                              PERIODIC_SCHEMA)
    if heavy_users == 0:
        return result
    bucket = F.expr(f"(ts_ms - pmod(ts_ms, {period_ms}L)) div {period_ms}L")
    chunk = F.expr(f"(_bucket - pmod(_bucket, {chunk_periods}L)) div {chunk_periods}L")
    own = (flagged.where(F.col("heavy")).drop("heavy")
                  .withColumn("_bucket", bucket).withColumn("chunk", chunk))
    # The bucket before a chunk gives its possible entry states; the bucket after it holds the
    # views counted by firings of timers started in the chunk's last bucket.
    within = F.pmod("_bucket", F.lit(chunk_periods))
    behind = (own.where(within == chunk_periods - 1)
                 .withColumn("chunk", F.col("chunk") + 1).withColumn("side", F.lit(-1)))
    ahead = (own.where(within == 0)
                .withColumn("chunk", F.col("chunk") - 1).withColumn("side", F.lit(1)))
    grouped = own.unionByName(behind).unionByName(ahead).drop("_bucket")
    summaries = grouped.groupBy("user_name", "chunk").applyInPandas(
        make_chunk_summary(period_ms, chunk_periods), CHUNK_SCHEMA)
    entries = summaries.groupBy("user_name").applyInPandas(make_chain_chunks(), ENTRY_SCHEMA)
    with_entry = grouped.join(entries, ["user_name", "chunk"], "inner")
    chunked = with_entry.groupBy("user_name", "chunk").applyInPandas(
        make_chunk_replay(period_ms, chunk_periods), PERIODIC_SCHEMA)
    return result.unionByName(chunked)


def user_follow_ups(clicks: DataFrame, after_ms: int = 10_000, order_cols="seq",
                    user_col: str = "user_name") -> DataFrame:
    """``user_name, fire_ms``: a notice at (watermark met + ``after_ms``) for each view.

    The watermark a row meets is ``M - 1``, ``M`` being the largest event time of the rows that
    arrived before it; the first row meets none and schedules nothing.
    """
    seen = clicks
    if WATERMARK_BASE not in seen.columns:
        seen = with_seen_max(clicks.select(user_col, "ts_ms", *(
            [order_cols] if isinstance(order_cols, str) else order_cols)), order_cols)
    fire = F.col(WATERMARK_BASE) - 1 + after_ms
    return (seen.where(F.col(WATERMARK_BASE).isNotNull())
                .select(F.col(user_col).alias("user_name"), fire.alias("fire_ms"))
                .distinct())
