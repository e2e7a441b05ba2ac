"""Follow-up notices that are sent some wall-clock time after each view was processed.

Views wait in Spark's state store until their timer fires, so a notice appears only when it is due.  After
a stop, a restart from the checkpoint sends what has come due in between.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import (ExpiredTimerInfo, StatefulProcessor, StatefulProcessorHandle,
                                                      TimerValues)

from tidemark.streaming import runner

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
# Timers need this state store.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Views wait in so many places, whoever they are from: calling Python for each user takes far longer than
# its few views, and a very active user isn't held by one task.
PLACES = 512
NOTICE_SCHEMA = "seq bigint, user_name string, processed_ms bigint, due_ms bigint, sent_ms bigint"


class FollowUps(StatefulProcessor):
    """Keeps the views of each batch under the time when their notices are due, in blocks of bounded size."""

    def __init__(self, after_ms: int) -> None:
        self.after_ms = after_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getMapState("waiting", "due_ms bigint, block int", "seqs array<bigint>, users array<string>")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        due, block = timerValues.getCurrentProcessingTimeInMs() + self.after_ms, 0
        while self.waiting.containsKey((due, block)):
            block += 1
        for block, frame in enumerate(rows, block):
            self.waiting.updateValue((due, block), (frame["seq"].tolist(), frame["user_name"].tolist()))
        self.handle.registerTimer(due)
        yield pd.DataFrame()

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues,
                           expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        due, block = expiredTimerInfo.getExpiryTimeInMs(), 0
        while self.waiting.containsKey((due, block)):
            seqs, users = self.waiting.getValue((due, block))
            self.waiting.removeKey((due, block))
            yield pd.DataFrame({"seq": list(seqs), "user_name": list(users), "processed_ms": due - self.after_ms,
                                "due_ms": due, "sent_ms": timerValues.getCurrentProcessingTimeInMs()})
            block += 1

    def close(self) -> None:
        pass


def follow_up_notices(views: DataFrame, after_ms: int = 10_000) -> DataFrame:
    """``seq, user_name, processed_ms, due_ms, sent_ms``: one notice for each view (seq, user_name).

    Timers fire only while batches run, and after a restart none runs before new input comes.  A clock
    that adds no views is therefore read along with them.
    """
    place = F.pmod(F.xxhash64("seq"), F.lit(PLACES)).alias("place")
    clock = views.sparkSession.readStream.format("rate").option("numPartitions", 1).load()
    no_views = clock.where("value < 0").select(F.col("value").alias("seq"), F.lit("").alias("user_name"))
    waiting = views.select("seq", "user_name").unionByName(no_views)
    return waiting.select("seq", "user_name", place).groupBy("place").transformWithStateInPandas(
        FollowUps(after_ms), NOTICE_SCHEMA, "Append", "ProcessingTime")


def start_follow_up_notices(views: DataFrame, path: str, checkpoint: str, after_ms: int = 10_000) -> StreamingQuery:
    """Send notices to the file table at ``path`` until the query is stopped."""
    conf = views.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        return runner.start_files(follow_up_notices(views, after_ms), path, checkpoint)
    finally:
        conf.set(STATE_STORE, before)
