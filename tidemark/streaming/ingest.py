"""Ingest streams: click lines into typed tables, word counts, message-queue records, and
copies of database tables kept current from a change feed.

Every stream is checkpointed.  Outputs written from ``foreachBatch`` go to per-batch folders
(see :mod:`tidemark.streaming.tables`), so a batch replayed after a failure replaces its own
output: a stopped job restarted from its checkpoint loses and repeats nothing.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.parse import parse_click_lines, parsed_only, rejected_only
from tidemark.functions.tokens import words
from tidemark.functions.utf8 import decode_utf8_lenient
from tidemark.session import path_exists
from tidemark.sources import cdc, kafka
from tidemark.streaming import keyed_copy, runner, tables

CLICK_TABLE_SCHEMA = "file_name string, line_no bigint, user_name string, url string, ts_ms bigint"
QUARANTINE_SCHEMA = "file_name string, line_no bigint, reject_reason string"
RECORD_CLICK_SCHEMA = "partition int, offset bigint, user_name string, url string, ts_ms bigint"
RECORD_QUARANTINE_SCHEMA = "partition int, offset bigint, reject_reason string"
WORD_COUNT_SCHEMA = "word string, n bigint"


def _write_parsed(parsed: DataFrame, keys: Sequence[str], table_dir: str, quarantine_dir: str,
                  batch_id: int) -> None:
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    tables.write_batch(parsed_only(parsed).select(*keys, "user_name", "url", "ts_ms"),
                       table_dir, batch_id)
    tables.write_batch(rejected_only(parsed).select(*keys, "reject_reason"), quarantine_dir,
                       batch_id)
    parsed.unpersist()


def start_click_ingest(lines: DataFrame, table_dir: str, quarantine_dir: str, checkpoint: str,
                       available_now: bool = False) -> StreamingQuery:
    """Arriving ``file_name, line_no, value`` lines -> typed clicks and quarantined lines."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_parsed(parse_click_lines(batch), ("file_name", "line_no"), table_dir,
                      quarantine_dir, batch_id)
    return runner.start_foreach_batch(lines, handle, checkpoint, available_now)


def topic_values(records: DataFrame, topic: str) -> DataFrame:
    """``partition, offset, value``: each record of ``topic`` once (Spark's de-duplication
    state remembers the identities already taken), tombstones skipped, UTF-8 decoded."""
    once = (records.where((F.col("topic") == topic) & F.col("value").isNotNull())
                   .dropDuplicates(kafka.RECORD_ID))
    return once.select("partition", "offset", decode_utf8_lenient("value").alias("value"))


def start_record_click_ingest(records: DataFrame, table_dir: str, quarantine_dir: str,
                              checkpoint: str, topic: str = "click-events",
                              available_now: bool = False) -> StreamingQuery:
    """Click lines carried in topic records -> typed clicks keyed by (partition, offset)."""
    values = topic_values(records, topic)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_parsed(parse_click_lines(batch, keep=("partition", "offset")),
                      ("partition", "offset"), table_dir, quarantine_dir, batch_id)
    return runner.start_foreach_batch(values, handle, checkpoint, available_now)


def start_word_count(lines: DataFrame, out_dir: str, checkpoint: str, value_col: str = "value",
                     available_now: bool = False) -> StreamingQuery:
    """Word totals kept in Spark's state store; every batch writes the words it changed."""
    counts = words(lines, value_col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))

    def handle(changed: DataFrame, batch_id: int) -> None:
        tables.write_batch(changed, out_dir, batch_id)
    return runner.start_foreach_batch(counts, handle, checkpoint, available_now,
                                      output_mode="update")


def start_record_word_count(records: DataFrame, out_dir: str, checkpoint: str,
                            topic: str = "text-lines",
                            available_now: bool = False) -> StreamingQuery:
    """Word totals over the text messages of a topic, each record counted once."""
    return start_word_count(topic_values(records, topic), out_dir, checkpoint,
                            available_now=available_now)


def word_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest total of every word (totals only grow)."""
    return (tables.read_batches(spark, out_dir, WORD_COUNT_SCHEMA)
                  .groupBy("word").agg(F.max("n").alias("n")))


# Change feed ---------------------------------------------------------------------------------

def start_change_feed(spark: SparkSession, snapshot: DataFrame, changes: DataFrame,
                      databases: Sequence[str], tables_listed: Sequence[str], out_dir: str,
                      checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Snapshot events first, written once (a restart finds them and does not write them
    again), then every listed change as it arrives, through the exactly-once file sink."""
    snapshot_dir = f"{out_dir}/snapshot"
    if not path_exists(spark, f"{snapshot_dir}/_SUCCESS"):
        first = cdc.snapshot_events(snapshot, *cdc.snapshot_table(tables_listed))
        first.write.mode("overwrite").parquet(snapshot_dir)
    listed = changes.where(cdc.listed(databases, tables_listed)).select(*cdc.EVENT_COLUMNS)
    return runner.start_files(listed, f"{out_dir}/changes", checkpoint, available_now)


def change_feed_events(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    snap = spark.read.schema(schema).parquet(f"{out_dir}/snapshot")
    return snap.unionByName(spark.read.schema(schema).parquet(f"{out_dir}/changes"))


def start_table_copies(spark: SparkSession, snapshots: Mapping[str, DataFrame], changes: DataFrame, root: str,
                       checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep a copy of every listed table current from one change feed.

    ``snapshots`` maps ``db.table`` names to the rows (id, name) they had before the changes; events of
    other tables are left out.  A restart finds the snapshots loaded and goes on from the checkpoint.
    """
    for name, snapshot in snapshots.items():
        keyed_copy.load_once(cdc.latest_per_key(cdc.snapshot_events(snapshot, *name.split(".", 1))), f"{root}/{name}")
    listed = cdc.listed(sorted({name.split(".", 1)[0] for name in snapshots}), list(snapshots))
    mergers = {name: keyed_copy.Merger(f"{root}/{name}") for name in snapshots}

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = cdc.latest_per_key(batch.where(listed), within=["db", "tbl"]).persist(StorageLevel.MEMORY_AND_DISK)
        for name, merger in mergers.items():
            merger.merge(latest.where(F.concat_ws(".", "db", "tbl") == name), batch_id)
        latest.unpersist()
    return runner.start_foreach_batch(changes, handle, checkpoint, available_now)


def copied_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``id, name`` of the rows that the copy of table ``name`` holds now."""
    return keyed_copy.read_current(spark, f"{root}/{name}", "after.id", "after.name")


def copied_tables(spark: SparkSession, root: str, names: Sequence[str]) -> DataFrame:
    """``db, tbl, id, name`` of the rows that the copies of the named tables hold now."""
    return functools.reduce(DataFrame.unionByName, [
        copied_table(spark, root, name).select(*[F.lit(part).alias(column) for part, column in
                                                 zip(name.split(".", 1), ["db", "tbl"], strict=True)], "id", "name")
        for name in names])
