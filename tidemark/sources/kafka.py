"""Message-queue (Kafka) records: reading, decoding, de-duplicating and writing.

Record DataFrames have Spark's Kafka schema: ``topic, partition, offset, timestamp,
timestamp_type (timestampType), key, value``.  The transforms below work on any such DataFrame,
batch or streaming, whether it comes from the Kafka source or from landed record files.

A record is identified by (topic, partition, offset).  A consumer restarted without committed
offsets reads stretches of records again; the copies are identical, so keeping any one copy
per identity restores the topic exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.timefmt import date_text, timestamp_to_ms
from tidemark.functions.utf8 import decode_utf8_lenient

RECORD_ID = ["topic", "partition", "offset"]


def kafka_options(servers: str, topic: str, starting_offsets: str = "earliest",
                  extra: dict[str, str] | None = None) -> dict[str, str]:
    """Reader options for one topic from its earliest offsets.  Credentials and hosts are
    arguments; nothing is hard-coded."""
    options = {"kafka.bootstrap.servers": servers, "subscribe": topic,
               "startingOffsets": starting_offsets}
    options.update(extra or {})
    return options


def read_topic_stream(spark: SparkSession, servers: str, topic: str,
                      extra: dict[str, str] | None = None) -> DataFrame:
    """A streaming record DataFrame from the Kafka source (needs the Kafka connector jar)."""
    reader = spark.readStream.format("kafka")
    for key, value in kafka_options(servers, topic, extra=extra).items():
        reader = reader.option(key, value)
    return reader.load().withColumnRenamed("timestampType", "timestamp_type")


def write_topic(records: DataFrame, servers: str, topic: str | None = None,
                extra: dict[str, str] | None = None) -> None:
    """Batch-write ``key, value`` (and ``topic`` if present) records to Kafka (at least once)."""
    writer = records.write.format("kafka").option("kafka.bootstrap.servers", servers)
    if topic:
        writer = writer.option("topic", topic)
    for key, value in (extra or {}).items():
        writer = writer.option(key, value)
    writer.save()


def unique_records(records: DataFrame, topic: str | None = None) -> DataFrame:
    """One copy of every record (optionally of one topic)."""
    if topic is not None:
        records = records.where(F.col("topic") == topic)
    return records.dropDuplicates(RECORD_ID)


def record_values(records: DataFrame, topic: str) -> DataFrame:
    """``partition, offset, value``: each record of ``topic`` once, tombstones skipped, values
    decoded as UTF-8 (each maximal invalid byte sequence becomes U+FFFD).  Keys and record
    times are ignored."""
    once = unique_records(records.where(F.col("value").isNotNull()), topic)
    return once.select("partition", "offset", decode_utf8_lenient("value").alias("value"))


def consumer_scan(records: DataFrame, topic: str) -> DataFrame:
    """``topic, partition, offset, value, ts, ts_text``: the whole topic with record metadata,
    tombstones included, and the record time printed as a Java date in UTC."""
    once = unique_records(records, topic)
    return once.select("topic", "partition", "offset",
                       decode_utf8_lenient("value").alias("value"),
                       F.col("timestamp").alias("ts"),
                       date_text(timestamp_to_ms("timestamp")).alias("ts_text"))


def string_records(values: DataFrame, topic: str, value_col: str = "value") -> DataFrame:
    """``topic, key, value`` records for strings, key and value both their UTF-8 bytes."""
    raw = F.encode(F.col(value_col), "UTF-8")
    return values.select(F.lit(topic).alias("topic"), raw.alias("key"), raw.alias("value"))


def templated_records(rows: DataFrame, topic: str, template: str = "你好 {i}times",
                      id_col: str = "id") -> DataFrame:
    """``topic, key, value``: one keyless message per row, ``{i}`` in the template replaced by
    the row's id in plain decimal, encoded as UTF-8."""
    text = F.replace(F.lit(template), F.lit("{i}"), F.col(id_col).cast("string"))
    return rows.select(F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
                       F.encode(text, "UTF-8").alias("value"))


def relay_records(records: DataFrame, source_topic: str, target_topic: str) -> DataFrame:
    """``topic, key, value`` to write to ``target_topic``: every record of ``source_topic``
    once, tombstones skipped, bytes untouched (invalid UTF-8 kept), key equal to the value."""
    once = unique_records(records.where(F.col("value").isNotNull()), source_topic)
    return once.select(F.lit(target_topic).alias("topic"), F.col("value").alias("key"),
                       F.col("value").alias("value"))


def start_topic_sink(records: DataFrame, servers: str, checkpoint: str, topic: str | None = None,
                     available_now: bool = False,
                     extra: dict[str, str] | None = None) -> StreamingQuery:
    """Stream ``key, value`` (and ``topic``) records to Kafka with a checkpoint: delivery is at
    least once, a restart may write a record again but never loses one."""
    writer = (records.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("checkpointLocation", checkpoint))
    if topic:
        writer = writer.option("topic", topic)
    for key, value in (extra or {}).items():
        writer = writer.option(key, value)
    trigger = {"availableNow": True} if available_now else {"processingTime": "5 seconds"}
    return writer.trigger(**trigger).start()


def counted_relay(records: DataFrame, source_topic: str, target_topic: str,
                  name: str = "relayed") -> DataFrame:
    """:func:`relay_records` with a ``count`` metric published under ``name`` on every batch
    (``query.lastProgress["observedMetrics"]``), in place of logging each record."""
    relayed = relay_records(records, source_topic, target_topic)
    return relayed.observe(name, F.count(F.lit(1)).alias("records"))
