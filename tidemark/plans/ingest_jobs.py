"""Ready-made jobs over message-queue records (``topic_messages``) and the user table's change
feed (``user_info`` + ``user_changes``).

The record jobs run the same transforms a live Kafka pipeline runs, on records that were
already consumed into a table; writing to a live topic is :func:`tidemark.sources.kafka.
write_topic` and needs a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parse import parse_click_lines, parsed_only
from tidemark.operators.ranking import top_urls_per_window
from tidemark.operators.windows import WATERMARK_BASE, url_window_counts
from tidemark.plans.late_data import write_table
from tidemark.sources import cdc, kafka
from tidemark.sources.tables import table_snapshots, topic_messages, user_changes, user_info
from tidemark.session import output_dir, path_exists

CLICK_TOPIC = "click-events"
GREETINGS_TOPIC = "greetings"
TEXT_TOPIC = "text-lines"
USER_DATABASES = ["test"]
USER_TABLES = ["test.user_info"]
SYNCED_TABLES = ["test.user_info", "test.user_orders", "test.user_audit"]

KAFKA_RECORDS_DEDUP_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp", timestamp_type, key, value
FROM topic_messages
"""

KAFKA_RELAY_SQL = """
SELECT 'click-events-relay' AS topic, value AS key, value
FROM (SELECT DISTINCT "partition", "offset", value FROM topic_messages
      WHERE topic = 'click-events' AND value IS NOT NULL)
"""

KAFKA_PUBLISH_GREETINGS_SQL = """
SELECT 'testkafka' AS topic, CAST(NULL AS BLOB) AS key, encode('你好 ' || id || 'times') AS value
FROM user_info
"""

FEED_SQL = """
feed AS (
  SELECT 'test' AS db, 'user_info' AS tbl, 'r' AS op, CAST(0 AS BIGINT) AS pos,
         CAST(NULL AS BIGINT) AS ts_ms,
         CAST(NULL AS STRUCT(id BIGINT, name VARCHAR)) AS "before",
         {'id': id, 'name': name} AS "after"
  FROM user_info
  UNION ALL
  SELECT db, tbl, op, pos, ts_ms, "before", "after" FROM user_changes
  WHERE db IN ('test') AND db || '.' || tbl IN ('test.user_info'))"""

CDC_CHANGE_FEED_SQL = f"WITH {FEED_SQL}\nSELECT * FROM feed\n"

CDC_CURRENT_STATE_SQL = f"""WITH {FEED_SQL},
keyed AS (
  SELECT CASE WHEN "after" IS NULL THEN "before".id ELSE "after".id END AS k, op, "after", pos FROM feed),
latest AS (
  SELECT k, arg_max_null(op, pos) AS op, arg_max_null("after", pos) AS a
  FROM keyed WHERE k IS NOT NULL AND (op = 'd' OR "after" IS NOT NULL) GROUP BY k)
SELECT a.id AS id, a.name AS name FROM latest WHERE op <> 'd'
"""

TABLE_COPIES_SQL = """
WITH feed AS (
  SELECT 'test' AS db, 'user_info' AS tbl, id AS k, 'r' AS op, name, CAST(0 AS BIGINT) AS pos FROM user_info
  UNION ALL
  SELECT db, tbl, id, 'r', name, 0 FROM table_snapshots
  WHERE db = 'test' AND tbl IN ('user_orders', 'user_audit')
  UNION ALL
  SELECT db, tbl, CASE WHEN "after" IS NULL THEN "before".id ELSE "after".id END, op, "after".name, pos
  FROM user_changes
  WHERE db = 'test' AND tbl IN ('user_info', 'user_orders', 'user_audit') AND (op = 'd' OR "after" IS NOT NULL))
SELECT db, tbl, k AS id, arg_max_null(name, pos) AS name
FROM feed WHERE k IS NOT NULL GROUP BY db, tbl, k HAVING arg_max(op, pos) <> 'd'
"""


def listed_snapshots(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The rows that each synced table had before its changes."""
    others = table_snapshots(spark, tables_dir)
    return {name: user_info(spark, tables_dir) if name == USER_TABLES[0]
            else others.where(F.concat_ws(".", "db", "tbl") == name).select("id", "name") for name in SYNCED_TABLES}


def kafka_values_read_job(spark: SparkSession, tables_dir: str,
                          topic: str = CLICK_TOPIC) -> DataFrame:
    """Values of one topic as strings, each record once, tombstones skipped."""
    return kafka.record_values(topic_messages(spark, tables_dir), topic)


def kafka_consumer_scan_job(spark: SparkSession, tables_dir: str,
                            topic: str = GREETINGS_TOPIC) -> DataFrame:
    """The whole topic with offsets, decoded values, record times and their printed dates."""
    return kafka.consumer_scan(topic_messages(spark, tables_dir), topic)


def kafka_sink_write_job(spark: SparkSession, tables_dir: str,
                         target: str = "click-events-out") -> DataFrame:
    """The records a string sink writes: each click-events value as key and value."""
    values = kafka.record_values(topic_messages(spark, tables_dir), CLICK_TOPIC)
    return kafka.string_records(values, target)


def kafka_publish_greetings_job(spark: SparkSession, tables_dir: str,
                                target: str = "testkafka",
                                template: str = "你好 {i}times") -> DataFrame:
    """One keyless templated greeting per user row."""
    return kafka.templated_records(user_info(spark, tables_dir), target, template)


def kafka_relay_job(spark: SparkSession, tables_dir: str, source: str = CLICK_TOPIC,
                    target: str = "click-events-relay") -> DataFrame:
    """Every record value of one topic copied, bytes untouched, to another."""
    return kafka.relay_records(topic_messages(spark, tables_dir), source, target)


def land_records(records: DataFrame, table_path: str) -> DataFrame:
    """Append the records not yet in the landed table at ``table_path`` (keyed by topic,
    partition, offset) and return the table.  Rerunning with the same or overlapping input
    adds nothing twice."""
    spark = records.sparkSession
    incoming = kafka.unique_records(records)
    if path_exists(spark, table_path):
        existing = spark.read.parquet(table_path).select(*kafka.RECORD_ID)
        incoming = incoming.join(existing, kafka.RECORD_ID, "left_anti")
    incoming.write.mode("append").parquet(table_path)
    return spark.read.parquet(table_path)


def kafka_records_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every topic landed exactly once; a rerun replaces the table."""
    return write_table(kafka.unique_records(topic_messages(spark, tables_dir)),
                       f"{output_dir(spark, 'kafka_records_dedup', tables_dir)}/records")


def kafka_click_top_urls_job(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Top URLs per 10 s window sliding by 5 s from click lines carried in the topic.  A topic
    has no single arrival order, so no row is dropped as late."""
    values = kafka.record_values(topic_messages(spark, tables_dir), CLICK_TOPIC)
    clicks = parsed_only(parse_click_lines(values, keep=("partition", "offset"), for_windows=True))
    unjudged = clicks.withColumn(WATERMARK_BASE, F.lit(None).cast("long"))
    return top_urls_per_window(url_window_counts(unjudged, 10_000, 5_000), n)


def cdc_change_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot events of test.user_info, then its logged changes."""
    return cdc.change_feed(user_info(spark, tables_dir), user_changes(spark, tables_dir),
                           USER_DATABASES, USER_TABLES)


def cdc_current_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user table as its change feed describes it now."""
    return cdc.current_state(cdc_change_feed_job(spark, tables_dir))
