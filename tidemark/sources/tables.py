"""Reading the clickstream tables from a folder of Parquet files.

Each table is one Parquet dataset ``<folder>/<name>.parquet``.  Schemas are declared rather
than inferred, so a retyped column fails at once; a missing one reads as nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PAGE_VIEWS_SCHEMA = "seq bigint, user_name string, url string, ts_ms bigint"
CLICK_LOG_SCHEMA = "file_name string, line_no bigint, value string"
WORD_LINES_SCHEMA = "doc_name string, line_no bigint, value string"
TOPIC_MESSAGES_SCHEMA = ("topic string, partition int, offset bigint, timestamp timestamp, "
                         "timestamp_type int, key binary, value binary")
USER_INFO_SCHEMA = "id bigint, name string"
USER_CHANGES_SCHEMA = ("db string, tbl string, op string, pos bigint, ts_ms bigint, "
                       "before struct<id:bigint,name:string>, after struct<id:bigint,name:string>")
PURCHASES_SCHEMA = "purchase_id bigint, user_name string, ts_ms bigint, amount double, currency string"
TABLE_SNAPSHOTS_SCHEMA = "db string, tbl string, id bigint, name string"

SCHEMAS = {
    "page_views": PAGE_VIEWS_SCHEMA,
    "click_log": CLICK_LOG_SCHEMA,
    "word_lines": WORD_LINES_SCHEMA,
    "topic_messages": TOPIC_MESSAGES_SCHEMA,
    "user_info": USER_INFO_SCHEMA,
    "user_changes": USER_CHANGES_SCHEMA,
    "purchases": PURCHASES_SCHEMA,
    "table_snapshots": TABLE_SNAPSHOTS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; known tables are read with their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_views")


def click_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "click_log")


def word_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "word_lines")


def topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_messages")


def user_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_info")


def user_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_changes")


def purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "purchases")


def table_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "table_snapshots")
