"""The daily traffic report: clicks of log files and of a message-queue topic in one clean table.

Both sources deliver some of their lines twice.  A line is known by its file and number, a record by its
partition and offset, and each counts once.  The clean table is partitioned by day; the report is made
from it, so both always agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parse import parse_click_lines, parsed_only, rejected_only
from tidemark.operators.windows import floor_to
from tidemark.plans.corrections import DAY_MS
from tidemark.plans.ingest_jobs import CLICK_TOPIC
from tidemark.plans.late_data import write_table
from tidemark.plans.text_jobs import PARSE_CTE
from tidemark.session import output_dir
from tidemark.sources import kafka
from tidemark.sources.tables import click_log, topic_messages

PLACE = ["file_name", "line_no", "partition", "offset"]

# Values that are not UTF-8 can't be decoded in SQL; this holds for the log files alone.
DAILY_LOG_REPORT_SQL = PARSE_CTE.replace("FROM click_log", "FROM (SELECT DISTINCT file_name, line_no, value FROM click_log)") + """
SELECT ts - ((ts % 86400000) + 86400000) % 86400000 AS start_ms, l AS url, count(*) AS pv, count(DISTINCT u) AS uv
FROM parsed WHERE reject_reason IS NULL GROUP BY ALL
"""


def gathered_clicks(lines: DataFrame, records: DataFrame, topic: str = CLICK_TOPIC) -> DataFrame:
    """Every log line and every record of ``topic`` once, parsed, with the place it came from."""
    logged = parse_click_lines(lines.dropDuplicates(["file_name", "line_no"]))
    queued = parse_click_lines(kafka.record_values(records, topic), keep=("partition", "offset"))
    return logged.unionByName(queued, allowMissingColumns=True)


def page_report(clicks: DataFrame) -> DataFrame:
    """``start_ms, url, pv, uv``: views and distinct visitors of each page and UTC day."""
    return clicks.groupBy("start_ms", "url").agg(F.count(F.lit(1)).alias("pv"), F.count_distinct("user_name").alias("uv"))


def run_daily_report(lines: DataFrame, records: DataFrame, out_dir: str) -> DataFrame:
    """Write ``quarantine``, ``clicks`` and ``report`` under ``out_dir`` and return the written report."""
    spark = lines.sparkSession
    gathered = write_table(gathered_clicks(lines, records), f"{out_dir}/gathered")
    write_table(rejected_only(gathered).select(*PLACE, "reject_reason"), f"{out_dir}/quarantine")
    clean = parsed_only(gathered).select(*PLACE, "user_name", "url", "ts_ms",
                                         floor_to(F.col("ts_ms"), DAY_MS).alias("start_ms"))
    clean.repartition("start_ms", "url").write.mode("overwrite").partitionBy("start_ms").parquet(f"{out_dir}/clicks")
    schema = "user_name string, url string, start_ms bigint"
    return write_table(page_report(spark.read.schema(schema).parquet(f"{out_dir}/clicks")), f"{out_dir}/report")


def daily_page_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views and visitors per page and day, from log files and the click topic."""
    return run_daily_report(click_log(spark, tables_dir), topic_messages(spark, tables_dir),
                            output_dir(spark, "daily_page_report", tables_dir))
