"""Publishing URL views per window early, and correcting them once all late rows are in.

The published table is partitioned by day.  Views that came too late were left out of it, so a later
recount finds windows that are too low; only the days that hold such windows are written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import lateness
from tidemark.operators.windows import floor_to
from tidemark.session import output_dir
from tidemark.sources.tables import page_views

DAY_MS = 86_400_000
WINDOW = ["url", "start_ms", "end_ms"]

URL_VIEWS_BACKFILL_SQL = """
WITH seen AS (
  SELECT url, ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS start_ms,
         max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM page_views)
SELECT url, start_ms, start_ms + 10000 AS end_ms,
       count(*) FILTER (WHERE m IS NULL OR m < start_ms + 72000) AS published_pv, count(*) AS true_pv
FROM seen WHERE url IS NOT NULL GROUP BY url, start_ms HAVING published_pv <> true_pv
"""


def _by_day(counts: DataFrame) -> DataFrame:
    return counts.withColumn("day_ms", floor_to(F.col("start_ms"), DAY_MS))


def publish_url_views(clicks: DataFrame, path: str, size_ms: int = 10_000, delay_ms: int = 2_000,
                      lateness_ms: int = 60_000) -> None:
    """Write ``url, start_ms, end_ms, pv`` by day: the last count that the late-data job gives each window."""
    judged = lateness.with_lateness(clicks, size_ms, delay_ms, lateness_ms)
    counted = judged.where(F.col("url").isNotNull() & (F.col("status") != lateness.TOO_LATE))
    counts = counted.groupBy("url", F.col("window_end_ms").alias("end_ms")).agg(F.count(F.lit(1)).alias("pv"))
    counts = counts.select("url", (F.col("end_ms") - size_ms).alias("start_ms"), "end_ms", "pv")
    _by_day(counts).repartition("day_ms", "url").write.mode("overwrite").partitionBy("day_ms").parquet(path)


def correct_url_views(clicks: DataFrame, path: str, corrections_path: str, size_ms: int = 10_000) -> DataFrame:
    """Recount all clicks, correct the published table at ``path`` and return what was wrong in it.

    Returned, and kept at ``corrections_path``, are ``url, start_ms, end_ms, published_pv, true_pv`` of the
    windows that differ.  They are written before the table is touched, so a job that fails halfway and
    starts again corrects the same days.
    """
    spark = clicks.sparkSession
    start = floor_to(F.col("ts_ms"), size_ms)
    recounted = (clicks.where(F.col("url").isNotNull()).groupBy("url", start.alias("start_ms"))
                 .agg(F.count(F.lit(1)).alias("true_pv")).withColumn("end_ms", F.col("start_ms") + size_ms))
    published = spark.read.schema("url string, start_ms bigint, end_ms bigint, pv bigint, day_ms bigint").parquet(path)
    wrong = (recounted.join(published, WINDOW, "left").withColumn("published_pv", F.coalesce("pv", F.lit(0)))
             .where("published_pv <> true_pv").select(*WINDOW, "published_pv", "true_pv"))
    wrong.write.mode("overwrite").parquet(corrections_path)
    wrong = spark.read.parquet(corrections_path)
    days = _by_day(wrong).select("day_ms").distinct()
    corrected = _by_day(recounted.withColumnRenamed("true_pv", "pv").select(*WINDOW, "pv")).join(days, "day_ms", "left_semi")
    (corrected.select(*WINDOW, "pv", "day_ms").repartition("day_ms", "url").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day_ms").parquet(path))
    return wrong


def url_views_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the views per URL and window, correct them by all late views, and list what was too low."""
    folder = output_dir(spark, "url_views_backfill", tables_dir)
    clicks = page_views(spark, tables_dir)
    publish_url_views(clicks, f"{folder}/url_views")
    return correct_url_views(clicks, f"{folder}/url_views", f"{folder}/corrections")
