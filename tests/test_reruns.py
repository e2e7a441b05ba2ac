"""Jobs that write outputs replace them when run again, and sketches fill every window."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.operators.approx import approx_top_urls
from tidemark.plans import ingest_jobs, user_jobs
from tidemark.session import output_dir


def test_rerun_replaces_labelled_outputs(spark, sf001):
    first = {r["label"]: r["rows"] for r in user_jobs.labelled_outputs_write_job(spark, sf001).collect()}
    again = {r["label"]: r["rows"] for r in user_jobs.labelled_outputs_write_job(spark, sf001).collect()}
    assert first == again
    folder = output_dir(spark, "labelled_outputs_write", sf001)
    assert {label: spark.read.parquet(f"{folder}/{label}").count() for label in first} == first


def test_rerun_lands_records_once(spark, sf001):
    landed = ingest_jobs.kafka_records_dedup_job(spark, sf001).count()
    assert ingest_jobs.kafka_records_dedup_job(spark, sf001).count() == landed
    assert spark.read.parquet(output_dir(spark, "kafka_records_dedup", sf001) + "/records").count() == landed


def test_window_of_many_equally_viewed_urls_is_filled(spark):
    clicks = spark.range(60_000).select(F.col("id").alias("seq"), F.lit("u").alias("user_name"),
                                        F.concat(F.lit("./p"), "id").alias("url"), F.lit(1000).cast("long").alias("ts_ms"))
    rows = approx_top_urls(clicks, n=2, size_ms=10_000, slide_ms=10_000).collect()
    assert [r["rnk"] for r in rows] == [1, 2] and rows[0]["url"] != rows[1]["url"]
    assert all(abs(r["pv_est"] - 1) <= 60 for r in rows)
