"""Ready-made bounded-memory window jobs over ``page_views``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import approx
from tidemark.sources.tables import page_views


def approx_uv_tumbling_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated unique visitors and exact views per 10 s window."""
    return approx.approx_uv_pv(page_views(spark, tables_dir), size_ms=10_000)


def approx_top_urls_job(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Most viewed URLs per 10 s window sliding by 5 s, from frequent-items sketches."""
    return approx.approx_top_urls(page_views(spark, tables_dir), n=n, size_ms=10_000,
                                  slide_ms=5_000)


def approx_pv_per_uv_sliding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per estimated unique visitor in 10 s windows sliding by 2 s."""
    return approx.approx_views_per_visitor(page_views(spark, tables_dir), size_ms=10_000,
                                           slide_ms=2_000)
