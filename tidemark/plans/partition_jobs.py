"""Ready-made redistribution jobs over ``page_views``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import partitioning
from tidemark.sources.tables import page_views


def rebalance_round_robin_job(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """Page views dealt evenly over ``n`` partitions in turn."""
    return partitioning.rebalance_round_robin(page_views(spark, tables_dir), n)


def random_redistribute_job(spark: SparkSession, tables_dir: str, n: int = 4,
                            seed: int = 42) -> DataFrame:
    """Page views spread randomly but repeatably over ``n`` partitions."""
    return partitioning.random_redistribute(page_views(spark, tables_dir), n, seed)


def partition_by_key_job(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """Page views partitioned so that each user's views share a partition."""
    return partitioning.partition_by_key(page_views(spark, tables_dir), "user_name", n)
