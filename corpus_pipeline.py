"""Preparing the documents table for training: clean, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps with their columns;
the last one adds the shard.  Between stages the documents are written as Parquet and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.decontamination import remove_contaminated
from tidemark.llm.mixing import mix_documents
from tidemark.llm.near_duplicates import keep_one_of_each_group
from tidemark.llm.quality import fit_references, keep_good_documents
from tidemark.llm.sharding import assign_shards, equal_weights
from tidemark.llm.tables import materialize
from tidemark.sources.tables import read_table

SHARDS = 16


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or unlike any language."""
    return keep_good_documents(docs, fit_references(docs, read_table(spark, tables_dir, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, edited or not."""
    return remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out documents so that each source reaches its share of words."""
    return mix_documents(docs)


def sharding(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every document its shard."""
    return assign_shards(docs, "doc_id", equal_weights(SHARDS))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixing", source_mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
