"""Tables written one micro-batch at a time, so that a replayed batch replaces its own output.

A stream that writes from ``foreachBatch`` may see the same batch again after a failure.
Every batch therefore writes into its own folder ``<root>/batch=<id>`` with overwrite, and
state carried between batches is versioned the same way (``<root>/v=<id>``) and always read
from the previous version only.  Replays thus neither lose nor duplicate anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import path_exists, remove

FINAL_BATCH = "final"
# State versions that this process has written; no others are ever removed.
_written: set[str] = set()


def write_batch(df: DataFrame, root: str, batch_id: int | str) -> None:
    """Write one batch's output, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")


def read_batch(spark: SparkSession, root: str, batch_id: int | str, schema: str) -> DataFrame:
    """What one batch has written."""
    return spark.read.schema(schema).parquet(f"{root}/batch={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Everything written under ``root`` by all batches (the batch folder is not a column)."""
    return (spark.read.schema(schema).option("basePath", root)
                 .option("recursiveFileLookup", "true").parquet(root))


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Write state as of the end of batch ``version``.

    Replaying that batch takes the version before it.  The one before that is needed no more and is
    removed, if this process wrote it.
    """
    df.write.mode("overwrite").parquet(f"{root}/v={version}")
    _written.add(f"{root}/v={version}")
    outdated = f"{root}/v={version - 2}"
    if outdated in _written:
        remove(df.sparkSession, outdated)
        _written.discard(outdated)


def read_version(spark: SparkSession, root: str, version: int, schema: str) -> DataFrame | None:
    """State as of the end of batch ``version``, or None before the first batch."""
    if version < 0:
        return None
    return spark.read.schema(schema).parquet(f"{root}/v={version}")


def empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def latest_version(spark: SparkSession, root: str, schema: str) -> int | None:
    """The newest version of a state table that holds at least one row in every version
    (the version folder is read back as column ``v``); None when nothing was written."""
    if not path_exists(spark, root):
        return None
    return spark.read.schema(f"{schema}, v bigint").parquet(root).agg(F.max("v")).first()[0]
