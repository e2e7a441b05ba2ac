"""Streaming sources: folders of arriving files.

Files are taken in order of arrival (modification time); ``max_files_per_trigger`` bounds the
size of a micro-batch.  Schemas are always declared, never inferred from the first files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def parquet_stream(spark: SparkSession, path: str, schema: str,
                   max_files_per_trigger: int | None = 1) -> DataFrame:
    """Rows of Parquet files arriving under ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def text_line_stream(spark: SparkSession, path: str,
                     max_files_per_trigger: int | None = 1) -> DataFrame:
    """``value``: one row per line of text files arriving under ``path``."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def numbered_line_stream(spark: SparkSession, path: str,
                         max_files_per_trigger: int | None = 1) -> DataFrame:
    """``file_name, line_no, value`` for log files arriving under ``path`` (each file is read
    whole and numbered, as in :func:`tidemark.sources.text.read_numbered_lines`)."""
    reader = spark.readStream.format("text").option("wholetext", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(path).select(F.input_file_name().alias("file_name"),
                                     F.col("value").alias("_text"))
    body = F.regexp_replace("_text", r"\n\z", "")
    lines = files.select("file_name", F.posexplode(F.split(body, "\n", -1)).alias("_pos", "value"))
    return lines.select("file_name", (F.col("_pos") + 1).cast("long").alias("line_no"), "value")
