"""Reading text files: as lines, or as numbered lines.

Files of any size are read as lines in parallel.  Spark's line reader does not number lines, so for
numbered lines each file is read whole (log files here are short: one per edge node and ten seconds)
and split, with 1-based numbers.  There a carriage return before a line break stays in the line.
A final line break does not start another line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_numbered_lines(spark: SparkSession, path: str, name_col: str = "file_name") -> DataFrame:
    """``<name_col>, line_no, value`` for every line of every file under ``path``."""
    files = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias(name_col), F.col("value").alias("_text"))
    body = F.regexp_replace("_text", r"\n\z", "")
    lines = files.select(name_col, F.posexplode(F.split(body, "\n", -1)).alias("_pos", "value"))
    return lines.select(name_col, (F.col("_pos") + 1).cast("long").alias("line_no"), "value")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``value``: one row per line of the UTF-8 text files under ``path`` and its subfolders (order not kept).

    Lines end at line feeds only, and one carriage return right before is dropped.  A byte-order mark that
    opens a file is not part of its text.  Large files are split between tasks.
    """
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path)
    return lines.select(F.regexp_replace("value", r"\r\z", "").alias("value"))
