"""A copy of a table kept current from its changes, of which each batch rewrites only the parts it touches.

Rows are split into parts by a hash of their key.  A batch writes the new state of the touched parts as
``<root>/rows/version=<n>/part=<p>`` and then an index, ``<root>/index/version=<n>``, that names the version
holding each part.  Version 0 is the snapshot and batch b makes version b + 1 from version b, so a batch
that is replayed after a failure replaces its own output and changes nothing.

State rows are ``_key, pos, op, after`` (see :func:`tidemark.sources.cdc.latest_per_key`).  Deleted rows stay
as tombstones, so an older change that arrives late can't bring them back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import path_exists, remove
from tidemark.sources.cdc import latest

# Rows of the snapshot in a part.  A part is rewritten by one task.
PART_ROWS = 1_000_000
INDEX_SCHEMA = "part int, held_in bigint"


def _write_index(spark: SparkSession, root: str, version: int, index: dict[int, int | None]) -> None:
    rows = spark.createDataFrame(sorted(index.items()), INDEX_SCHEMA)
    rows.coalesce(1).write.mode("overwrite").parquet(f"{root}/index/version={version}")


def _read_index(spark: SparkSession, root: str, version: int) -> dict[int, int | None]:
    rows = spark.read.schema(INDEX_SCHEMA).parquet(f"{root}/index/version={version}").collect()
    return {row["part"]: row["held_in"] for row in rows}


def _with_part(state: DataFrame, parts: int) -> DataFrame:
    return state.withColumn("part", F.pmod(F.xxhash64("_key"), F.lit(parts)).cast("int"))


def _write_parts(state: DataFrame, root: str, version: int) -> None:
    state.write.mode("overwrite").partitionBy("part").parquet(f"{root}/rows/version={version}")


def _paths(root: str, index: dict[int, int | None], parts: set[int]) -> dict[int, str]:
    return {part: f"{root}/rows/version={index[part]}/part={part}" for part in sorted(parts)
            if index[part] is not None}


def load_once(snapshot: DataFrame, root: str, parts: int | None = None) -> None:
    """Start a copy from its snapshot; a copy that has been started is left as it is."""
    spark = snapshot.sparkSession
    if path_exists(spark, f"{root}/index/version=0"):
        return
    parts = parts or snapshot.count() // PART_ROWS + 1
    _write_parts(_with_part(snapshot, parts).repartition("part"), root, 0)
    held = {row["part"] for row in _with_part(snapshot, parts).select("part").distinct().collect()}
    _write_index(spark, root, 0, {part: 0 if part in held else None for part in range(parts)})


class Merger:
    """Merges the batches of one run into a copy, and removes parts that this run wrote and replaced.

    Replaced parts stay for one more batch, for readers that have begun with them.
    """

    def __init__(self, root: str) -> None:
        self.root = root
        self.made: set[str] = set()
        self.replaced: list[str] = []

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Apply the latest change of each key in a batch, unless the copy holds a later one."""
        spark, version = changes.sparkSession, batch_id + 1
        index = _read_index(spark, self.root, batch_id)
        changes = _with_part(changes, len(index))
        touched = {row["part"] for row in changes.select("part").distinct().collect()}
        old = _paths(self.root, index, touched)
        if touched:
            columns = ["part", "_key", "pos", "op", "after"]
            both = changes.select(*columns)
            if old:
                held = spark.read.option("basePath", f"{self.root}/rows").parquet(*old.values())
                both = both.unionByName(held.select(*columns))
            _write_parts(latest(both.repartition("part"), "part", "_key"), self.root, version)
        index |= dict.fromkeys(touched, version)
        _write_index(spark, self.root, version, index)
        for path in self.replaced:
            remove(spark, path)
        self.replaced = [path for path in [*old.values(), f"{self.root}/index/version={batch_id}"] if path in self.made]
        self.made |= {*_paths(self.root, index, touched).values(), f"{self.root}/index/version={version}"}


def read_current(spark: SparkSession, root: str, *columns: str | Column) -> DataFrame:
    """``columns`` of the rows that the copy holds now; nothing is merged or shuffled to read them."""
    version = spark.read.schema(f"{INDEX_SCHEMA}, version bigint").parquet(f"{root}/index").agg(F.max("version")).first()[0]
    index = _read_index(spark, root, version)
    paths = _paths(root, index, set(index))
    state = spark.read.option("basePath", f"{root}/rows").parquet(*(paths.values() or [f"{root}/rows/version=0"]))
    return state.where("op <> 'd'").select(*columns)
