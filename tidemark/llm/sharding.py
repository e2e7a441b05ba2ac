"""Stable assignment of records to weighted shards by rendezvous hashing.

Every shard draws an exponential waiting time from the hash of (key, shard), scaled by the
shard's weight, and the shortest time wins.  A record therefore moves only when its winner is
removed or a new shard beats it: growing from n to n + 1 equal shards moves about 1 / (n + 1)
of the records, all of them into the new shard.

Defined cases: records with equal keys, null keys included, share a shard; an empty table
gives an empty result; columns of the input are kept, except one named like the result column,
which is replaced.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import utf8_size
from tidemark.sources.tables import read_table

# Records of one shard are numbered in this many hashed ranges side by side.  The table of
# range sizes has shards x RANGES rows whatever the size of the data.
RANGES = 1024


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard id that wins ``key`` among ``weights`` (shard id -> positive weight)."""
    def waiting_time(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 11)
        uniform = (bits + F.lit(0.5)) / F.lit(float(2 ** 53))
        return F.struct((-F.log(uniform) / F.lit(float(weight))).alias("time"),
                        F.lit(shard).alias("shard"))

    times = [waiting_time(shard, weight) for shard, weight in sorted(weights.items())]
    return (F.least(*times) if len(times) > 1 else times[0])["shard"]


def assign_shards(records: DataFrame, key: str, weights: Mapping[int, float],
                  column: str = "shard") -> DataFrame:
    """Add each record's shard.  Needs no shuffle."""
    return records.withColumn(column, rendezvous_shard(F.col(key), weights))


def number_within_shards(records: DataFrame, order: list[str], shard: str = "shard",
                         column: str = "slot") -> DataFrame:
    """Number the records of each shard from 0 without gaps.

    A shard is cut into hashed ranges of its ``order`` columns; records are numbered inside
    their range, after all records of the ranges before it.  No task holds a whole shard.
    Records equal in all ``order`` columns take adjacent numbers in any order.
    """
    ranged = records.withColumn("_range", F.pmod(F.xxhash64(F.lit("slot"), *order), F.lit(RANGES)))
    before = Window.partitionBy("_shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy(F.col(shard).alias("_shard"), "_range").agg(F.count("*").alias("_rows"))
               .select("_shard", "_range",
                       F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")))
    place = F.row_number().over(Window.partitionBy(shard, "_range").orderBy(*order))
    return (ranged.withColumn("_place", place)
            .join(F.broadcast(offsets.withColumnRenamed("_range", "_from")),
                  (F.col(shard) == F.col("_shard")) & (F.col("_range") == F.col("_from")))
            .withColumn(column, F.col("_offset") + F.col("_place") - 1)
            .drop("_range", "_from", "_shard", "_place", "_offset"))


def equal_weights(shards: int) -> dict[int, float]:
    return {shard: 1.0 for shard in range(shards)}


def shard_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in one of 16 equal shards, and show where a 17th would move it.

    ``size`` counts the text's UTF-8 bytes plus one for its end.
    """
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id", (utf8_size(F.col("text")) + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    placed = assign_shards(documents, "doc_id", equal_weights(16))
    placed = assign_shards(placed, "doc_id", equal_weights(17), "grown_shard")
    return number_within_shards(placed, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
