"""Mixing the sources of a corpus to target shares of its words.

Words are totalled per source, each source gets a target by weight, and target / words is the
source's repetition rate.  A document is emitted floor(rate) times, plus once more when a hash of
the document falls below the rate's fraction; reruns therefore draw the same copies.

Defined cases: null text has no words, is never repeated beyond its source's rate and adds
nothing to any total; null is a source of its own; rows repeated exactly draw alike; a source
without words has rate 0; an empty table gives an empty result; further columns of any name stay as
they are.

Each document draws for itself, so the words taken from a source scatter around its target, with a
standard deviation of sqrt(f (1 - f) S), where f is the rate's fraction and S the sum of its documents'
squared sizes.  A source of few documents can be far from its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import materialize, word_count
from tidemark.sources.tables import read_table

# No source is repeated more often than this on average.
MAX_REPEATS = 3
# Weights dealt to the sources in code-point order, over and over.
WEIGHT_CYCLE = (5, 2, 1)


def source_totals(sized: DataFrame) -> DataFrame:
    """``source``, ``source_size``: words of each source."""
    return sized.groupBy("source").agg(F.sum("size").alias("source_size"))


def with_cycled_weights(totals: DataFrame, cycle: tuple[int, ...] = WEIGHT_CYCLE) -> DataFrame:
    """Add ``weight``: the cycle dealt to the sources by name, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return totals.withColumn("weight", F.get(weights, place % len(cycle)))


def with_targets(weighted: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target``: the words the mix should take from each source.

    All targets add up to all words.  A target stops at ``max_repeats`` times its source; what
    is above is shared again among the others by weight until none is above.  That fixed point
    is found directly: sources are capped in rising order of cap / weight for as long as the
    level (words per weight) left for the rest is above it.  The input has one row per source.
    """
    by_level = Window.orderBy("_level", F.col("source").asc_nulls_last())
    lower = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    cap = F.col("source_size") * max_repeats
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(lower), F.lit(0))
    weight_left = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    leveled = (weighted.withColumn("_cap", cap).withColumn("_level", F.col("_cap") / F.col("weight"))
               .withColumn("_rest", left / weight_left)
               .withColumn("_place", F.row_number().over(by_level)))
    level = F.min(F.when(F.col("_rest") <= F.col("_level"), F.struct("_place", "_rest")))
    return (leveled.withColumn("_fill", level.over(everything)["_rest"])
            .withColumn("target", F.least(F.col("_cap").cast("double"),
                                          F.coalesce(F.col("_fill") * F.col("weight"),
                                                     F.col("_cap").cast("double"))))
            .drop("_cap", "_level", "_rest", "_place", "_fill"))


def copies(rate: Column, *identity: str) -> Column:
    """floor(rate), plus one with probability equal to the fraction, drawn from a hash."""
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit("copies"), *identity), 11) / F.lit(float(2 ** 53))
    return (F.floor(rate) + (uniform < rate - F.floor(rate)).cast("long")).cast("long")


def with_copies(documents: DataFrame) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to documents (doc_id, text, source).

    The per-source table is written first, so the planner knows its size: it is broadcast when
    small, and otherwise joined with large sources split over several tasks.
    """
    sized = documents.withColumn("size", word_count(F.col("text")))
    targets = materialize(with_targets(with_cycled_weights(source_totals(sized))), "mix-targets")
    rated = sized.join(targets.withColumnRenamed("source", "_source"),
                       F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "weight")
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    return rated.withColumn("copies", copies(rate, "doc_id", "size"))


def mix_documents(documents: DataFrame) -> DataFrame:
    """The mixed corpus: every document as often as its source's rate asks, columns unchanged."""
    whole = documents.select("doc_id", "text", "source", F.struct("*").alias("_document"))
    repeated = with_copies(whole).where("copies > 0")
    return (repeated.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("_document.*"))


def mix_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the mix takes each document's words, with its source's size and target."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return with_copies(documents).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
