"""Joining documents whose sets of 5-word shingles overlap, and grouping them.

Two documents link when their sets have a Jaccard similarity of 0.8 or more.  Equal sets are one entry
of the join.  A table of hashed counters, of fixed size, estimates how common each shingle is; it gives
all sets one global order, from rare to common.

Each set is looked up under the first of its shingles, its prefix.  Its estimated cost, the crowd that
it would meet there, sets the number of matches it asks for: one more whenever the crowd is four times as
large.  The prefix is longer by as many shingles, so two similar sets share at least the smaller of their two
numbers of matches, and only pairs that do are looked at.  The smaller set of a pair needs a shorter
prefix still, since it must share more of itself.

The shingles of its prefix that no other set has limit the size of a set's partners, since they are missing
from all of them.  That holds against partners whose prefix reaches as far in the order; of the two
sets of a pair, one always reaches as far as the other.

Groups of near copies stay linear: under each shingle, sets are first compared with a few leaders, of
which one lacks as little as possible.  Once these links have formed groups, the remaining pairs are those
of a set and the members of another group that it shares enough shingles with, and all of them are
compared.  Bit sketches rule out pairs that cannot be similar; every other pair is checked on the whole sets.

Defined cases: A-Z is folded first; a text of one to four words has one shingle, the whole; null
and wordless texts have none and link with nothing; equal texts link; repeated rows repeat in
the result; a row without an id takes the group of its text, if it has any.  Sets are told apart by
64-bit digests.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.tables import materialize
from tidemark.llm.words import batch_words, mix, parts, window_digests
from tidemark.sources.tables import read_table

SHINGLE = 5
# Similarity in percent.
SIMILAR = 80
# Counters that shingles are hashed to, and how many of them one row holds.
COUNTERS = 1 << 22
BLOCK = 1 << 12
# Prefix shingles that a partner must share where nothing crowds.
MATCHES = 3
# Shingles whose counter holds 2^CROWDED times the average or more are common.
CROWDED = 3
# Sets that every other one under the same shingle is compared with first.
LEADERS = 4


def shingle_sets(texts: pd.Series) -> list[np.ndarray]:
    """The distinct shingles of each text, in the order of their digests."""
    words, bounds = batch_words(texts, lower=True)
    shingles = window_digests(words, SHINGLE)
    sets = []
    for first, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - first >= SHINGLE:
            sets.append(np.unique(shingles[first:end - SHINGLE + 1]))
        else:
            sets.append(window_digests(words[first:end], end - first) if end > first else words[:0])
    return [np.sort(s.view(np.int64)) for s in sets]


def set_digest(shingles: np.ndarray) -> int:
    return int(np.bitwise_xor.reduce(mix(shingles.view(np.uint64))).view(np.int64))


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """Bit k tells whether an odd number of shingles falls on k; two to four bits for each shingle.

    Two sets differ in at least as many shingles as their bits do.  Halves of the bits, combined
    by exclusive or, are the bits at half the length.
    """
    size = 1 << max(6, (2 * len(shingles)).bit_length())
    odd = np.bincount(shingles & (size - 1), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def in_parts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[np.ndarray], np.ndarray]]:
    """Batches of documents cut into smaller ones, with their sets and the sets' digests."""
    for batch in batches:
        for part in parts(batch["text"]):
            sets = shingle_sets(batch["text"].iloc[part])
            yield batch.iloc[part], sets, np.array([set_digest(s) for s in sets], np.int64)


def first_ones(digests: np.ndarray) -> list[int]:
    """Where each distinct digest occurs first."""
    return np.unique(digests, return_index=True)[1].tolist()


def profiles(documents: DataFrame) -> DataFrame:
    """``doc_id, node, size, bits`` of every document, and the counters (``block, counts``) of every task.

    ``node`` is the digest of the document's set; copies within a batch are counted once.
    """
    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = np.zeros(COUNTERS, np.uint32)
        for rows, sets, nodes in in_parts(batches):
            np.add.at(counters, np.concatenate([sets[n] for n in first_ones(nodes)]) & (COUNTERS - 1), 1)
            yield pd.DataFrame({"doc_id": rows["doc_id"].array, "node": nodes, "size": [len(s) for s in sets],
                                "bits": [parity_bits(s) for s in sets], "block": None, "counts": None})
        used = [(n, zlib.compress(block.tobytes(), 1)) for n, block in enumerate(counters.reshape(-1, BLOCK))
                if block.any()]
        if used:
            empty = dict.fromkeys(["doc_id", "node", "size", "bits"], pd.Series([None] * len(used), dtype=object))
            yield pd.DataFrame(empty | {"block": [n for n, _ in used], "counts": [counts for _, counts in used]})
    return documents.select("doc_id", "text").mapInPandas(
        profile, "doc_id long, node long, size int, bits array<long>, block int, counts binary")


def crowding(profiled: DataFrame) -> np.ndarray:
    """How many times the average each counter holds, as a power of two; 0 up to the average."""
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BLOCK, np.uint64)
        for batch in batches:
            for block, counts in zip(batch["block"], batch["counts"], strict=True):
                total += np.frombuffer(zlib.decompress(counts), np.uint32)
                place = block
        yield pd.DataFrame({"block": [place], "counts": [total.tobytes()]})
    counters = np.zeros((COUNTERS // BLOCK, BLOCK))
    summed = profiled.where("block is not null").select("block", "counts").groupBy("block")
    for row in summed.applyInPandas(add_up, "block int, counts binary").toLocalIterator():
        counters[row["block"]] = np.frombuffer(row["counts"], np.uint64)
    times = counters.ravel() / max(1, counters.mean())
    return np.rint(np.log2(np.maximum(times, 1))).astype(np.uint8)


def reach(crowd: int, shingle: int) -> int:
    """A shingle's place in the global order, rounded down to 16 bits."""
    return min(crowd, 31) * 2048 + (shingle >> 53) + 1024 - 32768


def prefix(shingles: np.ndarray, crowds: np.ndarray) -> tuple[np.ndarray, np.ndarray, int, int, int]:
    """A set's prefix, how crowded each of its shingles is, how much of it is needed when the set is the
    smaller one of a pair, the number of matches it asks for, and how far the prefix reaches.

    Of n shingles, a similar set that is no larger lacks at most n - 0.8 n.  One that is no smaller lacks at most
    n - 2 * 0.8 / 1.8 n, as the sets share 0.8 / 1.8 of their summed sizes.
    """
    count = len(shingles)
    crowd = crowds[shingles & (COUNTERS - 1)]
    order = np.argsort(crowd, kind="stable")
    crowd = crowd[order]
    common = -(-SIMILAR * count // 100)
    met = int(((1 << crowd[:count - common + MATCHES].astype(np.int64)) - 1).sum())
    needed = min(MATCHES + met.bit_length() // 2, common)
    length = count - common + needed
    return (shingles[order[:length]], crowd[:length], count - -(-2 * SIMILAR * count // (100 + SIMILAR)) + needed,
            needed, reach(int(crowd[length - 1]), int(shingles[order[length - 1]])))


def prefix_index(documents: DataFrame, crowds: np.ndarray) -> DataFrame:
    """``shingle, node, size, needed, reach, as_smaller, common``: each set under its prefix.

    ``as_smaller`` marks the part in which no smaller sets are looked up.
    """
    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, sets, nodes in in_parts(batches):
            chosen = [n for n in first_ones(nodes) if len(sets[n])]
            if chosen:
                shingles, crowd, short, needed, ends = zip(*[prefix(sets[n], crowds) for n in chosen], strict=True)
                lengths = [len(s) for s in shingles]
                yield pd.DataFrame({
                    "shingle": np.concatenate(shingles), "node": np.repeat(nodes[chosen], lengths),
                    "size": np.repeat([len(sets[n]) for n in chosen], lengths), "needed": np.repeat(needed, lengths),
                    "reach": np.repeat(ends, lengths),
                    "as_smaller": np.concatenate([np.arange(a) < b for a, b in zip(lengths, short, strict=True)]),
                    "common": np.concatenate(crowd) >= CROWDED})
    return documents.select("text").mapInPandas(
        index, "shingle long, node long, size int, needed int, reach short, as_smaller boolean, "
               "common boolean")


def shared_shingles(index: DataFrame) -> DataFrame:
    """The index without copies and without shingles that only one set has, with the ``lacking`` ones counted,
    and the size of the largest ``partner`` these allow.  Sets that share too few shingles are left out.

    Common shingles are taken for shared, each row by itself, so no task gathers the rows of one.
    """
    under = Window.partitionBy("shingle", "_apart")
    return (index.withColumn("_apart", F.when(F.col("common"), F.col("node")))
            .withColumn("_before", F.lag("node").over(under.orderBy("node")))
            .withColumn("_shared", F.col("common") | (F.min("node").over(under) < F.max("node").over(under)))
            .where("_shared and (_before is null or _before <> node)")
            .withColumn("_kept", F.count("*").over(Window.partitionBy("node")))
            .where(F.col("_kept") >= F.least("needed", F.lit(MATCHES)))
            .withColumn("lacking", F.floor((100 - SIMILAR) * F.col("size") / 100) + F.col("needed") - F.col("_kept"))
            .withColumn("partner", F.floor((100 + SIMILAR) * (F.col("size") - F.col("lacking")) / SIMILAR) - F.col("size"))
            .drop("_apart", "_before", "_shared", "_kept", "common"))


def _halved(bits: Column) -> Column:
    half = (F.size(bits) / 2).cast("int")
    return F.zip_with(F.slice(bits, F.lit(1), half), F.slice(bits, half + 1, half), lambda x, y: x.bitwiseXOR(y))


def similar_pairs(candidates: DataFrame, sketches: DataFrame, documents: DataFrame) -> DataFrame:
    """``a, b``: of the candidate pairs of sets (x, y), those that are similar, by their documents.

    Sketches rule out most pairs; whole sets decide on the rest.
    """
    sketch = F.struct("document", "size", "bits")
    pairs = (candidates.join(sketches.select(F.col("node").alias("x"), sketch.alias("a")), "x")
             .join(sketches.select(F.col("node").alias("y"), sketch.alias("b")), "y")
             .where(100 * F.least("a.size", "b.size") >= SIMILAR * F.greatest("a.size", "b.size")))
    bits_a, bits_b = F.col("a.bits"), F.col("b.bits")
    same_length = F.zip_with(F.when(F.size(bits_a) > F.size(bits_b), _halved(bits_a)).otherwise(bits_a),
                             F.when(F.size(bits_b) > F.size(bits_a), _halved(bits_b)).otherwise(bits_b),
                             lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differing = F.aggregate(same_length, F.lit(0), lambda total, n: total + n)
    near = materialize(
        pairs.where((100 + SIMILAR) * differing <= (100 - SIMILAR) * (F.col("a.size") + F.col("b.size")))
        .select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y"),
                F.col("a.document").alias("a"), F.col("b.document").alias("b"))
        .dropDuplicates(["x", "y"]), "possible-pairs")

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, sets, nodes in in_parts(batches):
            yield pd.DataFrame({"node": nodes, "shingles": sets})
    # Written first, so that the planner knows when they are few and leaves the texts where they are.
    members = materialize(near.select(F.col("a").alias("doc_id")).union(near.select("b")).distinct(), "possible-members")
    sets = materialize(documents.join(members, "doc_id", "left_semi").select("text")
                       .mapInPandas(whole, "node long, shingles array<long>"), "shingle-sets")
    shared = F.size(F.array_intersect("sx", "sy"))
    return materialize(
        near.join(sets.toDF("x", "sx"), "x").join(sets.toDF("y", "sy"), "y")
        .where(100 * shared >= SIMILAR * (F.size("sx") + F.size("sy") - shared)).select("a", "b"), "similar-pairs")


def pairs_with_leaders(shared: DataFrame) -> DataFrame:
    """``x, y``: each set with the ``LEADERS`` leaders it shares most shingles with.

    Leaders of a shingle are the set that lacks the smallest share of its shingles, and the first ones in
    several fixed orders, so a set that is unlike one leader of a large group has others to link with.
    """
    orders = [F.col("lacking") / F.col("size"), *[F.xxhash64(F.lit(order), "node") for order in range(1, LEADERS)]]
    leaders = shared.groupBy("shingle").agg(F.array_distinct(F.array(*[
        F.min(F.struct(order.alias("order"), "node"))["node"] for order in orders])).alias("leaders"))
    by_shared = Window.partitionBy("x").orderBy(F.desc("shared"), "y")
    return (shared.join(leaders, "shingle").select(F.col("node").alias("x"), "needed", F.explode("leaders").alias("y"))
            .where("x <> y").groupBy("x", "y").agg(F.count("*").alias("shared"), F.min("needed").alias("needed"))
            .where(F.col("shared") >= F.least("needed", F.lit(MATCHES)))
            .withColumn("_place", F.row_number().over(by_shared)).where(F.col("_place") <= LEADERS).select("x", "y"))


def pairs_across_groups(shared: DataFrame, labels: DataFrame) -> DataFrame:
    """``x, y``: the sets of different groups that share as many shingles as they must.

    Under each shingle, sets meet the groups that have more members than their own, which are one row each.
    """
    members = labels.groupBy("component").agg(F.count("*").alias("members"))
    labels = labels.join(members, "component").select("node", F.struct("members", "component").alias("group"))
    grouped = materialize(shared.join(labels, "node"), "grouped-shingles")
    smaller = F.when(F.col("as_smaller"), F.col("size"))
    groups = grouped.groupBy("shingle", "group").agg(
        F.min("needed").alias("least_needed"), F.min("size").alias("least"), F.max("size").alias("most"),
        F.min(smaller).alias("least_smaller"), F.max(smaller).alias("most_smaller"),
        F.max("partner").alias("most_partner"), F.min("reach").alias("least_reach"), F.max("reach").alias("most_reach"))
    largest = groups.groupBy("shingle").agg(F.max("group").alias("largest"))
    others = grouped.join(largest, "shingle").where("group < largest").withColumnRenamed("group", "own")
    as_larger = (100 * F.col("most_smaller") >= SIMILAR * F.col("size")) & (F.col("least_smaller") <= F.col("size"))
    as_smaller = (F.col("as_smaller") & (F.col("most") >= F.col("size"))
                  & (SIMILAR * F.col("least") <= 100 * F.col("size")))
    allowed = (((F.col("reach") <= F.col("most_reach")) & (F.col("least") <= F.col("partner")))
               | ((F.col("reach") >= F.col("least_reach")) & (F.col("size") <= F.col("most_partner"))))
    traits = ["size", "reach", "partner"]
    touching = (others.join(groups, "shingle").where((F.col("group") > F.col("own")) & (as_larger | as_smaller) & allowed)
                .groupBy(F.col("node").alias("x"), "group", *traits)
                .agg(F.count("*").alias("shared"), F.min(F.least("needed", "least_needed")).alias("needed"))
                .where("shared >= needed"))
    x, y = touching.alias("x"), grouped.select("node", "group", *traits).distinct().alias("y")
    return (x.join(y, F.col("x.group") == F.col("y.group"))
            .where((100 * F.least("x.size", "y.size") >= SIMILAR * F.greatest("x.size", "y.size"))
                   & (((F.col("x.reach") <= F.col("y.reach")) & (F.col("y.size") <= F.col("x.partner")))
                      | ((F.col("x.reach") >= F.col("y.reach")) & (F.col("x.size") <= F.col("y.partner")))))
            .select("x", F.col("y.node").alias("y")))


def similar_groups(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component``: every document (doc_id, text) with the least id of its group."""
    documents = documents.select("doc_id", "text")
    profiled = materialize(profiles(documents), "profiles")
    known = profiled.where("block is null").select("doc_id", "node", "size", "bits")
    sketches = materialize(
        known.where("size > 0 and doc_id is not null").groupBy("node")
        .agg(F.min("doc_id").alias("document"), F.first("size").alias("size"), F.first("bits").alias("bits")), "sketches")
    shared = materialize(shared_shingles(prefix_index(documents, crowding(profiled))), "shared-shingles")

    def labels(groups: DataFrame) -> DataFrame:
        return (sketches.select("node", "document").join(groups.withColumnRenamed("node", "document"), "document", "left")
                .select("node", F.coalesce("component", "document").alias("component")))
    links = similar_pairs(pairs_with_leaders(shared), sketches, documents)
    first = materialize(labels(components(links)), "first-groups")
    more = similar_pairs(pairs_across_groups(shared, first), sketches, documents)
    final = first if more.isEmpty() else labels(components(links.union(more)))
    return known.join(final, "node", "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component"))


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents without near duplicates of a document of smaller id, columns unchanged."""
    extra = similar_groups(documents).where("doc_id <> component").select("doc_id")
    return documents.join(extra, "doc_id", "left_anti").select(*documents.columns)


def near_duplicate_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and its group's smallest id."""
    groups = similar_groups(read_table(spark, tables_dir, "documents"))
    return groups.withColumnRenamed("component", "component_id")
