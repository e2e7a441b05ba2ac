"""Grouping documents whose SimHash fingerprints differ in a few bits.

Distinct fingerprints are sorted by Gray rank, in which neighbours mostly differ in few bits, and cut
into leaves of bounded size.  A leaf, and every node above it, keeps the bits that all its fingerprints
share.  The search starts with the root against itself and descends on both sides: where the shared
bits of two nodes already differ in more than ``MOST_BITS`` places, no fingerprints below them can link, and the
whole pair of groups is dropped.  Each level is a join on the parent nodes.  Leaves that are left are
compared in tasks, small groups first by the same rule and then fingerprint by fingerprint.

A pair of leaves returns links that connect what it found, at most one for each fingerprint, so a
dense cluster doesn't give all its pairs.  Copies of a fingerprint are one entry of the index.

Defined cases: A-Z is folded first; a text of one or two words has one shingle, the whole; null and
wordless texts have fingerprint zero and link as any other; repeated rows repeat in the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.tables import materialize
from tidemark.llm.words import parts
from tidemark.sources.tables import read_table

SHINGLE = 3
SEED = 42
MOST_BITS = 3
# Fingerprints in a leaf, and in the small groups that leaves are compared by.
LEAF = 4096
GROUP = 32
# Bits of the rank by which a node's children are told apart.
FAN_OUT_BITS = 4
# Fingerprint pairs compared at once in a task.
AT_ONCE = 1 << 21


def text_fingerprint(text: str | None) -> int:
    """Bit k is set if it is set in over half of the hashes of all shingles, repeats included."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(SHINGLE, len(words))
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - size + 1]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[size - 1:].tolist())),
                         np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        block = hashes[first:first + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Where fingerprints stand in the order in which successive numbers differ in one bit."""
    rank = fingerprints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def with_fingerprints(documents: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, rank``: each document's fingerprint and its Gray rank."""
    def fingerprints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in parts(batch["text"]):
                rows = batch.iloc[part]
                values = np.array([text_fingerprint(text) for text in rows["text"]], np.uint64)
                yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), "fingerprint": values.view(np.int64),
                                    "rank": gray_rank(values).view(np.int64)})
    return documents.select("doc_id", "text").mapInPandas(fingerprints, "doc_id long, fingerprint long, rank long")


def leaves(distinct: DataFrame, count: int) -> DataFrame:
    """``leaf, ones, either, fingerprints, documents``: neighbours in Gray order, and the bits they all have
    (``ones``) and any has (``either``).  ``leaf`` is the rank of the first."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in np.array_split(np.arange(len(batch)), -(-len(batch) // LEAF)) if len(batch) else []:
                rows = batch.iloc[part]
                values = rows["fingerprint"].to_numpy()
                yield pd.DataFrame({"leaf": [rows["rank"].iloc[0]], "ones": [np.bitwise_and.reduce(values)],
                                    "either": [np.bitwise_or.reduce(values)], "fingerprints": [values.tobytes()],
                                    "documents": [rows["document"].to_numpy().tobytes()]})
    return (distinct.repartitionByRange(count // (2 * LEAF) + 1, "rank").sortWithinPartitions("rank")
            .mapInPandas(cut, "leaf long, ones long, either long, fingerprints binary, documents binary"))


def least_difference(side: str, other: str) -> Column:
    """In how many places the shared bits of two nodes differ."""
    def varying(node: str) -> Column:
        return F.col(f"{node}.ones").bitwiseXOR(F.col(f"{node}.either"))
    apart = F.col(f"{side}.ones").bitwiseXOR(F.col(f"{other}.ones"))
    return F.bit_count(apart.bitwiseAND(F.bitwise_not(varying(side).bitwiseOR(varying(other)))))


def near_leaves(index: DataFrame, count: int) -> DataFrame:
    """``a, b``: the pairs of leaves, each with itself too, that may hold fingerprints that link."""
    levels = 1
    while 1 << (FAN_OUT_BITS * levels) < count:
        levels += 1
    pairs = index.sparkSession.range(1).select(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    for level in range(1, levels + 1):
        above = F.shiftrightunsigned("leaf", 64 - FAN_OUT_BITS * (level - 1)) if level > 1 else F.lit(0).cast("long")
        node = F.col("leaf") if level == levels else F.shiftrightunsigned("leaf", 64 - FAN_OUT_BITS * level)
        nodes = (index.groupBy(above.alias("parent"), node.alias("node"))
                 .agg(F.bit_and("ones").alias("ones"), F.bit_or("either").alias("either")))
        pairs = (pairs.join(nodes.select(F.col("parent").alias("a"), F.struct("node", "ones", "either").alias("x")), "a")
                 .join(nodes.select(F.col("parent").alias("b"), F.struct("node", "ones", "either").alias("y")), "b")
                 .where(((F.col("a") != F.col("b")) | (F.col("x.node") <= F.col("y.node")))
                        & (least_difference("x", "y") <= MOST_BITS))
                 .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")))
    return pairs


def near_groups(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The small groups of two leaves (rows of fingerprints) whose shared bits allow a link."""
    ones, others = np.bitwise_and.reduce(one, axis=1), np.bitwise_and.reduce(other, axis=1)
    varying, vary = ones ^ np.bitwise_or.reduce(one, axis=1), others ^ np.bitwise_or.reduce(other, axis=1)
    apart = (ones[:, None] ^ others) & ~(varying[:, None] | vary)
    return np.nonzero(np.bitwise_count(apart) <= MOST_BITS)


def in_groups(fingerprints: np.ndarray) -> np.ndarray:
    """Rows of ``GROUP`` fingerprints; the last one fills up the last row."""
    return np.pad(fingerprints, (0, -len(fingerprints) % GROUP), mode="edge").reshape(-1, GROUP)


def connect(labels: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Labels after each link (one, other) has given both ends the least label they can reach."""
    while True:
        low = np.minimum(labels[one], labels[other])
        apart = (labels[one] != low) | (labels[other] != low)
        if not apart.any():
            return labels
        one, other, low = one[apart], other[apart], low[apart]
        for ends in (labels[one], labels[other], one, other):
            np.minimum.at(labels, ends, low)
        while (labels[labels] != labels).any():
            labels = labels[labels]


def leaf_links(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between the entries of two leaves, numbered through, that connect all that are near."""
    labels = np.arange(len(one) + len(other))
    rows, columns = in_groups(one), in_groups(other)
    first, second = near_groups(rows, columns)
    step = AT_ONCE // GROUP ** 2
    for at in range(0, len(first), step):
        a, b = first[at:at + step], second[at:at + step]
        pair, x, y = np.nonzero(np.bitwise_count(rows[a][:, :, None] ^ columns[b][:, None, :]) <= MOST_BITS)
        x = np.minimum(a[pair] * GROUP + x, len(one) - 1)
        y = np.minimum(b[pair] * GROUP + y, len(other) - 1)
        labels = connect(labels, x, y + len(one))
    linked = np.flatnonzero(labels != np.arange(len(labels)))
    return linked, labels[linked]


def fingerprint_links(index: DataFrame, pairs: DataFrame) -> DataFrame:
    """``a, b``: documents whose fingerprints link, enough of them to connect every group."""
    def compare(x: bytes, x_documents: bytes, y: bytes, y_documents: bytes) -> list[tuple[int, int]]:
        high, low = leaf_links(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64))
        documents = np.frombuffer(x_documents + y_documents, np.int64)
        return [(a, b) for a, b in zip(documents[high].tolist(), documents[low].tolist(), strict=True) if a != b]
    # Rows hold whole leaves, so few of them are sent to Python at once.
    links = F.udf(compare, "array<struct<a:long,b:long>>", useArrow=False)
    sides = [index.select(F.col("leaf").alias(key), F.col("fingerprints").alias(side),
                          F.col("documents").alias(f"{side}_documents")) for key, side in (("a", "x"), ("b", "y"))]
    return (pairs.join(sides[0], "a").join(sides[1], "b")
            .select(F.inline(links("x", "x_documents", "y", "y_documents"))).distinct())


def fingerprint_groups(documents: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component``: each document (doc_id, text) with the least id it reaches by links."""
    known = materialize(with_fingerprints(documents), "fingerprints")
    distinct = materialize(known.groupBy("fingerprint", "rank").agg(F.min("doc_id").alias("document")),
                           "distinct-fingerprints")
    index = materialize(leaves(distinct, distinct.count()), "fingerprint-leaves")
    pairs = materialize(near_leaves(index.drop("fingerprints", "documents"), index.count()), "near-leaves")
    links = materialize(fingerprint_links(index, pairs), "fingerprint-links")
    labels = distinct.join(components(links), F.col("document") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "document").alias("component"))
    return known.drop("rank").join(labels, "fingerprint").select("doc_id", "fingerprint", "component")


def fingerprint_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and its group's smallest id."""
    groups = fingerprint_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))
