"""Removing passages of 35 words or more that are repeated anywhere in a corpus.

Any 35-word window is represented by one of its 8-word phrases, the one of least digest, so equal
windows are represented by equal phrases.  Phrases that occur twice or more are confirmed by
counting.  Documents are dealt into shards; each shard compiles the confirmed phrases it needs into
an Aho-Corasick automaton and streams all its documents through it, which gives every place
where a repeated passage may stand.  The windows at these places are then counted exactly, by 64-bit
digests, and every word that a repeated window covers is removed.

An automaton holds the phrases of one shard, so its memory is bounded by ``SHARD_BYTES`` of text and
each document is read by one automaton only, however many phrases the corpus repeats.  A passage
shared by very many documents counts once per shard until its windows are compared.

Defined cases: null text has no words and becomes empty; texts of fewer than 35 words stay; all
copies of a passage are removed, also within one document; overlapping repeats count; repeated
rows are documents of their own.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.words import batch_words, window_digests
from tidemark.sources.tables import read_table

PASSAGE = 35
PHRASE = 8
SHARD_BYTES = 4_000_000


def sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` consecutive values."""
    if len(values) < size:
        return values[:0]
    least, width = values, 1
    while width * 2 <= size:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    return np.minimum(least[:len(values) - size + 1], least[size - width:])


class Shard:
    """The words of one shard's documents in a fixed order, numbered through."""

    def __init__(self, documents: pd.DataFrame) -> None:
        self.documents = documents.sort_values(["doc_id", "text"], kind="stable", ignore_index=True)
        self.digests, self.bounds = batch_words(self.documents["text"])
        self.phrases = window_digests(self.digests, PHRASE)
        ends = np.repeat(self.bounds[1:], np.diff(self.bounds))
        places = np.arange(len(ends))
        self.windows = np.flatnonzero(places + PASSAGE <= ends)
        self.chosen = sliding_least(self.phrases, PASSAGE - PHRASE + 1)[self.windows]
        self.inside = np.flatnonzero(places + PHRASE <= ends)

    def words(self, document: int) -> list[str]:
        text = self.documents["text"].iloc[document]
        return [word.decode() for word in text.encode().split()] if text else []


def _phrases(shard: tuple, documents: pd.DataFrame) -> pd.DataFrame:
    """The phrases that represent windows of a shard, with their number of occurrences."""
    held = Shard(documents)
    values, first, counts = np.unique(held.phrases[held.inside], return_index=True, return_counts=True)
    wanted = np.isin(values, np.unique(held.chosen), assume_unique=True)
    places, counts = held.inside[first[wanted]], counts[wanted]
    order = np.argsort(places)
    texts, document, words = [], -1, []
    for place in places[order].tolist():
        while place >= held.bounds[document + 1]:
            document += 1
            words = held.words(document) if place < held.bounds[document + 1] else []
        start = place - int(held.bounds[document])
        texts.append(" ".join(words[start:start + PHRASE]))
    return pd.DataFrame({"shard": shard[0], "phrase": texts, "n": counts[order]})


def _locate(shard: tuple, documents: pd.DataFrame, phrases: pd.DataFrame) -> pd.DataFrame:
    """The windows represented by a confirmed phrase, wherever the automaton finds one."""
    if not len(phrases) or not len(documents):
        return pd.DataFrame({"window": np.zeros(0, np.int64), "place": np.zeros(0, np.int64)})
    import ahocorasick  # only tasks need it

    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for phrase in phrases["phrase"]:
        automaton.add_word(f" {phrase} ")
    automaton.make_automaton()
    held, found = Shard(documents), []
    for document in np.flatnonzero(np.diff(held.bounds) >= PASSAGE).tolist():
        words = held.words(document)
        ends = np.fromiter((end for end, _ in automaton.iter(f" {' '.join(words)} ")), np.int64)
        closed = np.cumsum([len(word) + 1 for word in words])
        found.append(held.bounds[document] + np.searchsorted(closed, ends) + 1 - PHRASE)
    located = np.unique(held.phrases[np.concatenate(found)]) if found else held.phrases[:0]
    near = held.windows[np.isin(held.chosen, located)]
    digests = window_digests(held.digests, PASSAGE)[near]
    return pd.DataFrame({"window": digests.view(np.int64), "place": (int(shard[0]) << 32) + near})


def _cut(shard: tuple, documents: pd.DataFrame, places: pd.DataFrame) -> pd.DataFrame:
    """The documents of a shard without the words that repeated windows cover."""
    held = Shard(documents)
    starts = np.zeros(len(held.digests) + 1, np.int64)
    repeated = places["place"].to_numpy(np.int64) & 0xFFFFFFFF
    np.add.at(starts, repeated, 1)
    np.add.at(starts, repeated + PASSAGE, -1)
    covered = np.cumsum(starts)[:-1] > 0
    kept = []
    for document in range(len(held.documents)):
        cut = covered[held.bounds[document]:held.bounds[document + 1]]
        words = held.words(document)
        kept.append(" ".join([word for word, gone in zip(words, cut.tolist(), strict=True) if not gone]
                             if cut.any() else words))
    sums = np.concatenate([[0], np.cumsum(covered)])
    return pd.DataFrame({"doc_id": held.documents["doc_id"], "text": kept, "n_words": np.diff(held.bounds),
                         "n_removed": sums[held.bounds[1:]] - sums[held.bounds[:-1]]})


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """``doc_id, text, n_words, n_removed``: each document's remaining words, joined by spaces.

    The three steps deal the documents alike, so Spark shuffles them once and reads them three times.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = math.ceil(size / SHARD_BYTES) + 1
    dealt = documents.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard"))
    by_shard = dealt.groupBy("shard")

    def recurring(rows: DataFrame, value: str, place: str) -> DataFrame:
        """Rows whose value stands in another row too; neighbours in sorted order tell."""
        alike = Window.partitionBy(value).orderBy(place)
        return (rows.withColumn("_before", F.lag(place).over(alike)).withColumn("_after", F.lead(place).over(alike))
                .where(F.col("_before").isNotNull() | F.col("_after").isNotNull()
                       | (F.col("n") > 1 if "n" in rows.columns else F.lit(False))))

    phrases = by_shard.applyInPandas(_phrases, "shard int, phrase string, n long")
    confirmed = recurring(phrases, "phrase", "shard").select("shard", "phrase")
    windows = by_shard.cogroup(confirmed.groupBy("shard")).applyInPandas(_locate, "window long, place long")
    places = recurring(windows, "window", "place").select(
        "place", F.shiftright("place", 32).cast("int").alias("shard"))
    return by_shard.cogroup(places.groupBy("shard")).applyInPandas(
        _cut, "doc_id long, text string, n_words long, n_removed long")


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document are repeated passages, and a digest of what is left."""
    cleaned = without_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
