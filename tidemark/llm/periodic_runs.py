"""Finding stretches of text that repeat with a period, and keeping one period of each.

A run is a stretch of words equal to itself shifted by q words, at least 2q and ``LEAST_RUN`` words long,
that no neighbouring word extends.  A run with least period q shows as a maximal pair: two places q words
apart whose following words agree for q words or more, with different words before them and after
them.  No run has to be extended, since the pair gives its start, period and length.

Maximal pairs come from the tree of LCP intervals, built bottom-up from a suffix array of each text.
An interval lists its places in text order, each in the class of the word to its left.  When two lists
are joined, each place of the shorter one is paired with the nearest places of the other that are of
another class.  Places further away need no look: words that start in between would agree with
both, and the run would have a shorter period.  Joining a text's lists so takes O(n log n) steps.

Defined cases: null and wordless texts have no words and no runs; a stretch with several periods is
one run with the least; overlapping runs each drop their own words; repeated rows repeat in the result.
"""

from __future__ import annotations

import itertools
from bisect import bisect, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import mix, parts, window_digests

LEAST_RUN = 12
# The words of a pair agree for its period at least, and pair and period make up the run.
LEAST_SHARED = LEAST_RUN // 2
RUNS_SCHEMA = "doc_id long, text string, n_words long, runs array<struct<start:long,length:long,period:long>>"


def may_repeat(words: np.ndarray, document: np.ndarray) -> np.ndarray:
    """Which words belong to documents that hold some ``LEAST_SHARED`` words twice."""
    windows = window_digests(mix(words.astype(np.uint64) + np.uint64(1)), LEAST_SHARED)
    owner = document[:len(windows)]
    whole = owner == document[LEAST_SHARED - 1:] if len(windows) else owner.astype(bool)
    keys = windows[whole] ^ mix(owner[whole].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    twice = order[1:][keys[order[1:]] == keys[order[:-1]]]
    wanted = np.zeros(document[-1] + 1 if len(document) else 0, bool)
    wanted[owner[whole][twice]] = True
    return wanted[document]


def suffix_order(words: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes, sorted within their documents, and how many words each shares with the next one.

    Ranks by the first 1, 2, 4, ... words are refined until no two suffixes tie.
    """
    count = len(words)
    ends = np.searchsorted(document, document, side="right")
    _, first, group = np.unique(document * (words.max() + 1) + words, return_index=True, return_inverse=True)
    sizes = np.bincount(group, minlength=len(first))
    rank = (np.cumsum(sizes) - sizes)[group]
    tied, ranks, width = np.flatnonzero(sizes[group] > 1), [rank], 1
    while len(tied):
        after = tied + width
        following = np.where(after < ends[tied], rank[np.minimum(after, count - 1)] + 1, 0)
        order = np.lexsort((following, rank[tied]))
        tied, following = tied[order], following[order]
        old, place = rank[tied], np.arange(len(tied))
        opens = np.concatenate([[True], old[1:] != old[:-1]])
        splits = opens | np.concatenate([[True], following[1:] != following[:-1]])
        rank = rank.copy()
        rank[tied] = old + (np.maximum.accumulate(np.where(splits, place, 0))
                            - np.maximum.accumulate(np.where(opens, place, 0)))
        alone = splits & np.concatenate([splits[1:], [True]])
        tied, width = tied[~alone], width * 2
        ranks.append(rank)
    suffixes = np.empty(count, np.int64)
    suffixes[rank] = np.arange(count)
    one, other = suffixes[:-1].copy(), suffixes[1:].copy()
    shared = np.zeros(count, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        inside = np.flatnonzero((one < count) & (other < count))
        alike = inside[ranks[level][one[inside]] == ranks[level][other[inside]]]
        for moved in (one, other, shared):
            moved[alike] += 1 << level
    return suffixes, shared


def maximal_pairs(suffixes: list[int], shared: list[int], left: list[int]) -> Iterator[tuple[int, int, int]]:
    """``place, later place, words they share``: neighbouring maximal pairs no further apart than they share."""
    waiting: list[tuple[int, list[int]]] = []
    for suffix, next_shared in zip(suffixes, shared, strict=True):
        places = [suffix]
        while waiting and waiting[-1][0] >= next_shared:
            depth, others = waiting.pop()
            if len(others) < len(places):
                others, places = places, others
            for place in places:
                at = bisect(others, place)
                if at and place - others[at - 1] <= depth and left[others[at - 1]] != left[place]:
                    yield others[at - 1], place, depth
                if at < len(others) and others[at] - place <= depth and left[others[at]] != left[place]:
                    yield place, others[at], depth
            for place in places:
                insort(others, place)
            places = others
        if next_shared >= LEAST_SHARED:
            waiting.append((next_shared, places))


def find_runs(words: np.ndarray, document: np.ndarray) -> list[tuple[int, int, int]]:
    """``start, length, period`` of all runs, by start and period; starts count through all documents."""
    at = np.flatnonzero(may_repeat(words, document))
    if not len(at):
        return []
    document = document[at]
    suffixes, shared = suffix_order(words[at], document)
    # The first word of a document has a class of its own.
    left = np.concatenate([[-1], words[at][:-1]])
    left[np.flatnonzero(np.diff(document, prepend=-1))] = -1
    inner = shared >= LEAST_SHARED
    inner[1:] |= inner[:-1].copy()
    periods: dict[tuple[int, int], int] = {}
    for place, later, depth in maximal_pairs(suffixes[inner].tolist(), shared[inner].tolist(), left.tolist()):
        period = later - place
        if depth + period >= LEAST_RUN:
            run = int(at[place]), depth + period
            periods[run] = min(period, periods.get(run, period))
    return sorted(((start, length, period) for (start, length), period in periods.items()),
                  key=lambda run: (run[0], run[2]))


def _collapse(texts: pd.Series) -> pd.DataFrame:
    """Each text's words without the repeats of its runs, and the runs."""
    split = [text.encode().split() if text else [] for text in texts]
    numbers: defaultdict[bytes, int] = defaultdict(itertools.count().__next__)
    sizes = np.array([len(words) for words in split], np.int64)
    words = np.fromiter(map(numbers.__getitem__, itertools.chain.from_iterable(split)), np.int64, sizes.sum())
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    found: list[list[dict[str, int]]] = [[] for _ in split]
    for start, length, period in find_runs(words, np.repeat(np.arange(len(split)), sizes)):
        document = int(np.searchsorted(bounds, start, side="right")) - 1
        found[document].append({"start": start - int(bounds[document]), "length": length, "period": period})
    kept = []
    for own, runs in zip(split, found, strict=True):
        if runs:
            edges = np.zeros(len(own) + 1, np.int64)
            for run in runs:
                edges[run["start"] + run["period"]] += 1
                edges[run["start"] + run["length"]] -= 1
            own = list(itertools.compress(own, (np.cumsum(edges[:-1]) == 0).tolist()))
        kept.append(b" ".join(own).decode())
    return pd.DataFrame({"text": kept, "n_words": sizes, "runs": found})


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``doc_id, text, n_words, runs``: documents (doc_id, text) with one period of each run left.

    ``n_words`` counts the words before, and runs are numbered by them from 0.
    """
    def collapse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in parts(batch["text"]):
                rows = batch.iloc[part]
                yield _collapse(rows["text"]).assign(doc_id=rows["doc_id"].to_numpy())[
                    ["doc_id", "text", "n_words", "runs"]]
    return documents.select("doc_id", "text").mapInPandas(collapse, RUNS_SCHEMA)


def run_digest(documents: DataFrame) -> DataFrame:
    """How many runs each document has, its longest one, and digests of all runs and of what is left."""
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))), "")
    return collapse_runs(documents).withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.start")).alias("start"),
        F.col("_longest.length").alias("length"), (-F.col("_longest.period")).alias("period"),
        F.floor(F.lit(1000) * F.col("_longest.length") / -F.col("_longest.period")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
