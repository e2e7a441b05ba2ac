"""Finding benchmark items inside documents, also when they were slightly edited.

The CGK embedding walks over a word sequence and writes one word per step; after each step a random
bit of that word decides whether to move on.  Two sequences a few edits apart soon walk in step
again, so their walks differ in few places.  Bit sampling then hashes a few places of the walk: an
item and a window of a document that share such a hash are compared by exact edit distance.

One walk starts at every word of every document.  Its places are sampled within the size of the
items, in classes of 8 and 16 words, and longer items are hashed from several starts.  Sampling is
repeated until an item with the largest allowed number of edits is found with a chance of
``TARGET_RECALL``, which takes more samples for some sizes than for others.  Items of fewer than
``SHORT`` words are cut into one piece more than edits are allowed, and found by the piece left
whole; those of fewer than 8 words are looked up in one piece, without edits.

Documents are not shuffled.  Items are sent to the tasks in blocks of bounded size.  Defined cases:
null text holds no items; items without words are not searched; equal items are all reported; other columns are kept.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import batch_words, parts, window_digests
from tidemark.sources.tables import read_table

# Share of an item's words that may be inserted, deleted or replaced.
MAX_EDIT_SHARE = 0.2
CLASSES = (8, 16)
SAMPLED = 6
TARGET_RECALL = 0.95
# Items of fewer words are found without sampling.
SHORT = 12
# Samples to choose from; items of every other size reach the target with fewer.
MOST_SAMPLES = 32
ITEM_STARTS = 12
# Items sent to the tasks at a time, and words walked at a time.
ITEM_BLOCK = 5000
WALKED = 1 << 14

MATCH = "array<struct<item_id:long,start:long,end:long,edits:long>>"
Items = tuple[tuple[int, str], ...]


def steps(size: int) -> int:
    """Steps of a walk that stay within ``size`` words: two steps move on by one word on average."""
    return size * 3 // 2


@functools.cache
def sampled_steps(size: int) -> tuple[tuple[int, ...], ...]:
    random = np.random.Generator(np.random.PCG64(size))
    return tuple(tuple(sorted(random.choice(steps(size), SAMPLED, replace=False).tolist()))
                 for _ in range(MOST_SAMPLES))


@functools.cache
def recalls(size: int, edits: int, trials: int = 1000) -> np.ndarray:
    """Share of random ``size``-word items found after ``edits`` random replacements, by number of samples.

    Other words follow the edited items, as they do in documents.
    """
    random = np.random.Generator(np.random.PCG64(1))
    kind, starts = item_class(size), item_starts(size)
    length = size + steps(kind)
    items = random.integers(0, 2 ** 63, (trials, length), np.uint64)
    items[:, size:] = 0
    edited = items.copy()
    edited[:, size:] = random.integers(0, 2 ** 63, (trials, length - size), np.uint64)
    places = random.permuted(np.tile(np.arange(size), (trials, 1)), axis=1)[:, :edits]
    np.put_along_axis(edited, places, random.integers(0, 2 ** 63, places.shape, np.uint64), axis=1)
    every = (np.arange(trials)[:, None] * length + starts).ravel()
    samples = {kind: MOST_SAMPLES}
    one, other = signatures(items.ravel(), every, samples), signatures(edited.ravel(), every, samples)
    found = [(one[key] == other[key]).reshape(trials, -1).any(axis=1) for key in one]
    return np.logical_or.accumulate(found).mean(axis=1)


def expected_recall(size: int, edits: int, trials: int = 1000) -> float:
    """The chance to find an item of ``SHORT`` words or more after ``edits`` random replacements."""
    return float(recalls(size, edits, trials)[samples_needed(size) - 1])


def samples_needed(size: int) -> int:
    """Samples that find an item with as many edits as allowed with a chance of ``TARGET_RECALL``."""
    reached = recalls(size, math.floor(MAX_EDIT_SHARE * size)) >= TARGET_RECALL
    return int(reached.argmax()) + 1 if reached.any() else MOST_SAMPLES


def signatures(words: np.ndarray, starts: np.ndarray, samples: dict[int, int]) -> dict[tuple[int, int], np.ndarray]:
    """Walk from each start, and hash the sampled places: (class, sample) -> one hash per start.

    ``samples`` has the number of samples of each class.
    """
    last = steps(max(samples, default=0))
    padded = np.concatenate([words, np.zeros(last + 1, np.uint64)])
    place = starts.astype(np.int64)
    hashes = {(size, n): np.zeros(len(starts), np.uint64) for size, count in samples.items() for n in range(count)}
    for step in range(last):
        word = padded[place]
        for (size, n), value in hashes.items():
            if step in sampled_steps(size)[n]:
                value *= np.uint64(0x9E3779B97F4A7C15)
                value += word
        place += ((word >> np.uint64(step)) & np.uint64(1)).astype(np.int64)
    return hashes


def item_class(words: int) -> int:
    """The largest class that leaves an item several starts."""
    return max(size for size in CLASSES if size == CLASSES[0] or size * 3 // 2 <= words)


def item_starts(words: int) -> np.ndarray:
    """Starts within an item that leave a window of its class."""
    return np.unique(np.linspace(0, words - item_class(words), ITEM_STARTS).astype(int))


def pieces(size: int) -> list[tuple[int, int]]:
    """(start, words) of the pieces of a short item, one of which no allowed edit touches."""
    count = math.floor(MAX_EDIT_SHARE * size) + 1 if size >= CLASSES[0] else 1
    cuts = [size * n // count for n in range(count + 1)]
    return [(start, end - start) for start, end in zip(cuts[:-1], cuts[1:], strict=True)]


@functools.lru_cache(maxsize=2)
def _index(items: Items) -> tuple[dict, dict, dict, dict]:
    """The items' words, the samples of each class, and for each kind of hash, (class, sample) or the
    length of a piece: a bitmap of hash prefixes, and hash -> (item, start in the item)."""
    words, bounds = batch_words(text for _, text in items)
    digests = {item: words[bounds[item]:bounds[item + 1]] for item in range(len(items))}
    found: dict = {}
    samples: dict[int, int] = {}
    for item, words in digests.items():
        if len(words) >= SHORT:
            starts, size, count = item_starts(len(words)), item_class(len(words)), samples_needed(len(words))
            samples[size] = max(count, samples.get(size, 0))
            hashes = [(key, start, value) for key, values in signatures(words, starts, {size: count}).items()
                      for start, value in zip(starts.tolist(), values.tolist(), strict=True)]
        else:
            hashes = [(length, start, int(window_digests(words[start:start + length], length)[0]))
                      for start, length in pieces(len(words)) if length]
        for key, start, value in hashes:
            found.setdefault(key, {}).setdefault(value, []).append((item, start))
    maps = {}
    for key, values in found.items():
        maps[key] = np.zeros(1 << 20, bool)
        maps[key][np.array(list(values), np.uint64) >> np.uint64(44)] = True
    return digests, samples, found, maps


def best_match(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """(edits, start, end) of the stretch of ``words`` nearest to ``item`` in edit distance."""
    edits = np.zeros(len(words) + 1, np.int64)
    begin = np.arange(len(words) + 1)
    places = np.arange(len(words) + 1)
    for row, word in enumerate(item, 1):
        other = np.concatenate([[row], edits[:-1] + (words != word)])
        origin = np.concatenate([[0], begin[:-1]])
        down = edits + 1 < other
        other, origin = np.where(down, edits + 1, other), np.where(down, begin, origin)
        # insertions: the least of all cells to the left, plus the way from there
        level = other - places
        least = np.minimum.accumulate(level)
        source = np.maximum.accumulate(np.where(level == least, places, 0))
        edits, begin = least + places, origin[source]
    end = int(edits.argmin())
    return int(edits[end]), int(begin[end]), end


def find_items(texts: Iterable[str | None], items: Items) -> list[list[tuple[int, int, int, int]]]:
    """For each text, (item id, first word, end, edits) of every item in it, in order of place."""
    digests, samples, index, maps = _index(items)
    words, bounds = batch_words(texts)
    near: dict[tuple[int, int], int] = {}
    for first in range(0, len(words), WALKED):
        part = words[first:first + WALKED + steps(CLASSES[-1])]
        starts = np.arange(min(WALKED, len(part)))
        hashes = signatures(part, starts, samples)
        hashes |= {key: window_digests(part, key)[:WALKED] for key in index if isinstance(key, int)}
        for key, values in hashes.items():
            for place in np.flatnonzero(maps[key][values >> np.uint64(44)]).tolist():
                for item, start in index[key].get(int(values[place]), ()):
                    near.setdefault((item, first + place - start), first + place)
    found: list[dict] = [{} for _ in range(len(bounds) - 1)]
    done, passed = -1, 0
    for (item, aligned), place in sorted(near.items()):
        if item == done and aligned < passed:
            continue  # another alignment of the match just found
        text = int(np.searchsorted(bounds, place, "right")) - 1
        begin, end = int(bounds[text]), int(bounds[text + 1])
        wanted = digests[item]
        slack = math.floor(MAX_EDIT_SHARE * len(wanted))
        low = max(begin, aligned - slack)
        around = words[low:min(end, aligned + len(wanted) + slack)]
        if np.isin(wanted, around, invert=True).sum() > slack:
            continue  # each of these words takes an edit
        edits, first, last = best_match(wanted, around)
        if edits <= slack:
            done, passed = item, low + first + slack + 1
            found[text][item, low + first] = (items[item][0], low + first - begin, low + last - begin, edits)
    return [sorted(matches.values(), key=lambda match: (match[1], match[0])) for matches in found]


def item_matches(items: Items) -> Callable[[Column], Column]:
    """A column function: text to the items found in it."""
    def find(texts: pd.Series) -> pd.Series:
        names = ("item_id", "start", "end", "edits")
        return pd.Series([[dict(zip(names, match, strict=True)) for match in matches]
                          for part in parts(texts) for matches in find_items(texts.iloc[part], items)], dtype=object)
    return F.pandas_udf(find, MATCH)


def with_matches(documents: DataFrame, benchmark: DataFrame, column: str = "matches") -> DataFrame:
    """Add the benchmark items (item_id, text) found in each document's text."""
    usable = benchmark.where("text is not null").select("item_id", "text").distinct()
    blocks = max(1, math.ceil(usable.count() / ITEM_BLOCK))
    found = []
    for block in range(blocks):
        rows = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        found.append(item_matches(tuple(sorted((row["item_id"], row["text"]) for row in rows)))("text"))
    return documents.withColumn(column, F.concat(*found) if len(found) > 1 else found[0])


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, columns unchanged."""
    return with_matches(documents, benchmark, "_matches").where(F.size("_matches") == 0).drop("_matches")


def contaminated_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each benchmark item in each document: where it stands, in words, and its edits."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    matched = with_matches(documents, read_table(spark, tables_dir, "benchmark"))
    return matched.select("doc_id", F.explode("matches").alias("match")).select("doc_id", "match.*")
