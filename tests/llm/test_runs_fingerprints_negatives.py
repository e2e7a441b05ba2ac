"""Periodic runs, fingerprint groups and hard negatives against plain Python versions.

All texts and vectors are made up for the tests; they include null, empty and repeated ones.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tidemark.llm import fingerprints, hard_negatives, periodic_runs


def made_up_words(rng: random.Random, count: int, kinds: int) -> list[str]:
    return [f"w{rng.randrange(kinds)}" for _ in range(count)]


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """``start, length, period`` by trying every period at every place, rising."""
    runs: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(12, 2 * period):
                runs.setdefault((at, length), period)
            at = end + 1
    return sorted(((start, length, period) for (start, length), period in runs.items()), key=lambda r: (r[0], r[2]))


@pytest.fixture(scope="module")
def repeating_texts():
    rng = random.Random(5)
    texts = [None, "", " \t\n", "one", " ".join(["again"] * 30), "a b " * 40, "aé b c " * 5,
             " ".join(made_up_words(rng, 15_000, 400)), " ".join(made_up_words(rng, 700, 500) * 3)]
    for _ in range(80):
        words = made_up_words(rng, rng.randrange(90), rng.choice([1, 2, 3, 9]))
        texts.append("\n".join(words + words[-rng.randrange(1, 12):] * rng.randrange(5)))
    return texts


def test_runs_match_every_period_tried(spark, repeating_texts):
    rows = spark.createDataFrame(list(enumerate(repeating_texts)), "doc_id long, text string")
    found = {row["doc_id"]: row for row in periodic_runs.collapse_runs(rows).collect()}
    digests = {row["doc_id"]: row for row in periodic_runs.run_digest(rows).collect()}
    assert len(found) == len(digests) == len(repeating_texts)
    for doc_id, text in enumerate(repeating_texts):
        words = (text or "").encode().split()
        runs = plain_runs(words) if len(words) < 10_000 else []
        dropped = {n for start, length, period in runs for n in range(start + period, start + length)}
        kept = b" ".join(word for n, word in enumerate(words) if n not in dropped)
        assert [tuple(run) for run in found[doc_id]["runs"]] == runs
        assert found[doc_id]["text"].encode() == kept
        assert found[doc_id]["n_words"] == len(words)
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        assert tuple(digests[doc_id]) == (
            doc_id, len(runs), *(longest or (None, None, None)), longest and 1000 * longest[1] // longest[2],
            hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept).hexdigest())
    assert periodic_runs.run_digest(rows.limit(0)).count() == 0


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[n:n + 3]) for n in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(values: list[int]) -> list[int]:
    group = list(range(len(values)))
    for a, b in itertools.combinations(range(len(values)), 2):
        if (values[a] ^ values[b]).bit_count() <= 3 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return group


def test_fingerprint_groups_match_all_pairs(spark):
    rng = random.Random(6)
    base = made_up_words(rng, 400, 300)
    texts = [None, "", "\n", "One", "one", "two words", "TWO words", "x y z"]
    texts += [" ".join("changed" if n == k * 9 else word for n, word in enumerate(base)) for k in range(40)]
    texts += [" ".join(made_up_words(rng, rng.randrange(1, 60), 30)) for _ in range(200)]
    values = [plain_fingerprint(text) for text in texts]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["doc_id"]: row for row in fingerprints.fingerprint_groups(rows).collect()}
    assert [found[n]["fingerprint"] % 2 ** 64 for n in range(len(texts))] == values
    assert [found[n]["component"] for n in range(len(texts))] == plain_groups(values)
    assert fingerprints.fingerprint_groups(rows.limit(0)).count() == 0


def test_index_keeps_every_link_between_small_leaves(spark, monkeypatch):
    """Random fingerprints with neighbours a few bits away, in many leaves and several levels."""
    monkeypatch.setattr(fingerprints, "LEAF", 16)
    monkeypatch.setattr(fingerprints, "GROUP", 4)
    rng = random.Random(7)
    values = [rng.getrandbits(64) for _ in range(700)] + [0, 2 ** 64 - 1]
    while len(values) < 1500:
        value = rng.choice(values)
        for bit in rng.sample(range(64), rng.randrange(1, 5)):
            value ^= 1 << bit
        values.append(value)
    values = list(dict.fromkeys(values))
    known = np.array(values, np.uint64)
    ranks = fingerprints.gray_rank(known)
    assert (ranks ^ (ranks >> np.uint64(1)) == known).all()
    rows = spark.createDataFrame(list(zip(known.view(np.int64).tolist(), ranks.view(np.int64).tolist(),
                                          range(len(values)))), "fingerprint long, rank long, document long")
    index = fingerprints.leaves(rows, len(values)).cache()
    pairs = fingerprints.near_leaves(index, index.count())
    assert 0 < pairs.count() < index.count() * (index.count() + 1) // 2
    group = list(range(len(values)))
    for row in fingerprints.fingerprint_links(index, pairs).collect():
        assert row["a"] != row["b"]
        low, high = sorted((group[row["a"]], group[row["b"]]))
        group = [low if g == high else g for g in group]
    assert group == plain_groups(values)


def plain_negatives(rows, anchors):
    whole = {vec_id: (label, [math.floor(256 * x) for x in vector]) for vec_id, vector, label in rows
             if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)}
    for anchor in sorted(anchors & set(whole)):
        label, vector = whole[anchor]
        scored = sorted((-sum(x * y for x, y in zip(vector, other)), vec_id, own != label)
                        for vec_id, (own, other) in whole.items() if vec_id != anchor)
        for score, positive, _ in [row for row in scored if not row[2]][:5]:
            fitting = [row for row in scored if row[2] and -80 * score <= -100 * row[0] <= -100 * score]
            for rank, (negative_score, negative, _) in enumerate(fitting[:5], 1):
                yield anchor, positive, rank, negative, -score, -negative_score


@pytest.mark.parametrize("block_bytes", [600_000, 1])
def test_hard_negatives_match_all_scores(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(hard_negatives, "WINDOW", 16)
    rng = random.Random(8)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = []
    for vec_id in range(400):
        label = rng.randrange(4)
        spread = rng.choice([0.05, 0.5])
        rows.append((vec_id, [float(np.float32(x + rng.gauss(0, spread))) for x in centres[label]],
                     rng.choice([label, label, rng.randrange(4)])))
    rows += [(1000 + n, rows[7][1], n % 3) for n in range(30)]
    rows += [(2000, None, 1), (2010, [1.0] * 6, None), (2020, [math.nan] + [0.0] * 5, 1), (2030, [0.0] * 6, 2),
             (2040, [None] + [1.0] * 5, 1), (2050, [math.inf] * 6, 1), (2060, [-1.0] * 6, 9), (2070, [1.0] * 6, 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = hard_negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0)
    assert sorted(tuple(row) for row in found.collect()) == sorted(
        plain_negatives(rows, {row[0] for row in rows if row[0] % 10 == 0}))
    assert hard_negatives.hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0
