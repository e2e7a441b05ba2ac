"""Vectorized 64-bit digests of the words of texts, and of runs of words.

Digests are equal in every process, so they can be compared across tasks.  Whole batches of texts
are handled at once, in blocks that fit the processor's caches.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

SPACE = re.compile(rb"[ \t-\r]")
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# A fixed random 64-bit value for each byte.
BYTES = np.random.Generator(np.random.PCG64(7)).integers(1, 2 ** 63, 256, np.uint64)
BASE = 0x9E3779B97F4A7C15
BLOCK = 1 << 17


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base modulo 2^64, and their inverses."""
    def powers(base: int) -> np.ndarray:
        factors = np.full(size, base % 2 ** 64, np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)
    return powers(BASE), powers(pow(BASE, -1, 2 ** 64))


def mix(digest: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole digest."""
    for shift in (32, 29):
        digest = (digest ^ (digest >> np.uint64(shift))) * np.uint64(0xD6E8FEB86659FD93)
    return digest ^ (digest >> np.uint64(32))


def _block_words(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where words start, and their digests, from one running sum over the bytes."""
    text = np.frombuffer(block, np.uint8)
    space = np.ones(len(text) + 2, bool)
    space[1:-1] = IS_SPACE[text]
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(1 << max(18, len(text).bit_length()))
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(BYTES[text] * up[:len(text)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * down[starts])


def batch_words(texts: Iterable[str | None], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Digests of all words of ``texts`` in order, and where each text's words begin.

    The second array has one more entry than there are texts.  ``lower`` folds A-Z first.
    """
    encoded = [(text or "").encode() for text in texts]
    data = b"\n".join(encoded)
    data = data.lower() if lower else data
    starts, digests, first = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    while first < len(data):
        cut = SPACE.search(data, first + BLOCK)
        end = cut.start() if cut else len(data)
        begins, words = _block_words(data[first:end])
        starts.append(begins + first)
        digests.append(words)
        first = end
    bounds = np.cumsum([0, *(len(text) + 1 for text in encoded)])
    return np.concatenate(digests), np.searchsorted(np.concatenate(starts), bounds)


def window_digests(words: np.ndarray, size: int) -> np.ndarray:
    """One digest per window of ``size`` consecutive words, joined from windows of doubling size."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    digest, done, part, width = np.zeros(count, np.uint64), 0, words, 1
    while done < size:
        if size & width:
            digest = digest * np.uint64(pow(BASE, width, 2 ** 64)) + part[done:done + count]
            done += width
        if done < size:
            part = part[:-width] * np.uint64(pow(BASE, width, 2 ** 64)) + part[width:]
            width *= 2
    return mix(digest)


def parts(texts: Sequence[str | None], most: int = 2_000_000) -> Iterator[slice]:
    """Cut a batch of texts into slices of about ``most`` characters, to bound a task's memory."""
    first = held = 0
    for place, text in enumerate(texts):
        held += len(text or "")
        if held >= most:
            yield slice(first, place + 1)
            first, held = place + 1, 0
    if first < len(texts):
        yield slice(first, len(texts))
