"""Word shingles of texts as numpy sets, their MinHash signatures, and exact linking of a group."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import comb

import numpy as np

WORDS = 5
BANDS, ROWS = 50, 5  # a pair at similarity 0.75 shares no band once in 800,000 pairs
HASHES = BANDS * ROWS
BATCH = 50
MISS = 1e-6
PERCENT = 75

_rng = np.random.default_rng(20240229)
_WEIGHTS = _rng.integers(0, 2**63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = _rng.integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 2**32, HASHES, dtype=np.uint32)
_BAND_WEIGHTS = _rng.integers(0, 2**63, (BANDS, ROWS + 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _mixed(values: np.ndarray) -> np.ndarray:
    for factor, shift in ((0xBF58476D1CE4E5B9, 30), (0x94D049BB133111EB, 27)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def _powers(count: int) -> np.ndarray:
    powers = np.full(count, 0x100000001B3, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def _word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash per word; words are parted by ASCII white space, A-Z count as a-z."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    visible = np.flatnonzero(~_SPACE[data])
    if not len(visible):
        return np.array([], np.uint64)
    first = np.flatnonzero(np.append(True, np.diff(visible) > 1))
    sizes = np.diff(np.append(first, len(visible)))
    place = np.arange(len(visible)) - np.repeat(first, sizes)
    terms = (_LOWER[data[visible]] + np.uint64(1)) * _powers(int(sizes.max()))[place]
    return _mixed(np.add.reduceat(terms, first))


def shingle_set(text: str) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; a shorter text is one shingle, an empty one none."""
    words = _word_hashes(text)
    if not len(words):
        return words
    width = min(WORDS, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for n in range(width):
        total += words[n : len(words) - width + 1 + n] * _WEIGHTS[n]
    return np.unique(_mixed(total))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum of each hash function over a set that is not empty."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(HASHES, 2**32 - 1, np.uint32)
    for begin in range(0, len(values), 2048):
        part = _FACTORS[:, None] * values[None, begin : begin + 2048]
        part += _SHIFTS[:, None]
        np.minimum(lowest, part.min(axis=1), out=lowest)
    return lowest


def band_keys(lowest: np.ndarray) -> np.ndarray:
    rows = lowest.reshape(BANDS, ROWS).astype(np.uint64)
    return _mixed((rows * _BAND_WEIGHTS[:, :ROWS]).sum(axis=1) + _BAND_WEIGHTS[:, ROWS]).view(np.int64)


def fewest_matches(seen: int, miss: float = MISS) -> int:
    """The fewest matches among ``seen`` hashes that keep a pair in the race.

    With a uniform prior the similarity has the posterior Beta(matches + 1, misses + 1). Below
    this number, the probability that it reaches the threshold is under ``miss``.
    """
    s, n = PERCENT / 100, seen + 1
    below = 0.0
    for matches in range(seen + 1):
        below += comb(n, matches) * s**matches * (1 - s) ** (n - matches)
        if below >= miss:
            return matches
    return seen


_FEWEST = [(end, fewest_matches(end)) for end in range(BATCH, HASHES + 1, BATCH)]


def plausible(one: np.ndarray, others: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Which ``rows`` of the signatures ``others`` may reach the threshold with ``one``, best first.

    Signatures are compared batch by batch; after each, hopeless rows drop out.
    """
    matches = np.zeros(len(rows), np.int64)
    for end, fewest in _FEWEST:
        matches += (others[rows, end - BATCH : end] == one[end - BATCH : end]).sum(axis=1)
        stay = matches >= fewest
        rows, matches = rows[stay], matches[stay]
        if not len(rows):
            break
    return rows[np.argsort(-matches, kind="stable")]


def similar(one: np.ndarray, other: np.ndarray) -> bool:
    shared = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * shared >= PERCENT * (len(one) + len(other) - shared)


def links(sets: Sequence[np.ndarray], signatures: np.ndarray, known: np.ndarray) -> Iterator[tuple[int, int]]:
    """Exact links that connect whatever is connected among the sets.

    ``known`` numbers the components found earlier. A pair within one component is not
    compared, so a dense group of n sets yields at most n - 1 links, not one per pair.
    """
    part = known.copy()
    sizes = np.array([len(s) for s in sets])
    for i in range(1, len(sets)):
        fits = 100 * np.minimum(sizes[:i], sizes[i]) >= PERCENT * np.maximum(sizes[:i], sizes[i])
        for j in plausible(signatures[i], signatures, np.flatnonzero((part[:i] != part[i]) & fits)):
            if part[j] != part[i] and similar(sets[i], sets[j]):
                part[part == part[j]] = part[i]
                yield i, int(j)
