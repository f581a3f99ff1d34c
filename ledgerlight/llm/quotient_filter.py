"""A counting quotient filter over 64-bit fingerprints, held as numpy arrays.

A fingerprint's high bits, its quotient, name a run; the low bits, its remainder, are
stored in the run in ascending order with a count. Quotient and remainder together give
the whole fingerprint back, so two filters merge without loss: matching runs are merged
by remainder and the counts of equal remainders add up.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

REMAINDER_BITS = 40


class QuotientFilter:
    def __init__(self, quotients: np.ndarray, run_ends: np.ndarray, remainders: np.ndarray, counts: np.ndarray):
        """``quotients`` lists the occupied runs; run i ends before ``run_ends[i]``."""
        self.quotients, self.run_ends, self.remainders, self.counts = quotients, run_ends, remainders, counts

    @classmethod
    def _from_sorted(cls, fingerprints: np.ndarray, counts: np.ndarray) -> QuotientFilter:
        quotients = fingerprints >> np.uint64(REMAINDER_BITS)
        last = np.flatnonzero(np.append(quotients[1:] != quotients[:-1], True)) if len(quotients) else np.array([], int)
        remainders = fingerprints & np.uint64((1 << REMAINDER_BITS) - 1)
        return cls(quotients[last].astype("<u4"), (last + 1).astype("<u4"), remainders.astype("<u8"), counts.astype("<u8"))

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> QuotientFilter:
        return cls._from_sorted(*np.unique(fingerprints.astype(np.uint64), return_counts=True))

    def fingerprints(self) -> np.ndarray:
        sizes = np.diff(self.run_ends.astype(np.int64), prepend=0)
        return (np.repeat(self.quotients.astype(np.uint64), sizes) << np.uint64(REMAINDER_BITS)) | self.remainders

    @classmethod
    def merged(cls, filters: Iterable[QuotientFilter]) -> QuotientFilter:
        filters = list(filters)
        fingerprints = np.concatenate([f.fingerprints() for f in filters])
        counts = np.concatenate([f.counts for f in filters])
        order = np.argsort(fingerprints, kind="stable")  # merges runs that are sorted already
        fingerprints, counts = fingerprints[order], counts[order]
        first = np.flatnonzero(np.append(True, fingerprints[1:] != fingerprints[:-1])) if len(order) else order
        sums = np.add.reduceat(counts, first) if len(order) else counts
        return cls._from_sorted(fingerprints[first], sums)

    def repeated(self) -> np.ndarray:
        """Fingerprints counted more than once."""
        return self.fingerprints()[self.counts > 1]

    def split(self, bits: int) -> Iterable[tuple[int, QuotientFilter]]:
        """The filter cut into parts by the top ``bits`` of the fingerprints, at most 24."""
        fingerprints = self.fingerprints()
        parts = (fingerprints >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(fingerprints), np.int64)
        cuts = np.flatnonzero(np.diff(parts)) + 1
        for one, counts in zip(np.split(fingerprints, cuts), np.split(self.counts, cuts)):
            if len(one):
                yield (int(one[0]) >> (64 - bits)) if bits else 0, self._from_sorted(one, counts)

    def to_bytes(self) -> list[bytes]:
        return [a.tobytes() for a in (self.quotients, self.run_ends, self.remainders, self.counts)]

    @classmethod
    def from_bytes(cls, parts: Iterable[bytes]) -> QuotientFilter:
        return cls(*(np.frombuffer(part, kind) for part, kind in zip(parts, ("<u4", "<u4", "<u8", "<u8"))))
