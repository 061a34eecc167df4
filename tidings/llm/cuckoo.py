"""Cuckoo filters: compact sets that answer "maybe in" or "surely not", and
from which keys can be deleted again."""

from __future__ import annotations

import numpy as np

SLOTS = 4
MOST_KICKS = 500
# Spreads a fingerprint over the buckets, to find a key's other bucket.
JUMP = 0x5BD1E995


class CuckooFilter:
    """A set of keys given as two 64-bit hashes each.

    The first hash picks a bucket, the second gives the 16-bit fingerprint kept
    there or in the bucket that fingerprint leads to.
    """

    def __init__(self, buckets: int):
        self.mask = buckets - 1  # the number of buckets is a power of two
        self.table = np.zeros((buckets, SLOTS), np.uint16)

    @classmethod
    def of(cls, a: np.ndarray, b: np.ndarray) -> CuckooFilter:
        buckets = 1 << max(2, int(np.ceil(np.log2(max(len(a), 1) / SLOTS / 0.8))))
        while True:
            made = cls(buckets)
            if all(made.insert(x, y) for x, y in zip(a.tolist(), b.tolist())):
                return made
            buckets *= 2

    @classmethod
    def load(cls, stored: bytes) -> CuckooFilter:
        table = np.frombuffer(stored, np.uint16).reshape(-1, SLOTS)
        made = cls(len(table))
        made.table = table.copy()
        return made

    def dump(self) -> bytes:
        return self.table.tobytes()

    def _places(self, a: int, b: int) -> tuple[int, int, int]:
        mark = (b & 0xFFFF) or 1
        first = a & self.mask
        return mark, first, first ^ (mark * JUMP & self.mask)

    def insert(self, a: int, b: int) -> bool:
        """False if the filter is too full; it must then be built anew, larger."""
        mark, first, second = self._places(a, b)
        for bucket in (first, second):
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return True
        bucket = second
        for kick in range(MOST_KICKS):
            slot = (kick + mark) % SLOTS
            mark, self.table[bucket, slot] = int(self.table[bucket, slot]), mark
            bucket ^= mark * JUMP & self.mask
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return True
        return False

    def delete(self, a: int, b: int) -> bool:
        """Take out one copy of a key that was inserted before."""
        mark, first, second = self._places(a, b)
        for bucket in (first, second):
            found = np.flatnonzero(self.table[bucket] == mark)
            if len(found):
                self.table[bucket, found[0]] = 0
                return True
        return False

    def contains(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        mark = (b & 0xFFFF).astype(np.uint16)
        mark[mark == 0] = 1
        first = a & self.mask
        second = first ^ (mark.astype(np.int64) * JUMP & self.mask)
        return (self.table[first] == mark[:, None]).any(1) | (self.table[second] == mark[:, None]).any(1)
