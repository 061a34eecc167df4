"""Bags of word shingles of many texts at once, as numpy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tidings.llm.arrays import BYTE_CODES, STEP, mix, text_buffer

# Bits of a key that tell the text; the others are the shingle's hash.
ROW_BITS = 20
HASH_BITS = 64 - ROW_BITS
MOST_ROWS = 1 << (ROW_BITS - 1)
PLACE_CODES = np.random.default_rng(5).integers(0, 2**63, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass(frozen=True)
class Bags:
    """Distinct shingles of each text, in order of text and hash: ``keys`` holds
    both, ``counts`` how often the shingle occurs."""

    keys: np.ndarray
    counts: np.ndarray
    n_rows: int

    @property
    def rows(self) -> np.ndarray:
        return (self.keys >> np.uint64(HASH_BITS)).astype(np.int64)

    @property
    def hashes(self) -> np.ndarray:
        return self.keys & np.uint64((1 << HASH_BITS) - 1)


def word_hashes(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and for each text the number of words before it.
    Words are separated by ASCII white space and control characters."""
    letter = raw > 32
    begins = letter.copy()
    begins[1:] &= ~letter[:-1]
    first = starts[:-1][starts[:-1] < len(raw)]
    begins[first] = letter[first]
    words = np.flatnonzero(begins)
    before = np.searchsorted(words, starts)
    if not len(words):
        return np.zeros(0, np.uint64), before
    place = np.arange(len(raw)) - np.repeat(np.append(0, words), np.diff(np.concatenate([[0], words, [len(raw)]])))
    value = BYTE_CODES[raw] * PLACE_CODES[place & 63]
    value[~letter] = 0
    return mix(np.add.reduceat(value, words)), before


def shingle_bags(texts: pa.Array, size: int = 5) -> Bags:
    """Bags of runs of ``size`` words.  A shorter text is one shingle of all its
    words; a text without words has none."""
    words, before = word_hashes(*text_buffer(texts))
    n_words = np.diff(before)
    n = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    row = np.repeat(np.arange(len(n)), n)
    at = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + before[:-1][row]
    code = np.zeros(len(row), np.uint64)
    padded = np.append(words, np.zeros(size, np.uint64))
    for i in range(size):
        code = code * STEP + np.where(at + i < before[1:][row], padded[at + i], np.uint64(0))
    keys = np.sort(row.astype(np.uint64) << np.uint64(HASH_BITS) | mix(code) >> np.uint64(ROW_BITS))
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return Bags(keys[new], np.diff(np.append(new, len(keys))), len(n))


def bag_similarity(one: Bags, other: Bags) -> np.ndarray:
    """Weighted Jaccard similarity of the bags of each row; 0 if both are empty."""
    _, i, j = np.intersect1d(one.keys, other.keys, assume_unique=True, return_indices=True)
    common = np.bincount(one.rows[i], np.minimum(one.counts[i], other.counts[j]), one.n_rows)
    total = np.bincount(one.rows, one.counts, one.n_rows) + np.bincount(other.rows, other.counts, one.n_rows) - common
    return common / np.maximum(total, 1)
