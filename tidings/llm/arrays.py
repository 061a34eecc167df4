"""Numpy helpers on whole columns of text, used inside Arrow-batched tasks.

A text column is handled as one byte buffer plus row starts, so no Python
string is made for a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# 64-bit odd multipliers of the splitmix64 generator.
MIX_A = np.uint64(0xBF58476D1CE4E5B9)
MIX_B = np.uint64(0x94D049BB133111EB)
STEP = np.uint64(0x9E3779B97F4A7C15)

# One random 64-bit value per byte value, the same in every process.
BYTE_CODES = np.random.default_rng(7).integers(1, 2**64 - 1, size=256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (splitmix64's finishing steps)."""
    x = x ^ (x >> np.uint64(30))
    x *= MIX_A
    x ^= x >> np.uint64(27)
    x *= MIX_B
    x ^= x >> np.uint64(31)
    return x


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the start of each row (one more than
    there are rows).  Null texts count as empty."""
    column = column.fill_null("").cast(pa.large_string())
    starts = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[starts[0] : starts[-1]], starts - starts[0]


def slices(batches: Iterator[pa.RecordBatch], text: str, most_bytes: int = 1 << 22, most_rows: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches at row borders so that each holds at most ``most_rows`` rows
    and about ``most_bytes`` of text; a longer text comes alone, whole."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, starts = text_buffer(batch.column(batch.schema.get_field_index(text)))
        first = 0
        while first < batch.num_rows:
            end = int(np.searchsorted(starts, starts[first] + most_bytes, side="right")) - 1
            end = min(max(end, first + 1), first + most_rows, batch.num_rows)
            yield batch.slice(first, end - first)
            first = end


class Grams:
    """Hashes of runs of bytes, from tables for runs of 1, 2, 4, ... bytes.

    Positions too near the end for a run have no hash."""

    def __init__(self, raw: np.ndarray, longest: int):
        self.tables, self.factors = [BYTE_CODES[raw]], [STEP]
        with np.errstate(over="ignore"):
            while 2 << (len(self.tables) - 1) <= longest:
                last, size, factor = self.tables[-1], 1 << (len(self.tables) - 1), self.factors[-1]
                self.tables.append(last[: max(0, len(last) - size)] * factor + last[size:])
                self.factors.append(factor * factor + np.uint64(2))

    def hashes(self, k: int, at: np.ndarray | slice | None = None) -> np.ndarray:
        """Hash of the ``k`` bytes from each position, or from those ``at``."""
        n = len(self.tables[0]) - k + 1
        out, done = None, 0
        for level in reversed(range(len(self.tables))):
            if k >> level & 1:
                part = self.tables[level][done : done + n] if at is None else self.tables[level][at + done]
                out = part if out is None else out * self.factors[level] + part
                done += 1 << level
        return mix(out)


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Least of the ``width`` values from each position."""
    out, size = values, 1
    while 2 * size <= width:
        out = np.minimum(out[:-size], out[size:])
        size *= 2
    n = len(values) - width + 1
    return np.minimum(out[:n], out[width - size : width - size + n])
