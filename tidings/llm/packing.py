"""Packing documents into fixed-size training sequences with even cost.

A piece of ``n`` tokens costs ``n + n^2 / capacity``: the linear part stands
for the dense layers, the quadratic part for attention inside the piece.  Each
task packs its own documents in windows of a few million tokens, longest first,
so there is no shuffle and memory stays bounded.
"""

from __future__ import annotations

import heapq
import json
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidings.llm.arrays import slices

PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"

# How a byte-level BPE tokenizer splits text before it merges bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LONG_BLANK = 100_000
LONG_BLANKS = re.compile(r"\s{%d}" % LONG_BLANK)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary:
    printable bytes stand for themselves, the others follow from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """Encoder for a byte-level BPE file of the ``tokenizers`` library.

    The ids equal that library's; this encoder is several times faster.  As there,
    the name of an added token inside a text is that token.
    """
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    letters, special = byte_letters(), {t["content"]: t["id"] for t in stored["added_tokens"]}
    ranks = {bytes(letters[c] for c in word): i for word, i in stored["model"]["vocab"].items() if word not in special}
    return tiktoken.Encoding(path, pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def token_ids(path: str, text: str) -> list[int]:
    """Ids of a whole text.  A text with a very long run of white space, on which the
    fast encoder fails, is read by the ``tokenizers`` library itself."""
    if len(text) >= LONG_BLANK and LONG_BLANKS.search(text):
        return Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    return load_encoding(path).encode(text, allowed_special="all")


def piece_cost(length: int, capacity: int) -> float:
    return length + length * length / capacity


def assign(lengths: list[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place documents of these lengths; returns ``(document, start, length,
    sequence, offset)`` per piece.

    Whole runs of ``capacity`` tokens fill a sequence each.  What is left of
    each document goes, longest first, to the sequence of lowest cost that has
    room for it.  There are just enough sequences for all tokens, so late
    documents may find no such room; they are cut to fill the cheapest gap.
    """
    pieces, rest, n_seq = [], [], 0
    for doc, length in enumerate(lengths):
        full = length // capacity
        for i in range(full):
            pieces.append((doc, i * capacity, capacity, n_seq, 0))
            n_seq += 1
        if length % capacity:
            rest.append((-(length % capacity), doc, full * capacity))
    total = -sum(r[0] for r in rest)
    count = -(-total // capacity)
    # sequences by free room: a heap of (cost, sequence) each, and its least cost
    rooms: list[list[tuple[float, int]]] = [[] for _ in range(capacity + 1)]
    least = np.full(capacity + 1, np.inf)
    if count:
        rooms[capacity] = [(0.0, n_seq + i) for i in range(count)]
        least[capacity] = 0.0
    heapq.heapify(rest)
    while rest:
        length, doc, start = heapq.heappop(rest)
        length = -length
        room = length + int(least[length:].argmin())
        if least[room] == np.inf:
            room = 1 + int(least[1:].argmin())
        cost, seq = heapq.heappop(rooms[room])
        least[room] = rooms[room][0][0] if rooms[room] else np.inf
        put = min(length, room)
        pieces.append((doc, start, put, seq, capacity - room))
        if put < length:
            heapq.heappush(rest, (put - length, doc, start + put))
        if room > put:
            heapq.heappush(rooms[room - put], (cost + piece_cost(put, capacity), seq))
            least[room - put] = rooms[room - put][0][0]
    return pieces


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 1024, window_tokens: int = 1 << 22, end_id: int = 0
) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    One row per piece: the document, how many of its ids come before the piece,
    the piece's length, the checksum of its ids, the document's length with its
    closing ``end_id``, and the place in a sequence.  A null or empty text is
    just the closing id.  Repeated rows are packed as separate documents and a
    null doc_id stays null.  Sequence ids are unique, not consecutive; fewer
    than ``capacity`` tokens of padding arise per window of ``window_tokens``.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence = TaskContext.get().partitionId() << 40
        ids: list[bytes] = []
        names: list[int | None] = []
        waiting = 0

        def flush() -> pa.RecordBatch:
            nonlocal next_sequence
            placed = assign([len(x) // 4 for x in ids], capacity)
            doc, start, length, seq, offset = (np.array(c, np.int64) for c in zip(*placed))
            crc = [zlib.crc32(memoryview(ids[d])[4 * s : 4 * (s + n)]) for d, s, n, _, _ in placed]
            out = pa.RecordBatch.from_arrays(
                [
                    pa.array(names, pa.int64()).take(pa.array(doc)),
                    pa.array(start),
                    pa.array(length),
                    pa.array(crc, pa.int64()),
                    pa.array(np.array([len(x) // 4 for x in ids], np.int64)[doc]),
                    pa.array(seq + next_sequence),
                    pa.array(offset),
                ],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
            )
            next_sequence += int(seq.max()) + 1
            return out

        for part in slices(batches, "text"):
            for name, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                got = token_ids(tokenizer_path, text or "")
                got.append(end_id)
                names.append(name)
                ids.append(array("I", got).tobytes())
                waiting += len(got)
            if waiting >= window_tokens:
                yield flush()
                ids, names, waiting = [], [], 0
        if ids:
            yield flush()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)
