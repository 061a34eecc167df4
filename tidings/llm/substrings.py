"""Removing passages that an earlier document already has.

A byte goes if a string of ``length`` bytes that covers it also starts in a
document with a smaller id.  Comparing every such string would move many times
the text, so each is represented by its anchor, the run of bytes in it with the
lowest hash: equal strings have equal anchors.  Neighbouring strings with one
anchor form a window.

1. Windows are looked up by hash.  One that a smaller document has too is
   removed whole.  This settles copies, apart from the edges of passages.
2. Where different windows share an anchor, their suffixes are sorted to find
   which strings are shared.  Only the first holder of a window asks for this.

A phrase that very many texts have in different surroundings is the anchor of
very many windows.  Such anchors are found beforehand, and the strings of their
windows are dealt one by one to the smallest document that has them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.config import ensure_checkpoint_dir
from tidings.llm.arrays import STEP, Grams, mix, slices, text_buffer, window_minimum
from tidings.llm.suffixes import suffix_groups

ANCHOR = 20
# Text handled at once: small enough for its arrays to stay in a core's cache.
SLICE_BYTES = 1 << 18
# Windows a task gathers before it settles repeats among them and sends the rest.
GATHERED = 1 << 21
# An anchor is crowded if this share of the windows of every ``SAMPLED``-th document
# are different ones with it, and ``LEAST_CROWD`` at least.  This decides where
# windows are compared, not which.
CROWD_SHARE, LEAST_CROWD, SAMPLED = 1 / 2000, 50, 64
# Marks all strings of a window as removed.
WHOLE = -1
LOOKUPS = "bucket int, anchors binary, hashes binary, docs binary"
ANSWERS = "doc_id bigint, window bigint, strings bigint"
KEPT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"


def find_windows(raw: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Windows of each text: row, first string, number of strings, hash of the
    anchor and 64-bit hash of all bytes."""
    none = np.zeros(0, np.int64)
    if len(raw) < length:
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    grams = Grams(raw, length)
    anchor = window_minimum(grams.hashes(ANCHOR), length - ANCHOR + 1)
    row = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[: len(anchor)]
    fits = np.arange(len(anchor)) + length <= starts[1:][row]
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]) | (fits[1:] != fits[:-1]))
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(anchor)))
    first, count = first[fits[first]], count[fits[first]]
    # an anchor may come again right behind itself; longer runs are cut so marks fit one number
    parts = -(-count // 32)
    if (parts > 1).any():
        inner = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        left = np.repeat(count, parts) - 32 * inner
        first, count = np.repeat(first, parts) + 32 * inner, np.minimum(left, 32)
    code = mix(grams.hashes(length, first) * STEP + grams.hashes(length, first + count - 1) + count.astype(np.uint64))
    return row[first], first, count, anchor[first], code


def anchor_number(anchor: np.ndarray) -> np.ndarray:
    """32 bits that stand for an anchor."""
    return (mix(anchor) >> np.uint64(32)).astype(np.uint32)


def crowded_anchors(docs: DataFrame, length: int) -> np.ndarray:
    """Numbers of the anchors that very many different windows share."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            _, _, _, anchor, window = find_windows(*text_buffer(part.column(1)), length)
            yield pa.RecordBatch.from_arrays([pa.array(anchor_number(anchor).astype(np.int64)), pa.array(window.view(np.int64))], ["anchor", "window"])

    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0)
    seen = sample.mapInArrow(read, "anchor bigint, window bigint").distinct().groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    least = max(LEAST_CROWD, CROWD_SHARE * (seen.agg(F.sum("n")).first()[0] or 0))
    return np.array([r.anchor for r in seen.where(F.col("n") >= least).collect()], np.uint32)


def compare_strings(docs: DataFrame, length: int, crowded: np.ndarray) -> DataFrame:
    """Which strings of the windows with ``crowded`` anchors a smaller document has, as
    a bit each.  Every string goes its own way by its hash, and tasks reduce their
    own to the smallest document first."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            raw, starts = text_buffer(part.column(1))
            row, first, count, anchor, window = find_windows(raw, starts, length)
            here = np.flatnonzero(np.isin(anchor_number(anchor), crowded))
            owner = np.repeat(here, count[here])
            place = np.arange(len(owner)) - np.repeat(np.cumsum(count[here]) - count[here], count[here])
            at, half = first[owner] + place, length // 2
            codes = [np.zeros(0, np.uint64)] * 2
            if len(at):
                grams = Grams(raw, length)
                codes = [grams.hashes(length, at), mix(grams.hashes(half, at) * STEP ^ grams.hashes(length - half, at + half))]
            columns = [part.column(0).to_numpy()[row[owner]], window[owner].view(np.int64), place, *[c.view(np.int64) for c in codes]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "window", "place", "a", "b"])

    strings = docs.mapInArrow(read, "doc_id bigint, window bigint, place bigint, a bigint, b bigint").checkpoint()
    holders = strings.groupBy("a", "b").agg(F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last")).where("_first < _last")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place").cast("int"))
    later = strings.join(holders, ["a", "b"]).where(F.col("doc_id") > F.col("_first"))
    return later.groupBy("doc_id", "window").agg(F.bit_or(bit).alias("strings"))


def settle(anchors: np.ndarray, windows: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by anchor, window and document without repeats, and whether each is the first holder."""
    order = np.lexsort((docs, windows, anchors))
    if not len(order):
        return order, np.zeros(0, bool)
    w, d = windows[order], docs[order]
    single = np.append(True, (w[1:] != w[:-1]) | (d[1:] != d[:-1]))
    order, w = order[single], w[single]
    return order, np.append(True, w[1:] != w[:-1])


def look_up_windows(docs: DataFrame, length: int, buckets: int, crowded: np.ndarray) -> DataFrame:
    """Answers for windows that a smaller document has (strings = -1) and for
    first holders of windows that share an anchor with others (strings = 0).
    Windows with ``crowded`` anchors are left out."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def send() -> pa.RecordBatch:
            anchor, window, doc = (np.concatenate(c) for c in zip(*held))
            held.clear()
            bucket = anchor % np.uint32(buckets)
            order, first = settle(anchor, window, doc)
            # a task answers repeats among its own documents at once
            rest = order[~first]
            rows = [(-1 - int(doc[rest[0]] % buckets), anchor[rest].tobytes(), window[rest].tobytes(), doc[rest].tobytes())] if len(rest) else []
            order = order[first]
            order = order[np.lexsort((doc[order], bucket[order]))]
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            for b in np.flatnonzero(np.diff(cuts)):
                part = order[cuts[b] : cuts[b + 1]]
                rows.append((int(b), anchor[part].tobytes(), window[part].tobytes(), doc[part].tobytes()))
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

        schema = pa.schema([("bucket", pa.int32()), ("anchors", pa.binary()), ("hashes", pa.binary()), ("docs", pa.binary())])
        for part in slices(batches, "text", SLICE_BYTES):
            row, _, _, anchor, window = find_windows(*text_buffer(part.column(1)), length)
            number = anchor_number(anchor)
            mine = ~np.isin(number, crowded)
            held.append((number[mine], window[mine], part.column(0).to_numpy()[row[mine]]))
            if sum(len(h[1]) for h in held) > GATHERED:
                yield send()
        if held:
            yield send()

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        window = np.frombuffer(b"".join(rows["hashes"]), np.uint64)
        doc = np.frombuffer(b"".join(rows["docs"]), np.int64)
        if rows["bucket"].iloc[0] < 0:
            return pd.DataFrame({"doc_id": doc, "window": window.view(np.int64), "strings": WHOLE})
        anchor = np.frombuffer(b"".join(rows["anchors"]), np.uint32)
        order, first = settle(anchor, window, doc)
        anchor = anchor[order]
        begins = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])[: len(anchor)])
        several = np.repeat(np.add.reduceat(first.astype(int), begins) > 1, np.diff(np.append(begins, len(anchor)))) if len(anchor) else first
        asked = ~first | several
        return pd.DataFrame({"doc_id": doc[order][asked], "window": window[order][asked].view(np.int64), "strings": np.where(first, 0, WHOLE)[asked]})

    return docs.mapInArrow(gather, LOOKUPS).groupBy("bucket").applyInPandas(answer, ANSWERS)


def compare_windows(docs: DataFrame, answers: DataFrame, length: int, shards: int) -> DataFrame:
    """Which strings of the windows still asked about (strings = 0) a smaller
    document has, as a bit each."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            raw, starts = text_buffer(part.column(1))
            row, first, count, anchor, window = find_windows(raw, starts, length)
            wanted = part.column(2)
            asked = np.repeat(np.arange(len(wanted)), np.diff(wanted.offsets.to_numpy()))
            here = np.isin(row.astype(np.uint64) * STEP ^ window, asked.astype(np.uint64) * STEP ^ wanted.flatten().to_numpy().view(np.uint64))
            _, single = np.unique(row[here].astype(np.uint64) * STEP ^ window[here], return_index=True)
            at = np.flatnonzero(here)[single]
            whole = raw.tobytes()
            texts = [whole[f : f + n + length - 1] for f, n in zip(first[at].tolist(), count[at].tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(part.column(0).to_numpy()[row[at]]),
                    pa.array(window[at].view(np.int64)),
                    pa.array((mix(anchor[at]) % np.uint64(shards)).astype(np.int32)),
                    pa.array(texts, pa.binary()),
                ],
                names=["doc_id", "window", "shard", "bytes"],
            )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        text = np.frombuffer(b"".join(rows["bytes"]), np.uint8)
        size = rows["bytes"].str.len().to_numpy()
        count = size - length + 1
        owner = np.repeat(np.arange(len(rows)), count)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        group = suffix_groups(text, (np.cumsum(size) - size)[owner] + place, length)
        doc = rows["doc_id"].to_numpy()
        least = np.full(int(group.max()) + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, group, doc[owner])
        shared = least[group] < doc[owner]
        strings = np.bitwise_or.reduceat(np.where(shared, np.int64(1) << place, 0), np.cumsum(count) - count)
        found = strings != 0
        return pd.DataFrame({"doc_id": doc[found], "window": rows["window"].to_numpy()[found], "strings": strings[found]})

    asked = answers.where(F.col("strings") == 0).groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list("window").alias("windows"))
    texts = docs.join(asked, F.col("doc_id") == F.col("_id")).select("doc_id", "text", "windows")
    windows = texts.mapInArrow(read, "doc_id bigint, window bigint, shard int, bytes binary")
    return windows.groupBy("shard").applyInPandas(compare, ANSWERS)


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Cut from each text of ``docs`` (doc_id, text) the bytes covered by a string
    of ``length`` bytes that also starts in a document with a smaller id.

    Returns doc_id, n_bytes, n_removed, n_spans (runs removed) and kept, the
    remaining UTF-8 bytes.  Strings are judged on the texts as given.  A null
    text is empty.  Rows that share an id count as one document; rows without an
    id stay whole."""
    ensure_checkpoint_dir(docs.sparkSession)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    known = docs.where(F.col("doc_id").isNotNull())
    crowded = crowded_anchors(known, length)
    answers = look_up_windows(known, length, 4 * parts, crowded).checkpoint()
    removed = answers.where(F.col("strings") != 0).unionByName(compare_windows(known, answers, length, 4 * parts))
    if len(crowded):
        removed = removed.unionByName(compare_strings(known, length, crowded))
    removed = removed.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list("window").alias("windows"), F.collect_list("strings").alias("strings"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            raw, starts = text_buffer(part.column(1))
            gone = np.zeros(len(raw) + 1, np.int32)
            marked = part.column(2).fill_null([]) if part.column(2).null_count else part.column(2)
            if len(marked.flatten()):
                row, first, count, _, window = find_windows(raw, starts, length)
                owner = np.repeat(np.arange(len(marked)), np.diff(marked.offsets.to_numpy())).astype(np.uint64)
                keys = owner * STEP ^ marked.flatten().to_numpy().view(np.uint64)
                strings = part.column(3).flatten().to_numpy()
                order = np.argsort(keys)
                keys, strings = keys[order], strings[order]
                mine = row.astype(np.uint64) * STEP ^ window
                found = np.minimum(np.searchsorted(keys, mine), len(keys) - 1)
                hit = keys[found] == mine
                first, count, strings = first[hit], count[hit], strings[found[hit]]
                for i in range(int(count.max(initial=0))):
                    at = first[(strings >> i & 1 == 1) & (i < count)] + i
                    np.add.at(gone, at, 1)
                    np.add.at(gone, at + length, -1)
            covered = np.cumsum(gone[:-1]) > 0
            begins = covered & ~np.append(False, covered[:-1])
            first = starts[:-1][starts[:-1] < len(raw)]
            begins[first] = covered[first]
            sums = [np.append(0, np.cumsum(c)) for c in (covered, begins)]
            removed, spans = (np.diff(s[starts]) for s in sums)
            rest, at = raw[~covered].tobytes(), starts - sums[0][starts]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.array(np.diff(starts)),
                    pa.array(removed),
                    pa.array(spans),
                    pa.array([rest[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist())], pa.binary()),
                ],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    # rows without an id stay out of the join, so both joins read one exchange of the texts
    marked = known.join(removed, F.col("doc_id") == F.col("_id"), "left").select("doc_id", "text", "windows", "strings")
    nameless = docs.where(F.col("doc_id").isNull())
    none = F.lit(None).cast("array<bigint>")
    whole = nameless.select("doc_id", "text", none.alias("windows"), none.alias("strings"))
    return marked.mapInArrow(cut, KEPT).unionByName(whole.mapInArrow(cut, KEPT))
