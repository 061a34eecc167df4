"""Removing lines that many documents repeat, in a way that can be undone.

An exact table of (line key, document) pairs is the truth: adding documents
appends pairs, deleting documents drops theirs, and counting pairs per key
gives the lines to remove.  Cuckoo filters over those lines, one per shard of
keys, let a task skip nearly all lines of a document without a lookup; they
follow later insertions and deletions without being built anew.  All of it is
one :class:`LineIndex`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.config import ensure_checkpoint_dir
from tidings.llm.cuckoo import CuckooFilter
from tidings.operators.common import saved

BLANKS = b" \t\n\x0b\x0c\r"
PAIRS = "doc_id bigint, a bigint, b bigint"
FILTERS = "shard int, filter binary"
# Keys per filter shard, and the most shards that are sent to every task (a third
# of a megabyte each).  With more, lines go to their shard's filter in parts.
SHARD_KEYS = 1 << 17
SENT_SHARDS = 128
PART_LINES = 1 << 20


@dataclass(frozen=True)
class LineIndex:
    """The lines of a set of documents.

    ``pairs`` (doc_id, a, b) tells which document holds which line, ``repeated``
    (a, b, n_docs, last_doc) counts the references of lines in at least
    ``min_docs`` documents, and ``filters`` (shard, filter) holds their keys in
    ``shards`` cuckoo filters.  Each is a table that can be stored."""

    pairs: DataFrame
    repeated: DataFrame
    filters: DataFrame
    shards: int
    min_docs: int
    min_chars: int


def line_key(line: bytes, min_chars: int) -> tuple[int, int] | None:
    """128-bit key of a line: stripped, A-Z in lower case; None if it is
    shorter than ``min_chars`` characters."""
    line = line.strip(BLANKS)
    if len(line) < min_chars:
        return None
    if not line.isascii() and len(line.decode("utf-8", "surrogatepass")) < min_chars:
        return None
    key = xxhash.xxh3_128_intdigest(line.lower())
    return (key >> 64) - (1 << 63), (key & (1 << 64) - 1) - (1 << 63)


def line_pairs(docs: DataFrame, min_chars: int = 40, filters: dict[int, bytes] | None = None) -> DataFrame:
    """One row per document and distinct line key in it.  With ``filters``,
    only keys that are maybe in them."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = {s: CuckooFilter.load(f) for s, f in (filters or {}).items()}
        for batch in batches:
            ids, a, b = [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                keys = {k for line in (text or b"").split(b"\n") if len(line) >= min_chars and (k := line_key(line, min_chars))}
                ids += [doc_id] * len(keys)
                a += [k[0] for k in keys]
                b += [k[1] for k in keys]
            out = pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["doc_id", "a", "b"])
            if filters is not None:
                x, y = np.array(a, np.int64), np.array(b, np.int64)
                keep, shard = np.zeros(len(x), bool), y >> 16 & len(shards) - 1
                for s, f in shards.items():
                    here = np.flatnonzero(shard == s)
                    keep[here] = f.contains(x[here], y[here])
                out = out.filter(pa.array(keep))
            yield out

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(read, PAIRS)


def repeated_lines(pairs: DataFrame, min_docs: int = 5) -> DataFrame:
    """Reference counts of the keys in at least ``min_docs`` documents, with the
    largest id among them."""
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc")).where(F.col("n_docs") >= min_docs)


def shard_of(shards: int) -> Column:
    """Filter shard of a key (a, b); ``shards`` is a power of two."""
    return F.shiftright("b", 16).bitwiseAND(F.lit(shards - 1)).cast("int")


def build_filters(keys: DataFrame, shards: int) -> DataFrame:
    """A cuckoo filter for each shard of ``keys`` (a, b); ``shards`` is a power of two."""

    def build(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        made = CuckooFilter.of(rows["a"].to_numpy(), rows["b"].to_numpy())
        return pd.DataFrame({"shard": [int(group[0])], "filter": [made.dump()]})

    return keys.select("a", "b", shard_of(shards).alias("shard")).groupBy("shard").applyInPandas(build, FILTERS)


def update_filters(filters: DataFrame, shards: int, added: DataFrame, removed: DataFrame) -> DataFrame:
    """Filters after some keys became repeated and others stopped being so.

    ``added`` and ``removed`` hold keys (a, b); removed ones must be in the
    filters.  A shard that gets too full is left out and must be built again."""

    def update(group: tuple, old: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
        made = CuckooFilter.load(old["filter"][0]) if len(old) else CuckooFilter.of(np.zeros(0, np.int64), np.zeros(0, np.int64))
        gone = changes[~changes["add"]]
        new = changes[changes["add"]]
        for a, b in zip(gone["a"].tolist(), gone["b"].tolist()):
            made.delete(a, b)
        fits = all(made.insert(a, b) for a, b in zip(new["a"].tolist(), new["b"].tolist()))
        return pd.DataFrame({"shard": [int(group[0])], "filter": [made.dump()]} if fits else {"shard": [], "filter": []})

    shard = shard_of(shards).alias("shard")
    changes = added.select(shard, "a", "b", F.lit(True).alias("add")).unionByName(removed.select(shard, "a", "b", F.lit(False).alias("add")))
    return filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(update, FILTERS)


def index_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40) -> LineIndex:
    """Index of the lines of ``docs`` (doc_id, text) with at least ``min_chars`` characters."""
    ensure_checkpoint_dir(docs.sparkSession)
    pairs = line_pairs(docs, min_chars)
    repeated = repeated_lines(pairs, min_docs).checkpoint()
    shards = 1 << max(0, int(np.ceil(np.log2(max(repeated.count(), 1) / SHARD_KEYS))))
    return LineIndex(pairs, repeated, build_filters(repeated, shards), shards, min_docs, min_chars)


def update_index(index: LineIndex, added: DataFrame, deleted: DataFrame) -> LineIndex:
    """The index after documents ``added`` (doc_id, text) came and those in ``deleted``
    (doc_id) went.  Only lines of these documents are counted again, and the
    filters take in and give up keys as lines become and cease to be repeated."""
    gone = deleted.select(F.col("doc_id").alias("_id")).distinct()
    new = line_pairs(added, index.min_chars)
    leaving = index.pairs.join(gone, F.col("doc_id") == F.col("_id"), "left_semi")
    pairs = saved(index.pairs.join(gone, F.col("doc_id") == F.col("_id"), "left_anti").unionByName(new))
    touched = saved(new.unionByName(leaving).select("a", "b").distinct())
    before = index.repeated.join(touched, ["a", "b"], "left_semi")
    now = saved(repeated_lines(pairs.join(touched, ["a", "b"], "left_semi"), index.min_docs))
    repeated = saved(index.repeated.join(touched, ["a", "b"], "left_anti").unionByName(now))
    came, went = now.join(before, ["a", "b"], "left_anti"), before.join(now, ["a", "b"], "left_anti")
    filters = saved(update_filters(index.filters, index.shards, came, went))
    # a shard that became too full is built anew
    full = repeated.withColumn("shard", shard_of(index.shards)).join(filters.select("shard"), "shard", "left_anti")
    return replace(index, pairs=pairs, repeated=repeated, filters=filters.unionByName(build_filters(full, index.shards)))


def maybe_repeated(pairs: DataFrame, index: LineIndex) -> DataFrame:
    """Those of ``pairs`` that may be in the filters, tested by shard.  A shard that
    gets many lines tests them in parts, each with the filter."""
    placed = pairs.withColumn("shard", shard_of(index.shards))
    sizes = placed.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / PART_LINES).cast("int").alias("_parts")).checkpoint()

    def test(lines: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        if not len(lines) or not len(stored):
            return lines.iloc[:0][["doc_id", "a", "b"]]
        known = CuckooFilter.load(stored["filter"].iloc[0]).contains(lines["a"].to_numpy(), lines["b"].to_numpy())
        return lines.loc[known, ["doc_id", "a", "b"]]

    part = F.pmod(F.xxhash64("doc_id", "a"), "_parts").cast("int").alias("part")
    lines = placed.join(F.broadcast(sizes), "shard").select("shard", part, "doc_id", "a", "b")
    filters = index.filters.join(sizes, "shard").select("shard", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("part"), "filter")
    return lines.groupBy("shard", "part").cogroup(filters.groupBy("shard", "part")).applyInPandas(test, PAIRS)


def drop_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """``docs`` (doc_id, text) without the repeated lines of ``index``, which stay in
    their last document only.

    Returns doc_id, n_lines, n_dropped, kept (the remaining lines joined again)
    and row, a struct of the document's other columns.  A null or empty text is
    one empty line."""
    min_chars, repeated = index.min_chars, index.repeated
    if index.shards <= SENT_SHARDS:
        filters = {f.shard: bytes(f["filter"]) for f in index.filters.collect()}
        likely = line_pairs(docs, min_chars, {s: filters.get(s, CuckooFilter(4).dump()) for s in range(index.shards)})
    else:
        likely = maybe_repeated(line_pairs(docs, min_chars), index)
    key = F.struct("a", "b")
    drops = (
        likely.join(repeated.select("a", "b", "last_doc"), ["a", "b"])
        .where(F.col("doc_id") != F.col("last_doc"))
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.collect_set(key).alias("_drops"))
    )

    @F.pandas_udf("n_lines bigint, n_dropped bigint, kept string")
    def without(text: pd.Series, drops: pd.Series) -> pd.DataFrame:
        out = []
        for whole, gone in zip(text, drops):
            lines = whole.encode("utf-8", "surrogatepass").split(b"\n")
            gone = {(d["a"], d["b"]) for d in gone}
            kept = [line for line in lines if line_key(line, min_chars) not in gone]
            out.append((len(lines), len(lines) - len(kept), b"\n".join(kept).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(out, columns=["n_lines", "n_dropped", "kept"])

    text = F.coalesce("text", F.lit(""))
    others = F.struct("doc_id", *[c for c in docs.columns if c not in ("doc_id", "text")])
    joined = docs.select("doc_id", "text", others.alias("row")).join(drops, F.col("doc_id") == F.col("_id"), "left")
    untouched = joined.where(F.col("_drops").isNull()).select(
        "doc_id",
        "row",
        (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.lit(0).cast("long").alias("n_dropped"),
        text.alias("kept"),
    )
    cut = joined.where(F.col("_drops").isNotNull()).withColumn("_cut", without(text, "_drops"))
    return untouched.unionByName(cut.select("doc_id", "row", "_cut.n_lines", "_cut.n_dropped", "_cut.kept"))


def dedup_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40) -> DataFrame:
    """Drop lines of at least ``min_chars`` characters that at least
    ``min_docs`` documents hold, except in the largest doc_id holding them.

    See :func:`drop_lines` for the result.  Lines are compared without the
    white space around them and without regard to A-Z case.  Each row counts as
    a document; rows without an id keep all lines."""
    return drop_lines(docs, index_lines(docs, min_docs, min_chars))
