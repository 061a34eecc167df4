"""The best documents for each of a set of texts, ranked by their rarer common terms.

Documents are indexed once: per document its length and how often each asked
term occurs in it.  The index is searched in blocks of documents.  Within a
block, a search first adds up the scores from its short posting lists, term at
a time.  These sums then act as one more posting list with a known greatest
value beside the long lists, which are read document at a time, skipping every
stretch of documents that cannot reach the best ones found so far.
"""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.config import ensure_checkpoint_dir

# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
# A text is split in parts of this many bytes, so that its words never fill the memory.
PART = 1 << 22
# Asked texts whose terms are sent to every task at once, in bytes; more are searched in turns.
ASKED_BYTES = 1 << 25
# Documents searched at once, and those skipped or read together.
BLOCK, STRETCH = 1 << 16, 128
# Lists that add up to this share of a block's documents are short.
SHORT = 0.25


def terms(text: str | None) -> Iterator[list[bytes]]:
    """The terms of ``text`` in order, in lists of bounded size."""
    raw = (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES)
    start = 0
    while start < len(raw):
        end = raw.find(b" ", start + PART)
        end = len(raw) if end < 0 else end
        yield raw[start:end].split()
        start = end


def term_counts(text: str | None) -> Counter:
    found = Counter()
    for words in terms(text):
        found.update(words)
    return found


def index_documents(docs: DataFrame, places: dict[bytes, int]) -> DataFrame:
    """Length and asked terms of every document with at least one term: doc_id, n,
    ``terms`` (numbers in ``places``, ascending) and ``counts``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, lengths, found, counts = [], [], [], []
            for row, text in enumerate(batch.column("text")):
                bag = term_counts(text.as_py())
                if bag:
                    asked = sorted((places[t], c) for t, c in bag.items() if t in places)
                    kept.append(row)
                    lengths.append(bag.total())
                    found.append([t for t, _ in asked])
                    counts.append([c for _, c in asked])
            columns = [batch.column("doc_id").take(pa.array(kept, pa.int64())), pa.array(lengths, pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(found, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "n", "terms", "counts"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(read, f"doc_id {kind}, n bigint, terms array<int>, counts array<bigint>")


class Postings:
    """Posting lists of a block of documents, which come in ascending order of id."""

    def __init__(self, lengths: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray, weights: np.ndarray, n_docs: int, n_terms: int):
        damping = 100 - 90 + (90 * lengths * n_docs) // max(n_terms, 1)
        docs = np.repeat(np.arange(len(lengths)), sizes)
        order = np.argsort(terms, kind="stable")
        self.docs, terms, counts = docs[order], terms[order], counts[order]
        self.scores = weights[terms] * ((1_000_000_000 * counts) // (1000 * counts + 8 * damping[self.docs]))
        self.ends = np.searchsorted(terms, np.arange(len(weights) + 1))
        self.n = len(lengths)
        self.stretches = -(-self.n // STRETCH)
        self.borders: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def size(self, term: int) -> int:
        return int(self.ends[term + 1] - self.ends[term])

    def stretch_bounds(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each stretch begins in the list of ``term``, and its greatest score there."""
        if term not in self.borders:
            first, last = self.ends[term], self.ends[term + 1]
            begins = first + np.searchsorted(self.docs[first:last], np.arange(self.stretches + 1) * STRETCH)
            most = np.zeros(self.stretches, np.int64)
            held = np.flatnonzero(begins[1:] > begins[:-1])
            if len(held):
                most[held] = np.maximum.reduceat(self.scores[:last], begins[held])
            self.borders[term] = begins, most
        return self.borders[term]

    def best(self, asked: list[int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents for the terms ``asked`` and their scores; of
        equal scores the earlier documents."""
        by_size = sorted((t for t in asked if self.size(t)), key=self.size)
        sums, read = np.zeros(self.stretches * STRETCH, np.int64), 0
        while by_size and read + self.size(by_size[0]) <= SHORT * self.n:
            term = by_size.pop(0)
            span = slice(self.ends[term], self.ends[term + 1])
            sums[self.docs[span]] += self.scores[span]
            read += self.size(term)
        lists = [self.stretch_bounds(t) for t in by_size]
        # the sums are one more list; the greatest total that a stretch can reach decides whether it is read
        bound = sums.reshape(-1, STRETCH).max(1) + sum((most for _, most in lists), np.zeros(self.stretches, np.int64))
        top_docs, top_scores, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
        at = 0
        while True:
            ahead = np.flatnonzero(bound[at:] > least)
            if not len(ahead):
                return top_docs, top_scores
            at += int(ahead[0])
            first = at * STRETCH
            total, left = sums[first : first + STRETCH].copy(), int(bound[at]) - int(sums[first : first + STRETCH].max())
            for begins, most in lists:
                if total.max() + left <= least:
                    break
                span = slice(begins[at], begins[at + 1])
                total[self.docs[span] - first] += self.scores[span]
                left -= int(most[at])
            else:
                new = np.flatnonzero(total > least)
                docs, scores = np.append(top_docs, new + first), np.append(top_scores, total[new])
                order = np.lexsort((docs, -scores))[:k]
                top_docs, top_scores = docs[order], scores[order]
                least = int(top_scores[-1]) if len(order) == k else 0
            at += 1


def search_index(index: DataFrame, asked: dict[int, list[int]], weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The ``k`` best documents for each of ``asked`` in each block of the index."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, BLOCK):
            block = block.sort_by("doc_id")
            lists = [pa.concat_arrays(block.column(c).chunks) for c in ("terms", "counts")]
            sizes = lists[0].value_lengths().to_numpy()
            found = Postings(
                block.column("n").to_numpy(), sizes, *[a.flatten().to_numpy() for a in lists], weights, n_docs, n_terms
            )
            items, rows, scores = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for item, wanted in asked.items():
                best, score = found.best(wanted, k)
                items += [item] * len(best)
                rows.append(best)
                scores.append(score)
            ids = block.column("doc_id").take(pa.array(np.concatenate(rows)))
            ids = pa.concat_arrays(ids.chunks)
            yield pa.RecordBatch.from_arrays([pa.array(items, pa.int32()), ids, pa.array(np.concatenate(scores))], ["item", "doc_id", "score"])

    kind = index.schema["doc_id"].dataType.simpleString()
    return index.mapInArrow(search, f"item int, doc_id {kind}, score bigint")


def blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Join batches until they hold ``rows`` rows."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= rows:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if n:
        yield pa.Table.from_batches(held)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents of ``docs`` (doc_id, text) that score highest for each
    of ``items`` (item_id, text), as item_id, rank from 1, doc_id and score.

    Scores are whole numbers above 0; equal ones rank by doc_id, rows without an
    id last.  Repeated rows count and rank as often as they occur.  Rows of
    ``items`` that share an id ask for the terms of all their texts.  Null and
    empty texts have no terms, so they neither ask nor are found."""
    spark = docs.sparkSession
    folder = f"{ensure_checkpoint_dir(spark)}/ranked-search-{uuid.uuid4().hex}"
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    turns = -(-size // ASKED_BYTES) or 1
    turn = F.pmod(F.xxhash64("item_id"), F.lit(turns))
    found = [search_items(docs, items.where(turn == i), k, f"{folder}/{i}") for i in range(turns)]
    best = found[0]
    for more in found[1:]:
        best = best.unionByName(more)
    return best


def search_items(docs: DataFrame, items: DataFrame, k: int, folder: str) -> DataFrame:
    """:func:`rank_documents` for items whose terms fit into every task."""
    spark = docs.sparkSession
    asked: dict[object, set[bytes]] = {}
    for row in items.select("item_id", "text").collect():
        asked.setdefault(row.item_id, set()).update(term_counts(row.text))
    places = {t: i for i, t in enumerate(sorted(set().union(*asked.values())))}
    index_documents(docs, places).write.parquet(folder)
    index = spark.read.parquet(folder)
    n_docs, n_terms = index.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(places), np.int64)
    for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[row.term] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in held], np.int64)
    names = list(asked)
    wanted = {i: sorted(places[t] for t in asked[name]) for i, name in enumerate(names)}
    best = search_index(index, wanted, weights, n_docs, n_terms, k)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    kind = items.schema["item_id"].dataType.simpleString()
    ids = spark.createDataFrame(list(enumerate(names)), f"_item int, item_id {kind}")
    return ranked.join(F.broadcast(ids), F.col("item") == F.col("_item")).select("item_id", "rank", "doc_id", "score")
