"""What each of several filters removes, in every order in which they can run.

A document becomes a truth table of one word: bit S is set if the document
survives the subset S of filters (bit i of S stands for filter i).  Adding up
these words by bit position gives the survivors of every subset, and from them
follows every order of the filters without looking at a document again.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.llm.urls import UPPER

MOST_FILTERS = 5
# Everything in a part, its good and its toxic documents are counted apart.
GROUPS = ("all", "good", "toxic")


def bit_totals(words: np.ndarray) -> np.ndarray:
    """How many 32-bit ``words`` have each bit set, by carry-save addition.

    Three words of equal weight become one word of sums and one of carries with
    twice the weight, all 32 positions at once, until at most two are left."""
    totals, weight = np.zeros(32, np.int64), 1
    places = np.arange(32, dtype=np.uint32)
    while len(words):
        carries = []
        while len(words) > 2:
            n = len(words) // 3
            a, b, c = words[:n], words[n : 2 * n], words[2 * n : 3 * n]
            either = a ^ b
            carries.append((a & b) | (c & either))
            words = np.concatenate([either ^ c, words[3 * n :]])
        totals += weight * (words[:, None] >> places & 1).sum(0, dtype=np.int64)
        words, weight = np.concatenate(carries) if carries else words[:0], 2 * weight
    return totals


def survival_words(n_filters: int) -> np.ndarray:
    """The truth table of each set of failed filters."""
    subsets = np.arange(1 << n_filters)
    survives = (subsets[:, None] & subsets) == 0
    return (survives.astype(np.uint64) << subsets.astype(np.uint64)).sum(1).astype(np.uint32)


def subset_survivors(failed: DataFrame, n_filters: int) -> DataFrame:
    """Survivors of each subset of filters per part, from rows (part, failed,
    good, toxic) where bit i of ``failed`` tells that filter i rejects the row.

    Returns part and one array per group of ``GROUPS``."""
    table = survival_words(n_filters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            part = batch.column("part").dictionary_encode()
            of = part.indices.to_numpy()
            words = table[batch.column("failed").to_numpy()]
            masks = [np.ones(len(of), bool)] + [batch.column(g).to_numpy(zero_copy_only=False) for g in GROUPS[1:]]
            order = np.argsort(of, kind="stable")
            ends = np.searchsorted(of[order], np.arange(len(part.dictionary) + 1))
            rows = [order[ends[i] : ends[i + 1]] for i in range(len(part.dictionary))]
            totals = [[bit_totals(words[r[mask[r]]])[: len(table)].tolist() for r in rows] for mask in masks]
            yield pa.RecordBatch.from_arrays([part.dictionary, *map(pa.array, totals)], ["part", *GROUPS])

    arrays = ", ".join(f"`{g}` array<bigint>" for g in GROUPS)
    partial = failed.select("part", "failed", *GROUPS[1:]).mapInArrow(count, f"part string, {arrays}")
    sums = [F.array(*[F.sum(F.col(g)[s]) for s in range(len(table))]).alias(g) for g in GROUPS]
    return partial.groupBy("part").agg(*sums)


def order_steps(names: str) -> Column:
    """Array of (filter_order, step, letter, before, after): every step of every
    order of ``names``, with the subsets of filters applied before and after it."""
    steps = []
    for order in permutations(names):
        before = 0
        for step, letter in enumerate(order, 1):
            after = before | 1 << names.index(letter)
            steps.append({"filter_order": "".join(order), "step": step, "letter": letter, "before": before, "after": after})
            before = after
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,letter:string,before:int,after:int>>")


def order_effects(survivors: DataFrame, names: str) -> DataFrame:
    """One row per part, order of the filters and step, from :func:`subset_survivors`."""
    every = (1 << len(names)) - 1
    steps = survivors.select("*", F.inline(order_steps(names)))
    bit = F.col("after") - F.col("before")

    def at(group: str, subset: Column | int) -> Column:
        return F.get(F.col(group), F.lit(subset) if isinstance(subset, int) else subset)

    removed = at("all", F.col("before")) - at("all", F.col("after"))
    return steps.select(
        "part",
        "filter_order",
        "step",
        at("all", F.col("after")).alias("kept"),
        removed.alias("removed"),
        (at("all", 0) - at("all", bit) - removed).alias("redundant"),
        (at("all", F.lit(every) - bit) - at("all", every)).alias("unique_fails"),
        (at("good", F.col("before")) - at("good", F.col("after"))).alias("good_lost"),
        (at("toxic", F.col("before")) - at("toxic", F.col("after"))).alias("toxic_lost"),
        F.sum(removed).over(Window.partitionBy("part", "letter")).alias("shapley"),
    )


def repeats_earlier(docs: DataFrame) -> DataFrame:
    """Add ``repeat``: whether a row with a smaller doc_id has the same ``digest``.

    The smallest id of each digest comes from a partial aggregate and is joined
    by id, so that thousands of copies never meet in one task.  A row without an
    id is no repeat and makes none."""
    first = docs.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("_first"))
    named = docs.join(first.withColumnRenamed("digest", "_digest"), (F.col("doc_id") == F.col("_first")) & (F.col("digest") == F.col("_digest")), "left")
    return named.withColumn("repeat", F.col("_first").isNull() & F.col("doc_id").isNotNull()).drop("_first", "_digest")


def text_failures(text: Column) -> list[Column]:
    """Failure of the four rules on a text alone: too few words, too many repeated
    words, too many capitals, and signs that prose seldom has."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.translate(text, UPPER, ""))
    return [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * capitals > 3 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Effects of the rules A to D of :func:`text_failures` and of E, which drops
    repeats of an earlier document, in all 120 orders and per value of ``part``.

    ``docs`` has doc_id, text and ``part``; ``labels`` has doc_id, quality and
    toxic (1 for yes).  A null text is an empty one and a null part the empty
    string.  Repeated rows with one id and text don't make each other repeats;
    each counts.  Of several labels of a document, any 1 counts.  Documents
    without an id have no labels.  No documents give no rows."""
    text = F.coalesce("text", F.lit(""))
    rules = docs.select("doc_id", F.coalesce(part, F.lit("")).alias("part"), text.alias("text"))
    failed = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(F.col("text")))), F.lit(0))
    small = rules.select("doc_id", "part", failed.alias("failed"), F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"))
    marks = labels.groupBy("doc_id").agg(*[F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(g) for c, g in (("quality", "good"), ("toxic", "toxic"))])
    marked = repeats_earlier(small).join(marks.withColumnRenamed("doc_id", "_labelled"), F.col("doc_id") == F.col("_labelled"), "left")
    flags = [F.coalesce(g, F.lit(False)).alias(g) for g in GROUPS[1:]]
    whole = marked.select("part", (F.col("failed") + F.when(F.col("repeat"), 1 << 4).otherwise(0)).alias("failed"), *flags)
    return order_effects(subset_survivors(whole, MOST_FILTERS), "ABCDE")
