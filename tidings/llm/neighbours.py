"""Approximate nearest neighbours by cosine with a forest of hash prefixes.

Every vector gets one long string of random-plane bits per tree, and each tree
is a sorted array of them.  A query descends to its longest matching prefixes
and then ascends in all trees at once.  How far it must ascend follows from the
neighbours found so far: up to the prefix length at which a vector as close as
the k-th of them is missed with a small chance.  Close neighbours thus end the
search early; where all vectors are far apart, it looks at many.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.config import ensure_checkpoint_dir

BITS = 32
FOUND = "rep bigint, ids array<bigint>, score double"


class PrefixForest:
    """Sorted hash strings of ``trees`` trees over the rows of ``vectors``."""

    def __init__(self, vectors: np.ndarray, trees: int):
        self.unit = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
        self.trees = trees
        self.planes = np.random.default_rng(11).standard_normal((vectors.shape[1], trees * BITS)).astype(np.float32)
        keys = self.strings(self.unit).T.ravel()
        order = np.argsort(keys, kind="stable")
        self.keys, self.rows = keys[order], np.tile(np.arange(len(vectors)), trees)[order]

    def strings(self, unit: np.ndarray) -> np.ndarray:
        """The hash string of each vector in each tree, below the tree's number."""
        out = np.zeros((len(unit), self.trees), np.uint64)
        for first in range(0, len(unit), 4096):
            bits = (unit[first : first + 4096] @ self.planes > 0).reshape(-1, self.trees, BITS)
            packed = np.packbits(bits, axis=2).astype(np.uint64)
            for byte in range(BITS // 8):
                out[first : first + 4096] = out[first : first + 4096] << np.uint64(8) | packed[:, :, byte]
        return out | np.arange(self.trees, dtype=np.uint64) << np.uint64(BITS)

    def matches(self, strings: np.ndarray, prefix: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the strings sharing ``prefix`` bits begin and end, per query and tree."""
        rest = np.uint64((1 << (BITS - prefix)) - 1)
        return np.searchsorted(self.keys, strings & ~rest), np.searchsorted(self.keys, strings | rest, side="right")

    def needed_prefix(self, cosine: float, missed: float) -> int:
        """Longest prefix at which a vector this close is in no tree's match with
        a chance of at most ``missed``."""
        same_bit = 1 - np.arccos(np.clip(cosine, -1, 1)) / np.pi
        in_one_tree = 1 - missed ** (1 / self.trees)
        return BITS if same_bit >= 1 else int(np.log(in_one_tree) / np.log(max(same_bit, 1e-9)))

    def search(self, queries: np.ndarray, k: int, missed: float) -> list[np.ndarray]:
        """Rows near each query: at least the ``k`` nearest found, if there are as many."""
        unit = (queries / np.linalg.norm(queries, axis=1, keepdims=True)).astype(np.float32)
        strings = self.strings(unit)
        spans = [self.matches(strings, p) for p in range(BITS + 1)]
        counts = np.stack([(end - start).sum(1) for start, end in spans])
        found = []
        for q in range(len(queries)):

            def at(prefix: int) -> tuple[np.ndarray, np.ndarray]:
                start, end = spans[prefix][0][q], spans[prefix][1][q]
                if prefix == 0:
                    rows = np.arange(len(self.unit))
                else:
                    rows = np.unique(np.concatenate([self.rows[s:e] for s, e in zip(start, end)]))
                return rows, self.unit[rows] @ unit[q]

            # the deepest level with several candidates for each neighbour asked for
            deep = int(np.flatnonzero(counts[:, q] >= min(8 * k * self.trees, counts[0, q])).max())
            rows, close = at(deep)
            while len(rows) < min(k, len(self.unit)):
                deep -= 1
                rows, close = at(deep)
            kth = np.partition(close, len(close) - min(k, len(close)))[len(close) - min(k, len(close))]
            ascend = max(0, min(deep, self.needed_prefix(float(kth), missed)))
            if ascend < deep:
                rows, close = at(ascend)
            # single precision may swap near ties, so some more go to the exact ranking
            keep = min(len(rows), k + 10)
            found.append(rows[np.argpartition(-close, keep - 1)[:keep]])
        return found


def usable(vector: Column) -> Column:
    """Neither null, zero nor with a component that is null or not finite."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    trees: int = 40,
    missed: float = 0.05,
    block_rows: int = 1 << 13,
    query_rows: int = 1 << 12,
) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` (vec_id, embedding) by cosine for
    each row for which ``is_query`` holds, not counting the row itself.

    Returns query_id, rank (from 1), vec_id and score, the cosine in double
    precision.  Ties go to the smaller id.  Unusable vectors take no part, and
    vectors of another length never match.  Equal vectors are searched once and
    ranked by id, so a vector shared by many rows costs no more than one.  The
    index is split into blocks of ``block_rows``; every query visits each."""
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("asks")).where(
        usable(F.col("embedding")) & F.col("vec_id").isNotNull()
    )
    # of equal vectors only the k + 1 smallest ids can be in an answer
    by_id = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = (
        rows.select("vec_id", "embedding")
        .withColumn("_place", F.row_number().over(by_id))
        .where(F.col("_place") <= k + 1)
        .groupBy("embedding")
        .agg(F.sort_array(F.collect_set("vec_id")).alias("ids"))
        .select(F.col("ids")[0].alias("rep"), "ids", "embedding", F.size("embedding").alias("length"))
        .checkpoint()
    )
    asked = (
        rows.where("asks").select("vec_id", "embedding").join(distinct.select("embedding", "rep"), "embedding").select("vec_id", "rep")
    ).checkpoint()
    blocks = max(1, -(-distinct.count() // block_rows))
    queries = distinct.select(*[F.col(c).alias(c) for c in ("rep", "embedding", "length")]).join(
        asked.select("rep").distinct(), "rep", "left_semi"
    )
    groups = max(1, -(-queries.count() // query_rows))

    def search(index: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if not len(index) or not len(wanted):
            return pd.DataFrame({"rep": [], "ids": [], "score": []}, dtype=object)
        points, asks = np.stack(index["embedding"]), np.stack(wanted["embedding"])
        found = PrefixForest(points, trees).search(asks, k + 1, missed)
        lengths = np.sqrt((points * points).sum(1))
        out = []
        for rep, ask, near in zip(wanted["rep"], asks, found):
            score = (points[near] * ask).sum(1) / (lengths[near] * np.sqrt((ask * ask).sum()))
            best = np.argsort(-score, kind="stable")[: k + 1]
            out += [(rep, index["ids"].iloc[near[i]], score[i]) for i in best]
        return pd.DataFrame(out, columns=["rep", "ids", "score"])

    block = F.pmod(F.xxhash64("rep"), F.lit(blocks)).cast("int")
    group = F.pmod(F.xxhash64("rep", F.lit(1)), F.lit(groups)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    place = ["length", "block", "group"]
    near = (
        distinct.withColumn("block", block)
        .withColumn("group", every(groups))
        .groupBy(*place)
        .cogroup(queries.withColumn("group", group).withColumn("block", every(blocks)).groupBy(*place))
        .applyInPandas(search, FOUND)
    )
    # best k + 1 ids per distinct query vector, then each row leaves itself out
    ranked = Window.partitionBy("rep").orderBy(F.desc("score"), "id")
    answers = (
        near.select("rep", F.explode("ids").alias("id"), "score")
        .withColumn("_rank", F.row_number().over(ranked))
        .where(F.col("_rank") <= k + 1)
        .groupBy("rep")
        .agg(F.sort_array(F.collect_list(F.struct("_rank", "id", "score"))).alias("_near"))
    )
    others = F.slice(F.filter("_near", lambda n: n["id"] != F.col("vec_id")), 1, k)
    return (
        asked.join(answers, "rep")
        .select(F.col("vec_id").alias("query_id"), F.posexplode(others).alias("_place", "_n"))
        .select("query_id", (F.col("_place") + 1).alias("rank"), F.col("_n.id").alias("vec_id"), F.col("_n.score").alias("score"))
    )
