"""Iterative graph algorithms over edge DataFrames.

Each round is a join plus an aggregate; high-degree nodes are handled by
partial aggregation before the shuffle.  Every round is saved in the session's
checkpoint folder, so lineage and size estimates stay short and a lost executor
only repeats the current round.  Except in PageRank, joins within a round are merge joins: a table of
all nodes sent to every task would pass through the driver, round after round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.config import ensure_checkpoint_dir
from tidings.operators.common import saved


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every edge, self loops dropped, as ``(a, b)``."""
    fwd = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    back = edges.select(F.col(dst).alias("a"), F.col(src).alias("b"))
    return fwd.unionByName(back).where(F.col("a") != F.col("b")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)``: the smallest node id reachable from each node.

    Rounds of two steps turn every component into a star around its smallest
    node.  First each node links its larger neighbours to the smallest node it
    knows, then its smaller ones.  The number of rounds grows with the logarithm
    of a component's size, also for long chains; they stop when nothing changes.
    """
    links = saved(undirected(edges).where(F.col("a") > F.col("b")))
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        known = both.groupBy(F.col("a").alias("_a")).agg(F.min("b").alias("_least"))
        upward = (
            both.join(known.hint("merge"), F.col("a") == F.col("_a"))
            .where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.least("_a", "_least").alias("b"))
            .distinct()
        )
        known = upward.groupBy(F.col("a").alias("_a")).agg(F.min("b").alias("_least"))
        downward = (
            upward.join(known.hint("merge"), F.col("a") == F.col("_a"))
            .where(F.col("b") != F.col("_least"))
            .select(F.col("b").alias("a"), F.col("_least").alias("b"))
        )
        links = saved(downward.unionByName(known.select(F.col("_a").alias("a"), F.col("_least").alias("b"))).distinct())
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("_root"))
    return nodes.select("node").distinct().join(stars, "node", "left").select("node", F.coalesce("_root", "node").alias("component"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_rounds: int = 200) -> DataFrame:
    """``(node, pagerank)`` for weighted edges ``(src, dst, weight)``.

    A node passes its rank to its targets in proportion to edge weight; the
    rank of nodes without outgoing edges is spread evenly, and a share
    ``1 - damping`` teleports evenly.  Rounds stop when the L1 change falls
    below ``tol``.  Scores sum to 1.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    transitions = (
        edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p")).checkpoint()
    )
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    has_out = out_w.select(F.col("src").alias("node"), F.lit(True).alias("_has_out"))
    nodes = nodes.join(has_out, "node", "left").select("node", F.coalesce("_has_out", F.lit(False)).alias("has_out"))
    nodes = nodes.checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node bigint, pagerank double")
    ranks = nodes.select("node", "has_out", F.lit(1.0 / n).alias("rank")).checkpoint()
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_rounds):
        base = (1.0 - damping) / n + damping * dangling / n
        flow = (
            transitions.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("_in"))
        )
        new = (
            ranks.select("node", "has_out", F.col("rank").alias("_old"))
            .join(flow, "node", "left")
            .select("node", "has_out", "_old", (F.lit(base) + damping * F.coalesce("_in", F.lit(0.0))).alias("rank"))
            .checkpoint()
        )
        stats = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("_old"))).alias("delta"),
            F.sum(F.when(~F.col("has_out"), F.col("rank")).otherwise(0.0)).alias("dangling"),
        ).first()
        ranks = new.drop("_old")
        dangling = stats.dangling or 0.0
        if stats.delta < tol:
            break
    return ranks.select("node", F.col("rank").alias("pagerank"))


def label_propagation(nodes: DataFrame, edges: DataFrame, most_rounds: int = 100) -> DataFrame:
    """``(node, label)`` by label propagation on a weighted, undirected graph
    ``(src, dst, weight)``.

    A node changes to the label with the largest total edge weight among its
    neighbours (smallest label on a tie) if that beats its own.  In each round
    about half of the nodes may change, picked by a hash of node and round;
    otherwise a hub and its neighbours would swap labels forever.  Ends when no
    node wants to change, else raises after ``most_rounds``.
    """
    fwd = edges.select(F.col("src").alias("a"), F.col("dst").alias("b"), "weight")
    back = edges.select(F.col("dst").alias("a"), F.col("src").alias("b"), "weight")
    adj = saved(fwd.unionByName(back).where(F.col("a") != F.col("b")).groupBy("a", "b").agg(F.sum("weight").alias("weight")))
    labels = saved(nodes.select("node", F.col("node").alias("label")).distinct())
    for turn in range(most_rounds):
        votes = (
            adj.join(labels.withColumnRenamed("node", "a").hint("merge"), "a")
            .groupBy(F.col("b").alias("node"), F.col("label").alias("_new"))
            .agg(F.sum("weight").alias("_w"))
        )
        stays = (F.col("_new") == F.col("label")).alias("_stays")
        best = (
            votes.join(labels.hint("merge"), "node")
            .groupBy("node")
            .agg(F.max(F.struct("_w", stays, F.negative(F.col("_new")).alias("_neg"))).alias("_b"))
            .where(~F.col("_b._stays"))
            .select("node", F.negative(F.col("_b._neg")).alias("_new"))
        )
        in_turn = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0
        adopted = F.when(in_turn, F.coalesce("_new", "label")).otherwise(F.col("label")).alias("label")
        state = saved(labels.join(best.hint("merge"), "node", "left").select("node", adopted, F.col("_new").isNotNull().alias("_open")))
        labels = state.select("node", "label")
        if not state.where("_open").limit(1).count():
            return labels
    raise RuntimeError(f"labels still change after {most_rounds} rounds")


def core_numbers(edges: DataFrame) -> DataFrame:
    """``(node, n_neighbours, core_number)`` of an undirected graph ``(src, dst)``:
    the greatest k for which the node is in a group whose members each have k
    neighbours within it.

    Every node starts with its number of neighbours and repeatedly takes the greatest
    h for which h neighbours have at least h, until nothing changes.  A neighbour's
    value counts up to the node's own, so a hub's neighbours are reduced to a short
    table of values before they meet.  Only nodes next to a change are computed anew."""
    links = saved(undirected(edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())))
    degrees = links.groupBy(F.col("a").alias("node")).agg(F.count(F.lit(1)).alias("n_neighbours"))
    state = saved(degrees.withColumn("core", F.col("n_neighbours")).withColumn("_changed", F.lit(True)))
    from_top = Window.partitionBy("node").orderBy(F.desc("_value"))
    while True:
        touched = links.join(state.where("_changed").select(F.col("node").alias("b")).hint("merge"), "b", "left_semi").select("a").distinct()
        values = (
            links.join(touched.hint("merge"), "a", "left_semi")
            .join(state.select(F.col("node").alias("b"), F.col("core").alias("_theirs")).hint("merge"), "b")
            .join(state.select(F.col("node").alias("a"), F.col("core").alias("_own")).hint("merge"), "a")
            .groupBy(F.col("a").alias("node"), F.least("_theirs", "_own").alias("_value"))
            .agg(F.count(F.lit(1)).alias("_n"))
        )
        reached = values.withColumn("_upto", F.sum("_n").over(from_top)).groupBy("node").agg(F.max(F.least("_value", "_upto")).alias("_new"))
        lower = (F.col("_new") < F.col("core")).alias("_changed")
        state = saved(state.join(reached.hint("merge"), "node", "left").select("node", "n_neighbours", F.coalesce("_new", "core").alias("core"), lower))
        if not state.where("_changed").limit(1).count():
            return state.select("node", "n_neighbours", F.col("core").cast("int").alias("core_number"))
