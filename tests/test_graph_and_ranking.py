"""Iterative graph jobs against straightforward single-machine versions on
small made-up graphs, and the distributed ranking against a sort."""

import random

from pyspark.sql import functions as F

from tidings.operators.common import bounded_broadcast, global_rank
from tidings.operators.graph import connected_components, pagerank


def _power_iteration(edges, damping=0.85, rounds=300):
    nodes = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    out = {}
    for s, d, w in edges:
        out.setdefault(s, []).append((d, w))
    n = len(nodes)
    rank = {v: 1.0 / n for v in nodes}
    for _ in range(rounds):
        dangling = sum(rank[v] for v in nodes if v not in out)
        new = {v: (1 - damping) / n + damping * dangling / n for v in nodes}
        for s, targets in out.items():
            total = sum(w for _, w in targets)
            for d, w in targets:
                new[d] += damping * rank[s] * w / total
        rank = new
    return rank


def test_pagerank_matches_power_iteration(spark):
    edges = [(1, 2, 3.0), (2, 3, 1.0), (3, 1, 1.0), (1, 3, 1.0), (4, 3, 2.0), (5, 4, 1.0), (2, 6, 1.0)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint, weight double")
    got = {r.node: r.pagerank for r in pagerank(df).collect()}
    want = _power_iteration(edges)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in want:
        assert abs(got[v] - want[v]) < 1e-8


def test_components_match_union_find(spark):
    rng = random.Random(5)
    nodes = list(range(1, 60))
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(40)]
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in nodes:
        members.setdefault(find(v), []).append(v)
    want = {v: min(members[find(v)]) for v in nodes}
    got = connected_components(
        spark.createDataFrame([(v,) for v in nodes], "node bigint"),
        spark.createDataFrame(edges, "src bigint, dst bigint"),
    )
    assert {r.node: r.component for r in got.collect()} == want


def test_global_rank_equals_sorted_positions(spark):
    rng = random.Random(9)
    rows = [(f"w{rng.randint(0, 500)}-{i}", rng.randint(1, 30)) for i in range(400)]
    df = spark.createDataFrame(rows, "word string, n bigint").repartition(7)
    got = {r.word: r.rank for r in global_rank(df, [F.col("n").desc(), F.col("word").asc()]).collect()}
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {w: i + 1 for i, (w, _) in enumerate(ordered)}


def test_only_small_tables_are_broadcast(spark):
    def sent(df):
        return "broadcast" in bounded_broadcast(df, max_rows=100)._jdf.queryExecution().logical().toString().lower()

    small = spark.range(100)
    assert sent(small) and sent(small.limit(0)) and not sent(spark.range(101))
    assert not sent(spark.range(70).select(F.repeat(F.lit("x"), F.lit(1 << 20)).alias("text")))
