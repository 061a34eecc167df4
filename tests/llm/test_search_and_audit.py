"""Ranked search and the filter audit, compared with plain versions."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from tests.conftest import data_dir
from tests.llm.test_texts import ODD, prose
from tidings.llm import filter_audit, queries, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return Counter(re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or ""))


def plain_ranking(docs, items, k=10):
    """Score every document for every item."""
    bags = [(i, plain_terms(t)) for i, t in docs]
    bags = [(i, b) for i, b in bags if b]
    n_docs, n_terms = len(bags), sum(b.total() for _, b in bags)
    held = Counter(t for _, b in bags for t in b)
    asked = defaultdict(set)
    for i, t in items:
        asked[i] |= set(plain_terms(t))
    out = []
    for item, terms in asked.items():
        scores = []
        for doc, bag in bags:
            m = 10 + 90 * bag.total() * n_docs // n_terms
            weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) for t in terms & set(bag)}
            score = sum(w * (1000000000 * bag[t] // (1000 * bag[t] + 8 * m)) for t, w in weight.items())
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def test_ranking_of_odd_texts(spark, documents, monkeypatch):
    docs = ODD + [(4, "ok"), (None, "ok"), (20, "ÉCLAIR éclair Ok_OK\x00ok-9"), (21, "x" * 3000)]
    items = [(1, "ok 9"), (1, "banana"), (2, None), (3, ""), (None, LONG_ITEM), (5, "unknownterm"), (6, "ÉCLAIR " + "x" * 3000)]
    monkeypatch.setattr(ranked_search, "PART", 50)
    got = ranked_search.rank_documents(documents(docs), documents(items, "item_id bigint, text string")).collect()
    assert sorted(map(tuple, got), key=str) == plain_ranking(docs, items)
    assert ranked_search.rank_documents(documents([]), documents(items, "item_id bigint, text string")).count() == 0
    assert ranked_search.rank_documents(documents(docs), documents([], "item_id bigint, text string")).count() == 0


LONG_ITEM = prose(1, 40)


def test_search_skips_but_finds_the_best():
    rng = np.random.default_rng(3)
    n, n_terms = 3000, 40
    bags = [sorted(rng.choice(n_terms, int(rng.integers(1, 12)), replace=False, p=np.arange(1, 41) / 820)) for _ in range(n)]
    sizes = np.array([len(b) for b in bags])
    terms = np.concatenate(bags)
    counts = rng.integers(1, 5, len(terms))
    weights = rng.integers(0, 50, n_terms) ** 2
    found = ranked_search.Postings(sizes * 3, sizes, terms, counts, weights, n, int(sizes.sum()) * 3)
    for _ in range(40):
        asked = sorted(rng.choice(n_terms, 8, replace=False).tolist())
        total = np.zeros(n, np.int64)
        for t in asked:
            span = slice(found.ends[t], found.ends[t + 1])
            total[found.docs[span]] += found.scores[span]
        want = [d for d in np.lexsort((np.arange(n), -total))[:10] if total[d] > 0]
        docs, scores = found.best(asked, 10)
        assert docs.tolist() == want and scores.tolist() == total[want].tolist()


def test_ranking_of_benchmark_items(spark):
    root = data_dir("sf0.001")
    tables = [[(r[0], r.text) for r in spark.read.parquet(f"{root}/{t}.parquet").collect()] for t in ("documents", "benchmark")]
    assert sorted(map(tuple, queries.ranked_documents(spark, root).collect()), key=str) == plain_ranking(*tables)


def test_bit_totals_equal_plain_sums():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 3, 4, 100, 12345):
        words = rng.integers(0, 2**32, n, dtype=np.uint32)
        assert filter_audit.bit_totals(words).tolist() == [int((words >> i & 1).sum()) for i in range(32)]


def plain_audit(docs, labels):
    """Run the filters in every order over every document."""
    least = {}
    for i, _, t in docs:
        if i is not None:
            least[t or ""] = min(i, least.get(t or "", i))
    quality, toxic = ({i for i, *marks in labels if i is not None and marks[c] == 1} for c in (0, 1))
    parts = defaultdict(list)
    for i, part, t in docs:
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", t)) > 3 * len(t),
            "D": bool(re.search(r"[#$%&*|]", t)),
            "E": i is not None and i > least[t],
        }
        parts[part or ""].append(({f for f in fails if fails[f]}, i in quality, i in toxic))
    out = []
    for part, rows in parts.items():
        removed_in_all = Counter()
        found = []
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                removed = [r for r in left if f in r[0]]
                left = [r for r in left if f not in r[0]]
                removed_in_all[f] += len(removed)
                redundant = sum(f in r[0] for r in rows) - len(removed)
                alone = sum(r[0] == {f} for r in rows)
                found.append((part, "".join(order), step, len(left), len(removed), redundant, alone, sum(r[1] for r in removed), sum(r[2] for r in removed)))
        out += [(*r, removed_in_all[r[1][r[2] - 1]]) for r in found]
    return sorted(out)


def test_audit_equals_running_every_order(spark):
    rng = random.Random(4)
    texts = [None, "", "short", prose(1, 300), prose(2, 300), prose(3, 210) + " $", prose(4, 250).upper(), "a b " * 150, "a b " * 150 + "#", prose(5, 20000)]
    rows = [(i, rng.choice([None, "", "en", "fr"]), rng.choice(texts)) for i in range(400)]
    rows += [rows[3], rows[3], (None, "en", "short"), (None, None, "only here"), (7, "en", prose(9, 5))]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 400, 2)] + [(4, 1, 1), (None, 1, 1)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, lang string, text string, part int")
    marks = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    got = filter_audit.audit_filters(docs, marks)
    assert sorted(map(tuple, got.collect())) == plain_audit(rows, labels)
    assert filter_audit.audit_filters(docs.limit(0), marks).count() == 0
    assert filter_audit.audit_filters(docs, marks.limit(0)).count() == 600 * 3


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_audit_of_the_documents(spark, scale):
    root = data_dir(scale)
    docs = [(r.doc_id, r.lang, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    labels = [tuple(r) for r in spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality", "toxic").collect()]
    assert sorted(map(tuple, queries.filter_interactions(spark, root).collect())) == plain_audit(docs, labels)
