"""Mixing, languages, urls and vectors on small invented tables, and the pipeline."""

import collections
import hashlib
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir
from tidings.llm import language, mixing, neighbours, queries, urls


def plain_targets(sizes, weights, share, most):
    """Reshare by weight, again and again, what capped sources can't give."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left = dict.fromkeys(names, 0.0), share * sum(sizes.values())
    open_ = set(names)
    while left > 1e-9 and open_:
        each = left / sum(weight[s] for s in open_)
        left = 0.0
        for s in list(open_):
            target[s] += each * weight[s]
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                open_.remove(s)
    return target


def test_mix_meets_targets(spark):
    rows = [(i, " w" * (i % 37), ["b", "a", None, "tiny", "é"][i % 5 if i % 50 else 3], "x") for i in range(2000)]
    rows += [(5000, None, "a", "x"), (5001, "\x0b w\x1cw  v", "empty", "x"), (5002, "", "none", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size string")
    got = mixing.mix_sources(docs, (3, 1, 2), 1.5, 2.0).collect()
    assert len(got) == len(rows)
    sizes, taken, target = collections.Counter(), collections.Counter(), {}
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 2 * r["size"]
    want = plain_targets(sizes, (3, 1, 2), 1.5, 2.0)
    for source in sizes:
        assert target[source] == pytest.approx(want[source])
        assert 0 <= target[source] - taken[source] < 1.001
    again = mixing.mix_sources(docs.repartition(7), (3, 1, 2), 1.5, 2.0).collect()
    assert sorted((r.doc_id, r.taken) for r in got) == sorted((r.doc_id, r.taken) for r in again)
    nameless = spark.createDataFrame([(None, "two words", "a", "x")] * 3, docs.schema)
    mixed = mixing.mixed_documents(docs.unionByName(nameless), (3, 1, 2), 1.5)
    assert set(mixed.columns) == set(docs.columns) and mixed.where("doc_id IS NULL").count() == 3
    assert mixing.mix_sources(docs.limit(0), (1,)).count() == 0


def test_languages_held_out(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").select("doc_id", "text", "lang")
    model = language.fit_languages(docs.where("doc_id % 4 != 2"))
    got = language.identify_languages(docs.where("doc_id % 4 = 2"), model).select("lang", "language.*").collect()
    assert np.mean([r.lang == r.lang_pred for r in got]) > 0.97
    assert np.mean([r.accepted for r in got]) > 0.98
    # made-up texts without a known language
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 + 3 = ?"), (4, "漢字仮名交文" * 20)], "doc_id bigint, text string")
    found = {r.doc_id: r.language for r in language.identify_languages(odd, model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and found[4].lang_pred != "und"
    assert not any(f.accepted for f in found.values())


def test_languages_without_labels(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id bigint, text string, lang string")
    assert language.identify_languages(docs, language.fit_languages(docs)).first().language.lang_pred == "und"


def test_urls(spark):
    rules = (urls.Rule("allow", "com"), urls.Rule("block", "example.com", "/en/"), urls.Rule("allow", "www.example.com", "/en/"))
    rows = [
        (1, "http://A.Example.com/en/1?x=://b", None),
        (2, "https://www.EXAMPLE.com/en/", None),
        (3, "https://notexample.com/en/", None),
        (4, "https://example.com#/en/", None),
        (5, None, None),
        (6, "no scheme/en/", None),
        (7, "x://é.Org/Ä/B/c/d/e/f#g", None),
    ]
    rows += [(100 + i, f"http://host.org/bad/{i}", False) for i in range(60)] + [(200 + i, f"http://host.org/good/{i}/", True) for i in range(60)]
    got = {r.page_id: r for r in urls.filter_urls(spark.createDataFrame(rows, "page_id bigint, url string, good boolean"), rules).collect()}
    assert len(got) == len(rows)
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(1, 8)] == [
        ("a.example.com", "/en/1", "example.com/en/"),
        ("www.example.com", "/en/", "www.example.com/en/"),
        ("notexample.com", "/en/", "com/"),
        ("example.com", "", None),
        ("", "", None),
        ("", "", None),
        ("é.org", "/Ä/B/c/d/e/f", None),
    ]
    assert (got[1].verdict, got[2].verdict) == ("block", "allow")
    assert {got[100 + i].verdict for i in range(60)} == {"block"} and got[100].template == "host.org/bad/*"
    assert {got[200 + i].verdict for i in range(60)} == {"allow"}


@pytest.mark.parametrize("link, rest", [("/", "/*"), ("?", "")])
def test_urls_of_a_host_with_steps_of_purity(spark, link, rest):
    """Each template is a little better than the one before; the worst stay blocked."""
    rows = [(1000 * k + i, f"http://host.org/part{k}{link}{i}", i < 10 * k) for k in range(2, 20) for i in range(200)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, good boolean")
    got = {r.template: r.verdict for r in urls.filter_urls(pages, ()).collect()}
    assert {got[f"host.org/part{k}{rest}"] for k in range(2, 9)} == {"block"}
    assert {got[f"host.org/part{k}{rest}"] for k in range(12, 20)} == {"allow"}


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((30, 16))
    rows = [(i, (centres[i % 30] + 0.3 * rng.standard_normal(16)).tolist()) for i in range(900)]
    rows += [(1000 + i, rows[0][1]) for i in range(40)]
    odd = [(2000, None), (2050, [0.0] * 16), (2100, [float("nan")] + [1.0] * 15), (2150, [None] + [1.0] * 15), (2200, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    got = collections.defaultdict(dict)
    for r in neighbours.nearest_vectors(table, F.col("vec_id") % 50 == 0, block_rows=400).collect():
        got[r.query_id][r["rank"]] = (r.vec_id, r.score)
    ids, points = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = []
    for q in np.flatnonzero(ids % 50 == 0):
        close = np.round(unit @ unit[q], 12)
        close[q] = -2
        best = ids[np.lexsort((ids, -close))[:5]].tolist()
        found = [got[ids[q]][k][0] for k in range(1, 6)]
        hits.append(len(set(best) & set(found)) / 5)
    assert np.mean(hits) >= 0.95
    assert [got[0][k][0] for k in range(1, 6)] == [1000, 1001, 1002, 1003, 1004]
    assert not any(i >= 2000 for i in got)


def test_pipeline_keeps_different_texts_with_missing_or_shared_ids(spark):
    # texts made up for the test
    rows = [(None, "one text"), (None, "another text"), (7, "a third text"), (7, "a fourth text"), (9, "one text"), (8, "one text"), (7, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    want = [(None, "another text"), (7, "a third text"), (7, "a fourth text"), (8, "one text"), (7, None), (None, None)]
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, want))


def test_pipeline_keeps_columns(spark):
    source = data_dir("sf0.001")
    docs = spark.read.parquet(source + "/documents.parquet")
    extra = [(10_000, None, None, None, None), (10_001, "", "en", "s", 0), (3, "repeated id", "en", None, 11)]
    docs = docs.unionByName(spark.createDataFrame(extra, docs.schema))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, source)
        assert kept.columns == docs.columns, name
        docs = kept.checkpoint()
        assert docs.count() > 150
    assert corpus_pipeline.STAGES[-1][1](spark, docs, source).count() >= docs.count()
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), source).count() == 0, name


def test_registered_results_of_the_given_documents(spark):
    """The queries' digests, splits and laws, worked out again from the tables."""
    root = data_dir("sf0.001")
    docs = {r.doc_id: r for r in spark.read.parquet(f"{root}/documents.parquet").collect()}

    def found(query):
        rows = query(spark, root).collect()
        assert {r.doc_id for r in rows} == set(docs)
        return rows

    for r in found(queries.document_languages):
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1
        assert r.lang_pred in {d.lang for d in docs.values()} | {"und"}
    shards = found(queries.document_shards)
    sizes = collections.Counter()
    for r in shards:
        raw = (docs[r.doc_id].text or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(raw) + 1, zlib.crc32(raw), "bytes", None)
        sizes[r.shard] += r["size"]
    largest = max(r["size"] * sum(o.text_crc32 == r.text_crc32 for o in shards) for r in shards)
    assert set(sizes) <= set(range(8)) and max(sizes.values()) <= max(largest, sum(sizes.values()) / 8 + largest)
    assert all(sorted(r.slot for r in shards if r.shard == s) == list(range(sum(r.shard == s for r in shards))) for s in sizes)
    for query in (queries.documents_without_repeated_lines, queries.documents_without_repeated_passages):
        for r in found(query):
            if not (r.n_dropped if "n_dropped" in r else r.n_removed):
                assert r.kept_sha256 == hashlib.sha256((docs[r.doc_id].text or "").encode()).hexdigest()
    words = sum(r["size"] for r in found(queries.mixed_sources))
    assert words == sum(len(re.findall(r"[^\x20\x09-\x0D]+", d.text or "")) for d in docs.values())
    prints = found(queries.document_fingerprints)
    same = collections.defaultdict(set)
    for r in prints:
        same[docs[r.doc_id].text].add(r.fingerprint)
    assert all(len(f) == 1 for f in same.values()) and all(r.n_chars == len(docs[r.doc_id].text or "") for r in prints)
    assert len({r.class_id for r in queries.near_duplicate_documents(spark, root).collect()}) <= len(same)


def test_registered_url_rules(spark, tmp_path):
    rows = [(1, "http://example.com/en/1"), (2, "http://www.example.com/en/1"), (3, "http://a.net/fr/2"), (4, "http://a.net/de/2"), (5, "http://b.example.com/de/")]
    spark.createDataFrame([(*r, "") for r in rows], "page_id bigint, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    spark.createDataFrame([(2, 0, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {r.page_id: (r.rule, r.verdict) for r in queries.filtered_pages(spark, str(tmp_path)).collect()}
    assert got[1] == ("example.com/en/", "block") and got[2] == ("www.example.com/en/", "allow")
    assert got[3] == ("net/fr/", "block") and got[4][0] is None and got[5] == ("com/", "allow")


def test_registered_nearest_vectors_equal_brute_force(spark):
    root = data_dir("sf0.001")
    rows = {r.vec_id: np.array(r.embedding, float) for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()}
    ids = np.array(sorted(rows))
    unit = np.stack([rows[i] / np.linalg.norm(rows[i]) for i in ids])
    got = collections.defaultdict(list)
    for r in queries.nearest_embeddings(spark, root).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    hits = []
    for q in ids[ids % 50 == 0]:
        close = unit @ unit[np.searchsorted(ids, q)]
        close[np.searchsorted(ids, q)] = -2
        hits.append(len(set(ids[np.argsort(-close, kind="stable")[:5]]) & set(got[q])) / 5)
    assert np.mean(hits) >= 0.9
