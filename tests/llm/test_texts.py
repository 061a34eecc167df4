"""Operators on documents, compared with plain versions on small invented texts."""

import collections
import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidings.llm import cuckoo, fingerprints, lines, near_duplicates, packing, queries, sharding, substrings, suffixes

# made-up words for invented texts
WORDS = [a + b for a in "ka lo mi nu pe ra so ti vu we".split() for b in "ban der fil gor hem jin".split()]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


LONG = prose(1, 300)
# null, empty, blank, short, repeated, long, non-ASCII and near-copied texts, made up for the tests
ODD = [
    (1, None),
    (2, ""),
    (3, "  \n\t "),
    (4, "ok"),
    (5, "ok"),
    (6, LONG),
    (7, LONG),
    (8, LONG.replace("banana", "x") + " and a new end of it"),
    (9, "é" * 30 + " ñandú 日本 " + LONG[200:900]),
    (10, prose(2, 5000)),
    (11, "\n".join([prose(3, 12), prose(4, 12), "tail"])),
    (12, LONG[:400] + prose(5, 60)),
]


def as_dict(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_packing_round_trip(spark, documents):
    docs = documents(ODD + [(4, "ok")])
    path = queries.default_tokenizer()
    pieces = packing.pack_documents(docs, path, capacity=64).collect()
    texts = dict(ODD)
    by_doc = collections.defaultdict(list)
    for p in pieces:
        ids = np.array([*packing.token_ids(path, texts[p.doc_id] or ""), 0], "<u4")
        assert p.doc_tokens == len(ids)
        assert p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes())
        by_doc[p.doc_id].append(p)
    for doc_id, found in by_doc.items():
        copies = 2 if doc_id == 4 else 1
        assert sum(p.length for p in found) == copies * found[0].doc_tokens
    assert set(by_doc) == set(texts)
    by_sequence = collections.defaultdict(list)
    for p in pieces:
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64


def test_encoder_equals_tokenizers_library(monkeypatch):
    tokenizers = pytest.importorskip("tokenizers")
    monkeypatch.setenv("TOKENIZERS_PARALLELISM", "false")
    path = queries.default_tokenizer()
    whole = tokenizers.Tokenizer.from_file(path)
    odd = ["it's  a \n\n b\t c ", "½ x² ٣ \u200b \x85 z", "a <|endoftext|>b<|endoftext|>", "<|endoftext", "x" + " " * 1_000_000 + "y\n", "\n" * 120_000]
    for text in [t or "" for _, t in ODD] + odd:
        assert whole.encode(text, add_special_tokens=False).ids == packing.token_ids(path, text)


def test_packing_balances_cost_and_wastes_little():
    rng = random.Random(3)
    lengths = [rng.randint(1, 900) for _ in range(500)]
    placed = packing.assign(lengths, 1024)
    assert max(p[3] for p in placed) + 1 == -(-sum(lengths) // 1024)
    assert packing.assign([], 1024) == []


def test_shards_keep_copies_together(documents):
    rows = ODD + [(20 + i, "copied many times") for i in range(30)]
    got = as_dict(sharding.shard_documents(documents(rows), shards=3, rows_per_part=4))
    assert len(got) == len(rows)
    shards = collections.defaultdict(list)
    for doc_id, text in rows:
        size = len((text or "").encode())
        assert (got[doc_id]["size"], got[doc_id].text_crc32) == (size + 1, zlib.crc32((text or "").encode()))
        shards[got[doc_id].shard].append(got[doc_id].slot)
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    for text in {t for _, t in rows}:
        assert len({got[i].shard for i, t in rows if t == text}) == 1
    assert got[1].shard == got[2].shard


def test_schedule_places_largest_first():
    rng = random.Random(1)
    for sizes, shards in [([5, 9, 5, 1, 4], 2), ([rng.randint(1, 100) for _ in range(200)], 4)]:
        want = [0] * shards
        for size in sorted(sizes, reverse=True):
            want[want.index(min(want))] += size
        loads = [0] * shards
        for size, shard in zip(sizes, sharding.schedule(sizes, shards), strict=True):
            loads[shard] += size
        assert sorted(loads) == sorted(want)


def expected_lines(rows, min_docs, min_chars):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})

    holders = collections.defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = {}
    for doc_id, text in rows:
        parts = (text or "").split("\n")
        kept = [p for p in parts if len(key(p)) < min_chars or len(holders[key(p)]) < min_docs or doc_id == max(holders[key(p)])]
        out[doc_id] = (len(parts), len(parts) - len(kept), "\n".join(kept))
    return out


def test_line_dedup_equals_plain_version(documents):
    line, accented = "This Line is found in Many documents, again", "Élan " * 9
    rows = ODD + [(30 + i, f"own {i}\n \t{line.upper() if i % 2 else line} \r\n{line}\n{accented}") for i in range(6)]
    rows += [(50 + i, accented.replace("É", "é") + "\n") for i in range(3)]
    got = as_dict(lines.dedup_lines(documents(rows)))
    assert {i: (r.n_lines, r.n_dropped, r.kept) for i, r in got.items()} == expected_lines(rows, 5, 40)
    assert got[30].n_dropped == 3 and got[30].row.row == "extra"


@pytest.mark.parametrize("sent_shards", [128, 0])
def test_line_dedup_is_reversible(documents, monkeypatch, sent_shards):
    """Documents that come and go leave the index as it was, with few shards and with many."""
    monkeypatch.setattr(lines, "SENT_SHARDS", sent_shards)
    monkeypatch.setattr(lines, "SHARD_KEYS", 8)
    monkeypatch.setattr(lines, "PART_LINES", 20)
    shared = [f"line {j} of more than forty characters for this test" for j in range(60)]
    rows = [(i, "\n".join(shared[j] for j in range(60) if (i * 7 + j) % (2 + j % 9) == 0)) for i in range(30)]
    old, new = rows[:20], rows[20:]

    def found(index, docs):
        return {i: (r.n_dropped, r.kept) for i, r in as_dict(lines.drop_lines(documents(docs), index)).items()}

    first = lines.index_lines(documents(old))
    assert first.shards > 1
    grown = lines.update_index(first, documents(new), documents([]))
    assert found(grown, rows) == {i: r[1:] for i, r in expected_lines(rows, 5, 40).items()}
    back = lines.update_index(grown, documents([]), documents(new))
    assert found(back, old) == found(first, old) == {i: r[1:] for i, r in expected_lines(old, 5, 40).items()}
    assert sorted(back.repeated.collect()) == sorted(first.repeated.collect())
    # keys that are no longer repeated have left the filters
    gone = grown.repeated.join(back.repeated, ["a", "b"], "left_anti").toPandas()
    left = {f.shard: cuckoo.CuckooFilter.load(f["filter"]) for f in back.filters.collect()}
    places = gone["b"].to_numpy() >> 16 & first.shards - 1
    still = [left[s].contains(gone["a"].to_numpy()[places == s], gone["b"].to_numpy()[places == s]).sum() for s in set(places)]
    assert len(gone) > 0 and sum(still) == 0


def test_cuckoo_filter_finds_all_and_few_others():
    rng = np.random.default_rng(0)
    a, b = rng.integers(-(2**63), 2**63 - 1, (2, 5000))
    made = cuckoo.CuckooFilter.of(a[:4000], b[:4000])
    assert made.contains(a[:4000], b[:4000]).all()
    assert made.contains(a[4000:], b[4000:]).mean() < 0.01


def expected_passages(rows, length):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        grams = [raw[p : p + length] for p in range(len(raw) - length + 1)]
        for p, gram in enumerate(grams):
            if gram in seen:
                gone[p : p + length] = True
        seen.update(grams)
        spans = int((gone & ~np.append(False, gone[:-1])).sum()) if len(raw) else 0
        out[doc_id] = (len(raw), int(gone.sum()), spans, bytes(b for b, g in zip(raw, gone) if not g))
    return out


@pytest.mark.parametrize("least_crowd", [50, 2])
def test_passage_removal_equals_plain_version(documents, monkeypatch, least_crowd):
    monkeypatch.setattr(substrings, "LEAST_CROWD", least_crowd)
    monkeypatch.setattr(substrings, "SAMPLED", 1)
    monkeypatch.setattr(substrings, "CROWD_SHARE", 0)
    rows = ODD + [(40 + i, prose(40 + i, 20) + LONG[100 * i : 100 * i + 50 + i] + "z" * 40 * i) for i in range(6)]
    got = as_dict(substrings.remove_repeated_passages(documents(rows)))
    assert {i: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for i, r in got.items()} == expected_passages(rows, 50)


def test_one_phrase_in_very_many_surroundings_stays(spark):
    """Each text holds a common phrase of 20 bytes, and no 50 bytes that another has."""
    texts = spark.range(150_000).select(
        F.col("id").alias("doc_id"), F.concat(F.sha1(F.col("id").cast("string")), F.lit(" the common phrase is "), F.md5(F.col("id").cast("string"))).alias("text")
    )
    assert substrings.remove_repeated_passages(texts).where("n_removed > 0").count() == 0


def test_suffix_groups_are_those_of_equal_prefixes():
    rng = np.random.default_rng(1)
    text = np.concatenate([rng.integers(97, 99, 400), np.full(100, 97), rng.integers(97, 99, 50), np.full(100, 97)]).astype(np.uint8)
    starts = np.arange(len(text) - 49)
    groups = suffixes.suffix_groups(text, starts, 50)
    strings = [text[s : s + 50].tobytes() for s in starts]
    assert len(set(zip(groups.tolist(), strings))) == len(set(groups.tolist())) == len(set(strings))


def test_near_duplicates_equal_plain_version(documents):
    edited = LONG.split()
    rows = ODD + [(60 + i, " ".join(edited[: 20 * i] + ["changed"] + edited[20 * i + 1 :])) for i in range(8)]
    rows += [(80 + i, prose(9, 40) + " " + prose(100 + i, 30)) for i in range(5)]
    bags = {}
    for i, text in rows:
        words = (text or "").split()
        bags[i] = collections.Counter(tuple(words[j : j + 5]) for j in range(max(len(words) - 4, 1))) if words else None
    want = {i: i for i in bags}
    for i in bags:
        for j in bags:
            if i < j and bags[i] and bags[j]:
                common = sum((bags[i] & bags[j]).values())
                if common >= 0.8 * (sum(bags[i].values()) + sum(bags[j].values()) - common):
                    low, high = sorted((want[i], want[j]))
                    want = {k: low if v == high else v for k, v in want.items()}
    got = as_dict(near_duplicates.near_duplicates(documents(rows)))
    assert {i: r.class_id for i, r in got.items()} == want


@pytest.mark.parametrize("block", [500, 10])
def test_near_duplicates_find_the_one_similar_text(documents, monkeypatch, block):
    """Every text is 0.82 like the first one and less than 0.8 like most others."""
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    words = prose(11, 400).split()
    rows = []
    for i in range(41):
        places = random.Random(i).sample(range(10, 390, 10), 5 if i else 3)
        edited = {p + i % 5 if i else p: f"edit{i}" for p in places}
        rows.append((i, " ".join(edited.get(j, w) for j, w in enumerate(words))))
    got = as_dict(near_duplicates.near_duplicates(documents(rows)))
    assert {r.class_id for r in got.values()} == {0}


def test_near_duplicates_of_a_text_without_id(documents):
    rows = [(None, LONG), (1, LONG), (2, LONG), (3, LONG + " end")]
    got = as_dict(near_duplicates.near_duplicates(documents(rows)))
    assert {i: r.class_id for i, r in got.items()} == {None: 1, 1: 1, 2: 1, 3: 1}


def test_signature_agreement_is_weighted_jaccard():
    import pyarrow as pa

    from tidings.llm.shingles import bag_similarity, shingle_bags

    # another repeated phrase in each text, so the estimates are independent
    one = [" ".join([f"a{i} b{i} c{i} d{i} e{i}"] * 3 + [prose(i, 80)]) for i in range(200)]
    other = [" ".join([t[: t.index(" a", 1)]] * 9 + [" ".join(t.split()[15:])]) for t in one]
    bags = shingle_bags(pa.array(one)), shingle_bags(pa.array(other))
    agree = (near_duplicates.earliest_points(bags[0]) == near_duplicates.earliest_points(bags[1])).mean()
    assert abs(agree - bag_similarity(*bags).mean()) < 0.01


def test_fingerprints_of_edited_texts(documents):
    got = as_dict(fingerprints.edited_fingerprints(documents(ODD)))
    for (doc_id, text), (_, after) in zip(ODD, ODD[1:] + ODD[:1]):
        text, after = text or "", after or ""
        n = len(text) // 4
        edited = text[: len(text) - n] + after[:n]
        assert (got[doc_id].n_chars, got[doc_id].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert got[6].fingerprint == got[7].fingerprint and got[6].near_next == 1.0
    assert 0 < got[10].near_edited < 1


def test_fingerprint_agreement_is_generalised_jaccard(documents):
    rows = [(i, " ".join([f"{w}{i // 2}" for w in prose(i // 2, 60).split()] + [f"again{i // 2} " * (1 + 8 * (i % 2))])) for i in range(600)]
    got = as_dict(fingerprints.fingerprints(documents(rows), ["doc_id"]))
    want, agree = [], []
    for i in range(0, 600, 2):
        a, b = (collections.Counter(rows[j][1].split()) for j in (i, i + 1))
        want.append(sum((a & b).values()) / sum((a | b).values()))
        x, y = got[i].fingerprint, got[i + 1].fingerprint
        agree.append(np.mean([x[k : k + 5] == y[k : k + 5] for k in range(0, len(x), 5)]))
    assert abs(np.mean(want) - np.mean(agree)) < 0.02


@pytest.mark.parametrize("one, other", [("w", "w " * 9), ("a b", "a " * 30 + "b"), ("a a a b", "a b b b")])
def test_fingerprint_agreement_of_texts_that_differ_in_counts(documents, one, other):
    rows = [(2 * i + j, " ".join(f"{w}{i}" for w in text.split())) for i in range(400) for j, text in enumerate((one, other))]
    got = as_dict(fingerprints.fingerprints(documents(rows), ["doc_id"]))
    a, b = collections.Counter(one.split()), collections.Counter(other.split())
    agree = [
        np.mean([got[2 * i].fingerprint[k : k + 5] == got[2 * i + 1].fingerprint[k : k + 5] for k in range(0, len(got[0].fingerprint), 5)])
        for i in range(400)
    ]
    assert abs(np.mean(agree) - sum((a & b).values()) / sum((a | b).values())) < 0.02


@pytest.mark.parametrize(
    "operator",
    [
        lambda d: packing.pack_documents(d, queries.default_tokenizer()),
        sharding.shard_documents,
        lines.dedup_lines,
        substrings.remove_repeated_passages,
        near_duplicates.near_duplicates,
        fingerprints.edited_fingerprints,
    ],
)
def test_empty_table(documents, operator):
    assert operator(documents([])).count() == 0
