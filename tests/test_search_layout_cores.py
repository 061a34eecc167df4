import collections
import datetime as dt
import glob
import math
import random
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.helpers import posted, raw_posts
from tidings.operators.graph import core_numbers
from tidings.operators.posts import flatten_posts
from tidings.plans.graph import user_core_numbers, user_core_numbers_job
from tidings.plans.layout import store_by_day_and_author, tweets_by_day_and_author_job
from tidings.plans.publish import clean_posts
from tidings.plans.search import SEARCHES, build_index, search_texts
from tidings.sources.tables import read_raw_posts, read_table


def plain_search(posts, speeches, searches, k=20):
    """Score every text for every search."""
    texts = [(0, r.tweet_id, None, r.full_text) for r in posts if r.kind != "retweet"]
    speeches = sorted(set(speeches), key=lambda r: (r.title, r.date is not None, r.date or "", r.contents, str(r)))
    texts += [(1, i, r.title, r.contents) for i, r in enumerate(speeches)]
    bags = []
    for source, i, title, text in texts:
        pieces = (re.sub(r"^[\W_]+|[\W_]+$", "", w.lower()) for w in (text or "").split())
        bag = collections.Counter(w for w in pieces if w)
        if bag:
            bags.append((source, i, title, bag, bag.total()))
    held, mean = collections.Counter(w for b in bags for w in b[3]), sum(b[4] for b in bags) / len(bags)
    out = []
    for search in searches:
        found = []
        for source, i, title, bag, length in bags:
            score = sum(
                math.log(1 + (len(bags) - held[w] + 0.5) / (held[w] + 0.5)) * 2.2 * bag[w] / (bag[w] + 0.3 + 0.9 * length / mean)
                for w in {w.strip("#") for w in search.lower().split()} & set(bag)
            )
            if round(score, 6) > 0:
                found.append((-round(score, 6), source, i, title))
        for rank, (score, source, i, title) in enumerate(sorted(found)[:k], 1):
            out.append((search, rank, ("post", "speech")[source], None if source else i, title, -score))
    return sorted(out)


def test_search_equals_scoring_every_text(spark, tmp_out):
    root = data_dir("sf0.001")
    posts, speeches = clean_posts(read_raw_posts(spark, root)), read_table(spark, root, "speeches")
    build_index(posts, speeches, tmp_out)
    searches = [*SEARCHES, "the #inflation", "nosuchword", ""]
    got = sorted(map(tuple, search_texts(spark, tmp_out, searches).collect()))
    want = plain_search(posts.collect(), speeches.collect(), searches)
    assert [r[:5] for r in got] == [r[:5] for r in want]
    assert all(abs(g[5] - w[5]) < 2e-6 for g, w in zip(got, want))


def test_a_search_reads_only_its_words(spark, tmp_out):
    posts = spark.createDataFrame([(i, "original", f"word{i} common") for i in range(300)], "tweet_id bigint, kind string, full_text string")
    speeches = spark.createDataFrame([], "date string, title string, contents string")
    build_index(posts, speeches, tmp_out)
    found = search_texts(spark, tmp_out, ["word7"])
    assert [(r["rank"], r.tweet_id) for r in found.collect()] == [(1, 7)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "word#" in line]
    assert scans and all("(folder#" in line.split("PartitionFilters")[1] and "EqualTo(word,word7)" in line for line in scans)


def blocks_opened(path, column, values):
    """Average share of row groups that may hold one of ``values``."""
    groups = []
    for file in glob.glob(f"{path}/*.parquet"):
        meta = pq.ParquetFile(file).metadata
        place = meta.schema.names.index(column)
        groups += [meta.row_group(i).column(place).statistics for i in range(meta.num_row_groups)]
    spans = [(s.min, s.max) for s in groups if s.has_min_max]
    return len(groups), sum(sum(a <= v <= b for a, b in spans) for v in values) / len(values) / len(groups)


def test_layout_lets_a_reader_skip(spark, tmp_out):
    raw = read_raw_posts(spark, data_dir("sf0.01"))
    path = store_by_day_and_author(raw, tmp_out, rows_per_file=60)
    stored = spark.read.parquet(path)
    for column in ("day", "user_id"):
        values = [r[0] for r in stored.select(column).distinct().collect() if r[0] is not None]
        blocks, share = blocks_opened(path, column, values)
        assert blocks >= 64 and share <= 0.25, (column, blocks, share)


def test_layout_changes_no_row(spark, tmp_out):
    raw = read_raw_posts(spark, data_dir("sf0.001"))
    got = tweets_by_day_and_author_job(spark, data_dir("sf0.001"), tmp_out)
    flat = flatten_posts(raw)
    assert got.count() == flat.count()
    assert got.drop("day").exceptAll(flat).count() == flat.exceptAll(got.drop("day")).count() == 0
    assert got.where(F.col("day").isNull() & F.col("tweet_created_at").rlike("^[A-Z].* [+]0000 20")).count() == 0
    assert spark.read.parquet(store_by_day_and_author(raw.limit(0), tmp_out)).count() == 0


def plain_cores(pairs):
    """Peel off nodes with few neighbours, k by k."""
    near = collections.defaultdict(set)
    for a, b in pairs:
        if a is not None and b is not None and a != b:
            near[a].add(b)
            near[b].add(a)
    left, core, k = {a: set(b) for a, b in near.items()}, {}, 0
    while left:
        k += 1
        while low := [a for a in left if len(left[a]) < k]:
            for a in low:
                core[a] = k - 1
                for b in left.pop(a):
                    if b in left:
                        left[b].discard(a)
    return {a: (len(near[a]), core[a]) for a in near}


def test_cores_equal_peeling(spark):
    rng = random.Random(9)
    pairs = [(rng.randrange(60), rng.randrange(60)) for _ in range(150)] + [(a, b) for a in range(100, 109) for b in range(100, a)]
    pairs += [(500, i) for i in range(100)] + [(i, i + 1) for i in range(600, 640)] + [(1, None), (None, 2), (7, 7), (900, 900)]
    got = core_numbers(spark.createDataFrame(pairs, "src bigint, dst bigint")).collect()
    assert {r.node: (r.n_neighbours, r.core_number) for r in got} == plain_cores(pairs)


def test_cores_of_users(spark):
    day = posted(dt.date(2021, 1, 4))
    rows = [
        {"id": 1, "created_at": day, "user": {"id": 1}, "retweeted_status": {"user": {"id": 2}}, "quoted_status": {"user": {"id": 3}}},
        {"id": 2, "user": {"id": 2}, "quoted_status": {"user": {"id": 3}}},
        {"id": 2, "user": {"id": 2}, "quoted_status": {"user": {"id": 3}}},
        {"user": {"id": 4}, "quoted_status": {"user": {"id": 3}}},
        {"id": 3, "user": {"id": 3}, "retweeted_status": {"user": {"id": 3}}},
        {"id": 4, "user": {"id": 5}, "retweeted_status": {"user": {"id": 1}}},
    ]
    assert sorted(map(tuple, user_core_numbers(raw_posts(spark, rows)).collect())) == [(1, 3, 2), (2, 2, 2), (3, 2, 2), (5, 1, 1)]
    root = data_dir("sf0.001")
    pairs = []
    for t in ("tweet_raw", "theme_tweets"):
        for r in read_raw_posts(spark, root, t).where("id IS NOT NULL").select("user.id", "retweeted_status.user.id", "quoted_status.user.id").collect():
            pairs += [(r[0], r[1]), (r[0], r[2])]
    assert {r.user_id: (r.n_neighbours, r.core_number) for r in user_core_numbers_job(spark, root).collect()} == plain_cores(pairs)
