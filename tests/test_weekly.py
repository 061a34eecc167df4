import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.helpers import posted, raw_posts
from tidings.plans import deletions, weekly
from tidings.plans.etl import build_users
from tidings.plans.merges import merge_users, merge_users_upsert_job
from tidings.sources.tables import read_table


def rows(df):
    return sorted(map(repr, df.collect()))


def drops(spark, scale, weeks):
    """The last ``weeks`` drops, so that raw posts and raw lines take part."""
    root = data_dir(scale)
    tables = [read_table(spark, root, t) for t in ("tweet_raw", "tweet_lines", "stop_words")]
    names = tables[0].select(F.col("source_file").substr(6, 10)).distinct().collect() + tables[1].select(F.regexp_extract("file_name", r"(\d{4}-\d\d-\d\d)/[^/]*$", 1)).distinct().collect()
    since = sorted({r[0] for r in names})[-weeks]
    return tables[0].where(F.col("source_file").substr(6, 10) >= since), tables[1], tables[2]


def test_users_after_all_drops_equal_the_upsert(spark, tmp_out):
    posts, lines, stops = drops(spark, "sf0.001", 2)
    posts.write.parquet(f"{tmp_out}/in/tweet_raw.parquet")
    lines.write.parquet(f"{tmp_out}/in/tweet_lines.parquet")
    weekly.weekly_update(spark, posts, lines, stops, f"{tmp_out}/out")
    assert rows(weekly.current_state(spark, f"{tmp_out}/out")["Users"]) == rows(merge_users_upsert_job(spark, f"{tmp_out}/in"))


def test_drops_may_lack_fields_or_bring_new_ones(spark, tmp_out):
    stops = spark.createDataFrame([("the",)], "word string")
    schema = "id int, created_at string, lang string, text string, mood string, user struct<id: bigint, age: int>"
    first = spark.createDataFrame([(1, posted(dt.date(2021, 1, 4)), "en", "the rate", "calm", (7, 50))], schema)
    weekly.add_drop(spark, tmp_out, dt.date(2021, 1, 4), stops, first)
    weekly.add_drop(spark, tmp_out, dt.date(2021, 1, 11), stops, first.limit(0))
    weekly.add_drop(spark, tmp_out, dt.date(2021, 1, 18), stops, spark.createDataFrame([(2,)], "id bigint"))
    log = [tuple(r)[1:] for r in weekly.finished_drops(spark, tmp_out)]
    assert log == [(dt.date(2021, 1, 4), 1, 1, 1, "rate", 1, dt.date(2021, 1, 4), 1), (dt.date(2021, 1, 18), 1, 2, 1, "rate", 1, dt.date(2021, 1, 4), 1)]
    assert sorted(r.tweet_id for r in weekly.current_state(spark, tmp_out)["Tweets"].collect()) == [1, 2]


def made_up_drops(spark):
    """Four drops, one without a date, with a post delivered twice, and posts without id, text, time or author."""
    first, second = dt.date(2021, 1, 4), dt.date(2021, 1, 11)
    person = {"id": 7, "screen_name": "a", "followers_count": 1}
    rate = {"created_at": posted(first), "lang": "en", "text": "the rate", "user": person}
    posts = raw_posts(spark, [
        {"id": 1, **rate},
        {"id": 1, **rate},
        {"id": None, "lang": "en", "text": None, "source_file": "drop/undated.json"},
        {"id": 2, "created_at": posted(second), "lang": "en", "text": "bank bank bank", "user": {**person, "screen_name": "b"}, "source_file": "drop/2021-01-11/a.json"},
        {"id": 3, "created_at": "never", "lang": "fr", "text": "taux", "quoted_status": {"user": {"id": 8}}, "source_file": "drop/2021-01-18/a.json"},
    ])
    lines = spark.createDataFrame([("drop/2021-01-25/a.json", 1, '{"delete": {"status": {"id": 1}}}')], "file_name string, line_no long, line string")
    return posts, lines, spark.createDataFrame([("the",)], "word string")


MADE_UP_LOG = [
    (None, 1, 1, 0, None, None, None, None),
    (dt.date(2021, 1, 4), 2, 3, 1, "rate", 2, dt.date(2021, 1, 4), 2),
    (dt.date(2021, 1, 11), 1, 4, 1, "bank", 3, dt.date(2021, 1, 4), 2),
    (dt.date(2021, 1, 18), 1, 5, 2, "bank", 3, dt.date(2021, 1, 4), 2),
]


def test_due_drops_update_each_table_once(spark, tmp_out, monkeypatch):
    posts, lines, stops = made_up_drops(spark)
    merges = []
    monkeypatch.setattr(weekly, "merge_users", lambda *a, **k: merges.append(merge_users(*a, **k)))
    weekly.weekly_update(spark, posts, lines, stops, tmp_out)
    assert len(merges) == 1
    assert [tuple(r)[1:] for r in weekly.finished_drops(spark, tmp_out)] == MADE_UP_LOG


def test_log_is_the_same_in_parts_and_after_a_late_stop(spark, tmp_out, monkeypatch):
    posts, lines, stops = made_up_drops(spark)
    weekly.weekly_update(spark, posts, lines, stops, tmp_out, most=2)

    def stop(*_):
        raise RuntimeError("stopped")

    # users are merged by then, and the log isn't written
    monkeypatch.setattr(weekly, "live_rows", stop)
    with pytest.raises(RuntimeError):
        weekly.weekly_update(spark, posts, lines, stops, tmp_out)
    monkeypatch.undo()
    weekly.weekly_update(spark, posts, lines, stops, tmp_out)
    assert [tuple(r)[1:] for r in weekly.finished_drops(spark, tmp_out)] == MADE_UP_LOG
    state = weekly.current_state(spark, tmp_out)
    assert sorted((r.user_id, r.user_screen_name) for r in state["Users"].collect()) == [(7, "b"), (8, None)]
    assert sorted((r.word, r.n) for r in state["WordCounts"].collect()) == [("bank", 3), ("rate", 2)]
    assert state["Tweets"].count() == 5


def test_deletions_read_the_records_few_times_and_keep_odd_rows(spark, tmp_out, monkeypatch):
    day, later = dt.date(2021, 1, 4), dt.date(2021, 1, 7)
    person, other = {"id": 7, "screen_name": "a"}, {"id": 8, "screen_name": "b"}
    # made-up posts: one delivered twice, one without id, one without text and time
    made_up = raw_posts(spark, [
        {"id": 1, "created_at": posted(day), "lang": "en", "text": "rate up", "user": person},
        {"id": 1, "created_at": posted(day), "lang": "en", "text": "rate up", "user": person},
        {"id": None, "created_at": posted(day), "lang": "en", "text": "rate the", "user": {**person, "screen_name": "c"}},
        {"id": 2, "created_at": posted(later), "lang": "fr", "text": "taux", "user": other, "quoted_status": {"user": person}},
        {"id": 3, "lang": "en", "user": {"id": None}},
    ])
    made_up.write.parquet(f"{tmp_out}/raw")
    raw = spark.read.schema(made_up.schema).parquet(f"{tmp_out}/raw")
    gone = spark.createDataFrame([(1,), (1,), (3,), (99,), (None,)], "tweet_id bigint")
    stops = spark.createDataFrame([("the",)], "word string")
    deletions.store_tables(raw, stops, f"{tmp_out}/tables")
    reads = []

    def spied(name, function):
        def call(rows, *args, **kwargs):
            reads.extend([name] * any("/raw/" in f for f in rows.inputFiles()))
            return function(rows, *args, **kwargs)
        monkeypatch.setattr(deletions, name, call)

    for name in ("profile_snapshots", "build_users", "english", "with_post_time"):
        spied(name, getattr(deletions, name))
    report = {r.table_name: tuple(r)[1:] for r in deletions.honour_deletions(spark, f"{tmp_out}/tables", raw, gone, stops).collect()}
    # once for the records left in each of users, words and days, never for the deleted ones
    assert sorted(reads) == ["build_users", "english", "with_post_time"]
    assert report == {"Users": (2, 2, 0), "WordCounts": (2, 1, 1), "DailyCounts": (4, 4, 1), "Tweets": (5, 2, 0)}
