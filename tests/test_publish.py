"""Clean posts, message spread, audience words, the refresh from source files
and the audit, on a few made-up posts."""

import datetime as dt
import json

import pytest

from tidings.operators.quality import QualityGateError
from tidings.plans.audit import audit_stored_tables
from tidings.plans.publish import audience_backgrounds, clean_posts, message_spread
from tidings.plans.refresh import refresh_from_files
from tidings.sources.files import scan_parquet, sink_parquet
from tidings.streaming.jobs import STREAM_POST_SCHEMA


def user(id, **fields):
    return {"id": id, **fields}


def retweet(id, time, by, text="Rates &amp; more", whole=None):
    """A retweet of account 9, made up for the tests."""
    original = {"text": text, "extended_tweet": whole and {"full_text": whole}, "user": user(9)}
    return {"id": id, "created_at": time, "lang": " EN", "text": "RT @nine: Rat…", "user": user(by), "retweeted_status": original, "source_file": "a"}


def posts(spark, rows):
    return spark.createDataFrame(rows, STREAM_POST_SCHEMA)


def at(hour, minute=0):
    return f"Mon Jan 11 {hour:02}:{minute:02}:00 +0000 2021"


def test_clean_posts_take_the_last_delivery_and_the_whole_text(spark, tmp_out):
    rows = [
        retweet(1, at(9), 2, "cut…", "&lt;b&gt; &amp;lt;  rates\n"),
        {"id": 2, "created_at": "2021-01-13T23:30:00Z", "lang": "de", "text": "old", "source_file": "a"},
        {"id": 2, "created_at": "2021-01-13T23:30:00Z", "lang": "de", "text": "new", "source_file": "b"},
        {"id": 3, "created_at": "someday", "text": None, "quoted_status": {"text": "q", "user": user(4)}, "source_file": "a"},
        {"id": None, "text": "no post", "source_file": "z"},
    ]
    clean = clean_posts(posts(spark, rows))
    stored = spark.read.parquet(sink_parquet(clean, tmp_out, "clean", partition_by="day")).select(*clean.columns)
    got = {r.tweet_id: (r.posted_at, r.day, r.lang, r.kind, r.full_text, r.retweeted_user_id, r.quoted_user_id) for r in stored.collect()}
    assert got == {
        1: (dt.datetime(2021, 1, 11, 9), dt.date(2021, 1, 11), "en", "retweet", "<b> &lt; rates", 9, None),
        2: (dt.datetime(2021, 1, 13, 23, 30), dt.date(2021, 1, 13), "de", "original", "new", None, None),
        3: (None, None, None, "quote", None, None, 4),
    }


def test_half_of_the_retweets_is_rounded_up_and_may_fall_on_a_later_day(spark):
    rows = [
        retweet(1, at(9), 2),
        retweet(1, at(8), 2),
        retweet(2, at(10), 2),
        retweet(3, "Wed Jan 13 08:00:00 +0000 2021", 3),
        retweet(4, "Wed Jan 13 08:00:00 +0000 2021", 4),
        retweet(5, "Thu Jan 14 08:00:00 +0000 2021", 5),
        retweet(6, "someday", 5),
        retweet(7, "someday", 5, text="other"),
    ]
    got = {r.full_text: r[2:] for r in message_spread(posts(spark, rows)).collect()}
    assert got == {
        "Rates &amp; more": (6, 4, dt.datetime(2021, 1, 11, 8), dt.datetime(2021, 1, 14, 8), 48 * 60.0),
        "other": (1, 1, None, None, None),
    }


def test_audience_words_count_each_user_once(spark):
    rows = [
        {"id": 1, "created_at": at(9), "user": user(1, description="Bank bank THE analyst", verified=True, followers_count=10)},
        {"id": 1, "created_at": at(9), "user": user(1, description="Bank bank THE analyst", verified=True, followers_count=10)},
        {"id": 2, "created_at": at(9), "user": user(2, description=" "), "quoted_status": {"user": user(3, description="the bank")}},
    ]
    stops = spark.createDataFrame([("the",)], "word string")
    got = {r.word: r[1:] for r in audience_backgrounds(posts(spark, rows), stops).collect()}
    assert got == {"bank": (2, 0.5, 10, 1, 1), "analyst": (1, 1.0, 10, 1, 1)}


@pytest.fixture()
def refreshed(spark, tmp_path):
    folder = tmp_path / "posts"
    folder.mkdir()
    lines = [{k: v for k, v in retweet(i, at(9), 2).items() if k != "source_file"} | {"lang": "en", "text": "rates rise"} for i in (1, 2)]
    (folder / "drop.json").write_text("\n".join([*map(json.dumps, lines), '{"id":']), encoding="utf-8")
    (tmp_path / "decisions.csv").write_text("date,type\n2021-01-11,Monetary Policy Decision\n", encoding="utf-8")
    (tmp_path / "speeches.csv").write_text('date|speakers|contents\n2021-01-12|""|"a|b\nc"\n2021-01-13|"A, B"|d\n', encoding="utf-8")
    stops = spark.createDataFrame([("rise",)], "word string")
    out = str(tmp_path / "tables")
    files = [str(folder), str(tmp_path / "decisions.csv"), str(tmp_path / "speeches.csv")]
    return out, {(r.table_name, r.column_name): r[2:] for r in refresh_from_files(spark, *files, stops, out).collect()}


def test_refresh_analyses_the_tables_it_stored(spark, refreshed):
    out, columns = refreshed
    assert len(columns) == 27
    assert columns["Tweets", "tweet_id"] == (3, 2, 2)
    assert columns["Events", "speakers"] == (3, 1, 1)
    assert [tuple(r) for r in scan_parquet(spark, out, "TopWords").collect()] == [(1, "rates", 2)]
    assert [tuple(r) for r in scan_parquet(spark, out, "Timeline").collect()] == [(dt.date(2021, 1, 11), 2, 1, True)]


def test_audit_counts_faults_and_fails_after_writing_the_report(spark, refreshed, tmp_path):
    tables, report = refreshed[0], str(tmp_path / "report")
    spark.createDataFrame([(5, 77)], "tweet_id bigint, user_id bigint").write.mode("append").parquet(f"{tables}/Tweets")
    with pytest.raises(QualityGateError):
        audit_stored_tables(spark, tables, report)
    bad = {(r.check_name, r.column_name): r.n_bad for r in scan_parquet(spark, report, "audit_report").collect() if not r.passed}
    assert bad == {("valid_id", "tweet_id"): 1, ("valid_id", "user_id"): 1, ("known_user", "user_id"): 1}


def test_audit_of_an_empty_folder_reports_every_column_missing(spark, tmp_path):
    report = audit_stored_tables(spark, str(tmp_path / "none"), str(tmp_path / "report"), raise_on_failure=False)
    assert {r.check_name for r in report.collect() if not r.passed} == {"required_column"}
    assert report.where("not passed").count() == 20
