"""Hand-written raw posts (made up for these tests) through the JSON reader,
the ETL, word counts, the timeline and the quality checks."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidings.operators.quality import QualityGateError, check_id_columns, enforce, gate_report, check_required_columns
from tidings.plans.calendar import decision_dates
from tidings.plans.etl import build_users
from tidings.operators.posts import flatten_posts
from tidings.schemas import REQUIRED_COLUMNS
from tidings.sources.files import scan_delimited, scan_json

# Invented posts: ids above 2^31, a retweet, a quote, a repeated record,
# a non-English post, a UTC offset, a notice line and a truncated line.
POSTS = [
    {"id": 1349000000000000001, "created_at": "Mon Jan 11 09:00:00 +0000 2021", "lang": "en",
     "text": "RT @ecb: Rates rates rise",
     "user": {"id": 1, "created_at": "Wed Jan 01 00:00:00 +0000 2020", "screen_name": "one", "verified": False,
              "description": "bio", "followers_count": 10, "friends_count": 5},
     "retweeted_status": {"user": {"id": 3000000000, "followers_count": 500}}},
    {"id": 1349000000000000002, "created_at": "Mon Jan 11 23:59:59 +0000 2021", "lang": "en",
     "text": "Digital euro t…",
     "extended_tweet": {"full_text": "Digital euro would help the ECB, - &amp; ecb"},
     "user": {"id": 2, "followers_count": 20},
     "quoted_status": {"text": "short", "extended_tweet": {"full_text": "quoted words"},
                       "user": {"id": 4, "followers_count": 40}}},
    {"id": 1349000000000000003, "created_at": "Wed Jan 13 00:00:00 +0000 2021", "lang": "en",
     "text": " digital\teuro\nit's it’s \U0001f4a5", "user": {"id": 1, "followers_count": 8}},
    {"id": 1349000000000000003, "created_at": "Wed Jan 13 00:00:00 +0000 2021", "lang": "en",
     "text": " digital\teuro\nit's it’s \U0001f4a5", "user": {"id": 1, "followers_count": 8}},
    {"id": 1349000000000000004, "created_at": "Wed Jan 13 12:00:00 +0000 2021", "lang": "de",
     "text": "Zinsen steigen", "user": {"id": 3000000000, "followers_count": 510}},
    {"id": 1349000000000000005, "created_at": "Wed Jan 13 23:30:00 -0200 2021", "lang": "en",
     "text": "rates ...", "user": {"id": 2, "followers_count": 21},
     "retweeted_status": {"user": {"id": 2, "followers_count": 99}}},
]
LINES = [json.dumps(p, ensure_ascii=False) for p in POSTS] + ['{"limit":{"track":3}}', '{"id":1349000000000000006,"user":']

STOP = ["the", "it's", "rt", "ecb", "-", "."]

DECISIONS_HTML = """
<div class="date">12 January 2021</div>
<div id="x" class='big date'> <b>15 January</b> 2021 </div>
<DIV CLASS="date">4&nbsp;June 2020</DIV>
<div class="date">to be announced</div>
<div class="update">1 May 2020</div><div class="date-range">2 May 2020</div>
<span class="date">3 May 2020</span><div data-class="date">4 May 2020</div>
<!-- <div class="date">5 May 2020</div> -->
<script>var s = '<div class="date">6 May 2020</div>';</script>
"""

SPEECHES = 'speakers|notes|date\nSpeaker A|"a|b\n""c"""|2021-01-13\nSpeaker B,Speaker C|plain|2021-01-13\n|no speaker|2021-01-12\n'


@pytest.fixture()
def raw(spark, tmp_path):
    folder = tmp_path / "posts"
    folder.mkdir()
    (folder / "drop.json").write_text("\n".join(LINES) + "\n", encoding="utf-8")
    return scan_json(spark, str(folder)).cache()


@pytest.fixture()
def stops(spark):
    return spark.createDataFrame([(w, "test") for w in STOP], "word string, list_name string")


@pytest.fixture()
def pages(spark):
    return spark.createDataFrame([(1, DECISIONS_HTML)], "page_id bigint, html string")


@pytest.fixture()
def speeches(spark, tmp_path):
    path = tmp_path / "speeches.csv"
    path.write_text(SPEECHES, encoding="utf-8")
    return scan_delimited(spark, str(path)).select("date", "speakers")


def test_every_record_becomes_a_tweets_row(raw):
    flat = flatten_posts(raw)
    assert flat.count() == 8
    assert flat.where(F.col("tweet_id").isNull()).count() == 2
    assert raw.where(F.col("_corrupt_record").isNotNull()).count() == 1


def test_users_take_the_latest_profile(raw):
    got = {(r.user_id, r.user_followers_count) for r in build_users(raw).collect()}
    assert got == {(1, 8), (2, 21), (4, 40), (3000000000, 510)}


def test_decision_dates_skip_hidden_and_other_elements(pages):
    got = sorted(r.date for r in decision_dates(pages).collect())
    assert got == [dt.date(2020, 6, 4), dt.date(2021, 1, 12), dt.date(2021, 1, 15)]


def test_quality_gate_reports_every_failure_then_raises(spark, raw):
    flat = flatten_posts(raw)
    ids = {r.column_name: (r.n_null, r.passed) for r in check_id_columns(flat).collect()}
    assert ids == {"tweet_id": (2, False), "user_id": (2, False)}
    tables = {"Tweets": flat, "Users": build_users(raw).drop("user_verified"), "Events": spark.createDataFrame([], "Date string, type string, speakers string")}
    required = check_required_columns(spark, tables, REQUIRED_COLUMNS)
    failed = {(r.table_name, r.column_name) for r in required.where(~F.col("passed")).collect()}
    assert failed == {("Users", "user_verified"), ("Events", "date")}
    with pytest.raises(QualityGateError):
        enforce(gate_report(required, check_id_columns(flat)))
    clean = flat.where(F.col("tweet_id").isNotNull())
    assert all(r.passed for r in check_id_columns(clean).collect())
