"""The ETL's stored tables, files written beside them, and the checks on them."""

import datetime as dt
import glob

import pytest

from tests.conftest import data_dir
from tests.helpers import posted, raw_posts
from tidings.functions.html import element_texts
from tidings.operators.quality import QualityGateError
from tidings.plans import etl, merges, publish, quality
from tidings.plans.calendar import speeches_per_speaker
from tidings.plans.users import user_history_scd2
from tidings.sources.files import scan_csv, sink_csv, sink_text
from tidings.sources.lines import classify_lines, parse_post_lines
from tidings.sources.tables import read_raw_posts, read_table

ODD_TEXTS = [("a", ' padded "quoted", text '), ("b", "two\nlines | é"), ("c", None)]


def test_csv_reads_back_unchanged(spark, tmp_out):
    rows = spark.createDataFrame(ODD_TEXTS, "name string, value string")
    for _ in range(2):
        path = sink_csv(rows, f"{tmp_out}/csv")
    assert sorted(map(tuple, scan_csv(spark, path).collect())) == sorted(ODD_TEXTS)


def test_text_file_has_one_line_per_row(spark, tmp_out):
    rows = spark.createDataFrame([(2, "é", 5), (1, "x y", 7)], "place int, word string, n int")
    path = sink_text(rows, f"{tmp_out}/txt", order=["place"], columns=["word", "n"])
    (file,) = glob.glob(f"{path}/part-*")
    assert open(file, encoding="utf-8").read() == "x y\t7\né\t5\n"


def inputs(spark, scale="sf0.001"):
    root = data_dir(scale)
    return read_raw_posts(spark, root), read_table(spark, root, "decision_pages"), read_table(spark, root, "speeches")


def test_events_are_stored_as_text(spark, tmp_out):
    _, pages, speeches = inputs(spark)
    path = etl.ingest_events(spark, pages, speeches, tmp_out)["Events"]
    events = spark.read.parquet(path)
    assert dict(events.dtypes) == {"date": "string", "type": "string", "speakers": "string"}
    assert events.where("type = 'speech'").count() == speeches.count()
    assert scan_csv(spark, f"{tmp_out}/events_csv").exceptAll(events).count() == 0


def test_a_stopped_run_leaves_the_old_tables(spark, tmp_out, monkeypatch):
    raw, pages, speeches = inputs(spark)
    first = etl.run_etl(spark, raw, pages, speeches, tmp_out)

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(etl, "ingest_events", stop)
    with pytest.raises(RuntimeError):
        etl.run_etl(spark, raw.limit(3), pages, speeches, tmp_out)
    current = etl.current_tables(spark, tmp_out)
    assert first["Tweets"] == f"{current}/Tweets" and spark.read.parquet(first["Tweets"]).count() == raw.count()
    monkeypatch.undo()
    etl.run_etl(spark, raw.limit(3), pages, speeches, tmp_out)
    assert spark.read.parquet(f"{etl.current_tables(spark, tmp_out)}/Tweets").count() == 3


def test_gate_passes_and_fails_after_its_report(spark, tmp_out):
    day = posted(dt.date(2021, 1, 4))
    _, pages, speeches = inputs(spark)
    etl.ingest_events(spark, pages, speeches, tmp_out)
    etl.ingest_posts(spark, raw_posts(spark, [{"id": 1, "created_at": day, "user": {"id": 2}}]), tmp_out)
    report = quality.quality_gate_job(spark, tmp_out, f"{tmp_out}/good")
    assert report.count() == 22 and report.where("NOT passed").count() == 0
    spark.createDataFrame([(None, "x")], "tweet_id bigint, extra string").write.mode("append").parquet(f"{tmp_out}/Tweets")
    with pytest.raises(QualityGateError, match="tweet_id.*user_id|user_id.*tweet_id"):
        quality.quality_gate_job(spark, tmp_out, f"{tmp_out}/bad")
    failed = spark.read.parquet(f"{tmp_out}/bad/quality_report").where("NOT passed")
    assert {r.column_name for r in failed.collect()} == {"tweet_id", "user_id"}


def test_required_columns_come_from_schemas(spark, tmp_out):
    """The rows of the file can't be read, its footer can."""
    spark.createDataFrame([(i, "x" * 50) for i in range(2000)], "tweet_id bigint, TWEET_LANG string").coalesce(1).write.parquet(f"{tmp_out}/Tweets")
    (file,) = glob.glob(f"{tmp_out}/Tweets/*.parquet")
    with open(file, "r+b") as f:
        f.seek(4)
        f.write(b"\xff" * 200)
    for crc in glob.glob(f"{tmp_out}/Tweets/.*.crc"):
        open(crc, "wb").close()
    got = {(r.table_name, r.column_name): r.passed for r in quality.check_required_columns_job(spark, tmp_out).collect()}
    assert len(got) == 20 and [k for k, passed in got.items() if passed] == [("Tweets", "tweet_id")]


@pytest.mark.parametrize(
    "element, want",
    [
        ('<DIV Class="item date">2<b>1</b> January 2021</DIV>', ["21 January 2021"]),
        ('<div class="DATE">1 May 2021</div>', []),
        ('<div class="date-range">1 May 2021</div><div class="update">x</div>', []),
        ("<div id=x class='date'>&nbsp;1\n May&nbsp;2021 </div>", ["1 May 2021"]),
    ],
)
def test_element_text(spark, element, want):
    assert spark.createDataFrame([(element,)], "html string").select(element_texts("html")).first()[0] == want


def test_kinds_of_lines(spark):
    # lines made up for the test
    lines = {
        '{"id":1}': "post",
        ' ﻿{"id":"2","id":3} ': "malformed",
        '﻿ {"id":"2","id":3} ': "post",
        '{"id":1}{"id":2}': "malformed",
        '{"id":1}],[{"id":2}': "malformed",
        '{"id":1},"b":{"id":2}': "malformed",
        '{"id":1},{"id":2}': "malformed",
        "123 abc": "malformed",
        "123": "not_a_post",
        "[1, 2]": "not_a_post",
        "null": "not_a_post",
        '{"limit":{"track":5}}': "notice",
        '{"id":': "malformed",
        " \t": "blank",
    }
    table = spark.createDataFrame([(t,) for t in lines], "line string")
    found = classify_lines(table)
    assert {r.line: r.kind for r in found.select("line", "kind").collect()} == lines
    assert sorted(r.id for r in parse_post_lines(found).collect()) == [1, 3]


def test_speakers_named_twice_are_not_joint(spark):
    rows = [("2021-01-04", "Ann Lee, ann lee"), ("2021-02-04", "Ann Lee, Bo"), (None, None)]
    got = speeches_per_speaker(spark.createDataFrame(rows, "date string, speakers string")).collect()
    assert sorted(map(tuple, got)) == [("Ann Lee", 2021, 2, 1), ("Bo", 2021, 1, 1)]


def test_profile_history_has_one_version_per_time(spark):
    day = [posted(dt.date(2021, 1, d)) for d in (4, 5, 6)]

    def post(i, time, name, file="a"):
        return {"id": i, "created_at": time, "user": {"id": 9, "screen_name": name}, "source_file": f"drop/2021-01-04/{file}.json"}

    rows = [post(1, day[0], "old", "b"), post(1, day[0], "new", "c"), post(2, day[1], "new"), post(3, day[1], "later"), post(4, day[2], "later"), post(5, None, "x")]
    got = user_history_scd2(raw_posts(spark, rows)).orderBy("valid_from").collect()
    assert [(r.user_screen_name, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current) for r in got] == [("new", 4, 5, False), ("later", 5, None, True)]


def test_first_runs_without_posts(spark, tmp_out):
    raw_posts(spark, []).write.parquet(f"{tmp_out}/in/tweet_raw.parquet")
    assert publish.clean_posts_job(spark, f"{tmp_out}/in", f"{tmp_out}/clean").count() == 0
    assert merges.incremental_ingest_job(spark, f"{tmp_out}/in", f"{tmp_out}/ingest").count() == 0
