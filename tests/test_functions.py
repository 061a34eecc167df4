"""Column expressions: whitespace split, time parsing, id validity."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidings.functions.ids import is_invalid_id
from tidings.functions.text import hashtags, pieces
from tidings.functions.time import post_time, utc_day, week_start

PY_WHITESPACE = [chr(c) for c in range(0x110000) if chr(c).isspace()]


def test_split_matches_python_str_split(spark):
    texts = ["a" + ws + "b" + ws + ws + "c" + ws for ws in PY_WHITESPACE] + ["  lead", "", "one"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(pieces("t").alias("p")).collect()]
    assert got == [t.split() for t in texts]


def test_post_time_parses_offsets_and_rejects_other_forms(spark):
    df = spark.createDataFrame(
        [("Wed Jan 13 23:30:00 -0200 2021",), ("2020-12-10T07:01:11Z",), (None,), ("Wed Jan 13 23:30:00 +0000 2021",)],
        "c string",
    )
    got = [r.d for r in df.select(utc_day(post_time("c")).alias("d")).collect()]
    assert got == [dt.date(2021, 1, 14), None, None, dt.date(2021, 1, 13)]


def test_utc_day_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("Wed Jan 13 23:30:00 +0000 2021",)], "c string")
        assert df.select(utc_day(post_time("c"))).first()[0] == dt.date(2021, 1, 13)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_week_starts_on_monday(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 10),), (dt.date(2021, 1, 11),), (dt.date(2021, 1, 17),)], "d date")
    assert [r.w for r in df.select(week_start("d").alias("w")).collect()] == [dt.date(2021, 1, 4), dt.date(2021, 1, 11), dt.date(2021, 1, 11)]


def test_invalid_text_ids(spark):
    values = ["1", "1349000000000000001", " 7 ", None, "abc", "1.5", "9223372036854775808"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    row = df.agg(
        F.count_if(F.col("v").isNull()).alias("n_null"),
        F.count_if(is_invalid_id(F.col("v"), StringType())).alias("n_invalid"),
    ).first()
    # surrounding spaces are not part of "an optional sign followed by digits"
    assert (row.n_null, row.n_invalid) == (1, 4)


def test_hashtags_trim_trailing_punctuation(spark):
    df = spark.createDataFrame([("#Rates, #cbdc!! # #a) x#b",)], "t string")
    assert df.select(hashtags("t")).first()[0] == ["#rates", "#cbdc", "#a"]
