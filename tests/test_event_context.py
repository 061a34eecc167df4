import bisect
import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidings.operators.asof import latest_before
from tidings.plans.event_context import decision_uplift_range, latest_event_per_post, latest_event_per_post_job, poisson_draw


def test_latest_before_equals_a_plain_search(spark):
    rng = random.Random(5)
    events = sorted((rng.randrange(1000), rng.choice("abc")) for _ in range(60))
    rows = [(i, rng.choice([None, rng.randrange(-50, 1200)])) for i in range(800)] + [(900 + i, 500) for i in range(300)]
    # few rows to a part, so that most buckets are split
    got = latest_before(
        spark.createDataFrame(rows, "event bigint, at bigint").withColumnRenamed("event", "id"),
        F.col("at"),
        spark.createDataFrame(events + [(None, "z")], "time bigint, name string"),
        F.col("time"),
        bucket=90,
        part_rows=20,
    )
    found = {r.id: (r.event.time, r.event["name"]) if r.event else None for r in got.collect()}
    for i, at in rows:
        place = 0 if at is None else bisect.bisect_right(events, (at, "zz"))
        assert found[i] == (events[place - 1] if place else None)
    assert len(found) == len(rows)


def test_last_event_of_posts(spark):
    def day(*d):
        return dt.datetime(*d, tzinfo=dt.timezone.utc)

    posts = [(1, day(2021, 1, 1)), (2, day(2021, 1, 5)), (3, day(2021, 1, 5, 12, 30)), (4, day(2021, 1, 4, 23, 59, 59)), (5, None), (6, day(2021, 2, 1))]
    calendar = [(dt.date(2021, 1, 5), "speech"), (dt.date(2021, 1, 5), "Monetary Policy Decision"), (dt.date(2021, 1, 2), "speech"), (None, "speech")]
    got = latest_event_per_post(spark.createDataFrame(posts, "tweet_id bigint, posted_at timestamp"), spark.createDataFrame(calendar, "date date, type string"))
    found = {r.tweet_id: (r.last_event and r.last_event.day, r.event_type, r.hours_since) for r in got.collect()}
    assert found == {
        1: (None, None, None),
        2: (5, "Monetary Policy Decision", 0.0),
        3: (5, "Monetary Policy Decision", 12.5),
        4: (2, "speech", pytest.approx(72 - 1 / 3600)),
        6: (5, "Monetary Policy Decision", 27 * 24.0),
    }


def test_posts_and_events_of_the_tables(spark):
    got = latest_event_per_post_job(spark, data_dir("sf0.001"))
    assert got.where("hours_since < 0 OR last_event > date_add(CAST(posted_at AS date), 1)").count() == 0
    assert got.count() == got.select("tweet_id").distinct().count() > 100
    assert "CartesianProduct" not in got._jdf.queryExecution().toString() and "NestedLoop" not in got._jdf.queryExecution().toString()


def test_poisson_draws(spark):
    draws = np.array([r[0] for r in spark.range(40000).select(poisson_draw(F.col("id"), F.lit(1))).collect()])
    assert abs(draws.mean() - 1) < 0.03 and abs(draws.var() - 1) < 0.05
    assert abs((draws == 0).mean() - np.exp(-1)) < 0.01


def test_uplift_range_equals_a_bootstrap_in_memory(spark):
    rng = np.random.default_rng(8)
    groups = ["decision"] * 9 + ["day_after"] * 8 + ["other"] * 120
    counts = rng.poisson([40] * 9 + [25] * 8 + [20] * 120)
    rows = [(dt.date(2021, 1, 1) + dt.timedelta(i), int(n), g) for i, (n, g) in enumerate(zip(counts, groups))]
    series = spark.createDataFrame(rows, "day date, n_posts bigint, day_group string")
    got = {r.day_group: r for r in decision_uplift_range(series).collect()}
    assert got == {r.day_group: r for r in decision_uplift_range(series.repartition(5)).collect()}
    k = rng.poisson(1, (100_000, len(rows)))
    mean = {g: (k * counts)[:, np.array(groups) == g].sum(1) / np.maximum(k[:, np.array(groups) == g].sum(1), 1e-9) for g in set(groups)}
    for g in ("decision", "day_after"):
        drawn = (mean[g] / mean["other"])[k[:, np.array(groups) == g].sum(1) > 0]
        assert got[g].uplift == pytest.approx(counts[np.array(groups) == g].mean() / counts[np.array(groups) == "other"].mean())
        for end, (least, most) in ((got[g].low, (1.5, 3.5)), (got[g].high, (96.5, 98.5))):
            assert np.percentile(drawn, least) <= end <= np.percentile(drawn, most)
    alone = decision_uplift_range(series.where("day_group = 'decision'")).collect()
    assert [tuple(r) for r in alone] == [("decision", None, None, None)]
    assert decision_uplift_range(series.limit(0)).count() == 0
