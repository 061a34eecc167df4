import datetime as dt
import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from tests.conftest import data_dir
from tests.helpers import posted, raw_posts
from tidings.plans.bursts import burst_days, hashtag_bursts, hashtag_bursts_job
from tidings.plans.publish import clean_posts
from tidings.plans.restore import restore_cut_texts, restore_cut_texts_job
from tidings.plans.summaries import activity_subtotals, add_to_weekly_summary, author_totals_monthly, weekly_summary
from tidings.sources.tables import read_raw_posts

MONDAY = dt.date(2021, 1, 25)


def monday(day):
    return day - dt.timedelta(day.weekday())


def test_months_from_stored_weeks(spark, tmp_out):
    rng = random.Random(2)
    rows, exact = [], defaultdict(lambda: (set(), []))
    for i in range(9000):
        day = MONDAY + dt.timedelta(rng.randrange(40))
        author, followers = rng.randrange(3000), rng.choice([None, rng.randrange(10**6)])
        rows.append({"id": i, "created_at": posted(day), "user": {"id": author, "followers_count": followers}})
        authors, counts = exact[monday(day).replace(day=1)]
        authors.add(author)
        counts.append(followers)
    rows += [{"id": 1, "created_at": posted(MONDAY)}, {"id": 2, "user": {"id": 1}}, {"id": 3, "created_at": posted(dt.date(2020, 6, 1)), "user": {"id": 5}}]
    exact[dt.date(2020, 6, 1)] = {5}, [None]
    path = f"{tmp_out}/weeks"
    for part in (rows[:5000], rows[5000:]):
        add_to_weekly_summary(spark, path, raw_posts(spark, part))
    weeks = spark.read.parquet(path)
    assert weeks.count() == weeks.select("week").distinct().count() == 7
    got = {r.month: r for r in author_totals_monthly(weeks).collect()}
    assert set(got) == set(exact)
    for month, (authors, counts) in exact.items():
        assert got[month].n_rows == len(counts)
        assert got[month].n_authors_est == pytest.approx(len(authors), rel=0.05)
        known = [c for c in counts if c is not None]
        if known:
            assert np.percentile(known, 49) <= got[month].median_followers <= np.percentile(known, 51)
        else:
            assert got[month].median_followers is None
    assert author_totals_monthly(weekly_summary(raw_posts(spark, []))).count() == 0


def test_subtotals_equal_counting_each_choice(spark):
    posts = clean_posts(read_raw_posts(spark, data_dir("sf0.001")))
    rows = posts.select("day", "lang", "kind", "user_id").collect()
    want = {}
    for by in itertools.product((True, False), repeat=3):
        groups = defaultdict(list)
        for r in rows:
            key = (r.day and monday(r.day), r.lang, r.kind)
            groups[tuple(k if b else None for k, b in zip(key, by))].append(r.user_id)
        want |= {(*by, *key): (len(v), len(set(v) - {None})) for key, v in groups.items()}
    got = activity_subtotals(posts).collect()
    assert {tuple(r)[:6]: tuple(r)[6:] for r in got} == want and len(got) == len(want)
    assert [tuple(r) for r in activity_subtotals(posts.limit(0)).collect()] == [(False, False, False, None, None, None, 0, 0)]


def plain_restore(rows):
    """Compare every cut text with every whole one."""
    texts, cut = set(), set()
    for r in rows:
        shown = r["retweeted_status"] or r
        for part in (shown, r["quoted_status"]):
            if part:
                text = part["extended_tweet"]["full_text"] if part["extended_tweet"] and part["extended_tweet"]["full_text"] is not None else part["text"]
                if text is None:
                    continue
                if not text.endswith("…"):
                    texts.add(text)
                elif part is shown and r["id"] is not None:
                    cut.add((r["id"], text))
    out = set()
    for i, text in cut:
        found = [t for t in texts if t.startswith(text[:-1]) and len(t) >= len(text)]
        out.add((i, text, found[0] if len(found) == 1 and text != "…" else None))
    return out


def test_cut_texts(spark):
    # texts made up for the test
    whole = "The bank will decide on Thursday and explain itself in the evening"
    rows = [
        {"id": 1, "text": whole[:40] + "…"},
        {"id": 2, "text": whole},
        {"id": 3, "text": whole[:5] + "…"},
        {"id": 4, "text": "RT @x: " + whole[:9] + "…", "retweeted_status": {"text": whole[:50] + "…"}},
        {"id": 5, "text": "Two ends: one…"},
        {"id": 6, "text": "Two ends: one here"},
        {"id": 7, "text": "q", "quoted_status": {"text": "cut…", "extended_tweet": {"full_text": "Two ends: one there"}}},
        {"id": 8, "text": "…"},
        {"id": 9, "text": whole + "…"},
        {"id": None, "text": whole[:30] + "…"},
        {"id": 10, "text": "two ends: one…"},
        {"id": 11, "text": "😀😀 " + "é" * 20 + "…"},
        {"id": 12, "text": "😀😀 " + "é" * 21},
        {"id": 1, "text": whole[:40] + "…"},
        {"id": 13},
    ]
    raw = raw_posts(spark, rows)
    got = {tuple(r) for r in restore_cut_texts(raw).collect()}
    assert got == plain_restore(raw.collect())
    assert (1, whole[:40] + "…", whole) in got and (4, whole[:50] + "…", whole) in got and (5, "Two ends: one…", None) in got
    assert restore_cut_texts(raw.limit(0)).count() == 0


def test_cut_texts_of_the_tables(spark):
    root = data_dir("sf0.001")
    rows = [r for t in ("tweet_raw", "speaker_tweets", "theme_tweets") for r in read_raw_posts(spark, root, t).collect()]
    got = restore_cut_texts_job(spark, root).collect()
    assert {tuple(r) for r in got} == plain_restore(rows) and len(got) == len(plain_restore(rows))
    assert sum(r.full_text is not None for r in got) > 5


def plain_bursts(used, posts):
    """Try every sequence of states."""
    rate = used.sum() / posts.sum()
    rates = (rate, min(2 * rate, (1 + rate) / 2))

    def cost(r, d, p):
        return -(r * np.log(p) if r else 0) - ((d - r) * np.log(1 - p) if d > r else 0)

    best = None
    for states in itertools.product((0, 1), repeat=len(posts)):
        total = sum(cost(r, d, rates[s]) for r, d, s in zip(used, posts, states))
        total += np.log(len(posts)) * sum(s and not before for s, before in zip(states, (0, *states)))
        if best is None or (round(total, 9), sum(states)) < best[:2]:
            best = (round(total, 9), sum(states), states)
    return list(best[2])


def test_bursts_equal_trying_all_states():
    rng = np.random.default_rng(7)
    for _ in range(25):
        posts = rng.integers(0, 30, 9) * (rng.random(9) > 0.2)
        posts[0] += 1
        used = np.stack([rng.binomial(posts, np.where(rng.random(9) > 0.7, 0.6, 0.1)) for _ in range(4)] + [posts])
        used = used[used.sum(1) > 0]
        bursts, _ = burst_days(used.astype(float), posts.astype(float))
        assert bursts.astype(int).tolist() == [plain_bursts(u, posts) for u in used]


def test_bursts_of_posts(spark):
    rows = []
    for day in range(20):
        for i in range(30):
            tag = "#Calm" if i < 3 else "#Fire!" if day in (5, 6, 12) and i < 20 else ""
            rows.append({"id": len(rows), "created_at": posted(MONDAY + dt.timedelta(day)), "text": f"so {tag} {tag}"})
    got = {(r.hashtag, r.start_day, r.end_day): r for r in hashtag_bursts(raw_posts(spark, rows + rows[:50])).collect()}
    days = [MONDAY + dt.timedelta(d) for d in (5, 6, 12)]
    assert set(got) == {("#fire", days[0], days[1]), ("#fire", days[2], days[2])}
    p = 51 / 600
    strength = 34 * np.log(2) + 26 * np.log((1 - 2 * p) / (1 - p))
    assert got["#fire", days[0], days[1]].n_posts == 34 and got["#fire", days[0], days[1]].strength == pytest.approx(strength)
    assert hashtag_bursts(raw_posts(spark, [])).count() == 0


def test_bursts_of_the_tables(spark):
    got = hashtag_bursts_job(spark, data_dir("sf0.001"))
    assert got.where("strength <= 0 OR end_day < start_day OR n_posts < 1").count() == 0
