"""Reports over the given tables, each worked out a second time in plain Python."""

import datetime as dt
import statistics
from collections import Counter, defaultdict

import pytest

from tests.conftest import data_dir
from tests.helpers import raw_posts
from tidings.plans import calendar, labels, social
from tidings.sources.tables import read_raw_posts, read_table

DAY = dt.timedelta(days=1)


def when(text):
    try:
        return dt.datetime.strptime(text or "", "%a %b %d %H:%M:%S %z %Y").astimezone(dt.timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def monday(day):
    return day - day.weekday() * DAY


class Tables:
    """The input tables as Python rows, with what many reports start from."""

    def __init__(self, spark, root):
        self.raw = read_raw_posts(spark, root).collect()
        self.stops = {r.word for r in read_table(spark, root, "stop_words").collect()}
        self.labels = read_table(spark, root, "post_labels").collect()
        self.speeches = read_table(spark, root, "speeches").collect()
        best = {}
        for r in self.raw:
            order = tuple((v is not None, v or "") for v in (r.source_file, r.created_at, r.lang, r.text))
            if r.id is not None and (r.id not in best or order > best[r.id][0]):
                best[r.id] = order, r
        self.posts = [r for _, r in best.values()]
        self.english = [r for r in self.raw if r.lang == "en"]
        days = [when(r.created_at).date() for r in self.english if when(r.created_at)]
        self.per_day = Counter(days)
        self.span = [min(days) + i * DAY for i in range((max(days) - min(days)).days + 1)]

    def daily(self, rows):
        out = defaultdict(list)
        for r in rows:
            if when(r.created_at):
                out[when(r.created_at).date()].append(r)
        return out


def text_of(r):
    return r.extended_tweet.full_text if r.extended_tweet and r.extended_tweet.full_text is not None else r.text


def roles(r):
    return [u for u in (r.user, r.retweeted_status and r.retweeted_status.user, r.quoted_status and r.quoted_status.user) if u and u.id is not None]


def bigram_counts(t):
    pairs = Counter()
    for r in t.english:
        kept = [w for w in (text_of(r) or "").lower().split() if w not in t.stops]
        pairs.update(zip(kept, kept[1:]))
    best = sorted(pairs.items(), key=lambda p: (-p[1], p[0]))[:200]
    return [(i, *pair, n) for i, (pair, n) in enumerate(best, 1)]


def author_days(t):
    return {(r.user.id, when(r.created_at).date()) for r in t.raw if r.user and r.user.id is not None and when(r.created_at)}


def cohort_retention(t):
    weeks = defaultdict(set)
    for user, day in author_days(t):
        weeks[user].add(monday(day))
    cohort, active = Counter(min(w) for w in weeks.values()), Counter()
    for w in weeks.values():
        active.update((min(w), (x - min(w)).days // 7) for x in w)
    return [(c, o, n, cohort[c], n / cohort[c]) for (c, o), n in active.items()]


def new_users_daily(t):
    first, active = {}, defaultdict(set)
    for user, day in author_days(t):
        first[user] = min(day, first.get(user, day))
        active[day].add(user)
    return [(d, len(a), sum(first[u] == d for u in a), sum(f <= d for f in first.values())) for d, a in active.items()]


def reach_daily(t):
    out = []
    for day, rows in t.daily(r for r in t.posts if r.lang == "en").items():
        most = defaultdict(int)
        for r in rows:
            if r.user and r.user.id is not None:
                most[r.user.id] = max(most[r.user.id], r.user.followers_count or 0)
        out.append((day, len(rows), sum((r.user and r.user.followers_count) or 0 for r in rows), sum(most.values()), len(most)))
    return out


def code(lang):
    return lang if lang is None else lang.strip().lower()


def daily_counts_by_lang(t):
    groups = defaultdict(list)
    for day, rows in t.daily(t.posts).items():
        for r in rows:
            groups[day, code(r.lang)].append(r.retweeted_status is not None)
    return [(*k, len(v), sum(v)) for k, v in groups.items()]


def hourly_activity(t):
    n = Counter((w.isoweekday(), w.hour) for r in t.posts if (w := when(r.created_at)))
    return [(*k, v, v / n.total()) for k, v in n.items()]


def weekly_file_volume(t):
    weeks = defaultdict(list)
    for r in t.raw:
        weeks[dt.date.fromisoformat(r.source_file.split("/")[1])].append(r)
    return [
        (
            week,
            len({r.source_file for r in rows}),
            len(rows),
            sum(r.id is None for r in rows),
            sum(r["_corrupt_record"] is not None for r in rows),
            sum(when(r.created_at) is not None and when(r.created_at).date() < week - 7 * DAY for r in rows),
        )
        for week, rows in weeks.items()
    ]


def duplicate_posts_report(t):
    copies = defaultdict(list)
    for r in t.raw:
        if r.id is not None:
            copies[r.id].append(r)
    out = []
    for i, rows in copies.items():
        files = [r.source_file for r in rows]
        if len(rows) > 1:
            out.append((i, len(rows), len(set(files)), len({repr(tuple(r)[:-1]) for r in rows}), min(files), max(files)))
    return out


def post_length_stats(t):
    groups = defaultdict(list)
    for r in t.posts:
        if text_of(r) is not None:
            kind = "retweet" if r.retweeted_status else "quote" if r.quoted_status else "original"
            groups[code(r.lang), kind].append((len(text_of(r)), bool(r.extended_tweet and r.extended_tweet.full_text is not None)))
    out = []
    for key, rows in groups.items():
        sizes = [n for n, _ in rows]
        out.append((*key, len(rows), sum(sizes) / len(rows), min(sizes), max(sizes), statistics.median_low(sizes), sum(e for _, e in rows) / len(rows)))
    return out


def english_daily(t, *tests):
    """Per day the distinct English posts and how many meet each test, then the share of the first."""
    out = []
    for day, rows in t.daily(r for r in t.posts if r.lang == "en").items():
        counts = [sum(map(test, rows)) for test in tests]
        out.append((day, len(rows), *counts, counts[0] / len(rows)))
    return out


def retweet_share_daily(t):
    return english_daily(t, lambda r: r.retweeted_status is not None, lambda r: r.quoted_status is not None)


def verified_share_daily(t):
    return english_daily(t, lambda r: bool(r.user and r.user.verified), lambda r: not r.user or r.user.verified is None)


def most_quoted_users(t):
    quotes = defaultdict(list)
    for r in t.posts:
        if r.quoted_status and r.quoted_status.user and r.quoted_status.user.id is not None:
            quotes[r.quoted_status.user.id].append(r.user and r.user.id)
    best = sorted(quotes.items(), key=lambda q: (-len(q[1]), q[0]))[:100]
    return [(i, user, len(by), len(set(by) - {None})) for i, (user, by) in enumerate(best, 1)]


def user_screen_name_changes(t):
    seen = defaultdict(lambda: defaultdict(list))
    for r in t.raw:
        for u in roles(r):
            if u.screen_name is not None and when(r.created_at):
                seen[u.id][u.screen_name].append(when(r.created_at))
    return [(u, name, min(at), max(at), len(at)) for u, names in seen.items() if len(names) > 1 for name, at in names.items()]


def labeler_agreement(t):
    last = {}
    for r in t.labels:
        vote = (r.sentiment or "").strip().lower()
        if vote in ("positive", "neutral", "negative"):
            last[r.tweet_id, r.labeler] = max((r.labeled_at, vote), last.get((r.tweet_id, r.labeler), (r.labeled_at, vote)))
    posts, out = defaultdict(dict), defaultdict(lambda: [0, 0, 0])
    for (post, labeler), (_, vote) in last.items():
        posts[post][labeler] = vote
    for votes in posts.values():
        for labeler, vote in votes.items():
            others = Counter(v for who, v in votes.items() if who != labeler).most_common(2)
            clear = bool(others) and (len(others) == 1 or others[0][1] > others[1][1])
            for place, add in enumerate((1, clear, clear and others[0][0] == vote)):
                out[labeler][place] += add
    return [(who, *n, n[2] / n[1] if n[1] else None) for who, n in out.items()]


def word_trend_daily(t):
    out = []
    for word in ("inflation", "digital", "rates", "#cbdc"):
        rows = {d: [(text_of(r) or "").lower().split().count(word) for r in found] for d, found in t.daily(t.english).items()}
        out += [(word, d, sum(rows.get(d, [])), sum(n > 0 for n in rows.get(d, []))) for d in t.span]
    return out


def rolling_7day_activity(t):
    counts = [t.per_day[d] for d in t.span]
    windows = [counts[max(0, i - 6) : i + 1] for i in range(len(counts))]
    return [(d, n, sum(w) / len(w), len(w)) for d, n, w in zip(t.span, counts, windows)]


def hashtag_weekly_top(t):
    weeks = defaultdict(Counter)
    for r in t.posts:
        if when(r.created_at):
            tags = {w.lower().rstrip(""".,:;!?)"'""") for w in (text_of(r) or "").split() if w.startswith("#")}
            weeks[monday(when(r.created_at).date())].update(tags - {"#"})
    return [(w, i, tag, n) for w, tags in weeks.items() for i, (tag, n) in enumerate(sorted(tags.items(), key=lambda x: (-x[1], x[0]))[:10], 1)]


def speech_dates(t):
    return [dt.date.fromisoformat(r.date[:10]) if r.date else None for r in t.speeches]


def speech_day_activity(t):
    names = defaultdict(Counter)
    for r in t.speeches:
        for name in filter(None, map(str.strip, (r.speakers or "").split(","))):
            names[name.lower()][name] += 1
    spelling = {k: min(c, key=lambda n: (-c[n], n)) for k, c in names.items()}
    days = defaultdict(list)
    for day, r in zip(speech_dates(t), t.speeches):
        if day and t.span[0] <= day <= t.span[-1]:
            days[day].append({spelling[n.strip().lower()] for n in (r.speakers or "").split(",") if n.strip()})
    return [(d, len(s), tuple(sorted(set().union(*s))), t.per_day[d]) for d, s in days.items()]


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, data_dir("sf0.01"))


def test_months_of_events(spark, tables):
    got = {r.month: (r.n_decisions, r.n_speeches) for r in calendar.events_per_month_job(spark, data_dir("sf0.01")).collect()}
    speeches = Counter(d.replace(day=1) for d in speech_dates(tables) if d)
    decisions = Counter(r.date.replace(day=1) for r in calendar.decision_calendar_job(spark, data_dir("sf0.01")).collect())
    assert got == {m: (decisions[m], speeches[m]) for m in decisions | speeches}


def test_mentions_outside_the_retweet_prefix(spark):
    # texts made up for the test
    rows = [
        {"id": 1, "text": "RT @ann: hi @Bob, @bob_1! and x@ann", "retweeted_status": {"text": "hi"}},
        {"id": 2, "text": "cut", "extended_tweet": {"full_text": "@BOB @bob @ @-x RT @ann: y"}},
        {"id": 2, "text": "@old", "source_file": "drop/2020-12-07/a.json"},
        {"id": None, "text": "@nobody"},
        {"id": 3},
    ]
    assert sorted(map(tuple, social.mention_counts(raw_posts(spark, rows)).collect())) == [("ann", 1, 1), ("bob", 3, 2), ("bob_1", 1, 1)]
