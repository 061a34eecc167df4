import collections
import datetime as dt
import itertools

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.helpers import raw_posts
from tidings.functions.time import post_time
from tidings.plans.coordination import coordinated_accounts, coordinated_accounts_job
from tidings.sources.tables import read_raw_posts


def plain_groups(retweets):
    """Compare the retweets of each message with each other."""
    by_message = collections.defaultdict(set)
    for user, message, second in retweets:
        by_message[message].add((user, second))
    common = collections.defaultdict(set)
    for message, made in by_message.items():
        for (a, s), (b, t) in itertools.combinations(sorted(made), 2):
            if a != b and abs(s - t) <= 60:
                common[a, b].add(message)
    near = collections.defaultdict(set)
    for (a, b), messages in common.items():
        if len(messages) >= 3:
            near[a].add(b)
            near[b].add(a)
    out = {}
    for user in near:
        group, todo = {user}, [user]
        while todo:
            new = near[todo.pop()] - group
            group |= new
            todo += new
        out[user] = (min(group), len(group), len(near[user]))
    return out


def found(df):
    return {r.user_id: (r.group_id, r.group_size, r.n_partners) for r in df.collect()}


def test_partners_need_three_messages_within_a_minute(spark):
    start = dt.datetime(2021, 1, 4, 11, 59, 30, tzinfo=dt.timezone.utc)

    def rows(user, delays, messages=(0, 1, 2)):
        for m, delay in zip(messages, delays):
            at = start + dt.timedelta(hours=m, seconds=delay)
            yield {"id": user * 100 + m, "created_at": at.strftime("%a %b %d %H:%M:%S +0000 %Y"), "user": {"id": user}, "retweeted_status": {"text": f"text {m}", "user": {"id": 1}}}

    posts = [*rows(10, (0, 0, 0)), *rows(11, (60, -60, 5)), *rows(12, (110, -110, 60)), *rows(13, (0, 1, 66)), *rows(14, (0, 0), (0, 1)), *rows(10, (0, 0, 0))]
    assert found(coordinated_accounts(raw_posts(spark, posts))) == {10: (10, 3, 1), 11: (10, 3, 2), 12: (10, 3, 1)}
    assert coordinated_accounts(raw_posts(spark, [])).count() == 0


def test_groups_of_the_tables(spark):
    root, retweets = data_dir("sf0.001"), []
    for t in ("tweet_raw", "speaker_tweets", "theme_tweets"):
        rows = read_raw_posts(spark, root, t).where("id IS NOT NULL").select("user.id", "retweeted_status.user.id", "retweeted_status.text", F.unix_seconds(post_time("created_at")))
        retweets += [(r[0], (r[1], r[2]), r[3]) for r in map(tuple, rows.collect()) if None not in r]
    assert found(coordinated_accounts_job(spark, root)) == plain_groups(retweets)
