import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.helpers import raw_posts
from tidings.plans.automation import account_features, bot_account_detection, fit_automation, reviewed_accounts
from tidings.sources.tables import read_raw_posts, read_table


def test_features_of_made_up_accounts(spark):
    start = dt.datetime(2021, 1, 4, tzinfo=dt.timezone.utc)

    def post(i, user, minutes, text, **more):
        at = (start + dt.timedelta(minutes=minutes)).strftime("%a %b %d %H:%M:%S +0000 %Y")
        return {"id": i, "created_at": at, "user": {"id": user, "screen_name": "rate_bot" if user == 1 else "ann"}, "text": text, **more}

    rows = [post(i, 1, 30 * i, f"rate now https://x.example/{i}") for i in range(11)]
    rows += [post(100 + i, 2, m, f"thought {'abcd'[i]}") for i, m in enumerate((3, 50, 700, 710))]
    rows += [post(200, 3, 0.5, "RT", retweeted_status={"text": "rate now https://x.example/0", "user": {"id": 1}})]
    got = {r.user_id: r for r in account_features(raw_posts(spark, rows)).collect()}
    assert (got[1].n_posts, got[1].regular_gaps, got[1].says_automated) == (11, 0.9, 1.0)
    assert np.isclose(got[1].repeated_texts, 10 / 11) and got[2].repeated_texts == got[2].regular_gaps == got[2].says_automated == 0
    assert (got[3].quick_retweets, got[3].retweet_share, got[2].quick_retweets) == (1.0, 1.0, 0.0)


def test_reviews(spark):
    day = dt.datetime(2021, 5, 1)
    rows = [(1, "a", "automated ", day), (1, "a", "Human", day - dt.timedelta(1)), (2, "a", "human", day), (2, "b", "automated", day), (3, "a", None, day), (4, "a", "unsure", day), (4, "b", "HUMAN", day)]
    got = reviewed_accounts(spark.createDataFrame(rows, "user_id bigint, reviewer string, verdict string, reviewed_at timestamp"))
    assert {tuple(r) for r in got.collect()} == {(1, 1.0), (4, 0.0)}


def test_held_out_accounts_are_told_apart(spark):
    root = data_dir("sf0.1")
    features = account_features(read_raw_posts(spark, root, "theme_tweets")).checkpoint()
    reviewed = reviewed_accounts(read_table(spark, root, "account_reviews"))
    held_out = F.pmod(F.xxhash64("user_id"), F.lit(3)) == 0
    model = fit_automation(features, reviewed.where(~held_out))
    found = bot_account_detection(features, model).join(reviewed.where(held_out), "user_id").collect()
    right = np.mean([r.is_bot == (r.automated == 1) for r in found])
    print(len(found), right)
    assert len(found) > 30 and right > 0.85
