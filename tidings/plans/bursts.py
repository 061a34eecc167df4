"""Bursts of hashtags: periods in which a tag's share of all posts is far above its usual one."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.config import ensure_checkpoint_dir
from tidings.functions.text import full_text, hashtags
from tidings.operators.posts import distinct_posts, with_post_time
from tidings.sources.tables import read_raw_posts

BURSTS = "hashtag string, first int, last int, n_posts bigint, strength double"
# Days of all tags handled at once.
CELLS = 1 << 21
# Costs closer than this are equal.
TIE = 1e-9


def day_costs(used: np.ndarray, posts: np.ndarray, rate: np.ndarray) -> np.ndarray:
    """Negative logarithm of the chance of ``used`` out of ``posts`` at ``rate``."""
    with np.errstate(divide="ignore", invalid="ignore"):
        others = posts - used
        return -np.where(used > 0, used * np.log(rate), 0) - np.where(others > 0, others * np.log1p(-rate), 0)


def burst_days(used: np.ndarray, posts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``used`` (tags by days) the days in a burst, and how much
    cheaper each day is at the burst rate.

    A two-state model solved by dynamic programming over the days, for all tags at
    once: a burst has twice the usual rate and costs the logarithm of the number of
    days to enter.  Of equally cheap solutions the one with fewer burst days counts."""
    days = len(posts)
    usual = used.sum(1, keepdims=True) / posts.sum()
    costs = np.stack([day_costs(used, posts, usual), day_costs(used, posts, np.minimum(2 * usual, (1 + usual) / 2))])
    enter = np.log(days)
    total, length = np.zeros((2, len(used))), np.zeros((2, len(used)), np.int64)
    total[1] = np.inf
    before = np.zeros((days, 2, len(used)), np.int8)

    def dearer(a: int, cost_a: np.ndarray, b: int, cost_b: np.ndarray) -> np.ndarray:
        with np.errstate(invalid="ignore"):
            gap = cost_a - cost_b
        return (gap > TIE) | ((np.abs(gap) <= TIE) & (length[a] > length[b]))

    for day in range(days):
        to_calm, to_burst = dearer(0, total[0], 1, total[1]), dearer(0, total[0] + enter, 1, total[1])
        before[day] = to_calm, to_burst
        at = np.arange(len(used))
        came = before[day].astype(np.int64)
        total = np.stack([total[came[0], at], total[came[1], at] + np.where(came[1] == 0, enter, 0)]) + costs[:, :, day]
        length = np.stack([length[came[0], at], length[came[1], at] + 1])
    state = dearer(0, total[0], 1, total[1]).astype(np.int64)
    bursts = np.zeros(used.shape, bool)
    for day in reversed(range(days)):
        bursts[:, day] = state == 1
        state = before[day][state, np.arange(len(used))].astype(np.int64)
    return bursts, costs[0] - costs[1]


def hashtag_bursts(raw: DataFrame) -> DataFrame:
    """``(hashtag, start_day, end_day, n_posts, strength)``, one row per burst.

    The posts of each day are counted once for all tags (one number per day goes to
    every task), and a tag comes to its task as at most one number per day."""
    ensure_checkpoint_dir(raw.sparkSession)
    posts = with_post_time(distinct_posts(raw, ["extended_tweet"])).where(F.col("day").isNotNull())
    counted = posts.select(F.unix_date("day").alias("day"), F.explode(F.array_append(F.array_distinct(hashtags(full_text())), F.lit(""))).alias("hashtag"))
    # the empty tag stands for every post
    per_day = counted.groupBy("hashtag", "day").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    written = {r.day: r.n for r in per_day.where("hashtag = ''").collect()}
    if not written:
        return raw.sparkSession.createDataFrame([], "hashtag string, start_day date, end_day date, n_posts bigint, strength double")
    first = min(written)
    all_posts = np.zeros(max(written) - first + 1)
    for day, n in written.items():
        all_posts[day - first] = n

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = max(1, CELLS // len(all_posts))
        for batch in batches:
            for start in range(0, len(batch), rows):
                part = batch.iloc[start : start + rows]
                used = np.zeros((len(part), len(all_posts)))
                for i, (days, counts) in enumerate(zip(part["days"], part["counts"])):
                    used[i, np.asarray(days) - first] = counts
                bursts, gains = burst_days(used, all_posts)
                edges = np.diff(np.pad(bursts, ((0, 0), (1, 1))).astype(np.int8), axis=1)
                tag, begin = np.nonzero(edges == 1)
                end = np.nonzero(edges == -1)[1]
                sums = [np.pad(np.cumsum(x, 1), ((0, 0), (1, 0))) for x in (used, gains)]
                posts_in, strength = (s[tag, end] - s[tag, begin] for s in sums)
                yield pd.DataFrame(
                    {"hashtag": part["hashtag"].to_numpy()[tag], "first": begin + first, "last": end - 1 + first, "n_posts": posts_in.astype(np.int64), "strength": strength}
                )

    series = per_day.where("hashtag != ''").groupBy("hashtag").agg(F.collect_list(F.struct("day", "n")).alias("_s"))
    found = series.select("hashtag", F.col("_s.day").alias("days"), F.col("_s.n").alias("counts")).mapInPandas(find, BURSTS)
    return found.select(
        "hashtag", F.date_from_unix_date("first").alias("start_day"), F.date_from_unix_date("last").alias("end_day"), "n_posts", "strength"
    )


def hashtag_bursts_job(spark: SparkSession, root: str) -> DataFrame:
    """Bursts over the posts of all three collections."""
    posts = read_raw_posts(spark, root)
    for name in ("speaker_tweets", "theme_tweets"):
        posts = posts.unionByName(read_raw_posts(spark, root, name))
    return hashtag_bursts(posts)
